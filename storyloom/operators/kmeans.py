"""K-means over sparse long tables, Euclidean or spherical (cosine).

Vectors are long tables ``(by..., id, term, weight)``; ``by`` names optional
group columns (a day, a value of k) so that many independent clusterings run
together in one plan, one round at a time.  A round is

1. *assign*: join the articles to the centroids on ``term`` and sum the
   products by (article, cluster).  Only clusters sharing a term with an
   article appear there; every other cluster is at the same distance from
   the article as from the origin, so the best of them is the first cluster,
   in a per-group order of centroid norms, that the article does not share a
   term with.  Squared distances (cosine distances for the spherical kind)
   are rounded to 1e-9 and ties go to the lowest cluster number.
2. *update*: sum the members' weights by (cluster, term) with a map-side
   combine.  Euclidean centroids are divided by the member count (empty
   articles included); spherical ones are scaled to unit length and may be
   pruned to stay sparse.  A cluster that loses all its members keeps its
   centroid.

The article side is hash-partitioned by (group, id) and cached once, and the
centroid table is broadcast when a row count shows it fits, so a round only
shuffles the partial sums of the update.  Per-cluster tables (sizes, norms,
the order of clusters by norm) have one row per seeded cluster, a number
fixed by the caller's k and the number of groups, never by the articles, and
are always broadcast.  Centroids and assignments are
written to the shared checkpoint folder each round, which keeps plans short
and lets a lost executor cost one round at most.  Rounds stop when no
article changes cluster, or after ``max_iter`` rounds.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storyloom.operators.archive import rank_within
from storyloom.session import BROADCAST_ROW_LIMIT, attach_row, fits_broadcast, maybe_broadcast, scratch_path

# The in-task clustering runs in Python workers; ship it by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EUCLIDEAN = "euclidean"
COSINE = "cosine"

# Ranking keys (squared Euclidean or cosine distances) rounded to this many
# decimals are ties; the lower cluster number wins.
TIE_DECIMALS = 9


@dataclass
class Clustering:
    """Result of a k-means run.

    assignments: (by..., id, cluster, distance) - one row per article.
    centroids:   (by..., cluster, term, weight) - final centroids.
    clusters:    (by..., cluster) - every cluster that was seeded.
    rounds:      number of assignment rounds run.
    converged:   True when the last round moved no article.

    Only the assignments are known for groups clustered inside a task.
    """

    assignments: DataFrame
    centroids: DataFrame | None = None
    clusters: DataFrame | None = None
    rounds: int | None = None
    converged: bool | None = None


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_vectors(x: DataFrame, docs: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Store vectors and the article list, each article in one partition, and add norms.

    Returns ``(xv, dv)``: xv = (by..., id, term, weight, nx) and
    dv = (by..., id, nx), where nx is the squared norm (0 for empty articles).
    """
    keys = by + ["id"]
    # The weights are computed once; all later steps read the stored ones.
    square = F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys))
    xv = x.dropna(subset=keys).select(*keys, "term", "weight", square.alias("nx")).persist(StorageLevel.MEMORY_AND_DISK)
    # Stored tables look small to Spark, which would send whole ones to the driver to broadcast them.
    norms = xv.groupBy(*keys).agg(F.max("nx").alias("nx")).hint("merge")
    dv = (
        docs.select(*keys)
        .join(norms, keys, "left")
        .fillna(0.0, ["nx"])
        .repartition(_parts(x), *keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return xv, dv


def first_seeds(dv: DataFrame, k, by: list[str], order: Column | None = None,
                max_k: int | None = None) -> DataFrame:
    """Seed articles: per group, the first ``k`` non-empty articles.

    ``k`` is an int or the name of a per-group column of ``dv``; ``order``
    defaults to the article id, ties broken by id.  Returns
    (by..., id, cluster) with clusters numbered from 0 in that order.
    Without groups the seeds are a bounded top-k (each task keeps its first
    k rows), so the article list is never sorted in one task.  With groups,
    the rank filter against a constant (``k``, or ``max_k``, an upper bound of
    the per-group column) lets Spark cut every group to that many rows in
    each task before the shuffle, so a large group costs at most k rows per
    task.
    """
    order = order if order is not None else F.col("id")
    nonempty = dv.where(F.col("nx") > 0)
    if not by:
        if not isinstance(k, int):
            raise ValueError("without groups, k must be an int")
        top = nonempty.select("id", order.alias("_order")).orderBy("_order", "id").limit(k)
        return top.select(
            "id",
            (F.row_number().over(Window.orderBy("_order", "id")) - 1).cast("int").alias("cluster"),
        )
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    extra = [k] if isinstance(k, str) and k not in by else []
    bound = F.lit(int(k if isinstance(k, int) else max_k)) if (
        isinstance(k, int) or max_k is not None) else None
    w = Window.partitionBy(*by).orderBy("_order", "id")
    ranked = nonempty.select(*by, "id", *extra, order.alias("_order")).withColumn(
        "_rank", F.row_number().over(w)
    )
    if bound is not None:
        ranked = ranked.where(F.col("_rank") <= bound)
    return ranked.where(F.col("_rank") <= limit).select(
        *by, "id", (F.col("_rank") - 1).cast("int").alias("cluster")
    )


def _bcast(df: DataFrame, small: bool | None) -> DataFrame:
    """Broadcast a centroid table when its size bound (or a count) allows."""
    if small is None:
        small = fits_broadcast(df)
    return F.broadcast(df) if small else df


def centroids_fit(xv: DataFrame, n_clusters: int) -> bool:
    """Whether every centroid table of a run is small enough to broadcast.

    A centroid has at most one row per distinct term of its group, so
    clusters x distinct terms bounds the table for the whole run.
    """
    terms = xv.select("term").distinct().count()
    return terms * max(n_clusters, 1) <= BROADCAST_ROW_LIMIT


def _cluster_stats(centroids: DataFrame, clusters: DataFrame, by: list[str]) -> DataFrame:
    sq = centroids.groupBy(*by, "cluster").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("nc")
    )
    return clusters.join(sq, by + ["cluster"], "left").fillna(0.0, ["nc"])


def _distance(metric: str, nx: Column, nc: Column, dot: Column) -> Column:
    if metric == EUCLIDEAN:
        return F.sqrt(F.greatest(F.lit(0.0), nx + nc - F.lit(2.0) * dot))
    return F.when(
        (nx > 0) & (nc > 0), F.lit(1.0) - dot / (F.sqrt(nx) * F.sqrt(nc))
    ).otherwise(F.lit(1.0))


def _tie_key(metric: str, nx: Column, nc: Column, dot: Column) -> Column:
    """What candidates are ranked by, rounded so that near-equal ones tie.

    Euclidean candidates are ranked by squared distance: the square root of
    the expanded form would turn rounding noise of 1e-16 into 1e-8 and break
    exact ties, such as two seeds with the same vector.
    """
    if metric == EUCLIDEAN:
        key = F.greatest(F.lit(0.0), nx + nc - F.lit(2.0) * dot)
    else:
        key = _distance(metric, nx, nc, dot)
    return F.round(key, TIE_DECIMALS)


def _free_order(stats: DataFrame, metric: str, by: list[str]) -> DataFrame:
    """Per group: clusters sorted by distance to an article sharing no term.

    Two orders, for unit articles and for empty ones, as arrays of
    (rounded distance, cluster, distance).
    """
    zero = F.lit(0.0)
    one = F.lit(1.0)

    def entry(nx):
        d = _distance(metric, nx, F.col("nc"), zero)
        rd = _tie_key(metric, nx, F.col("nc"), zero)
        return F.struct(rd.alias("rd"), F.col("cluster"), d.alias("d"))

    aggs = [
        F.array_sort(F.collect_list(entry(one))).alias("order1"),
        F.array_sort(F.collect_list(entry(zero))).alias("order0"),
    ]
    if by:
        return stats.groupBy(*by).agg(*aggs)
    return stats.agg(*aggs)


def assign(xv: DataFrame, dv: DataFrame, centroids: DataFrame, clusters: DataFrame,
           by: list[str], metric: str, small: bool | None = None) -> DataFrame:
    """Nearest centroid of every article: (by..., id, cluster, distance)."""
    keys = by + ["id"]
    stats = _cluster_stats(centroids, clusters, by)
    c = centroids.select(*by, "cluster", "term", F.col("weight").alias("cw"))
    dots = (
        xv.join(_bcast(c, small), by + ["term"])
        .groupBy(*keys, "cluster")
        .agg(
            F.sum(F.col("weight") * F.col("cw")).alias("dot"),
            F.max("nx").alias("nx"),
        )
    )
    d = _distance(metric, F.col("nx"), F.col("nc"), F.col("dot"))
    cand = dots.join(F.broadcast(stats), by + ["cluster"]).select(
        *keys,
        "cluster",
        F.struct(
            _tie_key(metric, F.col("nx"), F.col("nc"), F.col("dot")).alias("rd"),
            F.col("cluster"),
            d.alias("d"),
        ).alias("c"),
    )
    per_article = cand.groupBy(*keys).agg(
        F.min("c").alias("best"), F.collect_list("cluster").alias("shared")
    )
    free = _free_order(stats, metric, by)
    joined = dv.join(per_article, keys, "left")
    joined = joined.join(F.broadcast(free), by) if by else attach_row(joined, free)
    shared = F.coalesce(F.col("shared"), F.array().cast("array<int>"))
    order = F.when(F.col("nx") > 0, F.col("order1")).otherwise(F.col("order0"))
    best_free = F.get(F.filter(order, lambda e: ~F.array_contains(shared, e["cluster"])), 0)
    best = F.least(F.col("best"), best_free)
    return joined.select(
        *keys,
        best["cluster"].alias("cluster"),
        best["d"].alias("distance"),
    )


def update(xv: DataFrame, assignments: DataFrame, previous: DataFrame, clusters: DataFrame,
           by: list[str], metric: str, prune: float | None = None) -> DataFrame:
    """New centroids from the current members: (by..., cluster, term, weight)."""
    keys = by + ["id"]
    members = assignments.select(*keys, "cluster")
    sums = (
        xv.join(members, keys)
        .groupBy(*by, "cluster", "term")
        .agg(F.sum("weight").alias("s"))
    )
    sizes = members.groupBy(*by, "cluster").agg(F.count(F.lit(1)).alias("size"))
    if metric == EUCLIDEAN:
        new = sums.join(F.broadcast(sizes), by + ["cluster"]).select(
            *by, "cluster", "term", (F.col("s") / F.col("size")).alias("weight")
        )
        present = sizes.select(*by, "cluster")
    else:
        norms = sums.groupBy(*by, "cluster").agg(F.sqrt(F.sum(F.col("s") ** 2)).alias("norm"))
        new = (
            sums.join(F.broadcast(norms.where(F.col("norm") > 0)), by + ["cluster"])
            .select(*by, "cluster", "term", (F.col("s") / F.col("norm")).alias("weight"))
        )
        if prune is not None:
            new = prune_centroids(new, sizes, by, prune)
        present = norms.where(F.col("norm") > 0).select(*by, "cluster")
    kept = previous.join(F.broadcast(present), by + ["cluster"], "left_anti")
    return new.unionByName(kept.select(*by, "cluster", "term", "weight"))


def prune_centroids(centroids: DataFrame, sizes: DataFrame, by: list[str],
                    factor: float) -> DataFrame:
    """Keep spherical centroids sparse.

    In clusters of two or more articles, terms with weight^2 < factor / size
    are dropped; the heaviest term always stays; the rest is rescaled to unit
    length.
    """
    # The heaviest term of each cluster (ties: term ascending) by one
    # aggregation with map-side partial minima, not a sort of every term.
    top = centroids.groupBy(*by, "cluster").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), F.col("term").alias("t"))).alias("_top")
    ).select(*by, "cluster", F.col("_top.t").alias("_top_term"))
    joined = centroids.join(F.broadcast(sizes), by + ["cluster"]).join(
        F.broadcast(top), by + ["cluster"]
    )
    keep = (F.col("size") < 2) | (F.col("weight") ** 2 >= F.lit(factor) / F.col("size"))
    kept = joined.where(keep | (F.col("term") == F.col("_top_term"))).select(
        *by, "cluster", "term", "weight"
    )
    norms = kept.groupBy(*by, "cluster").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return kept.join(F.broadcast(norms), by + ["cluster"]).select(
        *by, "cluster", "term", (F.col("weight") / F.col("norm")).alias("weight")
    )


def own_distances(xv: DataFrame, dv: DataFrame, assignments: DataFrame, centroids: DataFrame,
                  clusters: DataFrame, by: list[str], metric: str,
                  small: bool | None = None) -> DataFrame:
    """Distance of every article to its own cluster's centroid."""
    keys = by + ["id"]
    stats = _cluster_stats(centroids, clusters, by)
    members = assignments.select(*keys, "cluster")
    c = centroids.select(*by, "cluster", "term", F.col("weight").alias("cw"))
    dots = (
        xv.join(members, keys)
        .join(_bcast(c, small), by + ["cluster", "term"])
        .groupBy(*keys)
        .agg(F.sum(F.col("weight") * F.col("cw")).alias("dot"))
    )
    return (
        dv.join(members, keys)
        .join(dots, keys, "left")
        .join(F.broadcast(stats), by + ["cluster"])
        .select(
            *keys,
            "cluster",
            _distance(metric, F.col("nx"), F.col("nc"), F.coalesce(F.col("dot"), F.lit(0.0)))
            .alias("distance"),
        )
    )


def seed_centroids(xv: DataFrame, seeds: DataFrame, by: list[str]) -> DataFrame:
    """Centroids equal to the seed articles' vectors."""
    return xv.join(seeds, by + ["id"]).select(*by, "cluster", "term", "weight")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and
    read it back: one job per round, and a plan that does not grow."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def kmeans(xv: DataFrame, dv: DataFrame, seeds: DataFrame, by: list[str] | None = None,
           metric: str = EUCLIDEAN, max_iter: int = 300, prune: float | None = None,
           rounds: int | None = None) -> Clustering:
    """Run k-means from the given seed articles until no article moves.

    Articles are vectors of length 1, or empty.

    ``xv``/``dv`` come from ``prepare_vectors``; ``seeds`` is
    (by..., id, cluster).  With ``rounds`` set, exactly that many assignment
    rounds run and the centroids of the last one are returned unchanged
    (``rounds=1`` gives the assignment to the seeds).
    """
    by = list(by or [])
    keys = by + ["id"]
    clusters = materialize(seeds.select(*by, "cluster").distinct(), "kmeans-clusters")
    n_clusters = clusters.count()
    if n_clusters == 0:
        # Nothing to seed from: every article is empty, and its one cluster is
        # the origin.  (Groups without seeds among seeded ones are handled by
        # ``kmeans_in_groups``.)
        assignments = dv.select(
            *keys, F.lit(0).cast("int").alias("cluster"), F.lit(0.0).alias("distance")
        )
        return Clustering(assignments, None, clusters, 0, True)
    centroids = materialize(seed_centroids(xv, seeds, by), "kmeans-centroids")
    small = centroids_fit(xv, n_clusters)
    previous = None
    limit = rounds if rounds is not None else max_iter
    done = 0
    converged = False
    while done < limit:
        current = assign(xv, dv, centroids, clusters, by, metric, small)
        if previous is None:
            current = current.withColumn("moved", F.lit(True))
        else:
            before = previous.select(*keys, F.col("cluster").alias("_before"))
            current = current.join(before, keys, "left").select(
                *keys, "cluster", "distance",
                (F.col("_before").isNull() | (F.col("_before") != F.col("cluster"))).alias("moved"),
            )
        current = materialize(current, "kmeans-assign")
        done += 1
        previous = current
        if current.where("moved").limit(1).count() == 0:
            converged = True
            break
        if rounds is not None and done >= limit:
            break
        centroids = materialize(
            update(xv, current, centroids, clusters, by, metric, prune), "kmeans-centroids"
        )
    assignments = previous.drop("moved")
    if not converged and rounds is None:
        assignments = materialize(
            own_distances(xv, dv, assignments, centroids, clusters, by, metric, small),
            "kmeans-final",
        )
    return Clustering(assignments, centroids, clusters, done, converged)


def dissimilar_seeds(xv: DataFrame, dv: DataFrame, k: int, max_similarity: float = 0.5,
                     seed: int = 0) -> DataFrame:
    """k starting articles that are unlike each other, for spherical k-means.

    Candidates are the first 3k non-empty articles in a seeded hash order (a
    bounded top-k).  A candidate whose cosine with an earlier candidate
    exceeds ``max_similarity`` is set aside; the first k remaining ones are
    kept, topped up from the set-aside ones in order when fewer remain.  Only
    the candidates' vectors are compared, so the work is bounded by k, not by
    the number of articles.  Returns (cluster, id).
    """
    order = F.xxhash64(F.col("id"), F.lit(seed))
    cand = (
        dv.where(F.col("nx") > 0)
        .select("id", "nx", order.alias("h"))
        .orderBy("h", "id")
        .limit(3 * k)
        .withColumn("pos", F.row_number().over(Window.orderBy("h", "id")))
    )
    cand = materialize(cand, "seed-candidates")
    cx = xv.select("id", "term", "weight").join(F.broadcast(cand.select("id", "pos", "nx")), "id")
    a = cx.select(F.col("id").alias("a"), F.col("pos").alias("pa"), F.col("nx").alias("na"),
                  "term", F.col("weight").alias("wa"))
    b = cx.select(F.col("pos").alias("pb"), F.col("nx").alias("nb"), "term",
                  F.col("weight").alias("wb"))
    similar = (
        a.join(b, "term")
        .where(F.col("pa") > F.col("pb"))
        .groupBy("a", "pb")
        .agg((F.sum(F.col("wa") * F.col("wb")) / (F.sqrt(F.max("na")) * F.sqrt(F.max("nb"))))
             .alias("cos"))
        .where(F.col("cos") > max_similarity)
        .select(F.col("a").alias("id"))
        .distinct()
        .withColumn("dropped", F.lit(1))
    )
    ranked = (
        cand.join(similar, "id", "left")
        .fillna(0, ["dropped"])
        .withColumn("cluster", (F.row_number().over(Window.orderBy("dropped", "pos")) - 1)
                    .cast("int"))
    )
    return ranked.where(F.col("cluster") < k).select("cluster", "id")


# A group is clustered inside one task when it has at most this many nonzero
# weights and articles, and its centroids this many cells (clusters x distinct
# terms).  Larger groups run as distributed rounds.
IN_TASK_WEIGHTS = 4_000_000
IN_TASK_CELLS = 20_000_000
# Centroid weights up to this are left by rounding, when members have gone.
NOISE = 1e-12
# Distances no farther apart than this are measured again, since their clusters may tie.
CLOSE = 1e-4
# Measuring all clusters of an article at once costs this much less for each.
DENSE_GAIN = 8
# Products that are summed at once, few enough for a core's cache.
CACHED_CELLS = 100_000
# Products that are held at once, in any task.
SLICE_CELLS = 4_000_000
# Articles that are matched with their group's centroids in one task.
BLOCK_ARTICLES = 16_384
# Centroid cells of the groups whose distributed rounds run together.
MODEL_CELLS = 16_000_000


def _ranking(dots: np.ndarray, nx: np.ndarray, nc: np.ndarray, metric: str) -> np.ndarray:
    """What clusters are ranked by: squared Euclidean or cosine distances."""
    if metric == EUCLIDEAN:
        return np.maximum(0.0, nx + nc - 2.0 * dots)
    lengths = np.sqrt(nx) * np.sqrt(nc)
    return 1.0 - np.divide(dots, lengths, out=np.zeros(dots.shape), where=lengths > 0)


def _lengths(key: np.ndarray, metric: str) -> np.ndarray:
    """Euclidean distances from ranking keys; under cosine both vectors have length 1."""
    return np.sqrt(key if metric == EUCLIDEAN else 2.0 * np.maximum(key, 0.0))


def _keys(starts: np.ndarray, codes: np.ndarray, weights: np.ndarray, centroids: np.ndarray, metric: str):
    """Ranking keys of every article and cluster: (first article, keys), some articles at a time.

    Article i has the terms ``codes[starts[i]:starts[i + 1]]`` and their
    weights.  ``centroids`` has one row per term and one column per cluster.
    """
    n, k = len(starts) - 1, centroids.shape[1]
    nc = (centroids * centroids).sum(axis=0)
    low = 0
    while low < n:
        room = max(1, CACHED_CELLS // k)
        high = int(np.searchsorted(starts, starts[low] + room, side="right")) - 1
        high = min(max(high, low + 1), low + room, n)
        first, last = starts[low], starts[high]
        w = weights[first:last]
        filled = np.flatnonzero(np.diff(starts[low : high + 1]))
        dots, nx = np.zeros((high - low, k)), np.zeros(high - low)
        if len(filled):
            at = starts[low:high][filled] - first
            dots[filled] = np.add.reduceat(w[:, None] * centroids[codes[first:last]], at, axis=0)
            nx[filled] = np.add.reduceat(w * w, at)
        yield low, _ranking(dots, nx[:, None], nc, metric)
        low = high


def _nearest(starts: np.ndarray, codes: np.ndarray, weights: np.ndarray, centroids: np.ndarray,
             metric: str) -> np.ndarray:
    """The nearest centroid of every article; ties go to the lowest."""
    found = [np.round(key, TIE_DECIMALS).argmin(axis=1) for _, key in _keys(starts, codes, weights, centroids, metric)]
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _places(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights of some articles: the position of each in ``rows``, and its own place."""
    n = starts[rows + 1] - starts[rows]
    return np.repeat(np.arange(len(rows)), n), np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())


def _rounds(starts: np.ndarray, codes: np.ndarray, weights: np.ndarray, centroids: np.ndarray, metric: str,
            max_iter: int, prune: float | None) -> tuple[np.ndarray, np.ndarray]:
    """K-means rounds until no article moves: clusters and centroids.

    A centroid that moves by some length comes no nearer to an article than
    that.  So each round measures only the clusters that may have become an
    article's nearest, and updates only those that won or lost members.
    """
    (n_terms, k), n = centroids.shape, len(starts) - 1
    every, row = np.arange(n), np.repeat(np.arange(n), np.diff(starts))
    nx = np.bincount(row, weights * weights, minlength=n)
    # No cluster is nearer to an article than ``far`` says, and its own is no farther than ``near``.
    far, labels = np.empty((n, k), dtype=np.float32), np.zeros(n, dtype=np.int64)
    for low, key in _keys(starts, codes, weights, centroids, metric):
        far[low : low + len(key)] = _lengths(key, metric)
        labels[low : low + len(key)] = np.round(key, TIE_DECIMALS).argmin(axis=1)
    near = far[every, labels].astype(float)
    changed = np.arange(k)
    for done in range(1, max_iter + 1):
        place = np.full(k, -1)
        place[changed] = np.arange(len(changed))
        column = place[labels][row]
        used = column >= 0
        sums = np.bincount(codes[used] * len(changed) + column[used], weights[used], minlength=n_terms * len(changed))
        before = centroids[:, changed]
        now = _centroids(sums.reshape(before.shape), np.bincount(labels, minlength=k)[changed], before, metric, prune)
        centroids[:, changed] = now
        if done == max_iter:
            break
        shift = np.zeros(k)
        shift[changed] = np.sqrt(((now - before) ** 2).sum(axis=0))
        far -= shift.astype(np.float32)
        near += shift[labels]
        nc = (centroids * centroids).sum(axis=0)

        def measured(rows: np.ndarray, clusters: np.ndarray) -> np.ndarray:
            keys, step = [], max(1, SLICE_CELLS // max(1, int(np.diff(starts).max())))
            for low in range(0, len(rows), step):
                r, c = rows[low : low + step], clusters[low : low + step]
                pair, at = _places(starts, r)
                dots = np.bincount(pair, weights[at] * centroids[codes[at], c[pair]], minlength=len(r))
                keys.append(_ranking(dots, nx[r], nc[c], metric))
            return np.concatenate(keys) if keys else np.zeros(0)

        new = labels.copy()
        room = max(1, SLICE_CELLS // k)
        for low in range(0, n, room):
            rows = every[low : low + room]
            may = far[rows] < (near[rows] + CLOSE)[:, None]
            may[np.arange(len(rows)), labels[rows]] = False
            rows = rows[may.any(axis=1)]
            own = measured(rows, labels[rows])
            near[rows] = _lengths(own, metric)
            may = far[rows] < (near[rows] + CLOSE)[:, None]
            may[np.arange(len(rows)), labels[rows]] = False
            n_may = may.sum(axis=1)
            key = np.full(may.shape, np.inf)
            key[np.arange(len(rows)), labels[rows]] = own
            few = n_may * DENSE_GAIN <= k
            r, c = np.nonzero(may & few[:, None])
            key[r, c] = measured(rows[r], c)
            many = np.flatnonzero(~few)
            if len(many):
                pair, at = _places(starts, rows[many])
                part = np.r_[0, np.cumsum(np.bincount(pair, minlength=len(many)))]
                for first, found in _keys(part, codes[at], weights[at], centroids, metric):
                    key[many[first : first + len(found)]] = found
            known = np.isfinite(key)
            r, c = np.nonzero(known)
            far[rows[r], c] = _lengths(key[r, c], metric)
            new[rows] = np.round(key, TIE_DECIMALS).argmin(axis=1)
            near[rows] = far[rows, new[rows]]
        moved = new != labels
        if not moved.any():
            break
        changed = np.unique(np.r_[labels[moved], new[moved]])
        labels = new
    return labels, centroids


def _own_distances(starts: np.ndarray, codes: np.ndarray, weights: np.ndarray, labels: np.ndarray,
                   centroids: np.ndarray, metric: str) -> np.ndarray:
    """Distance of every article to the centroid of its cluster."""
    n = len(labels)
    row = np.repeat(np.arange(n), np.diff(starts))
    own = centroids[codes, labels[row]]
    nc = (centroids * centroids).sum(axis=0)[labels]
    if metric == EUCLIDEAN:
        # Differences over the article's own terms, then the centroid's other
        # terms, so that an article equal to its centroid is at distance 0.
        others = nc - np.bincount(row, own * own, minlength=n)
        held = (centroids > NOISE).sum(axis=0)[labels]
        others[np.bincount(row, own > NOISE, minlength=n) == held] = 0.0
        return np.sqrt(np.bincount(row, (weights - own) ** 2, minlength=n) + np.maximum(others, 0.0))
    lengths = np.sqrt(np.bincount(row, weights * weights, minlength=n) * nc)
    dots = np.bincount(row, weights * own, minlength=n)
    return 1.0 - np.divide(dots, lengths, out=np.zeros(n), where=lengths > 0)


def _centroids(sums: np.ndarray, sizes: np.ndarray, before: np.ndarray, metric: str,
               prune: float | None) -> np.ndarray:
    """Centroids (terms x clusters) from the members' sums; a cluster without any keeps its own.

    Terms are in ascending order, so the first of equally heavy ones stays.
    """
    if metric == EUCLIDEAN:
        return np.where(sizes > 0, sums / np.maximum(sizes, 1), before)
    norms = np.sqrt((sums * sums).sum(axis=0))
    live = (sizes > 0) & (norms > 0)
    unit = sums / np.where(live, norms, 1.0)
    if prune is not None:
        keep = (sizes < 2) | (unit * unit >= prune / np.maximum(sizes, 1))
        keep[unit.argmax(axis=0), np.arange(len(sizes))] = True
        unit = np.where(keep, unit, 0.0)
        norms = np.sqrt((unit * unit).sum(axis=0))
        unit = unit / np.where(norms > 0, norms, 1.0)
    return np.where(live, unit, before)


def _lloyd_group(pdf: pd.DataFrame, by: list[str], metric: str, max_iter: int,
                 prune: float | None = None) -> pd.DataFrame:
    """K-means of one small group, same rules as the distributed rounds.

    ``pdf`` holds (by..., id, seed, term, weight) with one row per nonzero
    weight and one row with a null term for each empty article; ``seed`` is
    the starting cluster of a seed article and null elsewhere.  Articles stay
    sparse; centroids are dense over the group's terms.
    """
    arts = pdf.drop_duplicates("id").sort_values("id")
    n = len(arts)
    nz = pdf[pdf["term"].notna()]
    rows = pd.Index(arts["id"]).get_indexer(nz["id"])
    codes, terms = pd.factorize(nz["term"], sort=True)
    order = np.argsort(rows, kind="stable")
    rows, codes, weights = rows[order], codes[order], nz["weight"].to_numpy(dtype=float)[order]
    starts = np.searchsorted(rows, np.arange(n + 1))
    seeds = arts["seed"].to_numpy(dtype=float)
    # A group of empty articles only has no seed; its one cluster is the origin.
    k = 1 if np.isnan(seeds).all() else int(np.nanmax(seeds)) + 1
    n_terms = max(len(terms), 1)
    centroids = np.zeros((n_terms, k))
    seeded = ~np.isnan(seeds[rows])
    centroids[codes[seeded], seeds[rows[seeded]].astype(int)] = weights[seeded]
    labels, centroids = _rounds(starts, codes, weights, centroids, metric, max_iter, prune)
    out = arts[by + ["id"]].copy()
    out["cluster"] = labels.astype("int32")
    out["distance"] = _own_distances(starts, codes, weights, labels, centroids, metric)
    return out


def _articles(batches, groups):
    """Each group's articles in Arrow batches: group, ids, starts, codes, weights."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for g in pc.unique(batch["_group"]).to_pylist():
            if g in groups:
                part = table.filter(pc.equal(table["_group"], g)).combine_chunks()
                codes, weights = part["codes"].combine_chunks(), part["weights"].combine_chunks()
                starts = np.r_[0, np.cumsum(pc.list_value_length(codes).to_numpy(zero_copy_only=False))]
                yield (g, part["id"].to_numpy(), starts.astype(np.int64), codes.flatten().to_numpy(),
                       weights.flatten().to_numpy())


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(values), minlength=len(unique))
    return pa.RecordBatch.from_arrays([pa.array(unique, pa.int64()), pa.array(total, pa.float64())], ["key", "change"])


def _round_changes(vectors: DataFrame, models: dict, metric: str) -> dict:
    """How one round changes the clusters' sums: per group, (positions, changes).

    ``models`` holds each group's centroids of the round before (None at
    first) and of this one.  Only articles that change cluster count, so the
    result shrinks from round to round.  Positions run over (term, cluster);
    the row after the last term counts the members.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    offsets, size = {}, 0
    for g, (_, now) in models.items():
        offsets[g] = size
        size += (now.shape[0] + 1) * now.shape[1]

    def changes(batches):
        keys, values, held = [], [], 0
        for g, _, starts, codes, weights in _articles(batches, shared.value):
            before, now = shared.value[g]
            n_terms, k = now.shape
            new = _nearest(starts, codes, weights, now, metric)
            old = None if before is None else _nearest(starts, codes, weights, before, metric)
            moved = np.ones(len(new), dtype=bool) if old is None else new != old
            row = np.repeat(np.arange(len(new)), np.diff(starts))
            used = moved[row]
            for labels, sign in ((new, 1.0), (old, -1.0)):
                if labels is not None and moved.any():
                    keys += [offsets[g] + codes[used].astype(np.int64) * k + labels[row[used]],
                             offsets[g] + n_terms * k + labels[moved]]
                    values += [sign * weights[used], np.full(moved.sum(), sign)]
                    held += len(keys[-2])
            if held > SLICE_CELLS:
                yield _summed(keys, values)
                keys, values, held = [], [], 0
        if keys:
            yield _summed(keys, values)

    found = vectors.mapInArrow(changes, "key long, change double").groupBy("key").agg(F.sum("change").alias("change"))
    table = found.toArrow()
    shared.destroy()
    keys, values = table["key"].to_numpy(), table["change"].to_numpy()
    ends = list(offsets.values())[1:] + [size]
    return {g: (keys[here] - low, values[here]) for (g, low), high in zip(offsets.items(), ends)
            if (here := (keys >= low) & (keys < high)).any()}


def _kmeans_by_changes(vectors: DataFrame, seeds: list, shapes: dict, metric: str, max_iter: int,
                       prune: float | None) -> DataFrame:
    """Distributed k-means of a few groups: (_group, id, cluster, distance).

    ``vectors`` has one row per article (_group, id, codes, weights), ``seeds``
    the rows of the seed articles with their clusters, and ``shapes`` each
    group's numbers of terms and clusters.  The driver holds the centroids
    only; a round sends it the sums that changed.
    """
    models = {}
    for g, shape in shapes.items():
        models[g] = (None, np.zeros(shape))
    for s in seeds:
        models[s["_group"]][1][s["codes"], s["cluster"]] = s["weights"]
    sums = {g: np.zeros((t + 1, k)) for g, (t, k) in shapes.items()}
    active = dict(models)
    for _ in range(max_iter):
        changed = _round_changes(vectors, active, metric)
        active = {}
        for g, (keys, values) in changed.items():
            _, now = models[g]
            total = sums[g]
            total.ravel()[keys] += values
            sizes = np.rint(total[-1])
            total[:, sizes == 0] = 0.0
            models[g] = active[g] = (now, _centroids(total[:-1], sizes, now, metric, prune))
        if not active:
            break
    shared = vectors.sparkSession.sparkContext.broadcast(models)

    def placed(batches):
        for g, ids, starts, codes, weights in _articles(batches, shared.value):
            before, now = shared.value[g]
            labels = _nearest(starts, codes, weights, before, metric)
            distances = _own_distances(starts, codes, weights, labels, now, metric)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), g), pa.int32()), pa.array(ids), pa.array(labels, pa.int32()),
                 pa.array(distances)], ["_group", "id", "cluster", "distance"])

    return materialize(vectors.mapInArrow(placed, "_group int, id long, cluster int, distance double"), "kmeans-final")


def _kmeans_large(xv: DataFrame, dv: DataFrame, seeds: DataFrame, sizes: list, by: list[str], metric: str,
                  max_iter: int, prune: float | None) -> DataFrame:
    """Distributed rounds for the groups in ``sizes`` (by..., _terms, _seeds): (by..., id, cluster, distance)."""
    spark = xv.sparkSession
    fields = {f.name: f for f in dv.schema.fields}
    schema = T.StructType([fields[b] for b in by] + [T.StructField("_group", T.IntegerType())])
    groups = F.broadcast(spark.createDataFrame([(*[s[b] for b in by], g) for g, s in enumerate(sizes)], schema))
    keys = ["_group", "id"]
    x = xv.join(groups, by).select(*keys, "term", "weight")
    terms = rank_within(x.select("_group", "term").distinct(), "_group", [F.col("term")], "_code")
    coded = x.join(maybe_broadcast(terms), ["_group", "term"]).select(*keys, (F.col("_code") - 1).alias("code"), "weight")
    packed = coded.groupBy(*keys).agg(F.collect_list(F.struct("code", "weight")).alias("v"))
    codes, weights = F.coalesce("v.code", F.array().cast("array<int>")), F.coalesce("v.weight", F.array().cast("array<double>"))
    vectors = materialize(
        dv.join(groups, by).select(*keys).join(packed, keys, "left").select(*keys, codes.alias("codes"), weights.alias("weights")),
        "kmeans-vectors",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    starts = vectors.join(F.broadcast(seeds.join(groups, by).select(*keys, "cluster")), keys).collect()
    found, batch, cells = None, {}, 0
    for g, s in enumerate(sizes):
        batch[g] = (s["_terms"], s["_seeds"])
        cells += s["_terms"] * s["_seeds"]
        if g + 1 == len(sizes) or cells + sizes[g + 1]["_terms"] * sizes[g + 1]["_seeds"] > MODEL_CELLS:
            part = _kmeans_by_changes(vectors.filter(F.col("_group").isin(list(batch))),
                                      [r for r in starts if r["_group"] in batch], batch, metric, max_iter, prune)
            found = part if found is None else found.unionByName(part)
            batch, cells = {}, 0
    vectors.unpersist()
    return found.join(groups, "_group").select(*by, "id", "cluster", "distance")


def _nearest_in_block(articles: pa.Table, centroids: pa.Table, by: list[str]) -> pa.Table:
    """The nearest centroid of some articles of one group; null where the group has none."""
    out, k = articles.select(by + ["id"]), centroids.num_rows
    if k == 0:
        return out.append_column("cluster", pa.nulls(len(out), pa.int32())).append_column(
            "distance", pa.nulls(len(out), pa.float64()))
    centroids = centroids.sort_by("cluster")

    def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, weights = table["codes"].combine_chunks(), table["weights"].combine_chunks()
        lengths = pc.list_value_length(codes).to_numpy(zero_copy_only=False).astype(np.int64)
        return lengths, codes.flatten().to_numpy(), weights.flatten().to_numpy()

    (n, a_codes, weights), (n_held, c_codes, held) = flat(articles), flat(centroids)
    terms, codes = np.unique(np.concatenate([a_codes, c_codes]), return_inverse=True)
    dense = np.zeros((max(len(terms), 1), k))
    dense[codes[len(a_codes):], np.repeat(np.arange(k), n_held)] = held
    starts, codes = np.r_[0, np.cumsum(n)], codes[: len(a_codes)]
    labels = _nearest(starts, codes, weights, dense, EUCLIDEAN)
    distances = _own_distances(starts, codes, weights, labels, dense, EUCLIDEAN)
    numbers = centroids["cluster"].to_numpy()[labels]
    return out.append_column("cluster", pa.array(numbers, pa.int32())).append_column("distance", pa.array(distances))


def nearest_centroids(weights: DataFrame, docs: DataFrame, centroids: DataFrame, clusters: DataFrame,
                      by: list[str], block: int = BLOCK_ARTICLES) -> DataFrame:
    """The centroid nearest to each article by Euclidean distance: (by..., id, cluster, distance).

    ``docs`` are the articles (by..., id) and ``clusters`` all clusters
    (by..., cluster); those without rows in ``centroids`` lie at the origin.
    Each article moves as one row, to a block of its group that gets the
    group's centroids, so no products of terms are shuffled.
    """
    def packed(df: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        # A 64-bit hash stands for each term.
        lists = df.groupBy(*keys).agg(F.collect_list(F.struct(F.xxhash64("term").alias("c"), "weight")).alias("v"))
        return rows.select(*keys).join(lists, keys, "left").select(
            *keys, F.coalesce("v.c", F.array().cast("array<bigint>")).alias("codes"),
            F.coalesce("v.weight", F.array().cast("array<double>")).alias("weights"))

    blocks = docs.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    blocks = maybe_broadcast(materialize(blocks, "article-blocks"))
    articles = packed(weights, docs, by + ["id"]).join(blocks, by).withColumn(
        "_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")).drop("_blocks")
    # New names, so that the two sides share no column.
    every = blocks.select(*[F.col(b).alias(b) for b in by], F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    targets = packed(centroids, clusters, by + ["cluster"]).join(every, by)
    fields = {f.name: f for f in docs.schema.fields}
    schema = T.StructType([fields[c] for c in by + ["id"]] + [
        T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    return articles.groupBy(*by, "_block").cogroup(targets.groupBy(*by, "_block")).applyInArrow(
        lambda a, c: _nearest_in_block(a, c, by), schema)


def kmeans_in_groups(xv: DataFrame, dv: DataFrame, seeds: DataFrame, by: list[str],
                     metric: str = EUCLIDEAN, max_iter: int = 300,
                     max_cells: int = IN_TASK_CELLS, prune: float | None = None) -> DataFrame:
    """K-means in every group, small groups in one task each, large ones in rounds.

    Each group is measured first.  A group within ``IN_TASK_WEIGHTS`` and
    ``max_cells`` is sent to one task and clustered there with NumPy on sparse
    articles, which replaces hundreds of distributed rounds for the many small
    groups (ordinary days, say).  For a larger group, such as a hot day, each
    round is one pass over the articles, whose tasks get all centroids.  Where
    even these are too large (``MODEL_CELLS``), the rounds of ``kmeans`` keep
    them as a table.  All follow the same rules from the same seeds.  Returns
    (by..., id, cluster, distance).
    """
    if not by:
        raise ValueError("kmeans_in_groups needs group columns")
    keys = by + ["id"]
    # Seeds are read several times below; they hold k rows per group, so
    # they are stored once rather than recomputed from their plan each time.
    seeds = materialize(seeds.select(*keys, "cluster"), "kmeans-seeds")
    # Private names, since a group column may be called k or n.
    n = dv.groupBy(*by).agg(F.count(F.lit(1)).alias("_articles"))
    nnz = xv.groupBy(*by).agg(F.count(F.lit(1)).alias("_weights"))
    t = xv.select(*by, "term").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_terms"))
    k = seeds.groupBy(*by).agg(F.count(F.lit(1)).alias("_seeds"))
    sizes = materialize(
        n.join(nnz, by, "left").join(t, by, "left").join(k, by, "left")
        .fillna(0, ["_weights", "_terms", "_seeds"])
        .withColumn("cells", F.col("_terms") * F.col("_seeds")),
        "kmeans-group-sizes",
    )
    # A group with no seed holds empty articles only: its one cluster is the
    # origin, at distance 0 from every member, on either path.
    seeded = F.col("_seeds") > 0
    fits = (F.col("_weights") + F.col("_articles") <= IN_TASK_WEIGHTS) & (F.col("cells") <= max_cells)
    small = sizes.where(seeded & fits).select(*by)
    large = sizes.where(seeded & ~fits & (F.col("cells") <= MODEL_CELLS)).orderBy(*by).collect()
    huge = sizes.where(seeded & ~fits & (F.col("cells") > MODEL_CELLS)).select(*by)
    unseeded = sizes.where(~seeded).select(*by)
    seed_of = seeds.select(*keys, F.col("cluster").cast("double").alias("seed"))
    # Only pruning needs the order of terms; otherwise a 64-bit hash stands for each.
    term = F.col("term") if prune is not None else F.xxhash64("term").alias("term")
    rows = (
        dv.select(*keys)
        .join(maybe_broadcast_groups(small), by, "left_semi")
        .join(seed_of, keys, "left")
        # Stored weights may look small to Spark, but must not pass through the driver.
        .join(xv.select(*keys, term, "weight").hint("merge"), keys, "left")
    )
    fields = {f.name: f for f in dv.schema.fields}
    schema = T.StructType(
        [fields[b] for b in by]
        + [T.StructField("id", T.LongType()), T.StructField("cluster", T.IntegerType()),
           T.StructField("distance", T.DoubleType())]
    )
    result = rows.groupBy(*by).applyInPandas(
        lambda pdf: _lloyd_group(pdf, by, metric, max_iter, prune), schema
    )
    if unseeded.limit(1).count() > 0:
        empty = dv.join(maybe_broadcast_groups(unseeded), by, "left_semi").select(
            *by, "id", F.lit(0).cast("int").alias("cluster"), F.lit(0.0).alias("distance")
        )
        result = result.unionByName(empty)
    if large:
        result = result.unionByName(_kmeans_large(xv, dv, seeds, large, by, metric, max_iter, prune))
    if huge.limit(1).count() > 0:
        lx, ld, ls = (df.join(maybe_broadcast_groups(huge), by, "left_semi") for df in (xv, dv, seeds))
        big = kmeans(lx, ld, ls, by, metric, max_iter, prune=prune).assignments
        result = result.unionByName(big.select(*by, "id", "cluster", "distance"))
    return result


def maybe_broadcast_groups(groups: DataFrame) -> DataFrame:
    """Broadcast a table of group keys when a row count shows it fits."""
    return F.broadcast(groups) if fits_broadcast(groups) else groups
