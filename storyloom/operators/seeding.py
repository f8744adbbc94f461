"""Starting articles for k-means that lie far apart.

Candidates are drawn in a few rounds over all articles: each round takes an
article with a probability in proportion to its squared distance from the
candidates so far, about 2k articles at a time.  The k starts are then chosen
among the candidates by the same rule, each candidate weighted by the articles
nearest to it.  Only candidates, a few k in number, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.operators.kmeans import materialize
from storyloom.session import maybe_broadcast

ROUNDS = 5
# Vectors whose squared distance is no larger are copies of one another.
SAME = 1e-9
HASH_RANGE = float(1 << 53)


def _uniform(*parts):
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / HASH_RANGE


def _closer(xv: DataFrame, far: DataFrame, new: DataFrame) -> DataFrame:
    """Each article's squared distance from its nearest candidate, once ``new`` (id) are candidates.

    A candidate that shares no term with an article is as far from it as
    their lengths say; weights are never negative, so the shortest one stands
    for all of these.
    """
    vectors = xv.join(F.broadcast(new), "id").select(F.col("id").alias("owner"), "term", F.col("weight").alias("w"),
                                                     F.col("nx").alias("nc"))
    shared = (
        xv.join(maybe_broadcast(vectors), "term")
        .groupBy("id", "owner")
        .agg((F.max("nx") + F.max("nc") - 2 * F.sum(F.col("weight") * F.col("w"))).alias("d"))
        .groupBy("id")
        .agg(F.min(F.struct("d", "owner")).alias("shared"))
    )
    shortest = vectors.agg(F.min(F.struct("nc", "owner")).alias("s")).first()["s"]
    apart = F.struct((F.col("nx") + shortest["nc"]).alias("d"), F.lit(shortest["owner"]).alias("owner"))
    best = F.least(F.struct("d", "owner"), "shared", apart)
    return far.join(shared, "id", "left").select("id", "nx", F.greatest(best["d"], F.lit(0.0)).alias("d"),
                                                 best["owner"].alias("owner"))


def _choose(vectors: pd.DataFrame, weights: pd.Series, k: int, seed: int) -> list[int]:
    """At most ``k`` ids of different vectors, chosen one by one; the best of a few draws each time.

    ``vectors`` holds id, term and weight; ``weights`` the articles nearest to each id.
    """
    vectors = vectors.sort_values(["id", "term"])
    row, ids = pd.factorize(vectors["id"])
    column, terms = pd.factorize(vectors["term"])
    value = vectors["weight"].to_numpy()
    mass = weights.reindex(ids).fillna(0).to_numpy(float) + 1.0
    norm = np.bincount(row, value * value)
    rng = np.random.default_rng(seed)

    def distances(pick: int) -> np.ndarray:
        one = np.zeros(len(terms))
        one[column[row == pick]] = value[row == pick]
        return np.maximum(norm + norm[pick] - 2 * np.bincount(row, value * one[column]), 0.0)

    chosen: list[int] = []
    nearest = np.full(len(ids), np.inf)
    while len(chosen) < k:
        pull = mass * np.where(nearest > SAME, nearest, 0.0) if chosen else mass
        if not pull.any():
            break
        draws = rng.choice(len(ids), 2 + int(np.log(k)), p=pull / pull.sum())
        options = [(np.minimum(nearest, distances(pick)), pick) for pick in np.unique(draws)]
        nearest, pick = min(options, key=lambda o: (round(float(o[0] @ mass), 9), o[1]))
        nearest[pick] = 0.0
        chosen.append(int(ids[pick]))
    return chosen


def spread_seeds(xv: DataFrame, dv: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """(cluster, id): ``k`` random starting articles that lie far apart.

    ``xv`` and ``dv`` come from ``kmeans.prepare_vectors``.  Articles without
    terms are never drawn.  No two starts have equal vectors; where fewer than
    ``k`` vectors differ, each has one start.  The same ``seed`` gives the same
    starts, however the articles are partitioned.
    """
    spark = dv.sparkSession
    far = dv.filter("nx > 0").select("id", "nx", F.lit(float("inf")).alias("d"), F.lit(None).cast("long").alias("owner"))
    first = far.select("id").orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(1)
    drawn = materialize(first, "spread-seeds")
    candidates: DataFrame | None = None
    done, chosen = 0, []
    while drawn.head(1):
        candidates = candidates.union(drawn) if candidates else drawn
        far = materialize(_closer(xv, far, drawn), "seed-distances")
        total = far.filter(F.col("d") > SAME).agg(F.sum("d")).first()[0] or 0.0
        done += 1
        if done > ROUNDS or not total:
            vectors = xv.join(F.broadcast(candidates), "id").select("id", "term", "weight").toPandas()
            nearest = far.groupBy("owner").count().toPandas().set_index("owner")["count"]
            chosen = _choose(vectors, nearest, k, seed)
            if len(chosen) == k or not total:
                break
        chance = 2 * k * F.col("d") / total
        # The farthest article is always drawn, so that every round adds one.
        apart = far.filter(F.col("d") > SAME)
        picked = apart.filter(_uniform("id", F.lit(seed), F.lit(done)) < chance).select("id")
        farthest = apart.orderBy(F.desc(F.round("d", 9)), "id").limit(1).select("id")
        drawn = materialize(picked.union(farthest).distinct(), "spread-seeds")
    return spark.createDataFrame(list(enumerate(chosen)), "cluster int, id long")
