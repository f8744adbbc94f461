"""Principal components of sparse article vectors, computed with joins.

The centered matrix is never formed: with mean vector m, (X - 1 m^T) Q is
X Q - 1 (m^T Q) and (X - 1 m^T)^T Y is X^T Y - m (1^T Y), and both products
are joins of the long vector table with a narrow block (terms x p or
articles x p) followed by a group-by.  Subspace iteration with p columns
(Halko, Martinsson and Tropp, 2011) converges to the top components; only
p x p matrices reach the driver, where they are orthonormalized and, at the
end, rotated onto the exact leading eigenvectors of the projected
covariance (Rayleigh-Ritz).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.session import maybe_broadcast, scratch_path

# The partial Gram sums run in Python workers; ship them by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OVERSAMPLE = 20
ITERATIONS = 30
# Iteration stops once the leading eigenvalues of the Gram matrix of the new
# block, which converge to the fourth powers of the singular values, change
# by less than this relative amount; their error is the square of the error
# of the subspace, so this leaves the coordinates accurate to about 1e-6.
TOLERANCE = 1e-12


def _save(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _wide(block: DataFrame, key: str) -> DataFrame:
    """A long block (key, j, v) as one array per key: (key, vec).

    Every key has exactly one value per column j, so each group holds p
    values however large the block is.
    """
    return block.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "v"))), lambda e: e["v"])
        .alias("vec")
    )


def _gram(block: DataFrame, key: str) -> np.ndarray:
    """B^T B of a long block (key, j, v) as a NumPy matrix (p x p).

    Each task adds up the outer products of its rows with NumPy and emits
    one p x p partial sum; only those partial sums reach the driver.
    """
    wide = _wide(block, key).select("vec")

    def partial(frames):
        total = None
        for frame in frames:
            if len(frame) == 0:
                continue
            m = np.array(frame["vec"].tolist(), dtype=float)
            g = m.T @ m
            total = g if total is None else total + g
        if total is not None:
            yield pd.DataFrame({"p": [total.shape[0]], "g": [total.ravel().tolist()]})

    parts = wide.mapInPandas(partial, "p int, g array<double>").collect()
    if not parts:
        return np.zeros((0, 0))
    size = parts[0]["p"]
    return sum(np.array(r["g"]).reshape(size, size) for r in parts)


def _times_small(block: DataFrame, key: str, matrix: np.ndarray) -> DataFrame:
    """block (key, i, v) times a small matrix: (key, j, v).

    Each row's p values are multiplied by the matrix in Arrow batches with
    NumPy; the matrix travels inside the function, so there is no join.
    """
    m = np.asarray(matrix, dtype=float)

    @F.pandas_udf("array<double>")
    def times(vec: pd.Series) -> pd.Series:
        if len(vec) == 0:
            return pd.Series([], dtype=object)
        out = np.stack(vec.to_numpy()) @ m
        return pd.Series(list(out))

    return _wide(block, key).select(
        key, F.posexplode(times(F.col("vec"))).alias("j", "v")
    ).withColumn("j", F.col("j").cast("int"))


def pca(x: DataFrame, docs: DataFrame, n_components: int = 3, seed: int = 0,
        oversample: int = OVERSAMPLE, iterations: int = ITERATIONS,
        tolerance: float = TOLERANCE):
    """Top principal components of the centered vectors.

    ``x`` is (id, term, weight); ``docs`` (id) lists every article, empty
    ones included.  Returns ``(projection, variances, total_variance)``:
    projection (id, component, value) with component 1..n_components,
    variances a list of sample variances (divisor n - 1), and the total
    sample variance over all dimensions.  Each component's sign makes its
    loading of largest absolute value positive (ties: term ascending).
    """
    n = docs.count()
    p = n_components + oversample
    mean = x.groupBy("term").agg((F.sum("weight") / F.lit(float(n))).alias("mu"))
    mean = _save(mean, "pca-mean")
    n_terms = mean.count()
    p = max(1, min(p, n_terms, max(n - 1, 1)))
    mean_b = maybe_broadcast(mean)
    cols = F.explode(F.sequence(F.lit(0), F.lit(p - 1))).alias("j")
    q = mean.select("term", cols).withColumn(
        "v", (F.xxhash64("term", "j", F.lit(seed)) % 1000003).cast("double") / 1000003.0
    )
    ids = docs.select("id")

    def times_q(qb: DataFrame) -> DataFrame:
        """Y = (X - 1 m^T) Q as (id, j, v), every article and column."""
        xq = x.join(qb, "term").groupBy("id", "j").agg(
            F.sum(F.col("weight") * F.col("v")).alias("xq")
        )
        mq = mean_b.join(qb, "term").groupBy("j").agg(F.sum(F.col("mu") * F.col("v")).alias("mq"))
        grid = ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(p - 1))).alias("j"))
        return (
            grid.join(xq, ["id", "j"], "left")
            .join(F.broadcast(mq), "j")
            .select("id", "j", (F.coalesce("xq", F.lit(0.0)) - F.col("mq")).alias("v"))
        )

    def times_y(y: DataFrame) -> DataFrame:
        """Z = (X - 1 m^T)^T Y as (term, j, v)."""
        xty = x.join(y, "id").groupBy("term", "j").agg(
            F.sum(F.col("weight") * F.col("v")).alias("xty")
        )
        sy = y.groupBy("j").agg(F.sum("v").alias("sy"))
        return (
            xty.join(mean_b, "term")
            .join(F.broadcast(sy), "j")
            .select("term", "j", (F.col("xty") - F.col("mu") * F.col("sy")).alias("v"))
        )

    def orthonormal(z: DataFrame):
        z = z.persist(StorageLevel.MEMORY_AND_DISK)
        g = _gram(z, "term")
        vals, vecs = np.linalg.eigh(g)
        keep = vals > vals.max() * 1e-14 if vals.size else vals > 0
        inv = vecs[:, keep] / np.sqrt(vals[keep])
        leading = np.sort(vals)[::-1][:n_components]
        q_next = _save(_times_small(z, "term", inv), "pca-q")
        z.unpersist()
        return q_next, leading

    q, _ = orthonormal(_save(q, "pca-q0"))
    previous = None
    for _ in range(iterations):
        y = _save(times_q(q), "pca-y")
        q, leading = orthonormal(times_y(y))
        if previous is not None and len(previous) == len(leading) and np.all(
            np.abs(leading - previous) <= tolerance * max(float(leading[0]), 1e-300)
        ):
            break
        previous = leading
    y = _save(times_q(q), "pca-y")
    cov = _gram(y, "id") / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    top = vecs[:, order]
    variances = [float(v) for v in vals[order]]
    loadings = _times_small(q, "term", top)
    signs = (
        loadings.groupBy("j")
        .agg(F.min(F.struct((-F.round(F.abs("v"), 12)).alias("a"), F.col("term"), F.col("v")))
             .alias("top"))
        .select("j", F.when(F.col("top.v") < 0, -1.0).otherwise(1.0).alias("sign"))
        .collect()
    )
    flip = np.ones(len(order))
    for r in signs:
        flip[r["j"]] = r["sign"]
    rotation = top * flip[None, :]
    coords = _times_small(y, "id", rotation).select(
        "id", (F.col("j") + 1).cast("int").alias("component"), "v"
    )
    total = (
        x.agg(F.sum(F.col("weight") ** 2).alias("s")).first()["s"] or 0.0
    ) - n * (mean.agg(F.sum(F.col("mu") ** 2).alias("m")).first()["m"] or 0.0)
    total = total / max(n - 1, 1)
    return coords, variances, float(total)
