"""Matrix operators: ordered marker vectors, covariate SVD, genotype PCA, relationship matrix.

Rows stay distributed. What reaches the driver is bounded by the number of
columns, never by the number of rows: Gram and covariance matrices are
(features x features), computed with tree aggregation over partitions; the
relationship matrix is a distributed block product whose result is written
back as rows.

Projections onto fitted components are native array expressions
(``aggregate(zip_with(...))``) with the component loadings as literals, so
scoring runs inside generated code without Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg import Vectors as MLlibVectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PAIRS = 50_000  # products that a task returns at once


def ordinal_index(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Attach a 0-based position in ascending ``order_cols`` order.

    A range-partitioned sort plus ``zipWithIndex``: partitions are numbered
    by the sizes of the ones before them, so no task or the driver holds all rows.
    """
    ordered = df.orderBy(*order_cols)
    schema = T.StructType(list(ordered.schema.fields) + [T.StructField(name, T.LongType())])
    rdd = ordered.rdd.zipWithIndex().map(lambda r: tuple(r[0]) + (int(r[1]),))
    return df.sparkSession.createDataFrame(rdd, schema)


def hybrid_vectors(cells: DataFrame, markers_indexed: DataFrame, value: str = "dosage") -> DataFrame:
    """(hybrid, values array<double>) with values in marker-index order.

    ``cells`` = (hybrid, snp, value) long rows; ``markers_indexed`` =
    (snp, idx). One group per hybrid holds that hybrid's markers only, a
    number bounded by the marker panel, not by the data volume. The markers
    are sent to the calls, never the other way round.
    """
    joined = cells.join(F.broadcast(markers_indexed.select("snp", "idx")), "snp")
    grouped = joined.groupBy("hybrid").agg(
        F.array_sort(F.collect_list(F.struct("idx", F.col(value).cast("double").alias("v"))))
        .alias("_cells"))
    return grouped.select("hybrid", F.transform("_cells", lambda c: c["v"]).alias("values"))


def dot_literal(arr: Column, weights: np.ndarray) -> Column:
    """Dot product of an array column with a constant vector, as a native expression."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def gramian(rows: DataFrame, col: str) -> np.ndarray:
    """X'X of an array<double> column, by tree aggregation (features x features)."""
    rdd = rows.select(col).rdd.map(lambda r: MLlibVectors.dense(r[0]))
    return RowMatrix(rdd).computeGramianMatrix().toArray()


def uncentred_svd(train: DataFrame, col: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k right singular vectors and singular values of the rows of ``col``, not centred.

    Eigen-decomposition of the Gram matrix; each vector's sign is fixed so its
    largest-magnitude entry is positive.
    """
    g = gramian(train, col)
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1][:k]
    v = fix_signs(evecs[:, order])
    s = np.sqrt(np.clip(evals[order], 0.0, None))
    return v, s


def project(df: DataFrame, col: str, v: np.ndarray, prefix: str) -> DataFrame:
    """Add ``{prefix}{i}`` = dot(col, v[:, i]) for every component i."""
    return df.select("*", *[dot_literal(F.col(col), v[:, i]).alias(f"{prefix}{i}")
                            for i in range(v.shape[1])])


def explained_variance_ratio(train: DataFrame, col: str, v: np.ndarray, n_features: int) -> DataFrame:
    """Sum of population variances of projections over the sum of column variances."""
    proj = [dot_literal(F.col(col), v[:, i]) for i in range(v.shape[1])]
    comp_var = sum(F.var_pop(p) for p in proj)
    col_var = sum(F.var_pop(F.col(col)[j]) for j in range(n_features))
    return train.agg(F.count(F.lit(1)).alias("n_envs"),
                     F.lit(n_features).cast("int").alias("n_features"),
                     (comp_var / col_var).alias("explained_variance_ratio"))


def genotype_pca(vectors: DataFrame, k: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Centred principal-component scores per hybrid and the variance shares.

    Spark ML: centre with ``StandardScaler(withMean=True, withStd=False)``,
    fit ``PCA`` (covariance by tree aggregation, eigen-decomposition of the
    features x features matrix), then flip each component so its largest
    loading is positive. Returns (hybrid, pc1..pck) and the shares.
    """
    vec = vectors.select("hybrid", array_to_vector("values").alias("x"))
    scaler = StandardScaler(inputCol="x", outputCol="xc", withMean=True, withStd=False).fit(vec)
    centred = scaler.transform(vec)
    model = PCA(k=k, inputCol="xc", outputCol="pcs").fit(centred)
    loadings = model.pc.toArray()
    signs = np.where(loadings[np.argmax(np.abs(loadings), axis=0), range(k)] < 0, -1.0, 1.0)
    scores = model.transform(centred).select("hybrid", vector_to_array("pcs").alias("pcs"))
    out = scores.select("hybrid", *[(F.col("pcs")[i] * F.lit(float(signs[i]))).alias(f"pc{i + 1}")
                                    for i in range(k)])
    return out, model.explainedVariance.toArray()


def gram_pairs(vectors: DataFrame, block: int = 1024) -> DataFrame:
    """Inner products of every ordered pair of rows of (hybrid, values array<double>).

    Returns (hybrid_a, hybrid_b, value), zeros included. Rows are dealt into blocks of
    about ``block`` by a hash of their name; each pair of blocks meets in one task, which
    multiplies them as matrices and returns the products a few rows at a time.
    """
    blocks = -(-vectors.count() // block) or 1
    own = F.pmod(F.xxhash64("hybrid"), F.lit(blocks))
    dealt = vectors.select("hybrid", "values", own.alias("own"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("other"))
    sides = dealt.select("hybrid", "values", F.inline(F.array(
        F.struct(F.col("own").alias("tile_a"), F.col("other").alias("tile_b"), F.lit(True).alias("left")),
        F.struct(F.col("other").alias("tile_a"), F.col("own").alias("tile_b"), F.lit(False).alias("left")))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("hybrid").combine_chunks()  # the same order of rows gives the same digits
        left, names = tile["left"].to_numpy(), tile["hybrid"].combine_chunks()
        values = tile["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(names), -1)
        product = values[left] @ values[~left].T
        (n_a, n_b), names_a, names_b = product.shape, names.filter(pa.array(left)), names.filter(pa.array(~left))
        step = max(1, _PAIRS // max(n_b, 1))
        for start in range(0, n_a, step):
            part = product[start: start + step]
            yield pa.RecordBatch.from_arrays(
                [names_a.take(pa.array(np.repeat(np.arange(start, start + len(part)), n_b))),
                 names_b.take(pa.array(np.tile(np.arange(n_b), len(part)))), pa.array(part.ravel())], ["hybrid_a", "hybrid_b", "value"])

    return sides.groupBy("tile_a", "tile_b").applyInArrow(multiply, "hybrid_a string, hybrid_b string, value double")
