"""Whitening of embeddings: uncorrelated components of equal variance.

Spark counts the distinct vectors, their sums and their covariance, of which each task sends one
matrix of dimensions by dimensions.  Only that matrix reaches the driver, where
:mod:`areametrics.llm.eigenvectors` takes it apart; every row is then projected in its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.eigenvectors import leading
from areametrics.llm.tables import read, written

COMPONENTS = 16
#: Steps to one unit of an entry, and what is added so that steps are mostly positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this size leave no room for sums of whole steps and count as not finite.
GREATEST = 2.0**40

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def in_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries rounded down to whole steps, of each usable vector.

    Vectors that are NULL, empty, hold NULL, NaN or infinite entries, or have another length than most
    are left out.
    """
    entries = F.transform(F.col(column), lambda e: e.cast("double"))
    usable = F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < GREATEST)) & (F.size("v") > 0)
    rows = vectors.select("vec_id", entries.alias("v")).where(F.col("v").isNotNull() & F.coalesce(usable, F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("v") == (usual["size"] if usual else 0)).select(
        "vec_id", F.transform("v", lambda e: F.floor(e * STEPS).cast("long") + SHIFT).alias("x"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _total(fitted: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all rows of the matrix that ``measure`` returns for a block of rows; None without rows."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"].iloc[:1], "sums": [np.sum(np.stack(lines["sums"]), axis=0)]})

    schema = f"line int, sums array<{kind}>"
    lines = fitted.mapInArrow(blocks, schema).groupBy("line").applyInPandas(add, schema).collect()
    return np.array([line["sums"] for line in sorted(lines, key=lambda r: r["line"])]) if lines else None


class Centre:
    """Distances from the mean of ``n`` vectors with the given ``sums``, in exact whole ``n``-ths."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.near = n, sums // n
        self.over = sums - self.near * n

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, as Python numbers where 64 bits could not hold their squares."""
        small = x - self.near
        wide = (float(np.abs(small).max(initial=0)) + 1) * self.n
        if wide * wide * x.shape[1] >= 2.0**62:
            small = small.astype(object)
        return small * self.n - self.over

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.apart(x) / self.n).astype(float)


def whiten(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Each usable vector's place along the leading components, scaled to unit variance.

    Mean and covariance are those of the distinct vectors, in steps of 1/64, so copies weigh nothing.
    Returns one row per vector and component: ``vec_id``, ``component`` (1 explains most), ``n`` (distinct
    vectors), ``deviation`` (sum of squares of ``n`` times the distance from the mean; NULL beyond 64 bits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``, how far the covariance of the whitened
    distinct vectors is from the identity.  For vectors left out see :func:`in_steps`; ids may be NULL or
    occur again; without any variance there are no components and no rows.  Other columns are ignored.
    """
    rows = written(in_steps(vectors, column), "vector-steps")
    fitted = written(rows.select("x").distinct(), "distinct-vectors")
    sums = _total(fitted, lambda x: np.append(len(x), x.sum(axis=0))[None, :], "long")
    empty = vectors.sparkSession.createDataFrame([], RESULT)
    if sums is None:
        return empty
    n = int(sums[0, 0])
    centre = Centre(n, sums[0, 1:])

    def squares(x: np.ndarray) -> np.ndarray:
        apart = centre(x)
        return apart.T @ apart

    covariance = _total(fitted, squares, "double") / n
    values, axes = leading(covariance, components)
    if not len(values):
        return empty
    axes = axes / np.sqrt(values)

    def whitened_squares(x: np.ndarray) -> np.ndarray:
        place = centre(x) @ axes
        return np.vstack((place.T @ place, place.sum(axis=0)))

    checked = _total(fitted, whitened_squares, "double") / n
    error = float(np.abs(checked[:-1] - np.outer(checked[-1], checked[-1]) - np.eye(len(values))).max())

    def place(lists: pd.Series) -> pd.DataFrame:
        x = np.stack(lists)
        far = [int(s) for s in (centre.apart(x) ** 2).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.array([s if s < 2**63 else None for s in far], dtype="Int64"),
                             "whitened": list(centre(x) @ axes)})

    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    placed = rows.select("vec_id", F.pandas_udf(place, "deviation long, whitened array<double>")("x").alias("p"))
    return placed.select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(read(spark, tables_dir, "embeddings"))
