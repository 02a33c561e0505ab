"""Reading corpus tables, and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.session import fresh_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later uses don't compute it again."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, key: str) -> DataFrame:
    """``df`` written once with a number of its own for each row, in ``key``: ids may be NULL or occur again."""
    return written(df.withColumn(key, F.monotonically_increasing_id()), "rows")


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES)), " "), "")


def uniform(*parts: Column | int) -> Column:
    """A number in (0, 1] that depends on the given values alone."""
    bits = F.shiftrightunsigned(F.xxhash64(*(p if isinstance(p, Column) else F.lit(p) for p in parts)), 11)
    return (bits + 1) / F.lit(float(2**53))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id: no model is fitted on them."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0
