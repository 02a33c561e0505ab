"""Stable assignment of documents to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no ring table.
When a shard is appended, a key either stays or moves to the new shard, and only
``1 / (shards + 1)`` of the keys move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.llm.tables import read, uniform

SHARDS = 24
#: A key jumps about ln(shards) times; the fold stops here, and stays consistent if it ever does.
MOST_JUMPS = 64


def jump(key: Column, shards: int) -> Column:
    """Struct of ``at``, the shard of ``key``, and ``next``, the first shard number it would move to."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0).cast("long").alias("at"), _target(key, F.lit(0).cast("long")).alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start,
        lambda s, _: F.when(s["next"] >= shards, s).otherwise(
            F.struct(s["next"].alias("at"), _target(key, s["next"]).alias("next"))))


def _target(key: Column, at: Column) -> Column:
    """Where a key in shard ``at`` jumps next: beyond shard m with probability (at + 1) / (m + 1)."""
    return F.floor(F.least((at + 1) / uniform(key, at), F.lit(2.0**62))).cast("long")


def shard(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its shard, its place there, and its shard if one more were added.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law`` (``key``),
    ``shard``, ``slot`` (0, 1, 2 ... without gaps in each shard) and ``grown_shard``.  A NULL text
    counts as empty.  Rows with equal or NULL keys share a shard.  Other columns are ignored, and
    an empty table gives an empty result.

    Slots are numbered per slice of a shard and shifted by the sizes of the slices before it, so no
    task sorts a whole shard.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), jump(F.col(key), shards).alias("jump"),
    ).select(
        F.col(key), "size", "text_crc32", F.col("jump.at").cast("int").alias("shard"),
        F.when(F.col("jump.next") == shards, shards).otherwise(F.col("jump.at")).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), "text_crc32"), F.lit(slices)).cast("int").alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "slice").orderBy(F.xxhash64(F.col(key)), key, "text_crc32")
    # there are at most shards x slices offsets
    return placed.withColumn("rank", F.row_number().over(within)).join(
        F.broadcast(offsets), ["shard", "slice"],
    ).select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
             (F.col("offset") + F.col("rank") - 1).cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards."""
    return shard(read(spark, tables_dir, "documents"))
