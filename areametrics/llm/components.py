"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areametrics.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every id in ``links`` (``a``, ``b``): the smallest id it is connected with.

    A large-star step links each id's larger neighbours to its smallest one, a small-star step its
    smaller neighbours; the number of links never grows.  Neighbours are joined to an aggregate, so
    an id with very many of them fills no single task.  Links of an id to itself are allowed.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # every pair is now (larger, smaller)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("v", "m").union(least.select("u", "m")).toDF("a", "b")
        links = written(small.distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        before = now
