"""Mixing sources to target weights by repeating documents a Poisson number of times.

Each source gets a mean repetition rate, its target bytes over its own bytes.  A document's
count comes from inverting the Poisson distribution at a number hashed from its id, so every
task decides alone, a rerun decides alike, and expected shares equal the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.tables import read, uniform, written

#: Without given weights a source weighs its size to this power: large ones shrink, small ones grow.
EVENNESS = 0.5


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = EVENNESS,
                     source: str = "source", text: str = "text") -> DataFrame:
    """``source``, ``source_bytes`` and ``rate``: how often each source's documents repeat on average.

    ``weights`` are shares of the output's bytes, scaled to sum to 1 over the sources present;
    a source that they don't name gets 0.  The output is as large as the input.  Sources without
    any byte get rate 1.  Documents without a source form a source of their own, named by None.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("source_bytes"))
    if weights is None:
        weight = F.pow("source_bytes", F.lit(evenness))
    else:
        if any(not 0 <= w < float("inf") for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    sums = sizes.withColumn("weight", F.when(F.col("source_bytes") > 0, weight).otherwise(0.0))
    total = sums.agg(F.sum("source_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight"))
    return sums.crossJoin(F.broadcast(total)).select(  # total is one row
        "source", "source_bytes",
        F.when(F.col("source_bytes") == 0, 1.0).otherwise(
            F.coalesce(share * F.col("all_bytes") / F.col("source_bytes"), F.lit(0.0))).alias("rate"))


def poisson_count(rate: Column, u: Column) -> Column:
    """The smallest k whose Poisson distribution function at ``rate`` reaches ``u``, from 0 up.

    Probabilities are kept as logarithms, so large rates don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0).alias("k"), (-rate).alias("log_p"), F.exp(-rate).alias("reached"))
    end = F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda s, k: F.when(s["reached"] >= u, s).otherwise(F.struct(
            k.alias("k"), (s["log_p"] + F.log(rate / k)).alias("log_p"),
            (s["reached"] + F.exp(s["log_p"] + F.log(rate / k))).alias("reached"))))
    return F.when(rate > 0, end["k"]).otherwise(0)


def mix(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = EVENNESS, seed: int = 7,
        key: str = "doc_id", source: str = "source", text: str = "text", copy: str = "copy") -> DataFrame:
    """``docs`` repeated to the target weights and shuffled over all partitions.

    Returns the columns of ``docs`` and one named by ``copy``, 1 for a document's first appearance (an
    input column of that name is replaced).  Rows equal in key and text are repeated alike.  An empty
    table stays empty.
    """
    rates = written(repetition_rates(docs, weights, evenness, source, text), "mixing-rates")
    rates = rates.select(F.struct("source", "rate").alias("__mix"))
    count = poisson_count(F.col("__mix.rate"), uniform(F.col(key), F.crc32(F.col(text).cast("binary")), seed))
    copies = docs.join(rates, F.col(source).eqNullSafe(F.col("__mix.source"))).withColumn("__n", count)
    copies = copies.where("__n > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__n"))))
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(copy), F.length(text))
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").select(
        *[docs[c] for c in docs.columns if c.lower() != copy.lower()], copy)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, sources evened out: each weighs the square root of its size."""
    return mix(read(spark, tables_dir, "documents"))
