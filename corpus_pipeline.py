"""A training corpus from raw documents: toxic texts, near copies and benchmark leaks go, sources are mixed, shards dealt.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns of
the documents table; the last one returns each document's shard.

Documents with a NULL or empty text are never toxic, near copies or leaks, and stay until the mixing, which
repeats or drops them like others of their source.  Ids may be NULL or occur again: rows are judged one by
one, and of equal rows one stays.  Further columns are kept, whatever their names, and empty tables stay empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from areametrics.llm.tables import keyed, read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that score 0.5 or more."""
    model = toxicity.fit(docs, read(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, whatever its id."""
    rows = keyed(docs, "__row")
    groups = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that contain an item of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source weighs the square root of its size."""
    return mixing.mix(docs, copy="__copy").select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of each document."""
    return sharding.shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
