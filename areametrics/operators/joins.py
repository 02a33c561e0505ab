"""Join helpers: enrichment against dimensions, multi-way merges and rounded-key lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areametrics.operators.lookups import broadcast_if_small


def enrich(df: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach dimension columns; the dimension is broadcast when its size is checked small."""
    return df.join(broadcast_if_small(dim), list(keys), how)


def join_on_rounded(df: DataFrame, lookup: DataFrame, keys: Sequence[str], scale: int = 6,
                    how: str = "left") -> DataFrame:
    """Round the key columns of both sides to ``scale`` decimals, then equi-join on them.

    Rounding before joining makes keys that differ only beyond ``scale`` match;
    ``lookup`` should be unique on its rounded keys or rows fan out.
    """
    def rounded(x: DataFrame) -> DataFrame:
        return x.withColumns({k: F.round(F.col(k), scale) for k in keys})
    return rounded(df).join(rounded(lookup), list(keys), how)


def left_merge(spine: DataFrame, key: str, others: Sequence[tuple[DataFrame, str]],
               match: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Left-join each ``(table, its_key)`` to ``spine`` on ``spine[key] == table[its_key]``.

    The other tables' key columns are dropped, so the result has the spine's key once.
    ``match`` adds extra ``(spine_column, other_column)`` equalities to every join.
    """
    out = spine
    for i, (other, other_key) in enumerate(others):
        renamed = other.select(*[F.col(f"`{c}`").alias(f"_j{i}_{c}") if c in (other_key, *[m[1] for m in match])
                                 else F.col(f"`{c}`") for c in other.columns])
        cond = out[key] == renamed[f"_j{i}_{other_key}"]
        for s_col, o_col in match:
            cond = cond & (out[s_col] == renamed[f"_j{i}_{o_col}"])
        out = out.join(renamed, cond, "left").drop(*[c for c in renamed.columns if c.startswith(f"_j{i}_")])
    return out


def inner_merge(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join a list of tables on ``key`` where NULL keys match each other."""
    def step(acc: DataFrame, nxt: DataFrame) -> DataFrame:
        other = nxt.withColumnRenamed(key, "_merge_key")
        return acc.join(other, acc[key].eqNullSafe(other["_merge_key"]), "inner").drop("_merge_key")
    return reduce(step, frames)


def join_splitting_hot_keys(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], counts: DataFrame,
                            count_col: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is unique on ``keys``, splitting keys that are hot.

    ``counts`` holds the row count of each key (``count_col``).  A key is hot when it
    holds more than one shuffle partition's fair share of the rows; there can be at
    most as many hot keys as shuffle partitions, so that list is broadcast.  Rows of a
    hot key are dealt over as many salts as it holds fair shares, and the key's lookup row is copied
    to each of them.  Rows with a NULL key match nothing and are spread over all tasks.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(count_col)).scalar()
    shares = F.ceil(F.col(count_col) * F.lit(partitions) / total).cast("int")
    hot = F.broadcast(counts.where(F.col(count_col) * F.lit(partitions) > total).select(*keys, shares.alias("_salts")))
    without_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    dealt = F.floor(F.rand(17) * F.when(without_key, F.lit(16 * partitions)).otherwise(F.coalesce("_salts", F.lit(1))))
    salted_rows = rows.join(hot, list(keys), "left").withColumn("_salt", dealt.cast("int")).drop("_salts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    salted_lookup = lookup.join(hot, list(keys), "left").withColumn("_salt", copies).drop("_salts")
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
