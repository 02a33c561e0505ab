"""Misspelt names in service requests, matched to the names they most likely stand for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.functions.text import squash_text
from areametrics.sources.tables import load_table

FIELDS = ("city", "complaint_type")
LEAST_LETTERS = 5
TIMES_AS_FREQUENT = 10
EDITS = 2


def _parts(df: DataFrame, length: str) -> DataFrame:
    """``df`` with the start and size of each of the ``EDITS + 1`` parts of a name of the given ``length``."""
    start, end = (F.floor((F.col("part") + i) * F.col(length) / (EDITS + 1)) for i in (0, 1))
    return df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(EDITS)))).withColumn(
        "start", start.cast("int")).withColumn("size", (end - F.col("start")).cast("int"))


def name_corrections(raw: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every spelling of ``fields``, without case and white space, with the far more frequent one a few edits away.

    Comparing all spellings is quadratic.  A frequent name is cut into one part more than edits are allowed, so at least one
    part stays whole in any misspelling, hardly shifted.  Only names that share such a part are compared.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), squash_text(f).alias("spelling")) for f in fields])).alias("s")
    counts = raw.select(stacked).select("s.*").where("spelling != ''").groupBy("field", "spelling").agg(F.count("*").alias("rows"))
    long_enough = counts.where(F.length("spelling") >= LEAST_LETTERS).withColumn("length", F.length("spelling"))

    frequent = _parts(long_enough.where(F.col("rows") >= TIMES_AS_FREQUENT).withColumnsRenamed(
        {"spelling": "name", "rows": "name_rows"}), "length")
    frequent = frequent.select("field", "name", "name_rows", "length", "part", F.expr("substring(name, start + 1, size)").alias("letters"))
    near = F.sequence(F.greatest(F.col("length") - EDITS, F.lit(LEAST_LETTERS)), F.col("length") + EDITS)
    probes = _parts(long_enough.withColumn("other_length", F.explode(near)), "other_length").withColumn(
        "at", F.explode(F.sequence(F.col("start") - EDITS, F.col("start") + EDITS))).where("at >= 0 and at + size <= length")
    probes = probes.select("field", "spelling", "rows", F.col("other_length").alias("length"), "part",
                           F.expr("substring(spelling, at + 1, size)").alias("letters")).distinct()
    pairs = probes.join(frequent, ["field", "length", "part", "letters"]).where(
        F.col("name_rows") >= F.col("rows") * TIMES_AS_FREQUENT).select("field", "spelling", "name", "name_rows").distinct()
    edits = F.levenshtein("spelling", "name", EDITS)  # -1 beyond
    best = pairs.withColumn("edits", edits).where("edits >= 0").groupBy("field", "spelling").agg(
        F.min(F.struct(-F.col("name_rows"), "edits", "name")).alias("best"))
    return counts.join(best, ["field", "spelling"], "left").select(
        "field", "spelling", F.coalesce("best.name", "spelling").alias("corrected"), "rows")


def requests_name_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_corrections(load_table(spark, tables_dir, "service_requests"))


REQUESTS_NAME_CORRECTIONS_SQL = r"""
WITH stacked AS (SELECT 'city' AS field, city AS v FROM service_requests
                 UNION ALL SELECT 'complaint_type', complaint_type FROM service_requests),
counts AS (SELECT field, lower(regexp_replace(v, '\s', '', 'g')) AS spelling, count(*) AS rows FROM stacked
           WHERE regexp_replace(v, '\s', '', 'g') <> '' GROUP BY ALL),
best AS (
  SELECT a.field, a.spelling, b.spelling AS name FROM counts a JOIN counts b
  ON a.field = b.field AND length(a.spelling) >= 5 AND length(b.spelling) >= 5 AND b.rows >= 10 * a.rows
     AND levenshtein(a.spelling, b.spelling) <= 2
  QUALIFY row_number() OVER (PARTITION BY a.field, a.spelling
    ORDER BY b.rows DESC, levenshtein(a.spelling, b.spelling), b.spelling) = 1)
SELECT c.field, c.spelling, coalesce(b.name, c.spelling) AS corrected, c.rows
FROM counts c LEFT JOIN best b ON b.field = c.field AND b.spelling = c.spelling"""
