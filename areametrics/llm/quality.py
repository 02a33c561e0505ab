"""Quality rules: a table of thresholds compiled into one projection over whole texts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.tables import SPACES, read, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur",
    "un", "une",
    "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; a missing bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop_words", "n_stop_words / n_words", low=0.05),
    Rule("duplicate_lines", "n_dup_lines / n_lines", high=0.5),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once in the text.

    Where hashes of windows repeat, they are sorted with their positions; equal neighbours are repeats,
    and each repeat covers three words less what the repeat before it has covered.
    """
    n = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"),
                           F.slice(words, 3, n).alias("c"))
    hashes = F.transform(windows, lambda w: F.xxhash64(w["a"], w["b"], w["c"]))

    def covered(s: Column) -> Column:
        none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
        sides = F.arrays_zip(s.alias("at"), F.concat(none, s).alias("before"),
                             F.concat(F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), none).alias("after"))
        twice = F.filter(sides, lambda x: (x["at"]["h"] == x["before"]["h"]) | (x["at"]["h"] == x["after"]["h"]))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]["i"]))
        return F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                           lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")),
                           lambda s: s["n"])

    def by_hash(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(placed, covered)).otherwise(F.lit(0).cast("long"))

    return _let(hashes, by_hash)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def measures(text: Column) -> Column:
    """Struct of the counts that rules may name; all are 0 for a NULL or blank text."""
    text = F.coalesce(text, F.lit(""))
    by_words = _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.rtrim(F.lower(x), F.lit(".,;:!?")).isin(*STOP_WORDS))).cast("long")
        .alias("n_stop_words")))
    full = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    by_lines = _let(full, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        by_words.alias("words"), by_lines.alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))


def passes(rule: Rule) -> Column:
    """The rule as an expression over columns named as in :func:`measures`; no measure, no pass."""
    value = F.expr(rule.measure)
    ok = value.isNotNull()
    if rule.low is not None:
        ok = ok & (value >= rule.low)
    if rule.high is not None:
        ok = ok & (value <= rule.high)
    return F.coalesce(ok, F.lit(False))


def assess(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, whether it fails the base rule, and whether it is kept.

    Texts under 50 words, or with over half of their words in repeated three-word windows, fail the
    base rule (``base_failed``).  ``failed_rules`` names the rules of the table that a text breaks;
    ``kept`` is true when neither applies.  NULL and blank texts fail.  Other columns are ignored.
    """
    counted = docs.select(F.col(key), measures(F.col(text)).alias("m")).select(
        key, "m.words.*", "m.lines.*", "m.word_chars", "m.n_symbols")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.when(F.col("n_words") > 0, F.array_compact(F.array(
        *[F.when(~passes(r), r.name) for r in rules]))).otherwise(F.array(*[F.lit(r.name) for r in rules]))
    return counted.withColumn("base_failed", base).withColumn("failed_rules", failed).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "n_lines", "n_stop_words", "failed_rules")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document under the standard rules."""
    return assess(read(spark, tables_dir, "documents"))
