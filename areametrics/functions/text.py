"""Text clean-up, money parsing and keyword tagging as built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from areametrics.functions.columns import as_col

# Patterns end in \z (the very end of the text); a plain $ would also accept a
# trailing line break.

# Substring rules for permit job descriptions, in match order, with the tag each
# produces.  The three RENVOA* spellings are kept as the source data dictionary
# has them, so correctly spelt "RENOVATION" gets no tag.
DEFAULT_KEYWORD_RULES: tuple[tuple[str, str], ...] = (
    ("MODIFICATION", "modify"), ("MODIFY", "modify"),
    ("INSTALL", "install"),
    ("RENVOATION", "renovate"), ("RENVOATE", "renovate"), ("RENVOATING", "renovate"),
    ("CONVERSION", "convert"), ("CONVERT", "convert"),
    ("RESTORATION", "restore"), ("RESTORE", "restore"), ("RESTORING", "restore"),
    ("REMOVE", "remove"), ("REMOVAL", "remove"), ("REMOVING", "remove"),
    ("NEW", "new"),
    ("DEMOLITION", "demolition"),
    ("NO CHANGE", "no_change"),
)

# The distinct tags, in the order they first appear in the rules above.
DEFAULT_TAGS: tuple[str, ...] = tuple(dict.fromkeys(tag for _, tag in DEFAULT_KEYWORD_RULES))


def squash_text(c: Column | str) -> Column:
    """Lower-case and delete every white-space character, including inner ones."""
    return F.regexp_replace(F.lower(as_col(c)), r"(?U)\s+", "")


def canonical_text(c: Column | str) -> Column:
    """Trim white space at both ends, collapse inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def lenient_int(c: Column | str) -> Column:
    """Text to int after removing one trailing ``.digits`` fraction; NULL unless only digits remain."""
    stripped = F.regexp_replace(as_col(c), r"\.\d+\z", "")
    return F.when(stripped.rlike(r"^\d+\z"), stripped.try_cast("int"))


def parse_currency(c: Column | str, symbol: str = "$") -> Column:
    """Strip ``symbol`` from both ends; the rest as a double if it is ``-?digits(.digits)?``.

    ``$$5$`` gives 5.0; ``$1,200.00``, ``-$5`` and NULL give NULL.
    """
    stripped = F.btrim(as_col(c), F.lit(symbol))
    return F.when(stripped.rlike(r"^-?\d+(\.\d+)?\z"), stripped.try_cast("double"))


def keyword_tags(c: Column | str, rules: Sequence[tuple[str, str]] = DEFAULT_KEYWORD_RULES) -> Column:
    """Comma-joined tags of every rule whose substring occurs (case-sensitive), in rule order.

    A tag repeats when several of its substrings occur; NULL text or no match gives ``""``.
    """
    c = as_col(c)
    return F.concat_ws(",", *[F.when(c.contains(needle), F.lit(tag)) for needle, tag in rules])


def zip_text(c: Column | str) -> Column:
    """An integer zip as five-digit text."""
    return F.lpad(as_col(c).cast("string"), 5, "0")
