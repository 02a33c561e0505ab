"""Decoding of coded values into labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from areametrics.functions.columns import as_col

# Borough codes of the value roll and the names they stand for.
BOROUGH_NAMES: dict[int, str] = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# Fiscal years covered by the value roll; label "2010/11" is fiscal year 2010.
FISCAL_YEARS: tuple[int, ...] = tuple(range(2010, 2019))


def decode(c: Column | str, mapping: Mapping) -> Column:
    """Map a value through ``mapping``; values without an entry become NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), as_col(c))


def borough_name(c: Column | str) -> Column:
    return decode(c, BOROUGH_NAMES)


def fiscal_label(year: int) -> str:
    """Fiscal year 2010 as its roll label ``2010/11``."""
    return f"{year}/{(year + 1) % 100:02d}"


def fiscal_year_start(c: Column | str, years: Sequence[int] = FISCAL_YEARS) -> Column:
    """Roll label ``YYYY/yy`` to its starting year, for the listed years only; else NULL."""
    return decode(c, {fiscal_label(y): y for y in years})
