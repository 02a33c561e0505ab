"""Column naming and tidying operators."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case headers, turn spaces into ``_`` and delete parentheses: ``Created Date`` -> ``created_date``."""
    return df.toDF(*[re.sub(r"[()]", "", c.strip().lower()).replace(" ", "_") for c in df.columns])


def tidy(df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop helper or duplicate columns and rename others."""
    out = df.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def suffix_columns(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to every non-key column name."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in keys})
