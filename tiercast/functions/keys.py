"""Normalised user keys, to report accounts that differ only in spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_key(raw: str | None) -> str | None:
    """NFKC form, surrounding white space removed, lower case; an all-ASCII-digit
    result loses its leading zeros (all zeros become a single 0)."""
    if raw is None:
        return None
    key = unicodedata.normalize("NFKC", raw).strip().lower()
    if key and key.isascii() and key.isdigit():
        key = key.lstrip("0") or "0"
    return key


def _normalize_keys(values: pd.Series) -> pd.Series:
    return values.map(normalize_key)


def normalized_key(user: Column) -> Column:
    """Spark has no Unicode normalisation built in, so this one step is a vectorised
    pandas UDF; callers apply it to distinct keys only."""
    return pandas_udf(_normalize_keys, StringType())(user)
