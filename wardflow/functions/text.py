"""Text helpers for label matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def loose_key(text: str | None) -> str | None:
    """Trimmed, NFC-normalised, lower-cased text: how a person would compare labels."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).lower()


@pandas_udf(T.StringType())
def _loose_key_udf(s: pd.Series) -> pd.Series:
    return s.map(loose_key, na_action="ignore")


def loose_key_col(c: Column) -> Column:
    """Column form of :func:`loose_key`.

    Spark SQL has no Unicode normalisation function, so this is an
    Arrow-batched pandas UDF; apply it after aggregation, to distinct labels.
    """
    return _loose_key_udf(c)


def literal_lookup(mapping: dict[str, str], key: Column) -> Column:
    """Look ``key`` up in a small literal map (null when absent)."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
