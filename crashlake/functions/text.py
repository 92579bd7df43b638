"""Unicode folding of road names (the one place Python runs per value).

Spark has no Unicode normalisation function, so folding is an Arrow-batched
pandas UDF; it processes whole column batches and keeps nulls.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Lower-case, then NFKD, then drop combining marks; no trimming."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fold_text(v))


def fold_name(c: Column) -> Column:
    """Folded road name for matching and profiling ('Vía Ñuñoa' -> 'via nunoa')."""
    return _fold_udf(c)
