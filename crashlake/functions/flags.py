"""0/1 flags derived from raw map tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_flag(c: Column) -> Column:
    """1 only for exactly 'yes'; anything else, null included, is 0."""
    return F.when(c == "yes", F.lit(1)).otherwise(F.lit(0))


def oneway_flag(c: Column) -> Column:
    """1 for 'yes', 0 for 'no', null for anything else."""
    return F.when(c == "yes", F.lit(1)).when(c == "no", F.lit(0)).otherwise(F.lit(None).cast("int"))


def coerce_flag(c: Column) -> Column:
    """Read a flag as an int; null, text that is no number, and numbers beyond an int become 0."""
    return F.coalesce(c.try_cast("string").try_cast("double").try_cast("int"), F.lit(0))
