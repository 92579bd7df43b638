"""Repeatable hashing used to spread rows over a list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<key>'), read as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
