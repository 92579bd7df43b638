"""Row <-> JSON conversions for the accident topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_to_json(*cols: str) -> Column:
    """One flat JSON object per row, null values written as explicit nulls."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def parse_whole_json(c: Column) -> Column:
    """The text as a variant, or null when it is not exactly one JSON value.

    The parser stops after the first value, so the text is read as the first of two
    values in an array, the second being its own checksum: text that closes the array
    early or holds several values has another second value.  An object that repeats a
    name is no value, since readers differ in which of its values holds.
    """
    checksum = F.md5(c.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), checksum, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == checksum, F.try_variant_get(pair, "$[0]", "variant"))
