"""Header CSV sources and sinks with explicit typing by column name.

Reading never infers types: every field is read as text, null tokens become
null, and known columns are cast by name with ``try_cast`` (a bad number is
null, not an error).  Writing keeps leading and trailing spaces and doubles
quotes, so text survives a round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.sources.csv_records import CSV_OPTIONS, read_numbered_csv

# Text that means "no value" in crash extracts.
NULL_TOKENS = ["NA", "N/A", "NaN", "null"]

_NUMBER = "_record_number"


class RowCountMismatchError(RuntimeError):
    """Raised when the rows read differ from the rows the writer reported."""


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV data set (no index column); null is an empty field."""
    df.write.mode("overwrite").options(header=True, **CSV_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text; an empty field is null."""
    return read_numbered_csv(spark, path, _NUMBER).drop(_NUMBER)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    known_types: dict[str, T.DataType],
    null_tokens: Iterable[str] = NULL_TOKENS,
    expected_rows: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Read header CSV files binding columns by name, mapping null tokens to null, casting known columns.

    Unknown columns pass through as text.  With ``expected_rows`` the number of
    rows read is checked and a mismatch raises.  ``number`` names a column for the
    records' numbers (see ``read_numbered_csv``); the files may not have it themselves.
    """
    held = read_numbered_csv(spark, path, _NUMBER)
    tokens = list(null_tokens)

    def typed_column(name: str) -> Column:
        text = F.col("`" + name.replace("`", "``") + "`")
        kind = known_types.get(name, T.StringType())
        value = F.when(~text.isin(tokens), text)
        return (value if isinstance(kind, T.StringType) else value.try_cast(kind)).alias(name)

    numbers = [F.col(_NUMBER).alias(number)] if number else []
    typed = held.select(*numbers, *[typed_column(c) for c in held.columns if c != _NUMBER])
    if expected_rows is not None:
        got = typed.count()
        if got != expected_rows:
            raise RowCountMismatchError(f"read {got} rows, expected {expected_rows}")
    return typed
