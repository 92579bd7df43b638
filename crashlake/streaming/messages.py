"""Accident messages: strict decoding of the topic payload, and encoding for publishing.

A message is good when its bytes are valid UTF-8, parse as one JSON object,
and every known field present is null or of its declared type (text fields
must be JSON strings; integer fields accept 2 and 2.0 but not 2.5 or "2").
The check runs on Spark's VARIANT type, so it is all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.json import parse_whole_json, row_to_json
from crashlake.schemas import MERGED_COLUMNS, MESSAGE_FIELDS

# Expected JSON kind per known field: text, number, or integral number in range.
_KIND = {T.StringType: "text", T.DoubleType: "number", T.IntegerType: "int", T.LongType: "bigint"}
_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _type_name(t: T.DataType) -> str:
    return {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double", T.StringType: "string"}[type(t)]


# All fields as one struct; whole numbers are read as long ones, so that one out of range is seen.
_WIDE_FIELDS = ", ".join(f"{n}: {_type_name(T.LongType() if isinstance(t, T.IntegerType) else t)}" for n, t in MESSAGE_FIELDS)
_PLAIN = {"text": "STRING", "number": "(BIGINT|DOUBLE|DECIMAL[(][0-9]+,[0-9]+[)])", "int": "(BIGINT|DECIMAL[(](1[0-8]|[1-9]),0[)])", "bigint": "BIGINT"}
# What the type of an object looks like that has known fields only, each null or of its plain type.
_PLAIN_FIELD = "(" + "|".join(f"{n}: ({_PLAIN[_KIND[type(t)]]}|VOID)" for n, t in MESSAGE_FIELDS) + ")"
_PLAIN_OBJECT = f"^OBJECT<{_PLAIN_FIELD}(, {_PLAIN_FIELD})*>$"


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null for good messages) and one typed column per payload field.

    The payload is parsed once and read into all its fields at once.  Where the types of
    its fields, written out, are the expected ones, it is good.  Only for other payloads,
    a higher-order ``filter`` over a map of VARIANT values finds the first known field
    whose JSON kind is wrong.
    """
    kinds = ", ".join(f"'{n}', '{_KIND[type(t)]}'" for n, t in MESSAGE_FIELDS)
    bad_fields = (
        f"filter(map_entries(_m), e -> element_at(map({kinds}), e.key) is not null "
        "and not is_variant_null(e.value) and not coalesce(case element_at(map(" + kinds + "), e.key) "
        "when 'text' then schema_of_variant(e.value) = 'STRING' "
        f"when 'number' then schema_of_variant(e.value) rlike '{_NUMERIC}' "
        f"when 'int' then schema_of_variant(e.value) rlike '{_NUMERIC}' "
        "and try_variant_get(e.value, '$', 'double') = floor(try_variant_get(e.value, '$', 'double')) "
        "and try_variant_get(e.value, '$', 'int') is not null "
        f"when 'bigint' then schema_of_variant(e.value) rlike '{_NUMERIC}' "
        "and try_variant_get(e.value, '$', 'double') = floor(try_variant_get(e.value, '$', 'double')) "
        "and try_variant_get(e.value, '$', 'bigint') is not null "
        "end, false))"
    )
    in_range = " and ".join(
        f"(_fields.{n} is null or _fields.{n} between -2147483648 and 2147483647)" for n, t in MESSAGE_FIELDS if isinstance(t, T.IntegerType)
    )
    text = F.when(F.expr(f"is_valid_utf8(`{value_col}`)"), F.col(value_col).cast("string"))
    staged = (
        messages.withColumn("_text", text)
        .withColumn("_v", parse_whole_json(F.col("_text")))
        .withColumn("_fields", F.expr(f"try_variant_get(_v, '$', 'struct<{_WIDE_FIELDS}>')"))
        .withColumn("_plain", F.expr(f"coalesce(schema_of_variant(_v) rlike '{_PLAIN_OBJECT}' and {in_range}, false)"))
        .withColumn("_m", F.expr("case when not _plain then try_variant_get(_v, '$', 'map<string,variant>') end"))
        .withColumn("_bad", F.expr(f"case when not _plain then get({bad_fields}, 0).key end"))
    )
    reason = (
        F.when(F.col("_plain"), F.lit(None))
        .when(F.col("_text").isNull(), F.lit("invalid utf-8"))
        .when(F.col("_v").isNull(), F.lit("not valid json"))
        .when(F.col("_m").isNull(), F.lit("json value is not an object"))
        .when(F.col("_bad").isNotNull(), F.concat(F.lit("wrong type for field "), F.col("_bad")))
    )
    values = {n: F.col(f"_fields.{n}").try_cast(t) for n, t in MESSAGE_FIELDS}
    return staged.withColumn("reason", reason).withColumns(values).drop("_text", "_v", "_fields", "_plain", "_m", "_bad")


def good_messages(decoded: DataFrame, keys=("msg_offset", "broker_ts")) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*keys, *[n for n, _ in MESSAGE_FIELDS])


def rejected_messages(decoded: DataFrame, value_col: str = "value") -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("msg_offset", value_col, "reason")


def encode_messages(merged: DataFrame, run_id: int) -> DataFrame:
    """(run_id, row_id, value): one flat JSON object per merged row, explicit nulls, no NaN."""
    cols = [c for c in MERGED_COLUMNS if c in merged.columns]
    clean = merged.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        *[
            (F.when(~F.isnan(F.col(c)), F.col(c)) if isinstance(merged.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c)).alias(c)
            for c in cols
        ],
    )
    return clean.select("run_id", "row_id", row_to_json("run_id", *cols).alias("value"))
