"""Saved answers of the map lookup service, decoded on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.json import parse_whole_json

# The part of an answer the jobs use: the ordered list of returned elements.
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField(
            "elements",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("id", T.LongType()),
                        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
                    ]
                )
            ),
        )
    ]
)


def parse_answers(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add parsed, n_elements, first_way_id and tags (of the first element) to each answer.

    ``parsed`` is true only when the body is a JSON object; HTML pages, truncated
    JSON and bare values are not.  ``tags`` is null when there is no first
    element or it has no tags.  Escaped and raw UTF-8 text decode alike.
    """
    body = F.col(body_col)
    variant = parse_whole_json(body)
    is_object = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    answer = F.from_json(body, ANSWER_SCHEMA, {"mode": "PERMISSIVE"})
    elements = F.when(is_object, answer.getField("elements"))
    first = F.get(elements, 0)
    return responses.withColumns(
        {
            "parsed": is_object,
            "n_elements": F.when(is_object, F.coalesce(F.size(elements), F.lit(0))),
            "first_way_id": first.getField("id"),
            "tags": first.getField("tags"),
        }
    )


def latest_answer_per_point(responses: DataFrame) -> DataFrame:
    """The answer with the latest fetched_at per point (ties: larger response_id).

    A partial aggregate with ``max_by``: each task keeps one row per point before
    the shuffle, so retried points cost no more than single ones.
    """
    order = F.struct("fetched_at", "response_id")
    return responses.groupBy("point_id").agg(
        F.max_by(F.struct(*[c for c in responses.columns if c != "point_id"]), order).alias("_a")
    ).select("point_id", "_a.*")
