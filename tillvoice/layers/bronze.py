"""Bronze layer: decode messages to the declared schema without filtering or cleaning."""

import json
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    NumericType,
    StructField,
    StructType,
)

from tillvoice.functions.json_messages import (
    as_sent,
    content,
    parse_as_strings,
    parse_with_schema,
    cast_unquoted_value,
)
from tillvoice.operators.frames import with_pushdown_barrier
from tillvoice.schemas import Feed


def decode(messages_df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each batch or streaming message into one bronze row, with the envelope columns in ``keep`` first.

    A type mismatch nulls only the affected column. If the body is not one complete JSON object, the row is
    retained with all message fields null. Keys outside the schema are ignored. Only the few messages that
    fail the typed parse fall back to a second parse, which casts each field individually.
    """
    body = F.col("msg_value")
    schema = feed.message_schema
    typed_col = F.col("_typed")
    parsed_df = with_pushdown_barrier(
        messages_df, "_typed", parse_with_schema(body, schema)
    ).withColumn("_typed", content(typed_col))

    reparsed_df = with_pushdown_barrier(
        parsed_df,
        "_texts",
        F.when(typed_col.isNull(), parse_as_strings(body, schema.names)),
    )
    return reparsed_df.withColumn("_texts", content(F.col("_texts"))).select(
        *keep,
        *_build_field_columns(schema.json()),
        F.col("msg_timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("bronze_load_date"),
        F.lit(feed.data_source).alias("data_source"),
    )


@lru_cache(maxsize=16)
def _build_field_columns(schema_json: str) -> list[Column]:
    """Build one column expression per schema field. Cached to avoid repeating many JVM calls on every micro-batch."""
    schema = StructType.fromJson(json.loads(schema_json))
    return [
        F.coalesce(F.col("_typed")[field.name], _parse_field_leniently(field)).alias(
            field.name
        )
        for field in schema
    ]


def _parse_field_leniently(field: StructField) -> Column:
    data_type = field.dataType
    marked_value = F.col(f"_texts.`{field.name}`")
    if isinstance(data_type, NumericType | BooleanType):
        return cast_unquoted_value(marked_value, data_type)
    raw_text = as_sent(marked_value)
    return (
        raw_text.try_cast(data_type.simpleString())
        if isinstance(data_type, AtomicType)
        else F.from_json(raw_text, data_type)
    )
