"""Reports that validate topic messages against the declared schemas and detect schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.json_messages import (
    content,
    deduplicate_map_keys,
    parse_as_marked_map,
    cast_unquoted_value,
    value_kind,
)
from tillvoice.operators.frames import any_of, with_pushdown_barrier
from tillvoice.schemas import POSITION_COLUMNS, STRING, Feed


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, a map of each payload's top-level fields; null if the payload is not one complete JSON object."""
    return (
        with_pushdown_barrier(
            messages, "fields", parse_as_marked_map(F.col("msg_value"))
        )
        .withColumn("fields", content(F.col("fields")))
        .withColumn("fields", deduplicate_map_keys(F.col("fields")))
    )


def find_invalid_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the messages that bronze decodes wholly or partly to nulls, each with the first matching reason.

    'no_value': null or empty. 'not_object': not one complete UTF-8 JSON object. 'wrong_type': a numeric field
    has a value of another type. 'missing_key': a declared key is absent. JSON nulls and unknown keys are allowed.
    """
    fields = F.col("fields")
    payload_size = F.length("msg_value")
    type_mismatches = [
        fields[field.name].isNotNull()
        & cast_unquoted_value(fields[field.name], field.dataType).isNull()
        for field in feed.message_schema
        if field.dataType != STRING
    ]
    missing_keys = F.array_except(F.lit(feed.message_schema.names), F.map_keys(fields))
    reason = (
        F.when(payload_size.isNull() | (payload_size == 0), "no_value")
        .when(fields.isNull(), "not_object")
        .when(any_of(type_mismatches), "wrong_type")
        .when(F.size(missing_keys) > 0, "missing_key")
    )
    return (
        with_pushdown_barrier(_with_parsed_fields(messages), "reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit(feed.name).alias("feed"),
            *POSITION_COLUMNS,
            "msg_timestamp",
            "reason",
            payload_size.alias("value_bytes"),
            "msg_value",
        )
    )


def schema_drift(messages: DataFrame, feed: Feed) -> DataFrame:
    """Count messages per top-level key and value type, with first and last seen times and whether the key is declared."""
    return (
        _with_parsed_fields(messages)
        .select("msg_timestamp", F.explode("fields").alias("field_name", "value"))
        .groupBy(
            F.lit(feed.name).alias("feed"),
            "field_name",
            value_kind(F.col("value")).alias("value_kind"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(feed.message_schema.names))
    )
