"""Merge incoming bronze rows into silver, using the same deduplication rules as a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers import silver
from tillvoice.layers.silver import SALES_KEY, TWEET_KEY
from tillvoice.operators.frames import null_safe_join
from tillvoice.schemas import SALES, TWEETS, Feed
from tillvoice.sources.lake import CommitMetadata, Table, TableVersion
from tillvoice.sources.merge import merging
from tillvoice.sources.scratch import materialised

# Message timestamp ties are broken on the raw field values, some of which silver casts to other types. Lines that
# are not stored in bronze, such as streamed ones, therefore keep their raw values in this column.
RAW_VALUES_COLUMN = "as_sent"
_RETYPED_COLUMNS = ("order_date", "ship_date", "discount", "profit")


def select_rows_to_upsert(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], feed: Feed
) -> DataFrame:
    """Return incoming rows with a new key, a later timestamp, or greater field values on a tie. Skips exact duplicates."""
    precedence = F.struct("kafka_timestamp", *feed.message_schema.names)
    joined = null_safe_join(
        incoming, existing.select(*keys, precedence.alias("_rival")), keys, "left"
    )
    return joined.filter(F.isnull("_rival") | (precedence > F.col("_rival"))).drop(
        "_rival"
    )


def merge_tweets(
    table: Table,
    bronze: DataFrame,
    notes: CommitMetadata,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> TableVersion:
    """Merge bronze tweets into a silver table, labelling and writing only new or changed rows."""
    with (
        materialised(silver.deduplicate_tweets(bronze), "tweet-batch") as incoming,
        merging(table, incoming, TWEET_KEY) as merge,
    ):
        update_candidates, inserts = merge.split(incoming)
        changed = select_rows_to_upsert(
            update_candidates, merge.matched, TWEET_KEY, TWEETS
        ).unionByName(inserts)
        return merge.upsert(silver.enrich_tweets(changed, rules, to_store=True), notes)


def merge_sales(
    table: Table,
    bronze: DataFrame,
    notes: CommitMetadata,
    built_from: DataFrame | None = None,
    keep_as_sent: bool = True,
) -> TableVersion:
    """Merge bronze order lines into a silver table, writing only new or changed rows.

    ``built_from`` is the bronze source of the existing lines. It is read only to break ties with incoming rows.
    """
    with (
        materialised(silver.deduplicate_sales(bronze), "sales-batch") as incoming,
        merging(table, incoming, SALES_KEY) as merge,
    ):
        if merge.has_matches:
            update_candidates, inserts = merge.split(incoming)
            existing = _restore_bronze_rows(
                merge.matched, update_candidates, built_from
            )
            incoming = select_rows_to_upsert(
                update_candidates, existing, SALES_KEY, SALES
            ).unionByName(inserts)
        lines = silver.enrich_sales(
            incoming.withColumn("_sent", F.struct(*_RETYPED_COLUMNS))
        )
        return merge.upsert(
            (
                lines.withColumn(RAW_VALUES_COLUMN, F.col("_sent"))
                if keep_as_sent
                else lines
            ).drop("_sent"),
            notes,
        )


def _restore_bronze_rows(
    existing: DataFrame, incoming: DataFrame, built_from: DataFrame | None
) -> DataFrame:
    """Convert silver lines back to bronze rows, casting the typed values where the raw ones are unavailable."""
    restored_columns = {
        name: F.col(name).cast(SALES.bronze_schema[name].dataType)
        for name in _RETYPED_COLUMNS
    }
    without_raw_values = existing
    if RAW_VALUES_COLUMN in existing.columns:
        restored_columns = {
            name: F.coalesce(F.col(RAW_VALUES_COLUMN)[name], fallback)
            for name, fallback in restored_columns.items()
        }
        without_raw_values = existing.filter(F.isnull(RAW_VALUES_COLUMN))
    lines = existing.withColumns(restored_columns).select(*SALES.bronze_schema.names)
    if built_from is None:
        return lines

    join_keys = [*SALES_KEY, "kafka_timestamp"]
    tied_keys = null_safe_join(
        without_raw_values.select(*join_keys),
        incoming.select(*join_keys),
        join_keys,
        "semi",
    )
    if tied_keys.isEmpty():
        return lines
    originals = silver.deduplicate_sales(
        null_safe_join(built_from, tied_keys, join_keys, "semi")
    )
    row_struct = F.struct(*lines.columns)
    joined = null_safe_join(
        lines,
        originals.select(*SALES_KEY, row_struct.alias("_original")),
        SALES_KEY,
        "left",
    )
    return joined.select(F.coalesce("_original", row_struct).alias("_line")).select(
        "_line.*"
    )
