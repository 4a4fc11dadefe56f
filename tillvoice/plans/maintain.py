"""Incremental updates and backfills of silver and gold tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers import gold, silver
from tillvoice.layers.labels import has_known_product
from tillvoice.layers.silver import SALES_KEY
from tillvoice.operators.dedup import deduplicate_by_max
from tillvoice.operators.distinct_counts import MAX_CHANGES, with_distinct_count_delta
from tillvoice.operators.frames import any_of, null_safe_join
from tillvoice.plans.merges import merge_tweets
from tillvoice.sources.lake import Lake, CommitMetadata
from tillvoice.sources.merge import merging
from tillvoice.sources.scratch import materialise, materialised


def upsert_sales(
    bronze: DataFrame, lake: Lake, metadata: CommitMetadata | None = None
) -> DataFrame:
    """Upsert bronze order lines into silver sales in one commit, and return the ``merge_action`` per batch key.

    A line is 'inserted' if its key is new and 'updated' if its message is strictly later than the stored
    line's; otherwise the stored line is 'kept'. Replaying the same batch therefore writes no rows.
    """
    action = (
        F.when(F.col("stored_at").isNull(), "inserted")
        .when(F.col("kafka_timestamp") > F.col("stored_at"), "updated")
        .otherwise("kept")
    )
    with (
        materialised(silver.clean_sales(bronze), "sales-batch") as batch,
        merging(lake.table("silver.sales"), batch, SALES_KEY) as merge,
    ):
        existing_timestamps = merge.matched.select(
            *SALES_KEY, F.col("kafka_timestamp").alias("stored_at")
        )
        classified = null_safe_join(
            batch, existing_timestamps, SALES_KEY, "left"
        ).withColumn("merge_action", action)
        merge.upsert(
            classified.filter(F.col("merge_action") != "kept").drop(
                "stored_at", "merge_action"
            ),
            metadata,
        )
        return materialise(
            classified.select(*SALES_KEY, "merge_action"), "merge-actions"
        )


def is_in_months(months: Collection[tuple[int, int]]) -> Column:
    """Return a predicate for silver lines in any of the (year, month) pairs; false if the order date is null."""
    year = F.col("order_year")
    month = F.col("order_month")
    return any_of(
        year.eqNullSafe(year_month[0]) & month.eqNullSafe(year_month[1])
        for year_month in months
    )


def backfill_months(
    bronze: DataFrame, lake: Lake, months: Collection[tuple[int, int]]
) -> None:
    """Overwrite the given (year, month) partitions of silver sales with what a full rebuild would produce.

    Other partitions are untouched. A correction may move a line into or out of a month, so deduplication must
    consider every row of a key. Rows from different months always differ by order_date, so later tie-breakers
    are irrelevant: that step reads only five columns, and only rows in the target months are read in full.
    """
    in_target_months = any_of(
        F.col("order_date").startswith(f"{year:04d}-{month:02d}")
        for year, month in months
    )
    candidates = bronze.filter(silver.is_valid_sale()).select(
        *SALES_KEY, "kafka_timestamp", "row_id", "order_date"
    )
    target_keys = (
        deduplicate_by_max(candidates, SALES_KEY)
        .filter(in_target_months)
        .select(*SALES_KEY)
    )
    rebuilt = null_safe_join(
        silver.clean_sales(bronze.filter(in_target_months)),
        target_keys,
        SALES_KEY,
        "semi",
    )
    lake.table("silver.sales").replace_partitions(rebuilt, is_in_months(months))


def rebuild_product_complaints(lake: Lake) -> None:
    """Fully recompute the gold table from silver, recording the silver version it was built from."""
    tweets = lake.table("silver.tweets").committed()
    rebuilt = gold.product_complaints(tweets.read())
    lake.table("gold.product_complaints").overwrite(
        rebuilt, {"tweets_version": tweets.number}
    )


def refresh_product_complaints(
    bronze: DataFrame,
    lake: Lake,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
    metadata: CommitMetadata | None = None,
    max_changed: int = MAX_CHANGES,
) -> None:
    """Merge new and edited tweets into silver, and incrementally update the gold counts from the changes.

    Falls back to a full gold rebuild if more than ``max_changed`` tweets have changed or silver was overwritten.
    """
    silver_version = merge_tweets(
        lake.table("silver.tweets"), bronze, metadata or {}, rules
    )
    gold_version = lake.table("gold.product_complaints").current()
    last_processed = gold_version.notes.get("tweets_version")
    if last_processed == silver_version.number:
        return
    base_version = (
        silver_version.table.version(last_processed) if last_processed else None
    )
    changes = base_version and silver_version.changes_since(base_version)
    if not changes or changes.added.count() > max_changed:
        rebuild_product_complaints(lake)
        return
    counts_with_deltas = gold_version.read().unionByName(
        _compute_count_deltas(base_version.read(), changes.removed, changes.added)
    )
    refreshed = counts_with_deltas.groupBy(*gold.CATEGORY_KEY).agg(
        F.sum("total_complaints").alias("total_complaints"),
        F.sum("unique_customers").alias("unique_customers"),
    )
    gold_version.stage(
        refreshed.filter("total_complaints > 0"),
        {"tweets_version": silver_version.number},
    ).commit()


def _compute_count_deltas(
    base: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Compute the gold count deltas, per category key and author, for tweets removed from and added to ``base``."""
    grain = [*gold.CATEGORY_KEY, "author_id"]
    signed = removed.select(*grain, F.lit(-1).alias("sign")).union(
        added.select(*grain, F.lit(1))
    )
    complaint_deltas = (
        signed.filter(has_known_product())
        .groupBy(*grain)
        .agg(F.sum("sign").alias("total_complaints"))
    )
    deltas = with_distinct_count_delta(
        complaint_deltas,
        base,
        gold.CATEGORY_KEY,
        "author_id",
        "total_complaints",
        "unique_customers",
    )
    return deltas.drop("author_id")
