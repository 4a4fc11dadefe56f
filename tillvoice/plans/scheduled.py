"""Scheduler entry points: a full rebuild from the topics and an incremental update."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers import gold, silver
from tillvoice.plans import load
from tillvoice.plans.build import (
    BRONZE_VERSION_KEY,
    BUILT_TABLES,
    GOLD_TABLES,
    SILVER_TABLES,
    LakeBuild,
    commit_all,
)
from tillvoice.plans.merges import merge_sales, merge_tweets
from tillvoice.schemas import FEEDS, SALES, Feed
from tillvoice.session import run_concurrently
from tillvoice.sources.catalog import DEFAULT_DATABASE, register_gold
from tillvoice.sources.lake import Lake
from tillvoice.sources.topics import get_max_offsets, filter_through_offsets

log = logging.getLogger(__name__)

ALL_TABLES = (*(f"bronze.{name}" for name in FEEDS), *BUILT_TABLES)
_TWEET_ONLY_GOLD_TABLES = ("gold.product_complaints", "gold.tweets_detail")


def rebuild_lake(
    topics: Mapping[str, DataFrame],
    lake: Lake,
    database: str = DEFAULT_DATABASE,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> dict[str, str]:
    """Overwrite all eight tables, in the lake's table format, and register gold.

    Returns each table's location, which any reader of that format can open directly. ``update_lake`` can continue
    incrementally from the result.
    """

    def reload_bronze(feed: Feed) -> None:
        end_offsets = get_max_offsets(topics[feed.name])
        load.load_topic(
            filter_through_offsets(topics[feed.name], end_offsets),
            feed,
            lake,
            load.build_offset_metadata(end_offsets),
        )

    run_concurrently(lake.spark, reload_bronze, FEEDS.values())
    LakeBuild(lake, rules=rules).run()
    register_gold(lake, database)
    return {name: lake.table(name).committed().location for name in ALL_TABLES}


def update_lake(
    topics: Mapping[str, DataFrame],
    lake: Lake,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> list[str]:
    """Carry the messages beyond the stored offsets through to gold, and return the tables that changed.

    Afterwards silver and gold are what a rebuild from bronze would make them. Each table notes, in the commit that
    changes it, how far it has followed the layer before. So a run that stopped anywhere is simply started again,
    and one without new messages writes nothing.
    """
    initial_versions = {name: lake.table(name).current().number for name in ALL_TABLES}

    def update_feed(feed: Feed) -> None:
        load.load_new_messages(topics[feed.name], feed, lake)
        _update_silver(lake, feed, rules)

    run_concurrently(lake.spark, update_feed, FEEDS.values())
    _update_gold(lake)
    changed = [
        name
        for name, version in initial_versions.items()
        if lake.table(name).current().number != version
    ]
    log.info("changed tables: %s", ", ".join(changed) or "none")
    return changed


def _update_silver(lake: Lake, feed: Feed, rules: KeywordRules) -> None:
    bronze = load.get_bronze_table(lake, feed).committed()
    silver_table = lake.table(f"silver.{feed.name}")
    last_processed = silver_table.current().notes.get(BRONZE_VERSION_KEY)
    if last_processed == bronze.number:
        return
    base_version = bronze.table.version(last_processed) if last_processed else None
    changes = base_version and bronze.changes_since(base_version)
    metadata = {BRONZE_VERSION_KEY: bronze.number}
    if not changes:
        # Full rebuild: silver is new, or was not built from an ancestor of the current bronze version.
        bronze_df = bronze.read()
        silver_table.overwrite(
            (
                silver.clean_sales(bronze_df)
                if feed is SALES
                else silver.clean_tweets(bronze_df, rules)
            ),
            metadata,
        )
    elif feed is SALES:
        merge_sales(
            silver_table,
            changes.added,
            metadata,
            built_from=base_version.read(),
            keep_as_sent=False,
        )
    else:
        merge_tweets(silver_table, changes.added, metadata, rules)


def _update_gold(lake: Lake) -> None:
    sales, tweets = (lake.table(name).committed() for name in SILVER_TABLES)
    current_versions = {name: lake.table(name).current() for name in GOLD_TABLES}

    def get_source_versions(name: str) -> dict[str, int]:
        sales_metadata = (
            {} if name in _TWEET_ONLY_GOLD_TABLES else {"sales_version": sales.number}
        )
        return {"tweets_version": tweets.number, **sales_metadata}

    stale = [
        name
        for name in GOLD_TABLES
        if not get_source_versions(name).items() <= current_versions[name].notes.items()
    ]
    with gold.GoldTables(sales.read(), tweets.read()).prepared_for(stale) as tables:
        staged = run_concurrently(
            lake.spark,
            lambda name: current_versions[name].stage(
                tables.compute(name), get_source_versions(name)
            ),
            stale,
        )
    commit_all(staged)
    for name in current_versions.keys() - stale:
        current_versions[name].show_in_catalog()
