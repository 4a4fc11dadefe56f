"""End-to-end pipeline from input CSV files to the catalog."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import union_by_name
from tillvoice.plans.build import BUILT_TABLES, LakeBuild
from tillvoice.plans.load import load_topic
from tillvoice.plans.publish import publish
from tillvoice.schemas import FEEDS, Feed
from tillvoice.session import run_concurrently
from tillvoice.sources.catalog import DEFAULT_DATABASE, register_gold
from tillvoice.sources.csv_files import read_csv, unpack_archive
from tillvoice.sources.lake import Lake
from tillvoice.sources.scratch import materialise
from tillvoice.sources.topics import FolderTopic

log = logging.getLogger(__name__)


def run_from_folder(
    folder: str, lake: Lake, database: str = DEFAULT_DATABASE
) -> dict[str, int]:
    """Run the full pipeline on the CSV files in ``<folder>/sales`` and ``<folder>/tweets``."""
    records = {
        name: read_csv(lake.spark, f"{folder}/{name}", feed)
        for name, feed in FEEDS.items()
    }
    return run_from_records(records, lake, database)


def run_from_archive(
    files: DataFrame, lake: Lake, database: str = DEFAULT_DATABASE
) -> dict[str, int]:
    """Run the full pipeline on the CSV files stored in an archive table."""
    records = run_concurrently(
        lake.spark,
        lambda feed: materialise(unpack_archive(files, feed), "records"),
        FEEDS.values(),
    )
    return run_from_records(dict(zip(FEEDS, records)), lake, database)


def run_from_records(
    records: Mapping[str, DataFrame], lake: Lake, database: str
) -> dict[str, int]:
    """Publish both feeds, rebuild bronze, silver and gold, and register gold. Return the row counts per layer.

    Each run publishes to its own topics, so a rerun produces the same tables.
    """
    run_id = uuid.uuid4().hex

    def ingest_feed(feed: Feed) -> dict[str, int]:
        topic = FolderTopic(lake.spark, lake.path(f"messages.{run_id}.{feed.topic}"))
        counts = publish(records[feed.name], feed, topic, lake, start_afresh=True)
        return {
            f"files.{feed.name}": counts.read,
            f"quarantine.{feed.name}": counts.faulty,
            f"messages.{feed.name}": counts.sent,
            f"bronze.{feed.name}": load_topic(topic.read(), feed, lake),
        }

    sales_counts, tweet_counts = run_concurrently(
        lake.spark, ingest_feed, FEEDS.values()
    )
    LakeBuild(lake, run_id).run()
    register_gold(lake, database)

    table_counts = union_by_name(
        lake.read(name).agg(F.lit(name).alias("table"), F.count("*"))
        for name in BUILT_TABLES
    )
    row_counts = sales_counts | tweet_counts | dict(table_counts.collect())
    log.info("rows per layer: %s", row_counts)
    return row_counts
