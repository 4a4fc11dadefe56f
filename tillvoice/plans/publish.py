"""Publish export tables and CSV files as topic messages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillvoice.layers import feeds
from tillvoice.schemas import SALES, Feed
from tillvoice.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    to_csv_records,
    read_csv,
    filter_well_formed,
)
from tillvoice.sources.lake import Lake, Table
from tillvoice.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedCounts:
    """Record counts by outcome for one input batch. ``skipped`` counts tweets not written by a customer."""

    read: int
    malformed: int
    rejected: int
    skipped: int
    sent: int

    @property
    def faulty(self) -> int:
        return self.malformed + self.rejected


def classify_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's ``outcome`` (malformed, rejected, skipped or sent) and its ``bad_fields``.

    ``df`` holds records from ``sources.csv_files``, or is an export table with the feed's CSV columns.
    """
    records = to_csv_records(df, feed)
    outcome = F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "malformed")
    if feed.name == SALES.name:
        validated = feeds.validate_sales(records)
        outcome = outcome.when(~feeds.is_valid_row(), "rejected")
        return validated.withColumn("outcome", outcome.otherwise("sent"))
    outcome = outcome.when(feeds.is_from_customer(), "sent").otherwise("skipped")
    return records.withColumns({"bad_fields": F.lit(""), "outcome": outcome})


def build_outgoing_messages(classified: DataFrame, feed: Feed) -> DataFrame:
    """Build messages from the records whose outcome is 'sent'."""
    cast_columns = feeds.type_sales if feed.name == SALES.name else feeds.type_tweets
    return feeds.to_messages(
        cast_columns(classified.filter(_has_outcome("sent"))), feed
    )


def select_invalid_records(classified: DataFrame, feed: Feed) -> DataFrame:
    """Return the malformed and rejected records with all columns and the failure reason, for repair and resending."""
    return classified.filter(_has_outcome("malformed", "rejected")).withColumns(
        {name: F.col(name).cast("string") for name in feed.csv_columns}
        | {"bad_fields": F.when(_has_outcome("rejected"), F.col("bad_fields"))}
    )


def get_quarantine_table(lake: Lake, feed: Feed) -> Table:
    return lake.table(f"quarantine.{feed.name}")


def quarantine_malformed(records: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Quarantine the records with the wrong number of fields, and return the rest."""
    reason_columns = {
        "bad_fields": F.lit(None).cast("string"),
        "outcome": F.lit("malformed"),
    }
    get_quarantine_table(lake, feed).append(
        records.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).withColumns(
            reason_columns
        )
    )
    return filter_well_formed(records)


def quarantine_invalid_records(df: DataFrame, feed: Feed, lake: Lake) -> FeedCounts:
    """Append a batch's invalid records to the quarantine table without publishing anything (a dry run)."""
    observation = Observation()
    get_quarantine_table(lake, feed).append(
        select_invalid_records(
            _observe_outcome_counts(classify_records(df, feed), observation), feed
        )
    )
    return _report_feed_counts(feed, observation)


def publish(
    df: DataFrame, feed: Feed, topic: Topic, lake: Lake, start_afresh: bool = False
) -> FeedCounts:
    """Publish one message per valid record, and append the invalid records to the quarantine table.

    With ``start_afresh`` the quarantine table is overwritten instead. Counts are collected while publishing,
    and the input is read a second time only if it contains invalid records.
    """
    classified = classify_records(df, feed)
    observation = Observation()
    topic.publish(
        build_outgoing_messages(_observe_outcome_counts(classified, observation), feed)
    )
    counts = _report_feed_counts(feed, observation)
    quarantine = get_quarantine_table(lake, feed)
    if start_afresh:
        quarantine.overwrite(
            select_invalid_records(
                classified if counts.faulty else classified.limit(0), feed
            )
        )
    elif counts.faulty:
        quarantine.append(select_invalid_records(classified, feed))
    return counts


def publish_csv(
    path: str,
    feed: Feed,
    topic: Topic,
    lake: Lake,
    multi_line: bool = True,
    repair: bool = False,
) -> FeedCounts:
    """Publish a CSV file or folder, matching columns by header name. ``repair`` first normalises sales number formats.

    Nothing is published from a file missing a declared column. The log and quarantine table name the file and column.
    """
    records = read_csv(lake.spark, path, feed, multi_line)
    return publish(
        feeds.repair_sales(records) if repair and feed.name == SALES.name else records,
        feed,
        topic,
        lake,
    )


def _has_outcome(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def _observe_outcome_counts(
    classified: DataFrame, observation: Observation
) -> DataFrame:
    outcome_counts = [
        F.count_if(_has_outcome(name)).alias(name)
        for name in ("malformed", "rejected", "skipped", "sent")
    ]
    return classified.observe(observation, F.count("*").alias("read"), *outcome_counts)


def _report_feed_counts(feed: Feed, observation: Observation) -> FeedCounts:
    counts = FeedCounts(**observation.get)
    log.info("%s feed: %s", feed.name, counts)
    return counts
