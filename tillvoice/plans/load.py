"""Full and incremental loads of topics into bronze."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.layers.bronze import decode
from tillvoice.operators.frames import union_by_name
from tillvoice.reports.topics import find_invalid_messages
from tillvoice.schemas import FEEDS, POSITION_COLUMNS, Feed
from tillvoice.sources.lake import Lake, CommitMetadata, Table
from tillvoice.sources.scratch import materialised
from tillvoice.sources.topics import (
    Offsets,
    Topic,
    get_max_offsets,
    filter_after_offsets,
)

log = logging.getLogger(__name__)


def get_bronze_table(lake: Lake, feed: Feed) -> Table:
    return lake.table(f"bronze.{feed.name}")


def load_topic(
    messages: DataFrame, feed: Feed, lake: Lake, metadata: CommitMetadata | None = None
) -> int:
    """Overwrite a bronze table with the decoded messages, and return the committed row count.

    Columns found only in the previous version are kept as nulls, so existing readers keep working.
    """
    committed = get_bronze_table(lake, feed).overwrite(
        decode(messages, feed), metadata, merge_schema=True
    )
    row_count = committed.read().count()
    log.info("bronze.%s now has %d rows", feed.name, row_count)
    return row_count


def load_topics(topics: Mapping[str, DataFrame], lake: Lake) -> dict[str, int]:
    """Load each feed's messages sequentially. A failure aborts the run but leaves every table readable."""
    return {
        name: load_topic(messages, FEEDS[name], lake)
        for name, messages in topics.items()
    }


def bootstrap_bronze(df: DataFrame, feed: Feed, lake: Lake) -> None:
    """Seed bronze with rows that predate the topic's earliest message, for ``load_new_messages`` to append to."""
    get_bronze_table(lake, feed).overwrite(df, build_offset_metadata({}))


def build_offset_metadata(offsets: Offsets) -> CommitMetadata:
    return {
        "offsets": [
            [partition, offset] for partition, offset in sorted(offsets.items())
        ]
    }


def get_committed_offsets(lake: Lake, feed: Feed) -> dict[int, int]:
    """Return the last offset per partition committed by ``load_new_messages``."""
    return dict(get_bronze_table(lake, feed).current().notes.get("offsets", ()))


def load_new_messages(messages: DataFrame, feed: Feed, lake: Lake) -> dict[int, int]:
    """Append the messages beyond the stored offsets, and return the offsets now reached.

    Rows keep their position and the number of the ``load_run`` that added them. The offsets are read
    from the rows just written and committed with them, so no stop can part the two.
    """
    current = get_bronze_table(lake, feed).current()
    if current.number and "offsets" not in current.notes:
        raise ValueError(
            f"bronze.{feed.name} was loaded without offsets, so appending would repeat its rows"
        )
    offsets = dict(current.notes.get("offsets", ()))
    load_run = current.notes.get("load_run", 0) + 1
    new_messages = filter_after_offsets(messages, offsets)
    if current.number and new_messages.isEmpty():
        return offsets
    staged = current.amend(
        decode(new_messages, feed, keep=POSITION_COLUMNS).withColumn(
            "load_run", F.lit(load_run)
        )
    )
    offsets |= get_max_offsets(staged.read_added())
    replace(
        staged,
        notes={**current.notes, **build_offset_metadata(offsets), "load_run": load_run},
    ).commit()
    return offsets


@contextmanager
def unread_by(
    table: Table, topic: Topic, feed: Feed
) -> Iterator[tuple[DataFrame, CommitMetadata]]:
    """Yield the bronze rows after a table's offsets and the metadata to commit, for tables loaded directly from a topic."""
    offsets = dict(table.current().notes.get("offsets", ()))
    with materialised(
        decode(topic.read(offsets), feed, keep=POSITION_COLUMNS), "unread-messages"
    ) as new_rows:
        yield new_rows, build_offset_metadata(offsets | get_max_offsets(new_rows))


def quarantine_messages(topics: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Quarantine and return the messages that cannot be fully decoded, with their raw bytes and topic position."""
    invalid_messages = union_by_name(
        find_invalid_messages(messages, FEEDS[name])
        for name, messages in topics.items()
    )
    return lake.table("quarantine.messages").overwrite(invalid_messages).read()
