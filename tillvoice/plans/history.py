"""SCD Type 2 history of order lines: every version with its validity interval, so past reports can be reproduced.

Two tables are maintained. ``MESSAGES_TABLE`` holds one message per line and message timestamp. It includes unchanged
resends, because a late message can precede one and turn it into a change. ``VERSIONS_TABLE`` is derived from it and
recomputed only for the lines in a batch. A line with a single message needs neither tie-breaking nor change
detection, so such lines are identified once for both tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.layers import silver
from tillvoice.layers.silver import SALES_KEY
from tillvoice.operators.dedup import deduplicate_by_max, split_duplicate_candidates
from tillvoice.operators.frames import union_by_name
from tillvoice.operators.time_windows import detect_state_changes
from tillvoice.plans.merges import select_rows_to_upsert
from tillvoice.schemas import ORDER_FIELDS, SALES
from tillvoice.sources.lake import Lake, CommitMetadata
from tillvoice.sources.merge import merging
from tillvoice.sources.scratch import materialised

MESSAGES_TABLE = "history.sales_messages"
VERSIONS_TABLE = "history.sales"

_LINE_TIME_KEY = (*SALES_KEY, "kafka_timestamp")


def update_sales_history(
    bronze: DataFrame, lake: Lake, metadata: CommitMetadata | None = None
) -> None:
    """Merge bronze order lines into the history, ordered by message timestamp.

    The update is idempotent, so an interrupted run is completed by rerunning it with the same rows.
    The initial load scans its input more than once, so that input should come from stored tables.
    """
    messages_table = lake.table(MESSAGES_TABLE)
    versions_table = lake.table(VERSIONS_TABLE)
    if not messages_table.current().number:
        repeated, unique = split_duplicate_candidates(
            _filter_sales_messages(bronze), SALES_KEY
        )
        with (
            materialised(repeated, "resent-lines") as resent,
            materialised(
                _resolve_timestamp_ties(resent), "line-messages"
            ) as deduplicated,
        ):
            messages_table.overwrite(unique.unionByName(deduplicated))
            versions_table.overwrite(
                _build_single_message_versions(unique).unionByName(
                    build_line_versions(deduplicated, are_resent=True)
                ),
                metadata,
            )
        return

    with (
        materialised(_filter_sales_messages(bronze), "history-messages") as batch,
        merging(
            messages_table, batch, _LINE_TIME_KEY, match_by=SALES_KEY
        ) as messages_merge,
    ):
        # Every matched message shares its line key with a batch message, so all unique rows belong to new lines.
        repeated, unique = split_duplicate_candidates(
            batch.unionByName(messages_merge.matched), SALES_KEY
        )
        with materialised(
            deduplicate_messages(repeated), "line-messages"
        ) as deduplicated:
            update_candidates, inserts = messages_merge.split(deduplicated)
            messages_merge.upsert(
                union_by_name(
                    [
                        select_rows_to_upsert(
                            update_candidates,
                            messages_merge.matched,
                            _LINE_TIME_KEY,
                            SALES,
                        ),
                        inserts,
                        unique,
                    ]
                )
            )
            with messages_merge.followed_by(
                versions_table, [*SALES_KEY, "version_number"], SALES_KEY
            ) as versions_merge:
                versions_merge.replace_with(
                    build_line_versions(deduplicated, are_resent=True),
                    metadata,
                    unmatched=_build_single_message_versions(unique),
                )


def deduplicate_messages(bronze: DataFrame) -> DataFrame:
    """Return one bronze row per order line and message timestamp, using silver's tie-breaking rules."""
    return deduplicate_by_max(_filter_sales_messages(bronze), _LINE_TIME_KEY)


def _filter_sales_messages(bronze: DataFrame) -> DataFrame:
    return bronze.select(*SALES.bronze_schema.names).filter(silver.is_valid_sale())


def _resolve_timestamp_ties(messages: DataFrame) -> DataFrame:
    """Apply ``deduplicate_messages`` to rows that are cheap to rescan, shuffling only those that may tie."""
    tie_candidates, unique = split_duplicate_candidates(messages, _LINE_TIME_KEY)
    return unique.unionByName(deduplicate_messages(tie_candidates))


def build_line_versions(messages: DataFrame, are_resent: bool = False) -> DataFrame:
    """Build one row per order line change, with silver types, from stored ``deduplicate_messages`` output.

    Set ``are_resent`` to skip the scan for lines with a single message.
    """
    return _to_version_rows(
        detect_state_changes(
            _to_line_states(messages), SALES_KEY, "valid_from", keys_repeat=are_resent
        )
    )


def _build_single_message_versions(messages: DataFrame) -> DataFrame:
    """Build the same rows as ``build_line_versions`` for lines that have exactly one message."""
    null_timestamp = F.lit(None).cast(messages.schema["kafka_timestamp"].dataType)
    return _to_version_rows(
        _to_line_states(messages).withColumns(
            {"number": F.lit(1), "until": null_timestamp}
        )
    )


def _to_line_states(messages: DataFrame) -> DataFrame:
    return silver.enrich_sales(messages).select(
        *ORDER_FIELDS, F.col("kafka_timestamp").alias("valid_from")
    )


def _to_version_rows(changes: DataFrame) -> DataFrame:
    return changes.select(
        *ORDER_FIELDS,
        F.col("number").cast("int").alias("version_number"),
        "valid_from",
        F.col("until").alias("valid_to"),
        F.isnull("until").alias("is_current"),
    )


def read_lines_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the order lines, reflecting all messages up to and including ``as_of``."""
    not_superseded = F.col("is_current") | (F.col("valid_to") > as_of)
    return lake.read(VERSIONS_TABLE).filter(
        (F.col("valid_from") <= as_of) & not_superseded
    )
