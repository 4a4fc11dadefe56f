"""Rolling counts, sessionization and change detection, bucketed by time to bound the work per task on skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.dedup import split_duplicate_candidates
from tillvoice.operators.frames import null_safe_join
from tillvoice.sources.scratch import materialise

MICROSECOND = timedelta(microseconds=1)


def with_rolling_count(
    events: DataFrame, key: str, time_col: str, weight_col: str, window_size: timedelta
) -> DataFrame:
    """Add ``trailing``: the sum of the key's event weights over the window ending at each event.

    The window includes its end and excludes its start; ``trailing`` is 0 for a null timestamp. Time is split
    into blocks of ``window_size``, and each event is copied into the next block, where it expires. A running
    sum within each block then gives the result, so no task processes more than two windows of any key.
    """
    window_micros = window_size // MICROSECOND
    event_micros = F.unix_micros(time_col)
    block_offset = F.pmod(event_micros, F.lit(window_micros))
    exploded = events.withColumn("_echo", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_block": event_micros
            - block_offset
            + F.col("_echo").cast("long") * window_micros,
            "_into": block_offset,
        }
    )
    block_window = Window.partitionBy(key, "_block")
    is_copy = F.col("_echo") == 1
    previous_block_total = F.sum(F.col(weight_col) * F.col("_echo")).over(block_window)
    running_delta = F.sum(
        F.when(is_copy, -F.col(weight_col)).otherwise(F.col(weight_col))
    ).over(block_window.orderBy("_into"))
    trailing = F.when(
        F.col(time_col).isNotNull(), previous_block_total + running_delta
    ).otherwise(0)
    return (
        exploded.withColumn("trailing", trailing)
        .filter(~is_copy)
        .drop("_echo", "_block", "_into")
    )


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (first_time to last_time) that are at most ``gap`` apart, summing the ``sums`` columns.

    An interval may be a single event or an existing session, so the result can be merged again with new
    events. Intervals that start in the same slot of length ``gap`` always share a session and are pre-aggregated
    before the shuffle, leaving at most one row per key and slot regardless of the number of events.
    """
    gap_micros = gap // MICROSECOND
    start = F.unix_micros("first_time")
    end = F.unix_micros("last_time")
    aggregations = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    slots = intervals.groupBy(
        key, (start - F.pmod(start, F.lit(gap_micros))).alias("_slot")
    ).agg(*aggregations)

    key_window = Window.partitionBy(key).orderBy("_slot")
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("_is_new", start - previous_max_end > gap_micros)
        .withColumn("_session", F.count_if("_is_new").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def detect_state_changes(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: timedelta = timedelta(days=1),
    keys_repeat: bool = False,
) -> DataFrame:
    """Return the rows that differ from their key's previous row, ignoring ``time_col`` and treating nulls as equal.

    Adds ``number``, starting at 1, and ``until``, the time of the key's next change. Expects one row per key and
    timestamp. Changes are detected within time blocks, and only the first and last change of each block are
    compared across blocks. A key with a single row always counts as its first change, whatever the timestamp.

    ``states`` is scanned more than once, so it should come from stored tables. Set ``keys_repeat`` when nearly all
    keys have several rows: the input is scanned once and single-row keys are not split off. The result is the same.
    """
    repeated, unique = (
        (states, states.filter(F.lit(False)))
        if keys_repeat
        else split_duplicate_candidates(states, keys)
    )
    state_columns = states.drop(time_col).columns
    state = F.col("_state")
    block_number = F.floor(F.unix_seconds(time_col) / block_size.total_seconds())
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    changes = (
        # Build the struct before the windows so the columns are not shuffled both individually and inside it.
        repeated.select(
            *keys,
            time_col,
            F.struct(*state_columns).alias("_state"),
            block_number.alias("_block")
        )
        .withColumn("_same", F.lag(state).over(block_window).eqNullSafe(state))
        .filter(~F.col("_same"))
        .withColumns(
            {
                "_place": F.row_number().over(block_window),
                "until": F.lead(time_col).over(block_window),
            }
        )
    )
    # Drop the block number so both uses of the boundary rows read the same columns and reuse one shuffle.
    changes = materialise(changes.drop("_same", "_block"), "block-changes")

    is_first = F.col("_place") == 1
    is_last = F.isnull("until")
    is_continuation = F.col("_carries_on")
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_rows = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_change_count = F.zeroifnull(
        F.sum(F.when(is_last, F.col("_place"))).over(preceding_rows)
    )
    number_offset = prior_change_count - F.count_if(is_continuation).over(key_window)
    first_change_time = F.when(is_continuation, F.col("until")).when(
        is_first, F.col(time_col)
    )
    boundary_rows = (
        changes.filter(is_first | is_last)
        .withColumn(
            "_carries_on", is_first & F.lag(state).over(key_window).eqNullSafe(state)
        )
        .withColumn("_before", number_offset)
    )
    boundary_changes = boundary_rows.withColumn(
        "until", F.coalesce("until", F.min(first_change_time).over(following_rows))
    ).filter(~is_continuation)
    block_offsets = boundary_rows.filter(F.col("_place") > 2).select(
        *keys, block_number.alias("_block"), "_before"
    )
    interior_rows = changes.filter(~is_first & ~is_last).withColumn(
        "_block", block_number
    )
    interior_changes = null_safe_join(
        interior_rows, block_offsets, [*keys, "_block"]
    ).drop("_block")
    numbered = interior_changes.unionByName(
        boundary_changes.drop("_carries_on")
    ).select(
        "_state.*",
        time_col,
        (F.col("_before") + F.col("_place")).alias("number"),
        "until",
    )
    null_timestamp = F.lit(None).cast(states.schema[time_col].dataType)
    return unique.withColumns(
        {"number": F.lit(1).cast("long"), "until": null_timestamp}
    ).unionByName(numbered)
