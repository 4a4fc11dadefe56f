"""Count items in texts, such as words or byte n-grams, and sum lookup table values over each text's items."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import (
    ColumnBatch,
    to_list_array,
    get_document_keys,
    flatten_list_array,
    split_batches,
    map_batches,
    map_groups,
    reduce_rows,
    run_start_mask,
)
from tillvoice.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_key_and_text
from tillvoice.sources.scratch import materialise

# Maps an array of texts to a flat array of 64-bit integer items and each text's offsets into that array.
ItemExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_ITEMS = 1_000_000
_COUNTING_SLICE_BYTES = 4 << 20
# Approximate maximum number of occurrences per shard for items that are not broadcast.
_OCCURRENCES_PER_SHARD = 1_000_000
_MIN_SHARDS = 64
_LOOKUP_REQUEST_COLUMNS = ("slice", "shard", "items", "rows", "times")


def count_items(
    docs: DataFrame, extract_items: ItemExtractor, train_filter: Column
) -> DataFrame:
    """Materialise one row per ``item`` with its ``occurrences`` in all documents and ``count`` in the training set."""

    def compute_partial_counts(batches):
        for batch in split_batches(batches, _COUNTING_SLICE_BYTES):
            train_mask = batch["learn"].to_numpy(zero_copy_only=False)
            for is_train in np.unique(train_mask):
                items, _ = extract_items(batch["text"].filter(train_mask == is_train))
                items.sort()
                run_starts = np.flatnonzero(run_start_mask(items))
                items, occurrences = items[run_starts], np.diff(
                    run_starts, append=len(items)
                )
                yield {
                    "item": items,
                    "occurrences": occurrences,
                    "count": occurrences * is_train,
                }

    texts = select_key_and_text(
        docs, train_filter.eqNullSafe(True).alias("learn")
    ).select("text", "learn")
    partial_counts = map_batches(
        texts, compute_partial_counts, "item long, occurrences long, count long"
    )
    counts = partial_counts.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "count"))
    )
    return materialise(counts, "item-counts")


def sum_over_items(
    docs: DataFrame,
    extract_items: ItemExtractor,
    lookup_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return ``copies``, ``n_items`` and the sum of each of ``value_cols`` over the items of each ``DOC_KEY``.

    ``lookup_table`` must have a row for every ``item`` in the documents, with its ``occurrences``. Up to
    ``broadcast_items`` of the most frequent items are broadcast and looked up map-side, which covers nearly all
    occurrences and every hot key. The rest use a sharded lookup, with one request row per text slice and shard, so
    the broadcast limit does not affect the result.
    """
    is_frequent, rare_occurrences = _build_frequent_item_filter(
        lookup_table, broadcast_items
    )
    num_shards = max(_MIN_SHARDS, -(-rare_occurrences // _OCCURRENCES_PER_SHARD))
    frequent_items = (
        lookup_table.where(is_frequent).select("item", *value_cols).toArrow()
    )
    # A missing item gets index -1, which selects the appended zero.
    value_arrays = {
        name: np.append(frequent_items[name].to_numpy(), 0.0) for name in value_cols
    }
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (frequent_items["item"].to_numpy(), value_arrays)
    )

    def look_up_frequent_items(batches):
        item_index = pd.Index(broadcast_lookup.value[0])
        value_arrays = broadcast_lookup.value[1]
        for batch in split_batches(batches):
            items, offsets = extract_items(batch["text"])
            indices = item_index.get_indexer(items)
            sums = {
                name: reduce_rows(np.add, values[indices], offsets)
                for name, values in value_arrays.items()
            }
            subtotals = {
                **get_document_keys(batch),
                "row": batch["row"],
                "n_items": np.diff(offsets),
                **sums,
            }
            yield {
                **subtotals,
                **dict.fromkeys(_LOOKUP_REQUEST_COLUMNS, pa.nulls(len(batch))),
            }

            misses = np.flatnonzero(indices < 0)
            if len(misses):
                row_ids = batch["row"].to_numpy()[
                    np.searchsorted(offsets, misses, side="right") - 1
                ]
                requests = _build_lookup_requests(items[misses], row_ids, num_shards)
                yield {
                    **requests,
                    **dict.fromkeys(subtotals, pa.nulls(len(requests["shard"]))),
                }

    schema = (
        f"{DOC_KEY_SCHEMA}, row long, n_items long, {_build_schema_ddl(value_cols, 'double')}, "
        "slice long, shard long, items array<long>, rows array<long>, times array<long>"
    )
    # Materialising keeps the generated row IDs stable when downstream tasks are retried.
    docs_with_ids = select_key_and_text(
        docs, F.monotonically_increasing_id().alias("row")
    )
    partial_results = materialise(
        map_batches(docs_with_ids, look_up_frequent_items, schema), "item-subtotals"
    )
    subtotals = partial_results.dropna(subset="row").drop(*_LOOKUP_REQUEST_COLUMNS)
    rare_sums = _sum_rare_items(
        partial_results.dropna(subset="shard").select(*_LOOKUP_REQUEST_COLUMNS),
        lookup_table.where(~is_frequent),
        value_cols,
        num_shards,
    )
    joined = subtotals.join(
        rare_sums.select("row", F.struct(*value_cols).alias("rare")), "row", "left"
    )
    totals = [
        F.avg(F.col(name) + F.zeroifnull(F.col("rare")[name])).alias(name)
        for name in value_cols
    ]
    return joined.groupBy(*DOC_KEY).agg(
        F.count("*").alias("copies"), F.max("n_items").alias("n_items"), *totals
    )


def _build_lookup_requests(
    items: np.ndarray, row_ids: np.ndarray, num_shards: int
) -> ColumnBatch:
    """Build a slice's request to each shard: the ``items``, the ``rows`` containing them and their counts (``times``)."""
    order = np.lexsort((items, row_ids, _get_shard_id(items, num_shards)))
    items, row_ids = items[order], row_ids[order]
    run_starts = np.flatnonzero(run_start_mask(row_ids) | run_start_mask(items))
    request_columns = {
        "items": items[run_starts],
        "rows": row_ids[run_starts],
        "times": np.diff(run_starts, append=len(items)),
    }
    shard_ids = _get_shard_id(request_columns["items"], num_shards)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    list_columns = {
        name: to_list_array(column, np.append(shard_starts, len(shard_ids)))
        for name, column in request_columns.items()
    }
    # Any row ID from the slice can serve as the slice ID.
    return {
        "slice": np.full(len(shard_starts), row_ids[0]),
        "shard": shard_ids[shard_starts],
        **list_columns,
    }


def _sum_rare_items(
    requests: DataFrame,
    lookup_table: DataFrame,
    value_cols: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Resolve lookup requests by shard, then aggregate the responses by slice to get the sums for each ``row``."""

    def resolve_requests(batch):
        shard_entries = batch.filter(batch["item"].is_valid())
        shard_requests = batch.filter(batch["item"].is_null())
        (items, offsets), counts = (
            flatten_list_array(shard_requests["items"]),
            shard_requests["times"].flatten().to_numpy(),
        )
        indices = pd.Index(shard_entries["item"].to_numpy()).get_indexer(
            items.to_numpy()
        )
        weighted_values = {
            name: to_list_array(
                np.append(shard_entries[name].to_numpy(), 0.0)[indices] * counts,
                offsets,
            )
            for name in value_cols
        }
        yield {
            "slice": shard_requests["slice"],
            "rows": shard_requests["rows"],
            **weighted_values,
        }

    def sum_by_row(batch):
        row_ids, row_indices = np.unique(
            batch["rows"].flatten().to_numpy(), return_inverse=True
        )
        yield {
            "row": row_ids,
            **{
                name: np.bincount(row_indices, batch[name].flatten().to_numpy())
                for name in value_cols
            },
        }

    entries = lookup_table.select(
        _get_shard_id(F.col("item"), num_shards).alias("shard"), "item", *value_cols
    )
    # Use empty arrays rather than nulls, since long runs of null lists are slow to convert to Arrow.
    empty_arrays = dict.fromkeys(
        ("items", "rows", "times"), F.array().cast("array<long>")
    )
    combined = requests.unionByName(
        entries.withColumns(empty_arrays), allowMissingColumns=True
    )
    responses = map_groups(
        combined,
        ["shard"],
        resolve_requests,
        f"slice long, rows array<long>, {_build_schema_ddl(value_cols, 'array<double>')}",
    )
    return map_groups(
        responses,
        ["slice"],
        sum_by_row,
        f"row long, {_build_schema_ddl(value_cols, 'double')}",
    )


def _get_shard_id(items: np.ndarray | Column, num_shards: int) -> np.ndarray | Column:
    """Return each item's shard ID, reducing modulo a prime first so it depends on all bytes, not just the lowest."""
    mod = F.pmod if isinstance(items, Column) else np.mod
    return mod(items, 1_000_000_007) % num_shards


def _build_schema_ddl(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_frequent_item_filter(
    lookup_table: DataFrame, limit: int
) -> tuple[Column, int]:
    """Return a predicate matching at most ``limit`` of the most frequent items, and the total occurrences of the rest.

    The threshold comes from a histogram of at most 512 bins, which avoids sorting the table.
    """
    frequency_bin = F.floor(F.log2("occurrences") * 8)
    bins = sorted(
        lookup_table.groupBy(frequency_bin)
        .agg(F.count("*"), F.sum("occurrences"))
        .collect(),
        reverse=True,
    )
    cumulative_count = 0
    for index, (bin_id, item_count, _) in enumerate(bins):
        cumulative_count += item_count
        if cumulative_count > limit:
            return frequency_bin > bin_id, sum(
                occurrences for *_, occurrences in bins[index:]
            )
    return F.lit(True), 0
