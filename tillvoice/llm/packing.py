"""Bin packing of document pieces into as few fixed-length sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards, which all get the same length distribution and are packed independently.
Best-fit decreasing gives the initial solution. A local search then swaps pieces between underfull sequences: a
single move, one for one, or two for one in either direction. Every swap adds to the fuller sequence, which increases
the sum of squared loads and concentrates free space in a few sequences until they are empty. When no improving swap
remains, full sequences exchange small pieces for larger ones of the same total length, and the search resumes with
the released small pieces.
"""

import heapq
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.llm.batches import lengths_to_offsets, offsets_to_row_indices
from tillvoice.llm.documents import explode_copies
from tillvoice.sources.scratch import materialise

# Piece lengths: those in one sequence (Bin), and those moved together in a swap (ItemGroup).
Bin = list[int]
ItemGroup = tuple[int, ...]
# (donor bin index, items taken from the donor, items given to the donor)
Swap = tuple[int, ItemGroup, ItemGroup]

# Maximum number of copies of a row that can go to the same shard without being salted.
_MAX_UNSALTED_DUPLICATES = 8


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 25_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any existing columns of those names.

    Each sequence is filled contiguously from offset 0, longest piece first. Ties are broken by row hash, so the
    result does not depend on partitioning. Duplicate rows are each packed. Raises ``ValueError`` if a length is
    null, below 1 or above ``capacity``. Each task holds one shard of about ``shard_pieces`` rows, even if rows are
    heavily duplicated. Empty input returns an empty result.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    hashed = materialise(
        wrapped.withColumn("hash", F.xxhash64(F.to_json("row"))), "pieces"
    )
    n_total, n_valid = hashed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_shards = max(1, math.ceil(n_total / shard_pieces))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("hash", "ascending")])
        bins = improve_packing(
            best_fit_decreasing(rows["length"].to_pylist(), capacity), capacity
        )
        lengths = np.array(
            [length for items in bins for length in sorted(items, reverse=True)]
        )
        bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
        bin_ids = offsets_to_row_indices(bin_offsets)
        starts = lengths_to_offsets(lengths)
        order = np.argsort(-lengths, kind="stable")
        sequence_ids = bin_ids * n_shards + rows["shard"][0].as_py()
        offsets = starts[:-1] - starts[bin_offsets[bin_ids]]
        return pa.table(
            {
                "row": rows["row"],
                "sequence_id": sequence_ids[order],
                "offset": offsets[order],
            }
        )

    sharded = _salt_duplicate_rows(hashed).withColumn(
        "shard", F.pmod("hash", F.lit(n_shards))
    )
    schema = (
        StructType([hashed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def _salt_duplicate_rows(hashed: DataFrame) -> DataFrame:
    """Salt the ``hash`` of heavily duplicated rows so that each copy gets a distinct value."""
    hot_keys = (
        hashed.groupBy("hash").count().filter(F.col("count") > _MAX_UNSALTED_DUPLICATES)
    )
    if hot_keys.isEmpty():
        return hashed
    hot_keys = materialise(hot_keys, "repeated-pieces")
    copy_counts = (
        hashed.join(hot_keys, "hash", "semi")
        .groupBy(*hashed.columns)
        .agg(F.count("*").alias("copies"))
    )
    salted = (
        explode_copies(copy_counts)
        .withColumn("hash", F.xxhash64("hash", "copy"))
        .drop("copy")
    )
    return hashed.join(hot_keys, "hash", "anti").unionByName(salted)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin with the least free space that fits it."""
    bins: list[Bin] = []
    bins_by_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(length)
        bins_by_space[free_space - length].append(items)
        space_mask |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items until no swap increases the sum of squared loads or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    while len(bins) > min_bins and (
        _fill_underfull_bins(bins, capacity) or _swap_with_full_bins(bins, capacity)
    ):
        bins = [items for items in bins if items]
    return bins


def _fill_underfull_bins(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from emptier bins. Return whether any swap was made."""
    candidates = _SwapCandidateIndex(bins, capacity)
    heap = _find_underfull_bins(bins, capacity)
    swapped = False
    while heap:
        negated_load, bin_id = heapq.heappop(heap)
        target = bins[bin_id]
        if -negated_load != sum(target) or not candidates.withdraw(bin_id):
            continue
        while swap := candidates.best_trade(target, capacity - sum(target)):
            donor_id = swap[0]
            candidates.settle(swap, target)
            heapq.heappush(heap, (-sum(bins[donor_id]), donor_id))
            swapped = True
    return swapped


def _swap_with_full_bins(bins: list[Bin], capacity: int) -> bool:
    """Try a load-preserving swap between each full bin and an underfull one. Return whether any swap was made."""
    candidates = _SwapCandidateIndex(bins, capacity)
    swapped = False
    for full_bin in (items for items in bins if sum(items) == capacity):
        if swap := candidates.even_trade(full_bin):
            candidates.settle(swap, full_bin)
            swapped = True
    return swapped


def _find_underfull_bins(bins: list[Bin], capacity: int) -> list[tuple[int, int]]:
    """Return ``(-load, bin index)`` for each bin with free space, fullest first."""
    return sorted(
        (-sum(items), bin_id)
        for bin_id, items in enumerate(bins)
        if sum(items) < capacity
    )


def _move_items(group: ItemGroup, source: Bin, target: Bin) -> None:
    for length in group:
        source.remove(length)
        target.append(length)


def _lots(items: Bin) -> tuple[dict[int, ItemGroup], dict[int, ItemGroup]]:
    """Return a bin's single items and item pairs, keyed by total length with one group per total."""
    counts = Counter(items)
    pairs = itertools.combinations_with_replacement(counts, 2)
    return {a: (a,) for a in counts}, {
        a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1
    }


class _LengthIndex:
    """Index of item groups by total length."""

    def __init__(self):
        self._lots: dict[int, dict[int, ItemGroup]] = defaultdict(dict)
        self._totals = 0

    def add(self, bin_id: int, groups: dict[int, ItemGroup]) -> None:
        for total, group in groups.items():
            self._lots[total][bin_id] = group
            self._totals |= 1 << total

    def remove(self, bin_id: int, groups: dict[int, ItemGroup]) -> None:
        for total in groups:
            del self._lots[total][bin_id]
            if not self._lots[total]:
                self._totals ^= 1 << total

    def largest_up_to(self, limit: int) -> int:
        return (self._totals & ((2 << limit) - 1)).bit_length() - 1

    def latest(self, total: int) -> tuple[int, ItemGroup]:
        """Return the bin most recently indexed under ``total``, which tends to be the emptiest, and its group."""
        return next(reversed(self._lots[total].items()))


class _SwapCandidateIndex:
    """Index of the item groups available in underfull bins, which avoids comparing bins pairwise."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins = bins
        self._singles = _LengthIndex()
        self._pairs = _LengthIndex()
        self._offers: dict[int, tuple[dict[int, ItemGroup], dict[int, ItemGroup]]] = {}
        for _, bin_id in _find_underfull_bins(bins, capacity):
            self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        singles, pairs = self._offers[bin_id] = _lots(self._bins[bin_id])
        self._singles.add(bin_id, singles)
        self._pairs.add(bin_id, pairs)

    def withdraw(self, bin_id: int) -> bool:
        """Remove a bin's item groups from the index. Return whether the bin was indexed."""
        if bin_id not in self._offers:
            return False
        singles, pairs = self._offers.pop(bin_id)
        self._singles.remove(bin_id, singles)
        self._pairs.remove(bin_id, pairs)
        return True

    def settle(self, swap: Swap, target: Bin) -> None:
        donor_id, incoming, outgoing = swap
        self.withdraw(donor_id)
        _move_items(incoming, self._bins[donor_id], target)
        _move_items(outgoing, target, self._bins[donor_id])
        if self._bins[donor_id]:
            self._offer(donor_id)

    def even_trade(self, target: Bin) -> Swap | None:
        """Find a load-preserving swap that leaves the donor bin with more items or more unevenly sized ones."""
        for total, outgoing in _lots(target)[1].items():
            if self._singles.largest_up_to(total) == total:
                return *self._singles.latest(total), outgoing
            if self._pairs.largest_up_to(total) == total and min(outgoing) < min(
                self._pairs.latest(total)[1]
            ):
                return *self._pairs.latest(total), outgoing
        return None

    def best_trade(self, target: Bin, free_space: int) -> Swap | None:
        """Find the swap that fills the most free space in the target bin."""
        singles, pairs = _lots(target)
        best_swap, best_gain = None, 0
        # Ties go to the first candidate: releasing small items gives later bins more options.
        for target_groups, donor_index in (
            (pairs, self._singles),
            (singles, self._singles),
            ({0: ()}, self._singles),
            (singles, self._pairs),
        ):
            for total, outgoing in target_groups.items():
                if best_gain == free_space:
                    return best_swap
                if (
                    gain := donor_index.largest_up_to(total + free_space) - total
                ) > best_gain:
                    best_swap = (*donor_index.latest(total + gain), outgoing)
                    best_gain = gain
        return best_swap
