"""Substring deduplication: remove passages that occur more than once in a corpus, using seed-and-extend.

1. Winnowing selects an anchor in every window of ``min_words`` words: the n-gram of ``anchor_words`` words with the
   minimum hash. The choice depends only on the window's words, so identical windows have the same anchor at the
   same position, while only about one position in twelve is an anchor.
2. Documents are joined on their anchors. An anchor that occurs more than once is a seed.
3. The occurrences of a seed are extended word by word to the left and right while any two still match. Matches of
   at least ``min_words`` are kept. Words are compared rather than hashes, and pairs are never enumerated.
4. Overlapping matches within a document are merged into maximal repeats.

A very frequent seed is salted into chunks that are extended independently. Each chunk also emits each of its
distinct windows once, so that a window whose only duplicate is in another chunk is still found. Salting cannot
separate identical rows, so when they would overflow a chunk, only two copies are searched.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.batches import (
    ColumnBatch,
    to_list_array,
    get_document_keys,
    flatten_list_array,
    hash_words,
    split_batches,
    join_words,
    map_batches,
    map_groups,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_words,
)
from tillvoice.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_key_and_text
from tillvoice.operators.frames import null_safe_join, union_by_name
from tillvoice.sources.scratch import materialise, materialised

_CONTEXT_BATCH_SIZE = 10_000
_ANCHOR_SCHEMA = f"{DOC_KEY_SCHEMA}, anchor long, occurrences int"
_SEED_SCHEMA = f"{DOC_KEY_SCHEMA}, anchor long, chunk int, salted boolean, start int, lead int, context string"
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, window binary"
_RESULT_SCHEMA = f"{DOC_KEY_SCHEMA}, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    chunk_occurrences: int = 512,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs elsewhere, in the same or another document.

    Returns ``DOC_KEY``, ``n_words``, ``n_removed``, ``repeats`` (the removed spans as zero-based, end-exclusive word
    positions) and ``kept_text`` (the remaining words, joined by spaces). All occurrences are removed, including the
    first, and matching is done on the original input. Occurrences may overlap. Identical rows count as duplicates
    of each other; nothing is removed from null, empty or short texts. ``anchor_words`` and ``chunk_occurrences``
    affect performance but never the result. Long texts are not truncated, null ids are treated like any other id,
    and extra columns are ignored. Empty input returns an empty result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    matcher = _WindowMatcher(min_words, anchor_words)
    texts = select_key_and_text(docs)
    capped_texts = _cap_duplicate_texts(texts, chunk_occurrences)
    seeds = _group_seeds_by_document(
        map_batches(capped_texts, matcher.list_anchors, _ANCHOR_SCHEMA),
        chunk_occurrences,
    )

    # Nothing is materialised after this point, so both joins can reuse a single shuffle of the texts.
    occurrences = map_batches(
        null_safe_join(capped_texts, seeds, DOC_KEY),
        matcher.cut_out_seeds,
        _SEED_SCHEMA,
    )
    matches = map_groups(occurrences, ["anchor", "chunk"], matcher.match, _MATCH_SCHEMA)
    is_extended = F.col("window").isNull()
    by_digest = Window.partitionBy("window", F.when(is_extended, F.xxhash64(*DOC_KEY)))
    spans = (
        matches.withColumn("reports", F.count("*").over(by_digest))
        .filter(is_extended | (F.col("reports") > 1))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return map_batches(
        null_safe_join(texts, spans, DOC_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _cap_duplicate_texts(texts: DataFrame, max_copies: int) -> DataFrame:
    """Reduce rows with more than ``max_copies`` copies to two copies, which yields the same duplicate spans."""
    counts = texts.groupBy(*DOC_KEY).count()
    hot_keys = materialise(counts.filter(F.col("count") > max_copies), "repeated-rows")
    if hot_keys.isEmpty():
        return texts
    deduplicated = materialise(
        null_safe_join(texts, hot_keys, DOC_KEY, "semi").distinct(), "stand-ins"
    )
    return union_by_name(
        [null_safe_join(texts, hot_keys, DOC_KEY, "anti"), deduplicated, deduplicated]
    )


def _group_seeds_by_document(anchors: DataFrame, chunk_occurrences: int) -> DataFrame:
    """Materialise each document's ``seeds``: its anchors that occur more than once, each with its salt chunk count."""
    with materialised(anchors, "anchors") as all_anchors:
        counts = (
            all_anchors.groupBy("anchor")
            .agg(F.sum("occurrences").alias("total"))
            .filter(F.col("total") > 1)
        )
        with materialised(counts, "shared-anchors") as shared_anchors:
            seed = F.struct(
                "anchor", F.ceil(F.col("total") / chunk_occurrences).alias("chunks")
            )
            by_document = all_anchors.join(shared_anchors, "anchor").groupBy(*DOC_KEY)
            return materialise(
                by_document.agg(F.collect_set(seed).alias("seeds")), "seeds"
            )


@dataclass(frozen=True)
class _Anchors:
    """Anchors in a batch of words. ``start`` and ``end`` span all windows that selected the anchor at ``place``."""

    hash: np.ndarray
    row: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _WindowMatcher:
    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words in a window on one side of its anchor."""
        return self.min_words - self.anchor_words

    def winnow(self, words: pa.Array, offsets: np.ndarray) -> _Anchors:
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.min_words + 1, 0)
        )
        word_hashes = np.pad(hash_words(words), (0, self.min_words))
        ngram_hashes = np.zeros(len(words) + self.reach, np.uint64)
        for shift in range(self.anchor_words):
            ngram_hashes = (
                ngram_hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[shift : shift + len(ngram_hashes)]
            )
        ngram_hashes = splitmix64(ngram_hashes)
        # Pack the position into the low 32 bits so that the minimum also gives the argmin, with ties going left.
        sort_keys = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = sort_keys[: len(words)].copy()
        for shift in range(1, self.reach + 1):
            np.minimum(min_keys, sort_keys[shift : shift + len(words)], out=min_keys)
        min_positions = (min_keys[window_starts] & np.uint64(0xFFFFFFFF)).astype(
            np.int64
        )
        first = np.flatnonzero(run_start_mask(min_positions))
        last = first + np.diff(first, append=len(min_positions)) - 1
        positions = min_positions[first]
        rows = np.searchsorted(offsets, positions, side="right") - 1
        return _Anchors(
            ngram_hashes[positions].view(np.int64),
            rows,
            positions,
            window_starts[first],
            window_starts[last] + self.min_words,
        )

    def list_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_batches(batches):
            anchors = self.winnow(*split_words(batch["text"]))
            order = np.lexsort((anchors.hash, anchors.row))
            rows = anchors.row[order]
            hashes = anchors.hash[order]
            first = np.flatnonzero(run_start_mask(rows) | run_start_mask(hashes))
            occurrences = np.diff(first, append=len(order))
            yield {
                **get_document_keys(batch, rows[first]),
                "anchor": hashes[first],
                "occurrences": occurrences,
            }

    def cut_out_seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Yield each seed occurrence with its ``context`` and ``lead``, the count of context words before the anchor."""
        for batch in split_batches(batches):
            words, offsets = split_words(batch["text"])
            anchors = self.winnow(words, offsets)
            seed_structs = batch["seeds"].flatten()
            seeds, first = np.unique(
                seed_structs.field("anchor").to_numpy(), return_index=True
            )
            chunks_per_seed = seed_structs.field("chunks").to_numpy()[first]
            doc_hashes = (
                batch["doc_id"].fill_null(0).to_numpy() ^ batch["text_hash"].to_numpy()
            ).view(np.uint64)
            occurrences = np.flatnonzero(np.isin(anchors.hash, seeds))
            # Emit in batches: contexts overlap, so for a repetitive text they total many times its size.
            for indices in np.array_split(
                occurrences, len(occurrences) // _CONTEXT_BATCH_SIZE + 1
            ):
                rows = anchors.row[indices]
                starts = anchors.start[indices]
                hashes = anchors.hash[indices]
                lengths = anchors.end[indices] - starts
                n_chunks = chunks_per_seed[np.searchsorted(seeds, hashes)]
                salt = splitmix64(
                    splitmix64(doc_hashes[rows])
                    + (starts - offsets[rows]).astype(np.uint64)
                )
                yield {
                    **get_document_keys(batch, rows),
                    "anchor": hashes,
                    "chunk": salt.view(np.int64) % n_chunks,
                    "salted": n_chunks > 1,
                    "start": starts - offsets[rows],
                    "lead": anchors.place[indices] - starts,
                    "context": join_words(
                        words.take(concat_ranges(starts, lengths)),
                        lengths_to_offsets(lengths),
                    ),
                }

    def match(self, seeds: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words, offsets = split_words(seeds["context"])
        start = seeds["start"].to_numpy()
        lead = seeds["lead"].to_numpy()
        lengths = np.diff(offsets)
        # One row of word ids per occurrence, aligned on the anchor. Padding is unique per row so it never matches.
        word_ids = np.repeat(
            -1 - np.arange(len(seeds), dtype=np.int32)[:, None],
            self.reach + self.min_words + 1,
            axis=1,
        )
        word_ids[
            offsets_to_row_indices(offsets), concat_ranges(self.reach - lead, lengths)
        ] = words.dictionary_encode().indices.to_numpy()
        left_extent, right_extent = self._extend(word_ids, seeds["anchor"].to_numpy())
        rows = np.flatnonzero(right_extent)
        yield {
            **get_document_keys(seeds, rows),
            "start": (start + lead - left_extent)[rows],
            "end": (start + lead + right_extent)[rows],
            "window": pa.nulls(len(rows), pa.binary()),
        }
        yield self._distinct_windows(seeds.filter(seeds["salted"]))

    def _extend(
        self, word_ids: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how many words each row's matches cover before the anchor and from the anchor onwards.

        Both are 0 for rows with no match of at least ``min_words``. Extending left one word at a time refines the
        rows into smaller groups that still match. Each group stays sorted by the suffix starting at the anchor, so
        a row's longest common prefix (LCP) is always shared with an adjacent row.
        """
        suffixes = np.ascontiguousarray(word_ids[:, self.reach :])
        rows = np.argsort(
            suffixes.view(f"S{suffixes.shape[1] * suffixes.itemsize}").ravel()
        )
        group_keys = anchors[rows]
        left_extent, right_extent = np.zeros((2, len(word_ids)), np.int64)
        for n_left in range(self.reach + 1):
            order = np.argsort(group_keys, kind="stable")
            rows = rows[order]
            is_group_start = run_start_mask(group_keys[order])
            non_first = np.flatnonzero(~is_group_start)
            neighbours = rows[non_first - 1], rows[non_first]
            lcp = (suffixes[neighbours[0]] == suffixes[neighbours[1]]).argmin(axis=1)
            is_match = n_left + lcp >= self.min_words
            for side in neighbours:
                left_extent[side[is_match]] = n_left
                right_extent[side[is_match]] = np.maximum(
                    right_extent[side[is_match]], lcp[is_match]
                )
            non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
            rows = rows[non_singleton]
            group_keys = (np.cumsum(is_group_start)[non_singleton] << 32) + word_ids[
                rows, self.reach - n_left - 1
            ]
        return left_extent, right_extent

    def _distinct_windows(self, seeds: pa.RecordBatch) -> ColumnBatch:
        """Return one occurrence of each distinct window in the contexts, with its 128-bit digest."""
        seeds = seeds.take(
            np.unique(
                seeds["context"].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )[1]
        )
        words, offsets = split_words(seeds["context"])
        n_windows = np.diff(offsets) - self.min_words + 1
        rows = offsets_to_row_indices(lengths_to_offsets(n_windows))
        shifts = concat_ranges(0, n_windows)
        lengths = np.full(len(rows), self.min_words)
        windows = join_words(
            words.take(concat_ranges(offsets[rows] + shifts, lengths)),
            lengths_to_offsets(lengths),
        )
        first = np.unique(
            windows.dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
        start = seeds["start"].to_numpy()[rows[first]] + shifts[first]
        digests = list(
            map(
                xxhash.xxh3_128_digest,
                windows.take(first).cast(pa.large_binary()).to_pylist(),
            )
        )
        return {
            **get_document_keys(seeds, rows[first]),
            "start": start,
            "end": start + self.min_words,
            "window": digests,
        }


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        spans, span_offsets = flatten_list_array(batch["spans"])
        rows = offsets_to_row_indices(span_offsets)
        starts, ends = (
            offsets[rows] + spans.field(name).to_numpy() for name in ("start", "end")
        )
        order = np.argsort(starts)
        rows, starts, ends = (
            rows[order],
            starts[order],
            np.maximum.accumulate(ends[order]),
        )
        is_repeat_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows, starts, ends = (
            rows[is_repeat_start],
            starts[is_repeat_start],
            ends[np.roll(is_repeat_start, -1)],
        )
        keep_mask = np.ones(len(words), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        kept_offsets = lengths_to_offsets(keep_mask)[offsets]
        bounds = [
            pa.array(bound - offsets[rows], pa.int32()) for bound in (starts, ends)
        ]
        repeats = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield {
            **get_document_keys(batch),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets) - np.diff(kept_offsets),
            "repeats": to_list_array(
                repeats, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            ),
            "kept_text": join_words(words.filter(keep_mask), kept_offsets),
        }
