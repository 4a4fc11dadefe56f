"""Near-duplicate detection on SimHash fingerprints, with pigeonring filtering.

The bits are split into m blocks arranged in a ring. If two fingerprints differ in at most t bits, there is a starting
block from which every chain of l consecutive blocks contains at most l * t / m differing bits (Qin and Xiao, 2018).
With m = 2t + 1 those thresholds are 0, 0, 1, 1, 2 and so on.

The join key enforces the first three thresholds: each fingerprint is indexed by three consecutive blocks, and probes
for an exact match and for matches with one bit of the third block cleared. That key is 39 bits wide at t = 2, compared
with 21 for a single pigeonhole block. The remaining thresholds prune candidates before the full Hamming distance check.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.components import connected_components
from tillvoice.llm.documents import (
    DOC_KEY,
    filter_documents,
    dedup_sort_key,
    explode_copies,
)
from tillvoice.llm.simhash import (
    FINGERPRINT_BITS,
    TILE_ENTRIES,
    bit_mask,
    join_on_buckets,
    split_bit_ranges,
    hamming_distance,
    equal_weight,
    fingerprints,
)
from tillvoice.sources.scratch import materialise

_JOINED_LINKS = 3


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``DOC_KEY``, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` for each row.

    Fingerprints within ``max_distance`` bits are joined by an edge. ``component_id`` is the smallest document ID in the
    connected component, and is null only if all its IDs are null. Only that document is ``kept``, and only one copy if
    it has duplicate rows. Null, empty and blank texts have fingerprint 0 and are matched like any other. Fingerprints
    are deduplicated before the search. Long texts are not truncated, extra columns are ignored, and empty input gives
    empty output.
    """
    doc_fingerprints = materialise(
        fingerprints(docs, shingle_words, equal_weight), "fingerprints"
    )
    components = connected_components(
        chain_links(doc_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = doc_fingerprints.join(components, "fingerprint", "left")
    members = materialise(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "component-members",
    )
    component_stats = members.groupBy("component").agg(
        F.min(dedup_sort_key()).alias("first"), F.sum("copies").alias("size")
    )
    duplicate_groups = materialise(
        component_stats.filter(F.col("size") > 1), "components"
    )
    canonical_key = F.coalesce("first", dedup_sort_key())
    return explode_copies(members.join(duplicate_groups, "component", "left")).select(
        *DOC_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        ((canonical_key == dedup_sort_key()) & (F.col("copy") == 1)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one unchanged row for each connected component found by ``find_near_duplicates``."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def chain_links(
    prints: DataFrame, max_distance: int, tile: int = TILE_ENTRIES
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once, as ``probe`` and ``entry``."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_distance must be between 0 and {FINGERPRINT_BITS // 2 - 1}"
        )
    ring = _BlockRing(max_distance)
    distinct_fingerprints = prints.select("fingerprint").distinct()
    fingerprint = F.col("fingerprint")
    lookups = distinct_fingerprints.select(
        fingerprint, F.inline(ring.lookups())
    ).filter(fingerprint.bitwiseAND(F.col("flip")) == F.col("flip"))
    bucket_key = (
        fingerprint.bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("leading")
    )
    probes = lookups.select(
        "table",
        bucket_key,
        fingerprint.alias("probe"),
        (F.col("flip") != 0).alias("flipped"),
    )
    entries = lookups.filter(F.col("flip") == 0).select(
        "table", bucket_key, fingerprint.alias("entry")
    )

    probe = F.col("probe")
    entry = F.col("entry")
    start = F.col("table")
    diff_bits = probe.bitwiseXOR(entry)
    match_condition = (
        (F.col("flipped") | (probe < entry))
        & ring.within_budgets(diff_bits, start)
        & (hamming_distance(probe, entry) <= max_distance)
        & (start == ring.first_start(diff_bits))
    )
    return join_on_buckets(probes, entries, match_condition, tile)


class _BlockRing:
    def __init__(self, max_distance: int):
        self._max_distance = max_distance
        self._size = 2 * max_distance + 1
        self._twice_round = split_bit_ranges(self._size) * 2

    def _budget(self, chain_length: int) -> int:
        return chain_length * self._max_distance // self._size

    def _mask(self, start: int, chain_length: int) -> int:
        return bit_mask(self._twice_round[start : start + chain_length])

    def lookups(self) -> Column:
        """Return an array of structs: the starting block (``table``), its join key ``mask`` and each allowed bit ``flip``."""
        chain_length = min(_JOINED_LINKS, self._size)
        struct_exprs = []
        for start in range(self._size):
            flippable_bits = (
                self._twice_round[start + chain_length - 1]
                if self._budget(chain_length)
                else ()
            )
            for flip in (0, *(bit_mask([[bit]]) for bit in flippable_bits)):
                struct_exprs.append(
                    f"named_struct('table', {start}, 'mask', {self._mask(start, chain_length)}L, 'flip', {flip}L)"
                )
        return F.expr(f"array({', '.join(struct_exprs)})")

    def within_budgets(self, diff_bits: Column, start: Column) -> Column:
        """Check that every chain from ``start``, excluding the full ring, is within its distance threshold."""
        checks = []
        for chain_length in range(1, self._size):
            masks = F.expr(
                f"array({', '.join(f'{self._mask(block, chain_length)}L' for block in range(self._size))})"
            )
            checks.append(
                F.bit_count(diff_bits.bitwiseAND(masks[start]))
                <= self._budget(chain_length)
            )
        return reduce(operator.and_, checks, F.lit(True))

    def first_start(self, diff_bits: Column) -> Column:
        starts = range(self._size)
        return F.coalesce(
            *(
                F.when(self.within_budgets(diff_bits, F.lit(start)), start)
                for start in starts
            )
        )
