"""SimHash fingerprinting and Hamming radius search, using only DataFrame operations.

Each term of a text casts a weighted vote for the bits set in its hash and against the others. The fingerprint
takes the weighted majority for each bit, so texts that share most terms differ in few bits (Charikar, 2002).

The search splits the 64 bits into blocks. Fingerprints within the radius differ in at most that many blocks, so
with one table per combination of leading blocks, they share their leading bits in at least one table (Manku, Jain
and Das Sarma, 2007). Spark partitions each table by those bits, so they can be masked instead of permuted.
"""

import itertools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.documents import DOC_KEY, select_key_and_text, lower_ascii, words
from tillvoice.sources.scratch import materialise

FINGERPRINT_BITS = 64
TILE_ENTRIES = 1024

# The votes for bits b and b + 32 are summed in the low and high halves of a single long.
_HALF_BITS = FINGERPRINT_BITS // 2
_BOTH_HALVES_MULTIPLIER = (1 << _HALF_BITS) + 1
_BUCKET_KEYS = ["leading", "table"]


def equal_weight(term: Column) -> Column:
    return F.lit(1)


def length_weight(term: Column) -> Column:
    """Weight a term by its byte length, capped at 24, since longer terms are rarer and more informative.

    Unlike a corpus statistic, this keeps fingerprints comparable across corpora.
    """
    return F.least(F.octet_length(term), F.lit(24))


def fingerprints(
    docs: DataFrame,
    term_words: int = 2,
    weight: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the row count (``copies``) and SimHash ``fingerprint`` (a long) for each ``DOC_KEY``.

    Terms are shingles of ``term_words`` words, ASCII-lowercased, joined by spaces and hashed with XXH64 (seed 42).
    Each occurrence contributes its integer ``weight``; the weights of a text must sum to less than 2^31. A text
    shorter than one shingle is a single term. Tied bits are 0, so null, empty and blank texts have fingerprint 0.
    Long texts are not truncated, duplicate rows are counted in ``copies``, null ids are treated like any other id,
    and extra columns are ignored. Empty input returns an empty result.
    """
    tokenized = select_key_and_text(docs).select(
        *DOC_KEY, words(lower_ascii(F.col("text"))).alias("words")
    )
    n_terms = F.greatest(F.size("words") - term_words + 1, F.lit(1))
    fields = [f"word{shift}" for shift in range(term_words)]
    shingles = F.arrays_zip(
        *(
            F.slice("words", shift + 1, n_terms).alias(name)
            for shift, name in enumerate(fields)
        )
    )
    terms = tokenized.select(
        *DOC_KEY, F.posexplode_outer(shingles).alias("place", "run")
    ).select(
        *DOC_KEY,
        "place",
        F.concat_ws(" ", *(f"run.{name}" for name in fields)).alias("term"),
    )
    weighted_hashes = terms.select(
        *DOC_KEY,
        (F.coalesce("place", F.lit(0)) == 0).alias("opens_text"),
        F.xxhash64("term").alias("hash"),
        F.when(F.col("place").isNull(), 0)
        .otherwise(weight(F.col("term")))
        .cast("long")
        .alias("weight"),
    )
    sum_exprs = [
        f"sum((shiftrightunsigned(hash, {bit}) & {_BOTH_HALVES_MULTIPLIER}) * weight) AS votes{bit}"
        for bit in range(_HALF_BITS)
    ]
    vote_totals = weighted_hashes.groupBy(*DOC_KEY).agg(
        F.count_if("opens_text").alias("copies"),
        F.sum("weight").alias("turnout"),
        *map(F.expr, sum_exprs),
    )
    bit_votes = (
        f"(shiftrightunsigned(votes{bit % _HALF_BITS}, {bit & _HALF_BITS}) & {(1 << _HALF_BITS) - 1})"
        for bit in range(FINGERPRINT_BITS)
    )
    majority_bits = (
        f"if(2 * {votes} > turnout, shiftleft(1L, {bit}), 0L)"
        for bit, votes in enumerate(bit_votes)
    )
    return vote_totals.select(
        *DOC_KEY, "copies", F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    return F.format_string("%016x", fingerprint)


def split_bit_ranges(n_blocks: int) -> list[range]:
    """Split the bit positions into ``n_blocks`` consecutive ranges of nearly equal size."""
    return [
        range(FINGERPRINT_BITS * i // n_blocks, FINGERPRINT_BITS * (i + 1) // n_blocks)
        for i in range(n_blocks)
    ]


def bit_mask(blocks: Iterable[Iterable[int]]) -> int:
    """Return a signed long with every bit in the given blocks set."""
    return sum(
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for block in blocks
        for bit in block
    )


def within_radius(
    prints: DataFrame,
    radius: int = 3,
    leading_blocks: int = 3,
    tile: int = TILE_ENTRIES,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the radius once, as ``probe`` and ``entry``.

    Uses ``radius + leading_blocks`` blocks and one table per combination of leading blocks: by default 20 tables
    with 32 leading bits. More leading blocks mean more tables but fewer false-positive candidates.
    """
    blocks = split_bit_ranges(radius + leading_blocks)
    masks = [
        bit_mask(leading) for leading in itertools.combinations(blocks, leading_blocks)
    ]
    tables = (
        prints.select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            F.posexplode(F.lit(masks).cast("array<long>")).alias("table", "mask"),
        )
        .select(
            "table",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("leading"),
            "fingerprint",
        )
    )
    probe, entry = F.col("probe"), F.col("entry")
    matching_tables = [
        F.when(probe.bitwiseXOR(entry).bitwiseAND(mask) == 0, table)
        for table, mask in enumerate(masks)
    ]
    condition = (
        (probe < entry)
        & (hamming_distance(probe, entry) <= radius)
        & (F.col("table") == F.coalesce(*matching_tables))
    )
    probes, entries = (
        tables.withColumnRenamed("fingerprint", name) for name in ("probe", "entry")
    )
    return join_on_buckets(probes, entries, condition, tile)


def count_neighbours(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near`` to materialised ``fingerprints``: the count of other rows within the radius, exact matches too."""
    row_counts = materialise(
        prints.groupBy("fingerprint").agg(F.sum("copies").alias("rows")),
        "fingerprint-classes",
    )
    pairs = within_radius(row_counts, radius)
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "probe", "entry", "entry", "probe").alias(
            "centre", "fingerprint"
        )
    )
    neighbours = symmetric_pairs.join(row_counts, "fingerprint").select(
        F.col("centre").alias("fingerprint"), "rows"
    )
    totals = (
        neighbours.unionByName(row_counts)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )
    neighbour_counts = materialise(
        totals.filter(F.col("n_near") > 0), "neighbour-counts"
    )
    return prints.join(neighbour_counts, "fingerprint", "left").fillna(0, "n_near")


def join_on_buckets(
    probes: DataFrame, entries: DataFrame, condition: Column, tile: int = TILE_ENTRIES
) -> DataFrame:
    """Return the ``probe`` and ``entry`` pairs that match on ``table`` and ``leading`` and satisfy ``condition``.

    The condition is evaluated inside the join, so rejected pairs are never materialised. A bucket with more than
    ``tile`` entries is salted into tiles, each of which is joined to all the bucket's probes in a separate task.
    """
    tile_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile).alias("tiles")
    )
    hot_buckets = materialise(tile_counts.filter(F.col("tiles") > 1), "crowded-buckets")
    n_tiles = F.coalesce("tiles", F.lit(1))
    entries = entries.join(hot_buckets, _BUCKET_KEYS, "left").withColumn(
        "tile", F.pmod(F.xxhash64("entry"), n_tiles)
    )
    probes = probes.join(hot_buckets, _BUCKET_KEYS, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores that each fingerprint is replicated across tables,
    # and a broadcast join would defeat the salting.
    candidates = probes.join(
        entries.drop("tiles").hint("merge"), [*_BUCKET_KEYS, "tile"]
    )
    return candidates.filter(condition).select("probe", "entry")
