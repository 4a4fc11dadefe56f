"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame operations.

Each partition starts with one run: the digests of its documents. In each round it sends its entries to the peer
partitions whose id differs from its own in one digit, routing by the same digit of each digest, and merges what it
receives into a sorted run with one entry per text. This forms a binomial tree for each digest range, each rooted
at a different partition, so no level collects the whole corpus in one place. However many duplicates a text has,
a partition receives entries for it only from its few peers, which limits skew.

Entries are merged only if their SHA-256, text length and an independent second hash all match. This is checked at
every level, so a digest collision would keep both texts. The merge shuffles no text. Afterwards, only the
documents that have duplicates are compared byte for byte.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.documents import (
    DOC_KEY,
    filter_documents,
    select_key_and_text,
    lower_ascii,
    dedup_sort_key,
)
from tillvoice.operators.frames import prefilter_and_join
from tillvoice.sources.scratch import materialise

# Columns that must match for two texts to be considered duplicates.
CONTENT_KEY = ("digest", "n_bytes", "second_hash")


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest_id: bool = False,
    ignore_ascii_case: bool = False,
    compare_texts: bool = True,
) -> DataFrame:
    """Return each row's ``DOC_KEY``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Each group keeps its smallest id, or its largest with ``keep_largest_id``; a null id is kept only if all ids in
    the group are null. Null and empty texts are equal. Exactly one row per group is ``kept``, even if that row is
    repeated. Texts are compared in full, extra columns are ignored, and empty input gives an empty result.
    ``compare_texts=False`` relies on the hashes alone and skips the second scan.
    """
    text = lower_ascii(F.col("text")) if ignore_ascii_case else F.col("text")
    texts = select_key_and_text(docs)
    hashed = texts.withColumn("compared", text).select(
        *DOC_KEY,
        F.unhex(F.sha2("compared", 256)).alias("digest"),
        F.octet_length("compared").alias("n_bytes"),
        F.xxhash64("compared").alias("second_hash"),
        F.spark_partition_id().alias("holder"),
    )
    # Materialise so that each row's partition id (``holder``) stays the same whichever task rereads it.
    digests = materialise(hashed, "digests")

    # Distinguish identical rows by source partition first, so they never have to be shuffled to a single task.
    sort_key = dedup_sort_key(keep_largest_id).withField("origin", F.col("holder"))
    runs = digests.select(
        "holder", *CONTENT_KEY, sort_key.alias("keeper"), F.lit(1).alias("group_size")
    )
    merged = merge_runs(
        runs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    groups = materialise(
        merged.filter(F.col("group_size") > 1).drop("holder"), "copy-groups"
    )
    if compare_texts:
        members = materialise(
            digests.join(groups, list(CONTENT_KEY))
            .select(*DOC_KEY, "keeper")
            .distinct(),
            "copies",
        )
        verify_texts_equal(
            prefilter_and_join(texts, members, DOC_KEY).select(
                "keeper", text.alias("text")
            )
        )

    canonical_key = F.coalesce("keeper", sort_key)
    is_first_occurrence = (
        F.row_number().over(Window.partitionBy(*DOC_KEY, "holder").orderBy("n_bytes"))
        == 1
    )
    return digests.join(groups, list(CONTENT_KEY), "left").select(
        *DOC_KEY,
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        ((canonical_key == sort_key) & is_first_occurrence).alias("kept"),
        lower_ascii(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, **options: bool) -> DataFrame:
    """Keep one unmodified row per duplicate group. ``options`` are passed to ``find_exact_duplicates``."""
    return filter_documents(docs, find_exact_duplicates(docs, **options))


def verify_texts_equal(members: DataFrame) -> None:
    """Raise if rows with the same ``keeper`` differ in ``text``. Each task shuffles at most two texts per group."""
    groups = members.groupBy("keeper").agg(
        (F.min("text") != F.max("text")).alias("mixed")
    )
    if collision_count := groups.filter("mixed").count():
        raise ValueError(
            f"{collision_count} groups hold different texts with the same hashes"
        )


def merge_runs(runs: DataFrame, partitions: int, digit_bits: int = 3) -> DataFrame:
    """Merge runs into one entry per ``CONTENT_KEY``, with the minimum ``keeper`` and the total ``group_size``.

    ``holder`` is the id of the run that an entry starts in. ``partitions`` is rounded up to a power of two, and each
    round merges ``2 ** digit_bits`` runs.
    """
    id_bits = max(1, (partitions - 1).bit_length())
    id_mask = (1 << id_bits) - 1
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    for shift in range(0, id_bits, digit_bits):
        digit_mask = (((1 << digit_bits) - 1) << shift) & id_mask
        target_id = (
            F.col("holder")
            .bitwiseAND(id_mask ^ digit_mask)
            .bitwiseOR(digest_prefix.bitwiseAND(digit_mask))
        )
        shuffled = runs.withColumn("holder", target_id.cast("int")).repartitionById(
            1 << id_bits, "holder"
        )
        # Spark computes the minimum of a struct with a sort-based aggregation, within each partition.
        runs = shuffled.groupBy(*CONTENT_KEY, "holder").agg(
            F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
    return runs
