"""Exact co-occurrence counts for frequent item pairs, without a full self-join of each basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.ranking import top_n_per_group
from tillvoice.operators.salting import with_group_size
from tillvoice.sources.scratch import materialise

TILE_SIDE = 256


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item: str, min_support: int
) -> DataFrame:
    """Return every pair item_a < item_b found in at least ``min_support`` baskets, with the count in ``shared``.

    ``df`` must have one row per basket and item, both non-null. It is scanned more than once, so it
    should be materialised.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item is excluded from its
    ``min_support - 1`` largest baskets. A pair that shares ``min_support`` baskets must still co-occur in
    another one, so no pair is lost, while the largest baskets, which would generate most of the pairs,
    are pruned. The excluded baskets are then checked only for the candidate pairs.
    """
    sized_df = with_group_size(
        df.select(basket_col, item).toDF("basket", "item"), "basket", "item", "size"
    )
    entries_df = materialise(sized_df.filter(F.col("size") > 1), "baskets")
    largest_df = top_n_per_group(
        entries_df, ["item"], [F.desc("size"), F.desc("basket")], min_support, "place"
    )
    sort_key = F.struct("size", "basket")
    is_excluded = F.col("place") < min_support
    items_df = largest_df.groupBy("item").agg(
        F.max(F.when(~is_excluded, sort_key)).alias("limit"),
        F.array_sort(F.collect_list(F.when(is_excluded, F.col("basket")))).alias(
            "withheld"
        ),
    )
    # Items below the minimum support have a null limit and are dropped. The rest are materialised because
    # AQE can split the skewed join on a popular item only if neither side is an aggregate.
    items_df = materialise(items_df.filter(F.col("limit").isNotNull()), "items")
    prefix_df = entries_df.join(items_df, "item").filter(sort_key <= F.col("limit"))
    members_df = prefix_df.select(
        "basket", "item", F.struct("limit", "item", "withheld").alias("member")
    )
    pairs_df = (
        _generate_basket_pairs(materialise(members_df, "baskets"))
        .groupBy("strict", "other", "withheld")
        .count()
    )

    # The count so far covers every shared basket up to the lower of the two items' limits. Any other shared
    # basket is above that limit, so it is in the ``withheld`` list of the item with the lower limit.
    for index in range(min_support - 1):
        lookup_df = entries_df.select(
            "basket", F.col("item").alias("other"), F.lit(1).alias("found")
        )
        pairs_df = (
            pairs_df.withColumn("basket", F.col("withheld")[index])
            .join(lookup_df, ["basket", "other"], "left")
            .withColumn("count", F.col("count") + F.coalesce("found", F.lit(0)))
            .drop("found")
        )
    return pairs_df.filter(F.col("count") >= min_support).select(
        F.least("strict", "other").alias("item_a"),
        F.greatest("strict", "other").alias("item_b"),
        F.col("count").alias("shared"),
    )


def _generate_basket_pairs(members_df: DataFrame) -> DataFrame:
    """Generate the item pairs within each basket; ``strict`` is the item with the lower limit.

    The self-join of a basket that is still large is split into square tiles to spread it across tasks.
    """
    num_buckets = F.ceil(F.col("members") / TILE_SIDE)
    bucketed_df = with_group_size(members_df, "basket", "item", "members").select(
        "basket",
        F.pmod(F.xxhash64("item"), num_buckets).alias("own_band"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("any_band"),
        "member",
    )
    left_df = bucketed_df.toDF("basket", "row", "column", "a")
    right_df = bucketed_df.toDF("basket", "column", "row", "b")
    # Force a sort-merge join: a broadcast join would leave all of a basket's tiles in the task that read it.
    pairs_df = left_df.join(right_df.hint("merge"), ["basket", "row", "column"])
    return pairs_df.filter(F.col("a") < F.col("b")).select(
        F.col("a.item").alias("strict"), F.col("b.item").alias("other"), "a.withheld"
    )
