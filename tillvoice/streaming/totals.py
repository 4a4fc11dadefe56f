"""Incrementally maintain per-category aggregates across versions of a silver table.

Each silver row maps to a *contribution*: its ``category``, its ``person``, and its value for each measure. Inserted
rows are added to the totals and the rows they supersede are subtracted. A correction therefore retracts the
contribution of its previous version, regardless of which job wrote it.

Retracting from a sum of doubles would leave rounding error. Instead, each amount is encoded as an integer multiple of
a power of two, and multiples with the same exponent are summed as decimals. This is exact for all finite amounts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.layers.labels import has_known_product, is_defect, is_negative
from tillvoice.operators.distinct_counts import MAX_CHANGES, with_distinct_count_delta
from tillvoice.sources.lake import Lake, Table
from tillvoice.sources.scratch import materialised

ContributionsFn = Callable[[DataFrame], DataFrame]

_MANTISSA_BITS = 53
_LOWEST_EXPONENT = -1074
# Exponent bucket width. Amounts in a bucket share one exponent, and their scaled values still fit in a long.
_BAND_BITS = 8
_DISTINCT_PEOPLE_MEASURE = "people"


def sold_by_category(lake: Lake, max_changes: int = MAX_CHANGES) -> DataFrame:
    """Return the main gold table's per-category sales aggregates for the current version of silver sales."""
    totals_df = _update_totals(
        lake.table("live.sales_totals"),
        lake.table("silver.sales"),
        _select_sales_contributions,
        max_changes,
    )
    return totals_df.groupBy("category").agg(
        _sum_measure("sales").alias("total_sales"),
        _sum_measure("profit").alias("total_profit"),
        _count_measure("sales").alias("order_count"),
        F.try_divide(_sum_measure("discount"), _count_measure("discount")).alias(
            "avg_discount"
        ),
        _count_measure(_DISTINCT_PEOPLE_MEASURE).alias("unique_customers"),
    )


def aggregate_complaints_by_category(
    lake: Lake, max_changes: int = MAX_CHANGES
) -> DataFrame:
    """Return the main gold table's per-category complaint aggregates for the current version of silver tweets."""
    totals_df = _update_totals(
        lake.table("live.tweet_totals"),
        lake.table("silver.tweets"),
        _select_tweet_contributions,
        max_changes,
    )
    return totals_df.groupBy("category").agg(
        _count_measure("tweet").alias("total_complaints"),
        _count_measure(_DISTINCT_PEOPLE_MEASURE).alias("complaint_customers"),
        _count_measure("negative").alias("negative_complaints"),
        _count_measure("defect").alias("defect_complaints"),
    )


def _sum_measure(measure: str) -> Column:
    return F.sum(
        F.when(
            F.col("measure") == measure,
            F.col("units").cast("double") * F.pow(F.lit(2), "exponent"),
        )
    )


def _count_measure(measure: str) -> Column:
    return F.sum(F.when(F.col("measure") == measure, F.col("terms")).otherwise(0))


def _select_sales_contributions(lines: DataFrame) -> DataFrame:
    return lines.select(
        "category", F.col("customer_id").alias("person"), "sales", "profit", "discount"
    )


def _select_tweet_contributions(tweets: DataFrame) -> DataFrame:
    return tweets.filter(has_known_product()).select(
        F.col("product_category").alias("category"),
        F.col("author_id").alias("person"),
        F.lit(1.0).alias("tweet"),
        F.when(is_negative(), 1.0).alias("negative"),
        F.when(is_defect(), 1.0).alias("defect"),
    )


def _update_totals(
    totals_table: Table,
    source_table: Table,
    contributions_fn: ContributionsFn,
    max_changes: int,
) -> DataFrame:
    """Update the stored totals and distinct person counts to the source table's current version.

    Falls back to an equivalent full recompute if the source was overwritten or more than ``max_changes``
    (category, person) keys are affected.
    """
    totals_snapshot = totals_table.current()
    source_snapshot = source_table.committed()
    metadata = {"followed_version": source_snapshot.number}
    if totals_snapshot.notes == metadata:
        return totals_snapshot.read()

    def aggregate_and_commit(partials_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("units").cast("decimal(38)").alias("units"),
            F.sum("terms").alias("terms"),
        ]
        totals_df = partials_df.groupBy("category", "measure", "exponent").agg(
            *agg_exprs
        )
        return (
            totals_snapshot.stage(totals_df.filter(F.col("terms") != 0), metadata)
            .commit()
            .read()
        )

    base_snapshot = (
        source_table.version(totals_snapshot.notes["followed_version"])
        if "followed_version" in totals_snapshot.notes
        else None
    )
    if changes := base_snapshot and source_snapshot.changes_since(base_snapshot):
        deltas_df = _with_sign(contributions_fn(changes.added), 1).union(
            _with_sign(contributions_fn(changes.removed), -1)
        )
        net_changes_df = (
            deltas_df.groupBy("category", "person")
            .agg(F.sum("sign").alias("rows"))
            .filter(F.col("rows") != 0)
        )
        with materialised(net_changes_df, "total-changes") as affected_df:
            if affected_df.count() <= max_changes:
                people_deltas_df = with_distinct_count_delta(
                    affected_df,
                    contributions_fn(base_snapshot.read()),
                    ["category"],
                    "person",
                    "rows",
                    "sign",
                )
                return aggregate_and_commit(
                    _decompose_contributions(deltas_df, people_deltas_df).unionByName(
                        totals_snapshot.read()
                    )
                )

    contributions_df = _with_sign(contributions_fn(source_snapshot.read()), 1)
    distinct_people_df = (
        contributions_df.select("category", "person", "sign")
        .dropna(subset="person")
        .distinct()
    )
    return aggregate_and_commit(
        _decompose_contributions(contributions_df, distinct_people_df)
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", F.lit(sign))


def _decompose_contributions(
    contributions_df: DataFrame, people_df: DataFrame
) -> DataFrame:
    """Return one row per amount, encoded as ``units * 2 ** exponent``, and one per person. ``terms`` holds the row's sign."""
    amount = F.col("amount")
    terms = F.col("sign").alias("terms")
    exponent_bucket = F.floor(F.log2(F.abs(amount)) / _BAND_BITS) * _BAND_BITS
    amounts_df = (
        contributions_df.drop("person")
        .unpivot(["category", "sign"], None, "measure", "amount")
        .dropna(subset="amount")
        .withColumn(
            "exponent",
            F.greatest(exponent_bucket - _MANTISSA_BITS, F.lit(_LOWEST_EXPONENT)),
        )
        .withColumn(
            "units",
            ((amount / F.pow(F.lit(2), "exponent")).cast("long") * F.col("sign")).cast(
                "decimal(38)"
            ),
        )
        .select("category", "measure", "exponent", "units", terms)
    )
    return amounts_df.unionByName(
        people_df.select(
            "category", F.lit(_DISTINCT_PEOPLE_MEASURE).alias("measure"), terms
        ),
        True,
    )
