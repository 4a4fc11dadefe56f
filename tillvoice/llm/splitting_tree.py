"""Allocate exact quotas to shards as a uniform random permutation would, without permuting the data.

If the blocks of all sources were randomly permuted and split in two, the per-source counts in the first part would
follow a multivariate hypergeometric distribution. Sampling those counts directly, and recursively within each part,
gives every shard its share of every source.

Each multivariate sample is itself drawn by binary splitting: first between two halves of the sources, then within
each half. A source therefore needs only the totals of the subtrees that contain it, which are stored in its own
row. Sources get the same result for shared draws because they use the same seed. No row or task holds the full
list of sources, and everything is computed with Column expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.documents import deterministic_uniform
from tillvoice.llm.gamma import log_gamma
from tillvoice.sources.scratch import materialise

# Number of tree levels between repartitions. Each level can double the row count.
_LEVELS_PER_STAGE = 6
# The acceptance rate is above 20%, so the probability of rejecting this many proposals in a row is below 10^-12.
_MAX_PROPOSALS = 128


def allocate_shard_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Distribute each ``source_number``'s ``quota`` of blocks across shards whose totals differ by at most one.

    Returns those two columns plus ``shard``, ``first_slot`` and ``slots``. A source's slots range from 0 to its
    quota, and each belongs to exactly one shard. Source numbers must be distinct and non-negative.
    """
    shard, width, first_slot, totals, drawn = map(
        F.col, ("shard", "width", "first_slot", "totals", "drawn")
    )
    left_width = F.shiftright(width, 1)
    left_size = F.expr("totals[0] div width") * left_width + F.least(
        totals[0] % width, left_width
    )
    sample = multivariate_hypergeometric(
        F.col("source_number"), totals, left_size, F.xxhash64(F.lit(seed), shard, width)
    )
    remaining = F.zip_with(totals, drawn, lambda total, count: total - count)
    children = F.array(
        _count_in_shard_range(shard, left_width, first_slot, drawn),
        _count_in_shard_range(
            shard + left_width,
            width - left_width,
            first_slot + F.element_at(drawn, -1),
            remaining,
        ),
    )
    source_cols = ["source_number", "quota"]
    n_slots = F.element_at(totals, -1)

    root = {
        "shard": F.lit(0),
        "width": F.lit(n_shards),
        "first_slot": F.lit(0).cast("long"),
    }
    allocations = _with_prefix_totals(quotas.filter(F.col("quota") > 0)).withColumns(
        root
    )
    n_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            allocations = allocations.repartition(
                max(n_partitions, 1 << level), "shard", "source_number"
            )
        allocations = (
            allocations.withColumn("drawn", sample)
            .select(*source_cols, F.inline(children))
            .filter(n_slots > 0)
        )
    return allocations.select(
        "shard", *source_cols, "first_slot", n_slots.alias("slots")
    )


def _count_in_shard_range(
    shard: Column, width: Column, first_slot: Column, totals: Column
) -> Column:
    """Build a struct describing a source's allocation in the ``width`` shards starting at ``shard``."""
    return F.struct(
        shard.alias("shard"),
        width.alias("width"),
        first_slot.alias("first_slot"),
        totals.alias("totals"),
    )


def _with_prefix_totals(quotas: DataFrame) -> DataFrame:
    """Add ``totals``: the summed quota for each bit prefix of the source number, from all sources down to this one."""
    n_bits = (quotas.agg(F.max("source_number")).first()[0] or 0).bit_length()
    prefixes = F.array(
        *(F.shiftright("source_number", height) for height in range(n_bits + 1))
    )
    exploded = quotas.select(
        "source_number", "quota", F.posexplode(prefixes).alias("height", "prefix")
    )
    subtotals = materialise(
        exploded.groupBy("height", "prefix").agg(F.sum("quota").alias("total")),
        "quota-totals",
    )
    totals_desc = F.sort_array(F.collect_list("total"), asc=False)
    return (
        exploded.join(subtotals, ["height", "prefix"])
        .groupBy("source_number", "quota")
        .agg(totals_desc.alias("totals"))
    )


def multivariate_hypergeometric(
    category: Column, totals: Column, draws: Column, seed: Column
) -> Column:
    """Sample one category's counts when drawing ``draws`` items from a population without replacement.

    ``totals`` holds the population size, then the sizes of the groups that share successively longer bit prefixes
    with ``category``, ending with the category's own size. Returns the number drawn from each of these groups.
    All categories of a population must use the same seed.
    """

    def sample_next_level(drawn, total):
        depth = F.size(drawn)
        population = F.element_at(totals, depth)
        sample_size = F.element_at(drawn, depth)
        prefix = F.call_function("shiftright", category, F.size(totals) - depth - 1)
        # Both siblings compute the even sibling's sample, and the odd sibling takes the remainder.
        is_even = prefix % 2 == 0
        successes = F.when(is_even, total).otherwise(population - total)
        count = hypergeometric(
            population,
            successes,
            sample_size,
            F.xxhash64(seed, depth, F.shiftright(prefix, 1)),
        )
        return F.array_append(
            drawn, F.abs(F.when(is_even, 0).otherwise(sample_size) - count)
        )

    return F.aggregate(
        F.slice(totals, 2, F.size(totals)),
        F.array(draws).cast("array<long>"),
        sample_next_level,
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample from the hypergeometric distribution using the ratio-of-uniforms method (Stadlober, 1990).

    The running time does not grow with the population size.
    """
    lower = F.greatest(draws - (population - successes), F.lit(0))
    upper = F.least(successes, draws)
    success_rate = successes / population
    variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * (population - draws)
        / (population - 1)
    )
    hat_width = math.sqrt(8 / math.e) * F.sqrt(variance + 0.5) + (
        3 - math.sqrt(12 / math.e)
    )
    mode = F.floor((draws + 1) / (population + 2) * (successes + 1))

    def sum_log_factorials(count):
        cells = F.array(
            count,
            successes - count,
            draws - count,
            population - successes - draws + count,
        )
        return F.aggregate(
            cells, F.lit(0.0), lambda acc, cell: acc + log_gamma(cell + 1.0, F.log)
        )

    def propose(accepted, attempt):
        u = deterministic_uniform(seed, attempt)
        v = deterministic_uniform(seed, -attempt) - 0.5

        def is_accepted(count):
            return count.between(lower, upper) & (
                2 * F.log(u) <= sum_log_factorials(mode) - sum_log_factorials(count)
            )

        proposal = F.array(F.floor(draws * success_rate + 0.5 + hat_width * v / u))
        return F.coalesce(accepted, F.get(F.filter(proposal, is_accepted), 0))

    first_accepted = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PROPOSALS)), F.lit(None).cast("long"), propose
    )
    return F.when(lower == upper, lower).otherwise(F.coalesce(first_accepted, mode))
