import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_edge_case_corpus,
    create_corpus,
    create_corpus_from_texts,
    run_sql,
    split_on_whitespace,
)
from tests.support import create_df, rows_of
from tillvoice.llm import mixing, queries
from tillvoice.llm.splitting_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    allocate_shard_quotas,
)


def reference_targets(sizes, weights, budget=1.5, repeats=2):
    targets, remaining_budget = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: repeats * sizes[source]
            for source in weights
            if shares[source] > repeats * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if capped and source not in capped
        }
    return targets


def assert_valid_mixture(report, rows, weights=None, **target_kwargs):
    """Check ``report`` (source, size, source_size, target, taken) against reference targets for the documents in ``rows``."""
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_on_whitespace(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(split_on_whitespace(text))
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = reference_targets(sizes, weights, **target_kwargs)
    assert Counter(row[:2] for row in report) == Counter(
        (row[3], len(split_on_whitespace(row[1]))) for row in rows
    )
    for source, size, source_size, target, num_words in report:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        epochs = target / max(source_size, 1)
        assert num_words in (size * math.floor(epochs), size * math.ceil(epochs))
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    return sampled_words, targets


REPORT_COLUMNS = ("source", "size", "source_size", "target", "taken")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    category_sizes = [3, 5, 2]
    draws = 4
    trials = 20_000
    path_totals = [
        F.lit(totals).cast("array<long>")
        for totals in ([10, 8, 3], [10, 8, 5], [10, 2, 2])
    ]
    path_samples = (
        multivariate_hypergeometric(F.lit(n), totals, F.lit(draws), F.col("id"))
        for n, totals in enumerate(path_totals)
    )
    sampled_counts = F.array(*(sample[2] for sample in path_samples))
    observed = {
        tuple(counts): n
        for counts, n in spark.range(trials)
        .groupBy(sampled_counts.alias("counts"))
        .count()
        .collect()
    }
    probabilities = {
        counts: math.prod(map(math.comb, category_sizes, counts)) / math.comb(10, draws)
        for counts in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert all(
        abs(observed[counts] - trials * p) < 4 * math.sqrt(trials * p)
        for counts, p in probabilities.items()
    )


@pytest.mark.parametrize(
    "urn", [(2, 1, 1), (1000, 1, 100), (1000, 990, 900), (10**10, 3 * 10**9, 5 * 10**9)]
)
def test_hypergeometric_mean_and_variance_for_small_and_large_populations(spark, urn):
    (population, successes, draws), trials = urn, 40_000
    count = hypergeometric(*(F.lit(param).cast("long") for param in urn), F.col("id"))
    mean, variance = (
        spark.range(trials)
        .select(count.alias("n"))
        .agg(F.avg("n"), F.var_pop("n"))
        .first()
    )
    success_rate = successes / population
    expected_variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * (population - draws)
        / (population - 1)
    )
    assert mean == pytest.approx(
        draws * success_rate, abs=4 * math.sqrt(expected_variance / trials)
    )
    assert variance == pytest.approx(expected_variance, rel=0.05)


FEW_QUOTAS = {1: 100_000, 2: 37, 3: 0, 4: 1, 5: 900}
MANY_QUOTAS = {0: 15_000, **{source: source % 4 for source in range(1, 20_000)}}


@pytest.mark.parametrize(
    "quotas, shards",
    [(FEW_QUOTAS, 1), (FEW_QUOTAS, 5), (FEW_QUOTAS, 130), (MANY_QUOTAS, 7)],
)
def test_shard_allocation_assigns_each_slot_once_and_balances_shards(
    spark, quotas, shards
):
    slots, shard_sizes = defaultdict(list), Counter()
    allocations_df = allocate_shard_quotas(
        create_df(spark, "source_number int, quota long", quotas.items()), shards
    )
    for shard, source, first_slot, count in rows_of(allocations_df.drop("quota")):
        slots[source] += range(first_slot, first_slot + count)
        shard_sizes[shard] += count
    assert all(
        sorted(slots[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_sampled_edge_case_rows_match_report(spark):
    docs = create_edge_case_corpus(spark)
    mixture = queries.build_source_mixture(docs)
    reported_words, _ = assert_valid_mixture(
        rows_of(mixture.report(), *REPORT_COLUMNS), EDGE_CASE_ROWS
    )
    mixed_df = mixture.rows(docs)
    sampled_words = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for source, text in rows_of(mixed_df, "source", "text"):
        sampled_words[source] += len(split_on_whitespace(text))
    assert sampled_words == reported_words


def test_shards_preserve_source_proportions_and_are_independent_of_partitioning(
    spark, settings
):
    rows = [
        (n, "w " * (1 + n % 9), None, ("big", "big", "big", "small", "unwanted")[n % 5])
        for n in range(3000)
    ]
    weights = {"big": 1.0, "small": 1.0}
    docs = create_corpus(spark, rows)
    weights_df = create_df(spark, "source string, weight double", weights.items())
    mixture = mixing.mix_sources(docs, weights_df, budget=0.7, block_words=8, shards=4)
    assert_valid_mixture(
        rows_of(mixture.report(), *REPORT_COLUMNS), rows, weights, budget=0.7
    )
    draws = rows_of(mixture.draws, "shard", "position", "source", "size", "doc_id")
    for shard in range(4):
        shard_draws = sorted(draw for draw in draws if draw[0] == shard)
        assert [draw[1] for draw in shard_draws] == list(range(len(shard_draws)))
        for half in (
            shard_draws[: len(shard_draws) // 2],
            shard_draws[len(shard_draws) // 2 :],
        ):
            assert (
                0.38
                < sum(draw[3] for draw in half if draw[2] == "big")
                / sum(draw[3] for draw in half)
                < 0.62
            )
    expected_order = [(draw[0], draw[4]) for draw in sorted(draws)]
    assert (
        mixture.rows(docs).select(F.spark_partition_id(), "doc_id").collect()
        == expected_order
    )

    settings({"spark.sql.shuffle.partitions": "70"})
    repartitioned_mixture = mixing.mix_sources(
        docs.repartition(3), weights_df, budget=0.7, block_words=8, shards=4
    )
    assert (
        rows_of(
            repartitioned_mixture.draws, "shard", "position", "source", "size", "doc_id"
        )
        == draws
    )


def test_mixture_handles_high_cardinality_sources_with_skew(spark, like_a_cluster):
    rows = [
        (n, "w " * (n % 23), None, f"host{n % 2900}" if n % 3 else None)
        for n in range(9000)
    ]
    assert_valid_mixture(
        rows_of(
            queries.build_source_mixture(create_corpus(spark, rows)).report(),
            *REPORT_COLUMNS,
        ),
        rows,
    )


@pytest.mark.parametrize("budget", [0, 0.9, 5])
def test_fractional_weights_with_zero_partial_and_over_cap_budgets(spark, budget):
    rows = [(n, "w " * (1 + n % 7), None, "abbcccc"[n % 7]) for n in range(140)]
    weights = {"a": 0.7, "b": 0.2, "c": 0.1}
    mixture = mixing.mix_sources(
        create_corpus(spark, rows),
        create_df(spark, "source string, weight double", weights.items()),
        budget,
    )
    assert_valid_mixture(
        rows_of(mixture.report(), *REPORT_COLUMNS), rows, weights, budget=budget
    )


def test_empty_input(spark):
    assert (
        queries.build_source_mixture(create_corpus_from_texts(spark, []))
        .report()
        .count()
        == 0
    )


def test_query_is_within_two_percent_of_every_target(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text, lang, source FROM documents")
    source_by_doc_id = {row[0]: row[3] for row in rows}
    actual = rows_of(
        queries.source_mixing(spark, sample_dir), "doc_id", *REPORT_COLUMNS[1:]
    )
    sampled_words, targets = assert_valid_mixture(
        [(source_by_doc_id[doc_id], *rest) for doc_id, *rest in actual], rows
    )
    assert sampled_words == pytest.approx(targets, rel=0.02)
