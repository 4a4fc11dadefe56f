"""Test the generic operators against brute-force references, using cluster-like query planning."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df, rows_of
from tillvoice.operators import cooccurrence
from tillvoice.operators.ancestry import FIRST_PASS_JUMPS, LATER_PASS_JUMPS, find_roots
from tillvoice.operators.dedup import deduplicate_by_max
from tillvoice.operators.heavy_hitters import find_frequent_items
from tillvoice.operators.ranking import percentile, compute_value_distribution
from tillvoice.operators.salting import salted_left_join, with_group_size
from tillvoice.operators.substring_join import substring_join
from tillvoice.operators.time_windows import (
    merge_sessions,
    detect_state_changes,
    with_rolling_count,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def max_task_fraction(df):
    rows_per_task = Counter(
        task for *_, task in rows_of(df.withColumn("task", F.spark_partition_id()))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_max_row_regardless_of_partitioning(spark, partitions):
    expected = [
        ("a", "x", 1.0, 2),
        ("b", "x", math.nan, 1),
        ("c", "", 0.0, 1),
        (None, "😀", 0.0, 1),
    ]
    duplicates = [
        ("a", "z", 9.0, 1),
        ("b", "x", math.inf, 1),
        ("c", None, 9.0, 1),
        (None, "～", 0.0, 1),
    ]
    df = create_df(
        spark,
        "key string, name string, amount double, time int",
        duplicates + expected * 2 + duplicates,
    )
    assert_rows_equal(
        deduplicate_by_max(df.repartition(partitions), ["key"], first_by=["time"]),
        expected,
    )


def test_salted_joins_distribute_skewed_key(spark):
    keys = ["hot"] * 3000 + ["rare", "absent", None]
    df = create_df(spark, "id int, key string", list(enumerate(keys)))
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("rare", 2), ("unused", 3), (None, 4)],
    )

    joined_df = salted_left_join(df, lookup_df, "key", spread_by="id")
    assert_rows_equal(
        joined_df,
        [(key, {"hot": 1, "rare": 2}.get(key)) for key in keys],
        "key",
        "value",
    )
    group_size_df = with_group_size(df, "key", spread_by="id", name="size")
    assert_rows_equal(
        group_size_df,
        [(key, key and Counter(keys)[key]) for key in keys],
        "key",
        "size",
    )
    assert max(max_task_fraction(joined_df), max_task_fraction(group_size_df)) < 0.2


def reference_find_root(parents, node):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return node, None, None, None, None
        path.append(parents[path[-1]])
    marked_node = next((ancestor for ancestor in path if ancestor % 37 == 0), None)
    return (
        node,
        path[-1],
        len(path) - 1,
        marked_node,
        None if marked_node is None else path.index(marked_node),
    )


def build_chain(length, top=None, first=1):
    return {node: node + 1 for node in range(first, first + length)} | {
        first + length: top
    }


def build_mixed_graph():
    rng, nodes = Random(5), range(2000, 2300)
    random_parents = {
        node: rng.choice([None, node, -1, *rng.sample(nodes, 20)]) for node in nodes
    }
    return build_chain(330) | build_chain(70, top=1030, first=1000) | random_parents


FORESTS = {
    "deep, cyclic and random": build_mixed_graph(),
    "absent parent at the end of the first pass": build_chain(FIRST_PASS_JUMPS, top=-1),
    "just beyond the first pass": build_chain(FIRST_PASS_JUMPS + 1),
    "absent parent at the end of the second pass": build_chain(
        (FIRST_PASS_JUMPS + 1) * (LATER_PASS_JUMPS + 1) - 1, top=-1
    ),
    "only a cycle": {1: 2, 2: 1},
}


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_find_roots_returns_root_depth_and_nearest_marked_node(spark, parents):
    nodes_df = create_df(spark, "id long, parent long", list(parents.items()))
    roots_df = find_roots(
        nodes_df, "id", "parent", mark=F.when(F.col("id") % 37 == 0, "mark")
    )
    expected = [reference_find_root(parents, node) for node in parents]
    assert_rows_equal(
        roots_df, expected, "id", "root", "depth", "nearest.node", "nearest.hops"
    )


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_frequent_pairs_are_exact(spark, monkeypatch, min_shared):
    monkeypatch.setattr(cooccurrence, "TILE_SIDE", 4)
    rng = Random(min_shared)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 9, 30])))
        for _ in range(30)
    ]
    lines_df = create_df(
        spark,
        "sale int, product int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert_rows_equal(
        cooccurrence.find_frequent_pairs(lines_df, "sale", "product", min_shared),
        expected,
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets_df = spark.range(200_000).select(
        (F.col("id") % 2).alias("sale"), F.expr("id div 2").alias("product")
    )
    lines_df = large_baskets_df.union(
        create_df(spark, "sale long, product long", [(2, 5), (2, 6)])
    )
    assert rows_of(
        cooccurrence.find_frequent_pairs(lines_df, "sale", "product", 3)
    ) == [(5, 6, 3)]


def test_percentiles_are_exact_across_partitions(spark):
    rng = Random(2)
    groups = {
        "wide": [rng.randrange(-999, 999) for _ in range(1001)],
        None: [5] * 99 + [6],
        "one": [3],
        "none": [],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    distribution_df = compute_value_distribution(
        create_df(spark, "part string, value int", rows), ["part"], "value"
    )
    pcts = (1, 50, 99, 100)
    expected = [
        (
            group,
            *(
                (
                    sorted(values)[math.ceil(pct * len(values) / 100) - 1]
                    if values
                    else None
                )
                for pct in pcts
            ),
        )
        for group, values in groups.items()
    ]
    assert_rows_equal(
        distribution_df.groupBy("part").agg(
            *(percentile("value", pct) for pct in pcts)
        ),
        expected,
    )
    assert max_task_fraction(distribution_df) < 0.5


@pytest.mark.parametrize(
    "max_automaton_bytes", [10_000, 0], ids=["broadcast", "joined"]
)
def test_substring_join_finds_every_keyword(spark, max_automaton_bytes):
    rng = Random(4)

    def generate_rows(count, length_limit):
        strings = [
            "".join(rng.choices("abé😀", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]
        return list(enumerate([None, *strings]))

    texts = generate_rows(60, length_limit=40)
    keywords = generate_rows(120, length_limit=7)
    joined_df = substring_join(
        create_df(spark, "text_id int, text string", texts),
        create_df(spark, "keyword_id int, keyword string", keywords),
        max_automaton_bytes,
    )
    expected = [
        (t, k)
        for t, text in texts
        for k, keyword in keywords
        if text and keyword and keyword in text
    ]
    assert_rows_equal(joined_df, expected, "text_id", "keyword_id")


def test_frequent_items_are_counted_exactly(spark):
    rng, min_support, num_rows = Random(6), 0.1, 4000
    probabilities = {"sure": 0.3, "near": 0.11, "below": 0.06}
    item_sets = [
        [
            *(f"{row}-{n}" for n in range(row % 9)),
            *(item for item, p in probabilities.items() if rng.random() < p),
        ]
        for row in range(num_rows)
    ]
    df = create_df(
        spark,
        "part string, items array<string>",
        [(None, items) for items in item_sets],
    )
    actual = rows_of(
        find_frequent_items(df.repartition(3), "part", "items", min_support)
    )
    exact_counts = Counter(item for items in item_sets for item in items)
    assert [item for _, item, _, _ in actual] == ["near", "sure"]
    assert all(
        count == exact_counts[item] and total == num_rows
        for _, item, count, total in actual
    )


def test_rolling_counts_span_bucket_boundaries(spark):
    rng = Random(7)
    events = [
        (
            rng.choice("ab"),
            at(days=rng.randrange(-20_000, -19_970)),
            rng.randrange(1, 4),
        )
        for _ in range(80)
    ]
    window_size = timedelta(days=7)
    expected = [
        (
            key,
            time,
            weight,
            sum(w for k, t, w in events if k == key and time - window_size < t <= time),
        )
        for key, time, weight in events
    ]
    df = create_df(
        spark, "key string, time timestamp, weight long", [*events, ("a", None, 5)]
    )
    assert_rows_equal(
        with_rolling_count(df, "key", "time", "weight", window_size),
        [*expected, ("a", None, 5, 0)],
    )


def test_sessions_merge_at_exact_gap_and_when_nested(spark):
    minute_ranges = [(0, 200), (40, 40), (100, 100), (230, 230), (261, 261), (262, 262)]
    intervals = [
        ("a", at(minutes=start), at(minutes=end), 1) for start, end in minute_ranges
    ] + [("b", at(), at(), 1)]
    df = create_df(
        spark,
        "key string, first_time timestamp, last_time timestamp, events long",
        intervals,
    )
    expected = [
        ("a", at(), at(minutes=230), 4),
        ("a", at(minutes=261), at(minutes=262), 2),
        ("b", at(), at(), 1),
    ]
    assert_rows_equal(
        merge_sessions(df, "key", timedelta(minutes=30), ["events"]), expected
    )


def test_state_changes_are_numbered_across_bucket_boundaries(spark):
    rng = Random(9)
    states = [
        (key, at(hours=hour), rng.choice([1, 1, None]))
        for key in ("a", None)
        for hour in range(400)
    ]
    states, expected = [
        state for state in states if rng.random() < 0.15 + 0.5 * (state[1].day % 4 == 0)
    ], []
    for key in ("a", None):
        key_states = [state for state in states if state[0] == key]
        changes = [
            state
            for i, state in enumerate(key_states)
            if not i or state[2] != key_states[i - 1][2]
        ]
        end_times = [*(time for _, time, _ in changes[1:]), None]
        expected += [
            (*change, version, end)
            for version, (change, end) in enumerate(zip(changes, end_times), start=1)
        ]
    df = create_df(spark, "key string, time timestamp, state int", states)
    assert_rows_equal(detect_state_changes(df, ["key"], "time"), expected)
