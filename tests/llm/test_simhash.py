import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    create_edge_case_corpus,
    create_corpus_from_texts,
    reference_fingerprint,
    generate_text,
    run_sql,
)
from tests.support import create_df, get_executed_plan, rows_of
from tillvoice.llm import queries, simhash
from tillvoice.llm.components import connected_components
from tillvoice.llm.near_copies import (
    chain_links,
    drop_near_duplicates,
    find_near_duplicates,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def reference_near_dedup(rows):
    fingerprints = [reference_fingerprint(row[1], 3) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    components = reference_components(
        range(len(rows)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    for i, row in enumerate(rows):
        representative = min(
            components[i],
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        yield row[0], fingerprints[i], rows[representative][0], len(
            components[i]
        ), i == representative


@pytest.fixture(scope="module")
def clustered():
    """Return fingerprints within a small Hamming distance of one of four cluster centres."""
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(600)
    ]
    return [rng.choice(centres) ^ mask for mask in flip_masks]


def test_weighted_fingerprints_match_reference_on_edge_cases_without_python_udfs(spark):
    copy_counts = Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
    fingerprints_df = simhash.fingerprints(create_edge_case_corpus(spark))
    expected = [
        (
            doc_id,
            copies,
            signed(reference_fingerprint(text, 2, lambda term: min(len(term), 24))),
        )
        for (doc_id, text), copies in copy_counts.items()
    ]
    assert_same_rows(fingerprints_df.drop("text_hash"), expected)
    assert not any(
        name in get_executed_plan(fingerprints_df)
        for name in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "search, radius",
    [
        (simhash.within_radius, 1),
        (simhash.within_radius, 3),
        *((chain_links, radius) for radius in (0, 1, 2, 4)),
    ],
)
def test_search_finds_each_pair_within_radius_once_in_skewed_buckets(
    spark, clustered, search, radius
):
    fingerprints_df = create_df(
        spark, "fingerprint long", [(signed(value),) for value in clustered]
    )
    expected_pairs = [
        pair
        for pair in itertools.combinations(set(clustered), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]
    actual_pairs = rows_of(search(fingerprints_df, radius, tile=16))
    assert sorted(map(sorted, actual_pairs)) == sorted(
        sorted(map(signed, pair)) for pair in expected_pairs
    )


def test_count_neighbours_counts_rows_not_distinct_fingerprints(spark):
    fingerprints_df = create_df(
        spark,
        "copies long, fingerprint long",
        [(2, 0), (1, 0), (4, 0b111), (1, 0b1111), (1, -1)],
    )
    assert_same_rows(
        simhash.count_neighbours(fingerprints_df),
        [(0, 6), (0, 6), (7, 7), (15, 4), (-1, 0)],
        "fingerprint",
        "n_near",
    )


def test_connected_components_of_path_star_and_pairs_across_many_tasks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    edges = [(n, n + 1) for n in (*range(400), *range(1000, 1100, 2))] + [
        (-1, -n) for n in range(1, 300)
    ]
    random.Random(4).shuffle(edges)
    labels = dict(
        rows_of(
            connected_components(
                create_df(spark, "a long, b long", edges), links_per_task=100
            )
        )
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == components.keys()
    assert all(
        labels[node] in component and labels[node] == labels[min(component)]
        for node, component in components.items()
    )


def test_finds_near_duplicates_in_edge_case_rows(spark):
    expected = [
        (doc_id, signed(value), *rest)
        for doc_id, value, *rest in reference_near_dedup(EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        find_near_duplicates(create_edge_case_corpus(spark)).drop("text_hash"), expected
    )


def test_drops_lightly_edited_duplicate(spark):
    text = generate_text(1, 8000)
    docs = create_corpus_from_texts(
        spark, [generate_text(2, 8000), text, f"{text.upper()} and more"]
    ).withColumn("kept", F.lit("mine"))
    assert_same_rows(
        drop_near_duplicates(docs), [(0, "mine"), (1, "mine")], "doc_id", "kept"
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_corpus_from_texts(spark, [])).count() == 0
    assert (
        simhash.count_neighbours(
            simhash.fingerprints(create_corpus_from_texts(spark, []))
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    reference_rows = reference_near_dedup(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in reference_rows
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, sample_dir), expected)
