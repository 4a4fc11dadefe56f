"""Small test corpora and helpers. All texts, addresses and chat turns here and in the tests are synthetic."""

import random
import re

import duckdb
import numpy as np
import xxhash

from tests.support import create_df, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "copies",
    "kept",
    "score",
    "size",
    "start",
    "fingerprint",
    "shard",
    "words",
    "length",
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def reference_fingerprint(text, shingle_size, weight_fn=lambda shingle: 1):
    """Return the 64-bit SimHash fingerprint as an unsigned integer."""
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + shingle_size]).encode()
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    weights = np.array([weight_fn(shingle) for shingle in shingles])
    return sum(
        1 << bit
        for bit in range(64)
        if np.where((hashes >> bit) & 1, weights, -weights).sum() > 0
    )


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_corpus(spark, rows):
    """Create a documents DataFrame from tuples, padding omitted ``lang`` and ``source`` values with nulls."""
    return create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def create_corpus_from_texts(spark, texts):
    return create_corpus(spark, list(enumerate(texts)))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \t\r\n\x0b\x0c", "xx", "a"),
    (4, "One", "xx", "b"),
    (5, "oNE", None, "b"),
    (6, "É\u00a0é \U0001f600 \x00 İ\x1c", "yy", None),
    (7, generate_text(7, 60), "xx", "a"),
    (7, generate_text(7, 60), "xx", "a"),
    (7, generate_text(8, 50), "xx", "b"),
    (None, generate_text(9, 40), "xx", "c"),
    (None, None, None, None),
    (-(2**63), generate_text(10, 45), "xx", "c"),
    (2**63 - 1, generate_text(10, 45), "xx", "c"),
    (8, "12 34 !?", "yy", "c"),
    (9, generate_text(11, 220_000), "xx", "a"),
    (10, "x" * 100_000, "yy", "b"),
]


def create_edge_case_corpus(spark):
    """Create a corpus from ``EDGE_CASE_ROWS``, with extra columns that collide with the operators' internal ones."""
    return create_corpus(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def normalize_row_order(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_same_rows(result, expected, *columns):
    assert normalize_row_order(rows_of(result, *columns)) == normalize_row_order(
        expected
    )


def run_sql(data_dir, sql, **tables):
    """Run a DuckDB query over the documents in ``data_dir`` and any extra Arrow tables, and return its rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).fetchall()
