"""Extract two separate feature views of a document: its text content and its page metadata.

A view is a struct of ``tokens`` (distinct hashed categorical features) and ``measures`` (a fixed-length numeric vector).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.llm.batches import (
    ColumnBatch,
    to_list_array,
    hash_words,
    split_batches,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_padded_bytes,
    reduce_rows,
    run_start_mask,
    split_words,
)
from tillvoice.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_key_and_text
from tillvoice.operators.frames import create_empty_df
from tillvoice.sources.scratch import materialise

VIEWS = ("content", "metadata")

_VIEW_SCHEMA = "struct<tokens: array<int>, measures: array<float>>"
_PROSE_PUNCTUATION = ".,'\"-()"
# Byte classes whose relative frequencies serve as style features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            -1,
        )
        for byte in range(256)
    ],
    np.int8,
)


def extract_feature_views(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Materialise ``DOC_KEY`` and each row's ``content`` and ``metadata`` views. Texts are read once, without a shuffle.

    ``docs`` also needs ``source`` and ``lang``, and ``pages`` needs ``doc_id``, ``url`` and ``html``. Nulls and missing
    pages are treated as ordinary feature values. If a document has several pages, the one whose URL sorts first is
    used. Null and empty texts have no tokens, long texts are not truncated, duplicate rows are preserved, extra
    columns are ignored, and empty input gives empty output.
    """
    if pages is None:
        pages = create_empty_df(
            docs.sparkSession,
            StructType.fromDDL("doc_id long, url string, html string"),
        )
    input_df = select_key_and_text(
        docs, *(F.col(name).cast("string") for name in ("source", "lang"))
    )
    schema = f"{DOC_KEY_SCHEMA}, source string, lang string, n_bytes int, n_lines int, content {_VIEW_SCHEMA}"
    features_df = map_batches(input_df, _describe_texts, schema)
    views_df = features_df.join(_extract_page_metadata(pages), "doc_id", "left").select(
        *DOC_KEY, "content", _metadata().alias("metadata")
    )
    return materialise(views_df, "views")


def _describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in split_batches(batches):
        yield {
            **{name: batch[name] for name in ("doc_id", "text_hash", "source", "lang")},
            "n_bytes": pc.binary_length(batch["text"]),
            "n_lines": pc.add(pc.count_substring(batch["text"], "\n"), 1),
            "content": _build_content_view(batch["text"]),
        }


def _build_content_view(texts: pa.Array) -> pa.StructArray:
    """Build the content view from word hashes and the ratios of byte classes, short words and repeated words.

    Words are lowercased and stripped of surrounding punctuation before hashing.
    """
    data, byte_offsets = to_padded_bytes(texts)
    class_ids = _BYTE_CLASS_LOOKUP[data]
    words, offsets = split_words(texts)
    lengths = pc.binary_length(words).to_numpy()
    word_hashes = hash_words(pc.ascii_trim(pc.ascii_lower(words), string.punctuation))
    row_word_keys = (offsets_to_row_indices(offsets) << 32) | (
        word_hashes >> 32
    ).astype(np.int64)
    sorted_keys = np.sort(row_word_keys)
    distinct_keys = sorted_keys[run_start_mask(sorted_keys)]
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(texts))

    # The smoothing constants shrink the noisy ratios of very short texts towards zero.
    n_bytes = np.diff(byte_offsets) + 8
    n_words = np.diff(offsets) + 2
    numeric_features = np.column_stack(
        [
            *(
                reduce_rows(np.add, class_ids == class_id, byte_offsets) / n_bytes
                for class_id in range(len(_BYTE_CLASSES))
            ),
            reduce_rows(np.add, lengths == 1, offsets) / n_words,
            reduce_rows(np.add, (lengths > 1) & (lengths < 5), offsets) / n_words,
            reduce_rows(np.add, ~run_start_mask(row_word_keys), offsets) / n_words,
            (np.diff(offsets) - n_distinct) / n_words,
            np.log(n_words),
        ]
    )
    tokens = to_list_array(
        distinct_keys.astype(np.int32), lengths_to_offsets(n_distinct)
    )
    feature_vectors = to_list_array(
        numeric_features.astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * numeric_features.shape[1],
    )
    return pa.StructArray.from_arrays([tokens, feature_vectors], ["tokens", "measures"])


def _extract_page_metadata(pages: DataFrame) -> DataFrame:
    page_metadata = F.struct(
        F.coalesce("url", F.lit("")).alias("url"),
        F.regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1).alias("title"),
        F.octet_length("html").alias("n_bytes"),
        F.regexp_count("html", F.lit(r"<[aA]\s")).alias("n_links"),
    )
    valid_df = pages.filter(F.col("doc_id").isNotNull())
    return valid_df.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(page_metadata).alias("page")
    )


def _metadata() -> Column:
    """Build the metadata view from the source, language, URL components, title style and page layout."""
    url = F.col("page.url")
    title = F.col("page.title")
    host = F.regexp_extract(url, r"//([^/?#]*)", 1)
    categorical_features = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "scheme": F.substring_index(url, ":", 1),
        "host": host,
        "domain": F.substring_index(host, ".", -2),
        "extension": F.regexp_extract(url, r"//.*/[^/?#]*\.(\w+)(?:[?#]|$)", 1),
        "has_query": url.contains("?"),
    }
    title_words = F.split(title, " ")
    numeric_features = [
        F.log1p("n_bytes"),
        F.log1p(F.col("n_bytes") / F.col("n_lines")),
        url.isNotNull(),
        F.log1p(F.col("page.n_bytes") / (F.col("n_bytes") + 1)),
        F.log1p("page.n_links"),
        F.regexp_count(title, F.lit(r"\p{Lu}")) / (F.length(title) + 8),
        F.regexp_count(title, F.lit(r"[^\p{L}\p{N}\s.,]")) / (F.length(title) + 8),
        1 - F.array_size(F.array_distinct(title_words)) / F.array_size(title_words),
    ]
    return F.struct(
        F.array(
            *(
                F.hash(F.lit(name), value)
                for name, value in categorical_features.items()
            )
        ).alias("tokens"),
        F.array(
            *(
                F.coalesce(feature.cast("float"), F.lit(0).cast("float"))
                for feature in numeric_features
            )
        ).alias("measures"),
    )
