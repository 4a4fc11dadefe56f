"""Unigram language model with additive smoothing, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import hash_words, split_words
from tillvoice.llm.documents import DOC_KEY
from tillvoice.llm.item_tables import MAX_BROADCAST_ITEMS, count_items, sum_over_items

_END_OF_TEXT_ID = 0


def compute_unigram_scores(
    docs: DataFrame,
    train_filter: Column,
    smoothing: float = 0.1,
    broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return ``copies``, ``n_tokens``, ``n_known``, ``train_tokens`` and log10 probability ``score`` per ``DOC_KEY``.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token, which is the only token of a null
    or empty text. With N training tokens and vocabulary size V, a token seen c times has probability
    (c + smoothing) / (N + smoothing (V + 1)). Words are identified by a 64-bit hash.
    """
    counts_df = count_items(docs, _tokenize, train_filter)
    in_vocab = F.col("count") > 0
    train_tokens, vocab_size = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(in_vocab)
    ).first()
    log_prob = F.log10(
        (F.col("count") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    scores_df = counts_df.select(
        "item",
        "occurrences",
        in_vocab.cast("double").alias("known"),
        log_prob.alias("score"),
    )
    return sum_over_items(
        docs, _tokenize, scores_df, ["known", "score"], broadcast_items
    ).select(
        *DOC_KEY,
        "copies",
        F.col("n_items").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return np.insert(
        hash_words(words).view(np.int64), offsets[1:], _END_OF_TEXT_ID
    ), offsets + np.arange(len(offsets))
