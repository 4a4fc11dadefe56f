"""Score texts by their code length under context-tree weighting (CTW).

A byte is decomposed into eight binary decisions. Each of the 255 possible decisions, identified by its bit prefix,
has its own context tree: a node at depth d counts the zeros and ones that followed the same d preceding bytes.
A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's
weighted probabilities, which gives a mixture over all prunings of the tree (Willems, Shtarkov and Tjalkens, 1995).
A bit is predicted along its path from the root, weighting each node by its KT estimate's share of that mean.

The model is fully distributed. The deepest three levels are computed per subtree within tasks, and the few levels
above them with Spark aggregations. No context is pruned.

An n-gram is packed into an integer with the predicted byte in the lowest position. A node uses the same encoding
with the decision in place of that byte, so masking a node to its low bytes gives its ancestors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import (
    ColumnBatch,
    join_words,
    map_groups,
    to_padded_bytes,
    split_words,
)
from tillvoice.llm.documents import DOC_KEY, explode_copies
from tillvoice.llm.gamma import log_gamma
from tillvoice.llm.item_tables import MAX_BROADCAST_ITEMS, count_items, sum_over_items
from tillvoice.sources.scratch import materialise

MAX_DEPTH = 6
# Sentinel byte that marks the start and end of every text. It never occurs in valid UTF-8.
BOUNDARY = b"\xff"
_PADDING = 7

ArrayOrColumn = np.ndarray | Column


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 5,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Train on the documents matching ``train_filter``, with ``depth`` bytes of context, and score all documents.

    Each text is encoded as its words, ASCII-lowercased and joined by single spaces, followed by an end marker. Returns
    ``DOC_KEY``, ``n_bytes`` (including the end marker), ``score`` (log10 probability) and ``bits_per_byte``.
    A null or empty text is encoded as just the end marker. Duplicate rows all count towards training. With no training
    data, every byte costs eight bits. Texts are never truncated, a null ``train_filter`` is treated as false, extra
    columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
    tree = _ContextTree(depth)
    log_probs = materialise(
        _compute_log_probabilities(count_items(docs, tree.grams, train_filter), tree),
        "byte-probabilities",
    )
    scores = materialise(
        sum_over_items(docs, tree.grams, log_probs, ["score"], max_broadcast_items),
        "text-scores",
    )
    bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_items")
    return explode_copies(scores).select(
        *DOC_KEY,
        F.col("n_items").alias("n_bytes"),
        "score",
        bits_per_byte.alias("bits_per_byte"),
    )


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _kt_log_probability(
    zeros: ArrayOrColumn, ones: ArrayOrColumn, log: Callable
) -> ArrayOrColumn:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    gammas = (
        log_gamma(zeros + 0.5, log)
        + log_gamma(ones + 0.5, log)
        - log_gamma(zeros + ones + 1, log)
    )
    return gammas - math.log(math.pi)


def _kt_bit_probability(
    bit_count: ArrayOrColumn, zeros: ArrayOrColumn, ones: ArrayOrColumn
) -> ArrayOrColumn:
    """Return the Krichevsky-Trofimov probability of a bit value observed ``bit_count`` times."""
    return (bit_count + 0.5) / (zeros + ones + 1)


@dataclass(frozen=True)
class _WeightedSubtrees:
    """Subtree roots for one bit position, with each n-gram's root index, bit value and predicted probability."""

    roots: dict[str, np.ndarray]
    root_of: np.ndarray
    bit: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class _ContextTree:
    depth: int

    @property
    def subtree_depth(self) -> int:
        return max(self.depth - 2, 1)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-gram (byte plus context) for each encoded byte, and the offsets of each text."""
        normalised = join_words(*split_words(pc.ascii_lower(texts)))
        data, offsets = to_padded_bytes(normalised, BOUNDARY * _PADDING, BOUNDARY)
        is_target = np.ones(len(data), bool)
        is_target[offsets[:-1, None] + np.arange(_PADDING)] = False
        # Read each sliding eight-byte window as an int64, then mask it in place to the n-gram length.
        ngrams = np.ndarray(len(data) - _PADDING, "<i8", data, strides=(1,))[
            is_target[_PADDING:]
        ].byteswap(inplace=True)
        ngrams &= _low_bytes_mask(self.depth + 1)
        return ngrams, offsets - _PADDING * np.arange(len(offsets))

    def _weigh(self, ngrams: pa.RecordBatch) -> Iterator[_WeightedSubtrees]:
        items = ngrams["item"].to_numpy()
        counts = ngrams["count"].to_numpy()
        for bit_position in range(8):
            bit = (items >> bit_position) & 1
            decision = ((items & 255) | 256) >> (bit_position + 1)
            nodes, node_idx = np.unique((items & ~255) | decision, return_inverse=True)
            zeros, ones = np.bincount(node_idx, counts * (1 - bit)), np.bincount(
                node_idx, counts * bit
            )
            log_weighted = _kt_log_probability(zeros, ones, np.log)
            probability = _predict_bits(bit, zeros[node_idx], ones[node_idx])
            for depth in range(self.depth - 1, self.subtree_depth - 1, -1):
                nodes, parent_idx = np.unique(
                    nodes & _low_bytes_mask(depth + 1), return_inverse=True
                )
                zeros, ones, log_children = (
                    np.bincount(parent_idx, stat)
                    for stat in (zeros, ones, log_weighted)
                )
                log_kt = _kt_log_probability(zeros, ones, np.log)
                node_idx = parent_idx[node_idx]
                log_sum = np.logaddexp(log_kt, log_children)
                weight = np.exp(log_kt - log_sum)[node_idx]
                probability = (
                    weight * _predict_bits(bit, zeros[node_idx], ones[node_idx])
                    + (1 - weight) * probability
                )
                log_weighted = log_sum - math.log(2)
            roots = {
                "node": nodes,
                "zeros": zeros,
                "ones": ones,
                "weighted": log_weighted,
            }
            yield _WeightedSubtrees(roots, node_idx, bit, probability)

    def subtree_roots(self, ngrams: pa.RecordBatch) -> Iterator[ColumnBatch]:
        return (subtrees.roots for subtrees in self._weigh(ngrams))

    def predict(self, rows: pa.RecordBatch) -> Iterator[ColumnBatch]:
        """Yield the log10 probability of each n-gram's last byte. Rows with ``rest`` hold ancestor contributions."""
        ngrams = rows.filter(rows["rest"].is_null())
        ancestors = rows.filter(rows["rest"].is_valid()).sort_by("item")
        nodes, p_zero, p_one, weight = (
            ancestors[name].to_numpy()
            for name in ("item", "for_zero", "for_one", "rest")
        )
        score = np.zeros(len(ngrams))
        for subtrees in self._weigh(ngrams):
            root = np.searchsorted(nodes, subtrees.roots["node"])[subtrees.root_of]
            score += np.log10(
                np.where(subtrees.bit, p_one[root], p_zero[root])
                + weight[root] * subtrees.probability
            )
        yield {
            "item": ngrams["item"],
            "occurrences": ngrams["occurrences"],
            "score": score,
        }


def _predict_bits(bit: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _kt_bit_probability(np.where(bit, ones, zeros), zeros, ones)


def _compute_log_probabilities(counts: DataFrame, tree: _ContextTree) -> DataFrame:
    subtree = F.shiftright("item", 8).bitwiseAND(_low_bytes_mask(tree.subtree_depth))
    leaves = counts.select("item", "count", subtree.alias("subtree"))
    roots = map_groups(
        leaves,
        ["subtree"],
        tree.subtree_roots,
        "node long, zeros double, ones double, weighted double",
    )
    enriched_roots = _with_ancestor_contributions(
        materialise(roots, "subtree-roots"), tree.subtree_depth
    )
    contributions = enriched_roots.select(
        F.col("node").alias("item"), "for_zero", "for_one", "rest"
    )
    rows = counts.unionByName(contributions, allowMissingColumns=True).withColumn(
        "subtree", subtree
    )
    return map_groups(
        rows, ["subtree"], tree.predict, "item long, occurrences long, score double"
    )


def _with_ancestor_contributions(nodes: DataFrame, depth: int) -> DataFrame:
    """Add the ancestors' contributions to P(0) and P(1) for each ``node``, and its remaining weight as ``rest``."""
    if depth == 0:
        return nodes.withColumns(
            {"for_zero": F.lit(0.0), "for_one": F.lit(0.0), "rest": F.lit(1.0)}
        )
    nodes = nodes.withColumn("parent", F.col("node").bitwiseAND(_low_bytes_mask(depth)))
    zeros = F.col("zeros")
    ones = F.col("ones")
    log_kt = F.col("own")
    log_children = F.col("children")
    log_sum = F.greatest(log_kt, log_children) + F.log1p(
        F.exp(-F.abs(log_kt - log_children))
    )
    parents = (
        nodes.groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum(zeros).alias("zeros"),
            F.sum(ones).alias("ones"),
            F.sum("weighted").alias("children"),
        )
        .withColumn("own", _kt_log_probability(zeros, ones, F.log))
        .select(
            "node",
            zeros,
            ones,
            (log_sum - math.log(2)).alias("weighted"),
            F.exp(log_kt - log_sum).alias("share"),
        )
    )
    parent_weight = F.col("rest") * F.col("share")
    contributions = _with_ancestor_contributions(
        materialise(parents, "context-level"), depth - 1
    ).select(
        F.col("node").alias("parent"),
        (
            F.col("for_zero") + parent_weight * _kt_bit_probability(zeros, zeros, ones)
        ).alias("for_zero"),
        (
            F.col("for_one") + parent_weight * _kt_bit_probability(ones, zeros, ones)
        ).alias("for_one"),
        (F.col("rest") - parent_weight).alias("rest"),
    )
    return nodes.join(contributions, "parent")
