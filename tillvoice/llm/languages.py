"""Two-stage language identification: predict the language family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams of the whole text. The family is predicted
by one-vs-rest classifiers. Within a family, where languages are easily confused, a one-vs-one classifier for each pair
learns only what distinguishes those two languages, and the language with the most pairwise votes is chosen.
"""

import itertools
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.llm.batches import (
    join_words,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_padded_bytes,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from tillvoice.llm.documents import DOC_KEY, select_key_and_text, deterministic_uniform
from tillvoice.operators.frames import create_local_df
from tillvoice.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Indo-Aryan": ("as", "bn", "hi", "mr", "ne", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayic": ("id", "ms"),
}

FEATURE_BITS = 14
# One odd multiplier for each n-gram length, from one byte to four.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
# Lowercases ASCII letters, maps other ASCII bytes to 0 and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte) in string.ascii_letters else 0
        for byte in range(256)
    ],
    np.uint32,
)
_CHUNK_BYTES = 1 << 16
_TEXTS_PER_BATCH = 64
# Training data is augmented with excerpts of these word counts so that the classifiers also handle short texts.
_EXCERPT_WORDS = (1, 2, 4, 8, 24)
_SVM_PENALTY = 1.0
_MAX_EPOCHS = 12
_TOLERANCE = 0.1
# A margin of 1 corresponds to a confidence of 98%.
_LOG_ODDS_PER_MARGIN = 4.0


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}").eqNullSafe(True)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels grouped by family, with one row of weights per task in ``build_binary_tasks(families)``."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, a confidence from 0 to 1 that increases with the margins.

        Null texts and texts without a letter are ``UNDETERMINED`` with score 0, as is every text if the model has
        no languages. Ties go to the first label in code point order.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.families:
            return undetermined
        families = self.families
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, max_rows=_TEXTS_PER_BATCH)
            margins = np.concatenate(
                [
                    _extract_ngram_features(texts[rows]) @ broadcast_weights.value.T
                    for rows in slices
                ]
            )
            languages, scores = _predict_from_margins(
                families, margins.astype(np.float64)
            )
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
            )

        return F.when(has_letter(text), identify_language(text)).otherwise(undetermined)


def train(
    labelled_docs: DataFrame,
    texts_per_language: int = 600,
    max_languages: int = 256,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the documents that have a ``lang`` label and contain a letter.

    The training set is bounded: up to ``texts_per_language`` texts, sampled by hash, for each of the ``max_languages``
    most frequent labels. Each classifier is fitted in its own Spark task, on about that many texts per class.
    """
    valid_docs = select_key_and_text(labelled_docs, "lang").filter(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    counts = dict(
        valid_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    label_families = _group_by_family(sorted(counts), families)
    binary_tasks = build_binary_tasks(label_families)
    weights = np.zeros((len(binary_tasks), 1 << FEATURE_BITS), np.float32)
    if not binary_tasks:
        return LanguageModel(label_families, weights)

    spark = labelled_docs.sparkSession
    quota_rows = [
        (classifier_id, lang, sign, math.ceil(texts_per_language * fraction))
        for classifier_id, task in enumerate(binary_tasks)
        for class_languages, sign in zip(task, (1, -1))
        for lang, fraction in _compute_sampling_fractions(
            class_languages, counts
        ).items()
    ]
    quotas = create_local_df(
        spark,
        quota_rows,
        StructType.fromDDL("machine int, lang string, sign int, quota int"),
    )
    examples = _sample_per_language(valid_docs, counts, texts_per_language).join(
        F.broadcast(quotas), "lang"
    )
    classifiers = (
        examples.filter(F.col("rank") <= F.col("quota"))
        .select("machine", "sign", "text")
        .repartitionById(len(binary_tasks), "machine")
        .groupBy("machine")
        .applyInArrow(_fit_binary_classifier, "machine int, weights binary")
    )
    for classifier_id, weight_bytes in classifiers.collect():
        weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(label_families, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``DOC_KEY``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    See ``LanguageModel.identify``. Duplicate rows get identical results, extra columns are ignored, and empty input
    gives empty output.
    """
    prediction = model.identify(docs.sparkSession, F.col("text"))
    return (
        select_key_and_text(docs)
        .select(*DOC_KEY, prediction.alias("guess"))
        .select(*DOC_KEY, "guess.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that contain a letter and have a language score of at least ``min_score``.

    The score check is skipped if the model has no languages.
    """
    text = F.col("text").cast("string")
    if not model.families:
        return docs.filter(has_letter(text))
    return docs.filter(
        has_letter(text)
        & (model.identify(docs.sparkSession, text)["score"] >= min_score)
    )


def build_binary_tasks(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each classifier's positive and negative labels: one-vs-rest by family, then one-vs-one within each."""
    one_vs_rest = [
        (family, [lang for other in families if other != family for lang in other])
        for family in families
    ]
    one_vs_one = [
        ([positive], [negative])
        for family in families
        for positive, negative in itertools.combinations(family, 2)
    ]
    return (one_vs_rest if len(families) > 1 else []) + one_vs_one


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    """Group labels by family. Labels such as 'pt-BR' or 'SR_Latn' fall back to their primary language subtag."""
    family_by_lang = {
        lang: tuple(family) for family in families.values() for lang in family
    }
    labels_by_family = defaultdict(list)
    for label in languages:
        lang = re.split("[-_]", label)[0].lower()
        labels_by_family[
            family_by_lang.get(label) or family_by_lang.get(lang, (lang,))
        ].append(label)
    return tuple(map(tuple, labels_by_family.values()))


def _compute_sampling_fractions(
    languages: Sequence[str], counts: Mapping[str, int]
) -> dict[str, float]:
    """Allocate half of a class's sample uniformly, so that rare languages are represented, and half by frequency."""
    total = sum(counts[lang] for lang in languages)
    return {lang: (1 / len(languages) + counts[lang] / total) / 2 for lang in languages}


def _sample_per_language(
    docs: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the first ``sample_size`` texts of each language in hash order, with their ``rank``.

    A pre-filter at the scan oversamples slightly, so few extra rows are shuffled.
    """
    oversampled_size = sample_size + 6 * math.sqrt(sample_size) + 20
    rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts.items()
            for value in (lang, oversampled_size / count)
        )
    )
    candidates = docs.withColumn("draw", deterministic_uniform(*DOC_KEY)).filter(
        F.col("draw") < F.try_element_at(rates, "lang")
    )
    return top_n_per_group(candidates, ["lang"], [F.col("draw")], sample_size, "rank")


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, which form a vector with unit L2 norm."""
    lookback = len(_HASH_MULTIPLIERS) - 1
    data, offsets = to_padded_bytes(texts, b" " * lookback, b" " * lookback)
    counts = np.zeros(len(texts) << FEATURE_BITS, np.int32)
    for start in range(lookback, len(data), _CHUNK_BYTES):
        case_folded = _CASE_FOLD_TABLE[data[start - lookback : start + _CHUNK_BYTES]]
        chunk_size = len(case_folded) - lookback
        feature_offsets = (
            offsets_to_row_indices(offsets.clip(start, start + chunk_size))
            << FEATURE_BITS
        )
        ngrams = np.zeros(chunk_size, np.uint32)
        for lag, multiplier in enumerate(_HASH_MULTIPLIERS):
            ngrams |= case_folded[lookback - lag :][:chunk_size] << (8 * lag)
            np.add.at(
                counts,
                feature_offsets + ((ngrams * multiplier) >> (32 - FEATURE_BITS)),
                np.int32(1),
            )
    frequencies = counts.reshape(len(texts), -1).astype(np.float32)
    # N-grams with no letters all hash to feature 0.
    frequencies[:, 0] = 0
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    classifier_id = examples["machine"][:1]
    examples = (
        examples.group_by(["sign", "text"])
        .aggregate([])
        .sort_by([("sign", "ascending"), ("text", "ascending")])
    )
    rng = np.random.default_rng(0)
    texts = examples["text"].combine_chunks()
    words, offsets = split_words(texts)
    variants = [texts]
    for excerpt_length in _EXCERPT_WORDS:
        lengths = np.minimum(np.diff(offsets), excerpt_length)
        starts = rng.integers(offsets[:-1], offsets[1:] - lengths, endpoint=True)
        variants.append(
            join_words(
                words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
            )
        )
    sparse_vectors = [
        (indices := np.flatnonzero(dense_vector > 0), dense_vector[indices])
        for variant in variants
        for rows in iter_text_slices(variant, max_rows=_TEXTS_PER_BATCH)
        for dense_vector in _extract_ngram_features(variant[rows])
    ]
    weights = _fit_linear_svm(
        sparse_vectors, examples["sign"].to_pylist() * len(variants), rng
    )
    return pa.table({"machine": classifier_id, "weights": [weights.tobytes()]})


def _fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit sparse unit-norm vectors by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    alphas = [0.0] * len(vectors)
    ridge = 0.5 / _SVM_PENALTY
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = (
                labels[i] * float(weights[indices] @ values) - 1 + ridge * alphas[i]
            )
            if step := max(-gradient / (1 + ridge), -alphas[i]):
                alphas[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _predict_from_margins(
    families: Sequence[Sequence[str]], margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language and confidence, given its margin from each binary classifier."""
    predicted_family = np.zeros(len(margins), int)
    scores = np.ones(len(margins))
    classifier_offset = 0
    if len(families) > 1:
        classifier_offset = len(families)
        odds = np.exp(margins[:, :classifier_offset] * _LOG_ODDS_PER_MARGIN)
        # The 1 in the denominator represents an implicit "no known family" class.
        predicted_family = odds.argmax(axis=1)
        scores = odds.max(axis=1) / (1 + odds.sum(axis=1))
    languages = np.empty(len(margins), object)
    for family_index, family in enumerate(families):
        rows, (positive, negative) = np.flatnonzero(
            predicted_family == family_index
        ), np.triu_indices(len(family), 1)
        pairwise_margins = np.full((len(rows), len(family), len(family)), np.inf)
        pairwise_margins[:, positive, negative] = margins[
            rows, classifier_offset : classifier_offset + len(positive)
        ]
        pairwise_margins[:, negative, positive] = -pairwise_margins[
            :, positive, negative
        ]
        classifier_offset += len(positive)
        min_confidence = _margin_to_confidence(pairwise_margins.min(axis=2))
        best_index = ((pairwise_margins > 0).sum(axis=2) + min_confidence).argmax(
            axis=1
        )
        languages[rows] = np.array(family, object)[best_index]
        scores[rows] *= min_confidence[np.arange(len(rows)), best_index]
    return languages, scores


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins * _LOG_ODDS_PER_MARGIN / 2)) / 2
