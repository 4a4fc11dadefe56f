"""Corpus operators configured with their production settings: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``pages`` (url, html). The ``sql`` folder has DuckDB reference queries for the results that SQL can express.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm import (
    context_tree,
    cotraining,
    languages,
    mixing,
    packing,
    simhash,
    tokens,
    views,
)
from tillvoice.llm.documents import DOC_KEY, held_out
from tillvoice.llm.exact_copies import find_exact_duplicates
from tillvoice.llm.near_copies import find_near_duplicates
from tillvoice.llm.substrings import remove_duplicate_substrings
from tillvoice.llm.unigrams import compute_unigram_scores
from tillvoice.operators.frames import null_safe_join

EXACT_DEDUP_OPTIONS = {"keep_largest_id": True, "ignore_ascii_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 2}
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sql(name: str) -> str:
    """Load the named DuckDB query, which expects views with the same names as the tables."""
    return (files("tillvoice.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate substrings of 35 or more words, and hash the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("repeats").alias("n_repeats"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-tree weighting and a unigram baseline, holding out 10%."""
    docs = read_table(spark, data_dir)
    is_held_out = held_out(10)
    baseline = compute_unigram_scores(docs, ~is_held_out).withColumnRenamed(
        "score", "base_score"
    )
    return null_safe_join(
        context_tree.score_documents(docs, ~is_held_out), baseline, DOC_KEY
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def train_language_id_model(docs: DataFrame) -> languages.LanguageModel:
    """Train the language identification model on 80% of the documents."""
    return languages.train(docs.filter(~held_out(5)))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a confidence score, holding out 20% from training."""
    docs = read_table(spark, data_dir)
    predictions = languages.identify_languages(docs, train_language_id_model(docs))
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokens.tokenize_into_chunks(
        docs,
        tokens.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        MAX_SEQUENCE_LENGTH,
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    piece_metadata = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_sequences(piece_metadata, MAX_SEQUENCE_LENGTH)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed token sequences used for training; see ``packing.assemble_sequences``."""
    return packing.assemble_sequences(
        packing.pack_sequences(
            _tokenize_documents(docs, tokenizer_dir), MAX_SEQUENCE_LENGTH
        )
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few 2,048-token sequences as the search can find."""
    return build_sequence_layout(read_table(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir), **EXACT_DEDUP_OPTIONS
    ).drop("text_hash")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    return find_near_duplicates(
        read_table(spark, data_dir), **NEAR_DEDUP_OPTIONS
    ).select(
        "doc_id",
        simhash.to_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
        "component_size",
        "kept",
    )


def build_source_mixture(docs: DataFrame) -> mixing.Mixture:
    """Sample 1.5x the corpus with round-robin source weights of 3, 1 and 2, using each document at most twice."""
    return mixing.mix_sources(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget=1.5,
        max_repeats=2,
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    report = build_source_mixture(read_table(spark, data_dir)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "shard", "position"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and mark it as ``kept`` if it passes both thresholds.

    Pages are matched to documents by the id at the end of the URL path. Labels for 20% of the ids are held out.
    """
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        url_doc_id.alias("doc_id"), "url", "html"
    )
    scored = features = views.extract_feature_views(read_table(spark, data_dir), pages)
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    for label_col in ("quality", "toxic"):
        classifier = cotraining.co_train(
            features, labels.select("doc_id", F.col(label_col).alias("label"))
        )
        scored = classifier.score(scored, f"{label_col}_score")
    is_kept = (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= 0.5)
    return scored.select(
        "doc_id",
        is_kept.alias("kept"),
        "quality_score",
        "toxic_score",
        "quality_score_content",
        "quality_score_metadata",
        held_out(5).alias("held_out"),
    )
