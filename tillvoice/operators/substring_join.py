"""Join texts to the keywords they contain, without a cross join."""

from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The automaton uses about 50 bytes per keyword character in every Python worker.
MAX_AUTOMATON_BYTES = 2_000_000
ANCHOR_BYTES = 8


def substring_join(
    texts_df: DataFrame,
    keywords_df: DataFrame,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    keep_texts: bool = False,
) -> DataFrame:
    """Join each row of ``texts_df`` to every row of ``keywords_df`` whose ``keyword`` occurs in its ``text``.

    The result has all columns of both sides except ``text``; the other columns of ``texts_df`` must uniquely
    identify a row. Null and empty keywords never match. If the distinct keywords total at most
    ``max_automaton_bytes``, they are broadcast as one automaton; otherwise a distributed join is used. With
    ``keep_texts``, every text gets one extra row with a null keyword.
    """
    patterns_df = keywords_df.select("keyword").where(F.col("keyword") != "").distinct()
    keyword_bytes = F.octet_length("keyword")
    anchor_widths = F.collect_set(F.least(keyword_bytes, F.lit(ANCHOR_BYTES)))
    total_bytes, max_keyword_bytes, widths = patterns_df.agg(
        F.sum(keyword_bytes), F.max(keyword_bytes), anchor_widths
    ).first()
    null_keyword_df = (
        texts_df.drop("text")
        .withColumn("keyword", F.lit(None).cast("string"))
        .where(F.lit(keep_texts))
    )
    if not total_bytes:
        matches_df = null_keyword_df
    elif total_bytes <= max_automaton_bytes:
        matches_df = _find_with_automaton(
            texts_df, [keyword for (keyword,) in patterns_df.collect()], keep_texts
        )
    else:
        matches_df = _find_with_anchors(
            texts_df, patterns_df, widths, max_keyword_bytes
        ).unionByName(null_keyword_df)
    return matches_df.join(keywords_df, "keyword", "left")


def _find_with_automaton(
    texts_df: DataFrame, keywords: Sequence[str], keep_texts: bool
) -> DataFrame:
    """Find all keywords, including overlapping ones, in a single Aho-Corasick pass over each text."""
    automaton = ahocorasick.Automaton()
    for keyword in keywords:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    automaton_bc = texts_df.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def find_keywords(batch: pd.Series) -> pd.Series:
        search = automaton_bc.value.iter
        return pd.Series(
            [list({keyword for _, keyword in search(text or "")}) for text in batch]
        )

    matches = (
        F.array_append(find_keywords("text"), F.lit(None))
        if keep_texts
        else find_keywords("text")
    )
    return texts_df.withColumn("keyword", F.explode(matches)).drop("text")


def _find_with_anchors(
    texts_df: DataFrame,
    keywords_df: DataFrame,
    widths: Sequence[int],
    max_keyword_bytes: int,
) -> DataFrame:
    """Equi-join each text position to the keywords on a short prefix (the anchor), then verify the full match.

    Matching on bytes is equivalent to matching on characters, since no UTF-8 character starts inside another.
    """
    # A short keyword is its own anchor, so it does not make the anchors of longer keywords less selective.
    binary_keyword = F.col("keyword").cast("binary")
    anchors_df = keywords_df.withColumn(
        "_anchor", F.substring(binary_keyword, 1, ANCHOR_BYTES)
    )

    id_cols = texts_df.drop("text").columns
    positions_df = (
        texts_df.withColumn("_bytes", F.col("text").cast("binary"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.length("_bytes"))))
        .withColumn("_width", F.explode(F.lit(sorted(widths))))
        .select(
            *id_cols,
            F.substring("_bytes", "_start", "_width").alias("_anchor"),
            F.substring("_bytes", "_start", F.lit(max_keyword_bytes)).alias("_ahead"),
        )
    )
    matches_df = positions_df.join(anchors_df, "_anchor").where(
        F.startswith("_ahead", binary_keyword)
    )
    return matches_df.select(*id_cols, "keyword").distinct()
