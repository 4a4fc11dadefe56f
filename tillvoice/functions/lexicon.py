"""Keyword lexicons and column expressions for rule-based text classification."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.functions.text import has_whole_word

UNKNOWN = "Unknown"
GENERAL_INQUIRY = "General Inquiry"
SHIPPING_ISSUE = "Shipping Issue"
PRODUCT_DEFECT = "Product Defect"
NEGATIVE = "Negative"


@dataclass(frozen=True)
class Lexicon:
    """Labelled keyword lists in order of precedence, with a default label for text that matches none."""

    lists: tuple[tuple[str, tuple[str, ...]], ...]
    default: str | None

    @classmethod
    def of(
        cls, keywords_by_label: Mapping[str, Sequence[str]], default: str
    ) -> Lexicon:
        return cls(
            tuple(
                (label, tuple(keywords))
                for label, keywords in keywords_by_label.items()
            ),
            default,
        )

    @property
    def labels(self) -> list[str]:
        return [label for label, _ in self.lists] + [self.default]


# Default keywords for each complaint category, product category and sentiment.
COMPLAINT_LEXICON = Lexicon.of(
    {
        SHIPPING_ISSUE: [
            "delivery",
            "ship",
            "late",
            "delayed",
            "arrive",
            "tracking",
            "package",
            "courier",
        ],
        PRODUCT_DEFECT: [
            "broken",
            "damage",
            "defect",
            "quality",
            "wrong",
            "missing",
            "faulty",
        ],
        "Customer Service": [
            "service",
            "support",
            "help",
            "response",
            "rude",
            "staff",
            "contact",
        ],
        "Payment Issue": [
            "refund",
            "money",
            "charge",
            "payment",
            "bill",
            "price",
            "expensive",
        ],
    },
    default=GENERAL_INQUIRY,
)
PRODUCT_LEXICON = Lexicon.of(
    {
        "Furniture": [
            "chair",
            "table",
            "desk",
            "furniture",
            "cabinet",
            "shelf",
            "bookcase",
        ],
        "Technology": [
            "phone",
            "computer",
            "laptop",
            "tablet",
            "printer",
            "machine",
            "technology",
            "tech",
        ],
        "Office Supplies": ["paper", "pen", "binder", "envelope", "supplies", "office"],
    },
    default=UNKNOWN,
)
NEGATIVE_WORDS = (
    "bad",
    "terrible",
    "worst",
    "awful",
    "poor",
    "horrible",
    "disappointing",
    "broken",
    "damage",
    "late",
    "never",
    "hate",
    "angry",
    "frustrated",
)
POSITIVE_WORDS = (
    "good",
    "great",
    "excellent",
    "love",
    "best",
    "perfect",
    "amazing",
    "thank",
)


@dataclass(frozen=True)
class KeywordRules:
    """Keyword lists and matching options for a tweet's complaint, product and sentiment labels.

    Keywords match as substrings by default, so 'plate' matches 'late' and 'tablet' is labelled as furniture.
    With ``whole_words``, a match must not be adjacent to a letter, digit or underscore. The matching methods
    expect the output of ``normalize_for_matching``, so callers normalize each text only once.
    """

    complaints: Lexicon = COMPLAINT_LEXICON
    products: Lexicon = PRODUCT_LEXICON
    negative_words: tuple[str, ...] = NEGATIVE_WORDS
    positive_words: tuple[str, ...] = POSITIVE_WORDS
    whole_words: bool = False

    def holds(self, normalized_text: Column, keyword: str) -> Column:
        """Return whether the text contains the keyword."""
        has_substring = F.contains(normalized_text, F.lit(keyword.lower().encode()))
        return (
            has_substring
            & has_whole_word(normalized_text.cast("string"), keyword.lower())
            if self.whole_words
            else has_substring
        )

    def first_match(self, normalized_text: Column, lexicon: Lexicon) -> Column:
        """Return the first label with a matching keyword, falling back to the default; 'Unknown' for empty text."""
        label_expr = F.when(F.length(normalized_text) == 0, UNKNOWN)
        for label, keywords in lexicon.lists:
            matches = [self.holds(normalized_text, keyword) for keyword in keywords]
            label_expr = label_expr.when(
                reduce(operator.or_, matches, F.lit(False)), label
            )
        return label_expr.otherwise(lexicon.default)

    def words_found(self, normalized_text: Column, keywords: Sequence[str]) -> Column:
        """Count how many of the keywords occur in the text, ignoring repeated occurrences."""
        return sum(
            (self.holds(normalized_text, keyword).cast("int") for keyword in keywords),
            F.lit(0),
        )


DEFAULT_KEYWORD_RULES = KeywordRules()


def normalize_for_matching(text: Column) -> Column:
    """Normalize text for keyword matching by lowercasing it and replacing null with an empty string.

    The result is cast to binary, which Spark searches twice as fast. The matches are identical because
    one UTF-8 character cannot start inside another.
    """
    return F.lower(F.coalesce(text, F.lit(""))).cast("binary")


def sentiment(negative_count: Column, positive_count: Column) -> Column:
    """Return the sentiment with the higher keyword count, or 'Neutral' on a tie."""
    return (
        F.when(negative_count > positive_count, NEGATIVE)
        .when(positive_count > negative_count, "Positive")
        .otherwise("Neutral")
    )
