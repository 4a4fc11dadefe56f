"""Word matching, tokenization and order ID extraction for free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java lookbehind uses full code points only if the pattern contains a character above U+FFFF, such as this letter.
_WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}_" + "\N{MATHEMATICAL BOLD SMALL A}]"
# Match @handles without capturing them, so no part of a handle is extracted as a term.
_HANDLE_OR_TERM_PATTERN = r"@\p{L}+|(\p{L}{3,})"
_ORDER_ID_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]{2}-[0-9]{4}-[0-9]+"


def word_count(text: Column) -> Column:
    """Count the tokens delimited by single spaces, including empty tokens."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def has_whole_word(text: Column, word: str) -> Column:
    """Return whether the word or phrase occurs with no adjacent letter, decimal digit or underscore."""
    # Starting the pattern with a literal lets the regex engine skip ahead instead of trying every position.
    escaped_word = re.escape(word)
    return text.rlike(
        f"{escaped_word}(?!{_WORD_CHAR_PATTERN})(?<!{_WORD_CHAR_PATTERN}{escaped_word})"
    )


def terms(text: Column) -> Column:
    """Extract distinct lowercase tokens of three or more letters, excluding those that follow an '@'."""
    matches = F.regexp_extract_all(F.lower(text), F.lit(_HANDLE_OR_TERM_PATTERN), 1)
    return F.array_distinct(F.array_remove(matches, ""))


def cited_orders(text: Column) -> Column:
    """Extract the distinct order IDs mentioned in the text, such as WB-2023-0002927, in uppercase."""
    # Most texts have no hyphen, and checking for one is much cheaper than a regex scan that finds nothing.
    candidate_text = F.when(text.contains("-"), text).otherwise("")
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(candidate_text, F.lit(_ORDER_ID_PATTERN), 0), F.upper
        )
    )
