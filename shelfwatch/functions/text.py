"""Free-text helpers for word boundaries, normalization, tokenization and number extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a Unicode letter, digit or underscore. Java lookbehind only uses full code points when
# the pattern contains a character above U+FFFF, so one is included explicitly.
_WORD_CHARACTER = r"[\p{L}\p{N}_" + "\U00010000]"
WORD_START = f"(?<!{_WORD_CHARACTER})"
WORD_END = f"(?!{_WORD_CHARACTER})"


def whole_word_pattern(pattern: str) -> str:
    """Build a regex that matches ``pattern`` with no adjacent letter, digit or underscore."""
    return f"{WORD_START}(?:{pattern}){WORD_END}"


def normalize_words(text_lower: Column) -> Column:
    """Normalize lowercased text to ASCII alphanumeric tokens separated by single spaces."""
    return F.trim(F.regexp_replace(text_lower, "[^a-z0-9]+", " "))


def extract_first_integer(text: Column | str) -> Column:
    """Extract the first integer in the text as a double, ignoring thousands separators and units."""
    digits = F.regexp_extract(text, "[0-9][0-9,]*", 0)
    return F.nullif(F.replace(digits, F.lit(",")), F.lit("")).cast("double")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase a-z tokens, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0
    )


def unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return the distinct unigrams and bigrams of a token array column."""
    return F.expr(f"""array_union(
                {tokens_col},
                transform(slice({tokens_col}, 2, size({tokens_col})), (word, i) -> {tokens_col}[i] || ' ' || word)
            )""")
