"""Tokenization and token filtering rules."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is dropped if it is shorter than this or contains one of these characters.
MIN_WORD_LENGTH = 3
DIGIT_OR_UNDERSCORE = "[0-9_]"
# Possible filtering outcomes for a token, in rule evaluation order.
TOKEN_OUTCOMES = ("short", "stop_word", "digit_or_underscore", "kept")


def lower_case(text: Column) -> Column:
    """Lowercase text with Unicode's default case mapping. Plain ``lower`` uses the JVM locale,
    so under a Turkish locale it would turn I into a dotless i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def tokenize(text: Column, separator: str | None = None) -> Column:
    """Lowercase text and return its non-empty tokens in order, or null for null input.

    By default a token is a maximal run of ASCII letters, digits and underscores. Pass a regular
    expression as ``separator`` to split on a custom delimiter.
    """
    if separator is None:
        return F.regexp_extract_all(lower_case(text), F.lit(r"\w+"), 0)
    return F.array_remove(F.split(lower_case(text), separator), "")


def classify_token(token: Column, is_stop_word: Column) -> Column:
    """Return the name of the first removal rule that matches a token, or ``kept``."""
    short, stop_word, digit_or_underscore, kept = TOKEN_OUTCOMES
    return (
        F.when(F.length(token) < MIN_WORD_LENGTH, short)
        .when(is_stop_word, stop_word)
        .when(token.rlike(DIGIT_OR_UNDERSCORE), digit_or_underscore)
        .otherwise(kept)
    )


def remove_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Drop tokens that match a removal rule, preserving order and duplicates."""
    return F.filter(
        tokens, lambda token: classify_token(token, token.isin(*stop_words)) == "kept"
    )


def extract_candidate_words(text: Column) -> Column:
    """Extract the words from a text without removing stop words.

    Equivalent to ``remove_words(tokenize(text), [])``, but in a single pass over the text.
    """
    word_pattern = rf"(?<!\w)[a-z]{{{MIN_WORD_LENGTH},}}+(?!\w)"
    return F.regexp_extract_all(lower_case(text), F.lit(word_pattern), 0)
