"""Helpers for concatenating, cleaning and tokenizing post text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postvigil.functions.columns import let

WORD_CHARACTER = r"[\p{L}[\p{N}_]]"
# Matches "http" or "www" and everything up to the next whitespace.
URL_PATTERN = r"(?:http|www)\P{IsWhite_Space}+"

# Contractions that are split into two tokens after the third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def char_class_pattern(characters: Iterable[str], negate: bool = False) -> str:
    """Build a regex character class matching ``characters``, or their complement if ``negate`` is set.

    Listing each character lets the JVM match the class with a single table lookup. A union of ranges such as
    ``[A-Za-z_]`` is over ten times slower when shared across threads.
    """
    return f"[{'^' if negate else ''}{re.escape(''.join(sorted(set(characters))))}]"


def alternation_pattern(terms: Iterable[str]) -> str:
    """Build a regex alternation that prefers the longest term. It never matches if ``terms`` is empty."""
    return (
        "|".join(
            re.escape(term)
            for term in sorted(set(terms), key=lambda term: (-len(term), term))
        )
        or "(?!)"
    )


def empty_if_null(text: Column | str) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def full_text(title: Column | str = "title", body: Column | str = "content") -> Column:
    """Concatenate title and body with a space, which is kept even if either is null."""
    return F.concat(empty_if_null(title), F.lit(" "), empty_if_null(body))


def clean_text(text: Column | str) -> Column:
    """Strip URLs, keep only ASCII letters, underscores and whitespace, then collapse and trim the whitespace."""
    disallowed_pattern = char_class_pattern(
        string.ascii_letters + "_" + string.whitespace, negate=True
    )
    filtered_text = F.regexp_replace(
        F.regexp_replace(text, URL_PATTERN, ""), f"{disallowed_pattern}+", ""
    )
    return F.trim(F.regexp_replace(filtered_text, r"\s(?:\s+|(?<! ))", " "))


def content_words(cleaned_text: Column, stop_words: Sequence[str]) -> Column:
    """Tokenize a :func:`clean_text` result and remove stop words, preserving case and order."""
    padded_text = F.concat(F.lit(" "), cleaned_text, F.lit(" "))
    expanded_text = F.regexp_replace(
        padded_text, f" (?=(?i:{alternation_pattern(FUSED_WORDS)}) )...", "$0 "
    )
    return F.filter(
        F.split(expanded_text, " "), lambda token: ~F.lower(token).isin("", *stop_words)
    )


def cleaned_content(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove URLs, emoji, punctuation, digits and stop words from ``text``."""
    return F.array_join(content_words(clean_text(text), stop_words), " ")


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into sequences of Unicode letters, numbers and underscores, preserving case."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def index_terms(text: Column | str) -> Column:
    """Extract lowercased tokens of two or more characters for term weighting."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}{{2,}}"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all overlapping n-grams of ``tokens`` as space-separated strings."""

    def build_ngrams(token_array: Column) -> Column:
        start_tokens = F.slice(
            token_array, 1, F.greatest(F.size(token_array) - (n - 1), F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda token, i: F.concat_ws(
                " ", token, *(token_array[i + k] for k in range(1, n))
            ),
        )

    return let(tokens, build_ngrams)
