"""Watch term matching. A term matches if it is a substring of the lowercased text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postvigil.functions.columns import let, literal_array


def matched_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """Return the distinct terms found in ``text``, preserving their order in ``terms``."""
    terms_array = literal_array(dict.fromkeys(terms))
    return let(
        F.lower(text),
        lambda lower_text: F.filter(
            terms_array, lambda term: lower_text.contains(term)
        ),
    )


def contains_any(text: Column | str, terms: Sequence[str]) -> Column:
    """Return whether ``text`` contains any of ``terms``, short-circuiting on the first match."""
    terms_array = literal_array(terms)
    return let(
        F.lower(text),
        lambda lower_text: F.exists(
            terms_array, lambda term: lower_text.contains(term)
        ),
    )
