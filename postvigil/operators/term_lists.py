"""Relevance and risk scoring against watch lists of any size.

The lists are kept in a table of ``list_name`` and ``term``. They share one index, so each text is searched once
regardless of the number of lists and terms. The scoring rules are those of :mod:`postvigil.operators.risk`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.labels import risk_level
from postvigil.operators.sentiment import score_sentiment
from postvigil.operators.term_join import TermIndex
from postvigil.sources.scratch import Scratch

# Maps each list used for scoring to its match count column.
MATCH_COLUMNS = {
    "keyword": "keyword_matches",
    "high": "high_risk_matches",
    "moderate": "moderate_concern_matches",
}


def merge_term_lists(term_lists: DataFrame, proposed: DataFrame) -> DataFrame:
    """Union both tables and deduplicate on ``list_name`` and lowercased ``term``.

    Entries found only in ``proposed`` are marked ``adopted``. Null list names and null or empty terms are dropped.
    """

    def normalize(table: DataFrame, adopted: bool) -> DataFrame:
        return table.select(
            "list_name", F.lower("term").alias("term"), F.lit(adopted).alias("adopted")
        )

    combined = (
        normalize(term_lists, False)
        .union(normalize(proposed, True))
        .dropna()
        .filter(F.col("term") != "")
    )
    return combined.groupBy("list_name", "term").agg(
        F.bool_and("adopted").alias("adopted")
    )


def drop_texts_with_terms(
    texts: DataFrame, terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Drop rows whose ``text`` contains any ``term``."""
    return texts.join(
        TermIndex(terms, scratch).matches(texts.select("row_id", "text")),
        "row_id",
        "left_anti",
    )


def score_by_term_lists(
    texts: DataFrame, term_lists: DataFrame, lexicon: DataFrame, scratch: Scratch
) -> DataFrame:
    """Score the ``text`` of each ``row_id`` against the ``term_lists`` from :func:`merge_term_lists`.

    Returns the number of distinct matched terms per list, whether a keyword match makes the text ``relevant``, its
    ``sentiment``, its ``former_level`` without the adopted terms, and its ``risk_level`` with them.
    """

    def count_matches(list_name: str, condition: Column) -> Column:
        return F.count_if((F.col("list_name") == list_name) & condition).cast("int")

    texts = texts.select("row_id", "text")
    sentiment = F.col("sentiment")
    index = TermIndex(
        term_lists.filter(F.col("list_name").isin(*MATCH_COLUMNS)),
        scratch,
        ["list_name", "adopted"],
    )
    counts = (
        index.matches(texts)
        .groupBy("row_id")
        .agg(
            *(
                count_matches(name, F.lit(True)).alias(column)
                for name, column in MATCH_COLUMNS.items()
            ),
            *(
                count_matches(name, ~F.col("adopted")).alias(f"former_{name}")
                for name in ("high", "moderate")
            ),
        )
    )
    sentiments = score_sentiment(texts, lexicon).select("row_id", "sentiment")
    return (
        sentiments.join(counts, "row_id", "left")
        .fillna(0)
        .select(
            "row_id",
            *MATCH_COLUMNS.values(),
            (F.col("keyword_matches") > 0).alias("relevant"),
            "sentiment",
            risk_level(F.col("former_high"), F.col("former_moderate"), sentiment).alias(
                "former_level"
            ),
            risk_level(
                F.col("high_risk_matches"), F.col("moderate_concern_matches"), sentiment
            ).alias("risk_level"),
        )
    )
