"""Distributional word similarity from co-occurrence counts.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words (Levy, Goldberg
and Dagan, 2015). Unlike trained embeddings, this needs only counts and joins, so it is exact, deterministic, and has
no model that must fit on one machine. Common words are hot keys in every join, so the joins use ``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array
from postvigil.functions.text import empty_if_null, words
from postvigil.operators.groups import (
    join_dimension_table,
    lookup_join,
    get_top_n_per_key,
)
from postvigil.operators.sizing import create_literal_df
from postvigil.sources.scratch import Scratch

CONTEXT_OFFSETS = (-2, -1, 1, 2)
MIN_OCCURRENCES = 5

# Smooth the context distribution so that rare contexts don't dominate.
CONTEXT_SMOOTHING = 0.75


class Suggestions(NamedTuple):
    """Ranked ``neighbors`` per term, and the ``vocabulary`` of words and terms that meet the minimum frequency."""

    neighbors: DataFrame
    vocabulary: DataFrame


def find_similar_words(
    texts: DataFrame,
    terms: Sequence[str],
    excluded: Sequence[str],
    top_n: int = 10,
    min_occurrences: int = MIN_OCCURRENCES,
) -> Suggestions:
    """Find each watch term's ``top_n`` nearest words by cosine similarity, omitting ``terms`` and ``excluded`` words.

    Terms and neighbors must occur at least ``min_occurrences`` times. If too few words share a context with a term,
    its list is padded with the most frequent words, with similarity 0.
    """
    is_watch_term = F.col("word").isin(*terms)
    with Scratch(texts.sparkSession) as scratch:
        pair_counts = scratch.store(count_contexts(texts, terms, excluded))
        word_counts = pair_counts.groupBy("word").agg(
            (F.sum("count") / len(CONTEXT_OFFSETS)).cast("long").alias("occurrences")
        )
        vocabulary = scratch.store(
            word_counts.filter(F.col("occurrences") >= min_occurrences)
        )
        vectors = build_word_vectors(pair_counts, vocabulary, scratch)
        term_vectors = scratch.store(
            vectors.filter(is_watch_term)
            .drop("occurrences")
            .toDF("term", "context", "own")
        )
        shared_contexts = lookup_join(
            vectors.filter(~is_watch_term), term_vectors, ["context"], ["word"]
        ).dropna()
        fallback_neighbors = (
            vocabulary.filter(~is_watch_term)
            .orderBy(F.desc("occurrences"), "word")
            .limit(top_n)
            .withColumn("term", F.explode(literal_array(terms)))
            .join(
                vocabulary.filter(is_watch_term).select(F.col("word").alias("term")),
                "term",
            )
        )
        cosine = F.least(
            F.coalesce(F.sum(F.col("own") * F.col("weight")), F.lit(0.0)), F.lit(1.0)
        )
        similarities = (
            shared_contexts.unionByName(fallback_neighbors, allowMissingColumns=True)
            .groupBy("term", F.col("word").alias("neighbor"), "occurrences")
            .agg(cosine.alias("similarity"))
        )
        ranked = get_top_n_per_key(
            similarities, ["term"], [F.round("similarity", 9).desc(), "neighbor"], top_n
        )
        ranked = ranked.select(
            "term",
            "rank",
            "neighbor",
            F.round("similarity", 9).alias("similarity"),
            "occurrences",
        )
        return Suggestions(
            scratch.keep(scratch.store(ranked)), scratch.keep(vocabulary)
        )


def count_contexts(
    texts: DataFrame, terms: Sequence[str], excluded: Sequence[str]
) -> DataFrame:
    """Count co-occurrences of each ``word`` and ``context`` word, padding text boundaries with an empty context.

    Each of ``terms`` also counts as a single word wherever its tokens appear consecutively. Single characters and
    ``excluded`` words are used only as context.
    """
    terms_df = create_literal_df(
        texts.sparkSession, zip(terms), "word string"
    ).withColumn("parts", words("word"))
    first_token = F.get("parts", 0).alias("opener")
    # Also count the first token of each term as a standalone word.
    ngrams = (
        terms_df.union(terms_df.select(first_token, F.array(first_token)))
        .distinct()
        .select(first_token, "word", "parts")
    )

    tokens = texts.select(words(F.lower("text")).alias("words"))
    tokens = tokens.select("words", F.posexplode_outer("words").alias("pos", "opener"))
    pos = F.col("pos")
    offset = F.col("step")
    word = F.coalesce("word", "opener")
    ngram_size = F.when(F.isnull("parts"), 1).otherwise(F.size("parts"))
    return (
        join_dimension_table(tokens, ngrams, "opener", "left", ["words", "pos"])
        .filter(
            (ngram_size == 1)
            | (F.slice("words", pos + 1, ngram_size) == F.col("parts"))
        )
        .filter(word.isin(*terms) | ((F.length(word) > 1) & ~word.isin(*excluded)))
        .withColumn("step", F.explode(F.lit(list(CONTEXT_OFFSETS))))
        .withColumn(
            "context",
            empty_if_null(
                F.get(
                    "words",
                    pos + F.when(offset < 0, offset).otherwise(ngram_size - 1 + offset),
                )
            ),
        )
        .groupBy(word.alias("word"), "context")
        .count()
    )


def build_word_vectors(
    pair_counts: DataFrame, vocabulary: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build L2-normalized PPMI vectors from the output of :func:`count_contexts`.

    Returns rows of ``word``, ``context``, ``weight`` and ``occurrences``.
    """
    observed = F.col("count")
    smoothed_counts = pair_counts.groupBy("context").agg(
        F.pow(F.sum(observed), CONTEXT_SMOOTHING).alias("mass")
    )
    contexts, totals = scratch.store_and_measure(smoothed_counts, mass=F.sum("mass"))

    expected = (
        F.col("occurrences")
        * len(CONTEXT_OFFSETS)
        * F.col("mass")
        / (totals["mass"] or 1)
    )
    joined = lookup_join(
        lookup_join(pair_counts, vocabulary, ["word"], ["context"]),
        contexts,
        ["context"],
        ["word"],
    )
    pmi = joined.select(
        "word", "context", "occurrences", F.log(observed / expected).alias("pmi")
    )
    positive_pmi = scratch.store(pmi.filter(F.col("pmi") > 0))
    norms = scratch.store(
        positive_pmi.groupBy("word").agg(F.sqrt(F.sum(F.pow("pmi", 2))).alias("length"))
    )
    return lookup_join(positive_pmi, norms, ["word"], ["context"]).select(
        "word",
        "context",
        (F.col("pmi") / F.col("length")).alias("weight"),
        "occurrences",
    )


def evaluate_recall(suggestions: Suggestions, reports: DataFrame) -> DataFrame:
    """Compute recall over the distinct ``term`` and ``word`` pairs in ``reports`` that could have been suggested.

    Returns one row with the number of eligible pairs (``reported``), the hits (``found``) and the recall (``share``).
    """
    terms = suggestions.neighbors.select("term").distinct()
    candidates = suggestions.vocabulary.join(terms.toDF("word"), "word", "left_anti")
    eligible_pairs = (
        reports.select("term", "word")
        .distinct()
        .join(terms, "term")
        .join(candidates, "word")
    )
    results = eligible_pairs.join(
        suggestions.neighbors.withColumnRenamed("neighbor", "word"),
        ["term", "word"],
        "left",
    )
    total, hits = F.count("*"), F.count("rank")
    return results.agg(
        total.alias("reported"),
        hits.alias("found"),
        F.try_divide(hits, total).alias("share"),
    )
