"""Unsupervised topic modelling with latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Each pass scans all posts. Tasks infer the topic proportions of their posts and sum the expected topic-term counts,
so only the model, whose size is fixed by the vocabulary, is transferred between passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array
from postvigil.operators.groups import sum_per_key
from postvigil.operators.sizing import create_literal_df, materialize
from postvigil.operators.tfidf import Vocabulary

TOPICS, TERMS_PER_TOPIC = 10, 10
PASSES, STEPS_PER_POST = 12, 12

# Weight of a term's lift over the corpus versus its frequency in the relevance score (Sievert and Shirley, 2014).
LIFT_WEIGHT = 0.4

_POSTS_PER_BATCH = 500
_TERM_COLUMNS = "topic int, rank int, term string, weight double"


class Topics(NamedTuple):
    """The dominant topic of each post, and the most relevant terms of each topic with their probabilities."""

    posts: DataFrame
    terms: DataFrame


def discover_topics(
    texts_df: DataFrame, vocabulary: Vocabulary, count: int = TOPICS, seed: int = 1
) -> Topics:
    """Fit ``count`` topics and replace ``text`` with ``topic``, ``strength`` and ``topic_terms``.

    All three columns are null for posts with no vocabulary terms.
    """
    sparse_counts = F.unwrap_udt("counts").dropFields("type", "size")
    posts_df = materialize(
        vocabulary.with_counts(texts_df)
        .drop("text")
        .withColumn("counts", sparse_counts)
    )
    model = fit_topics(posts_df.select("counts"), count, len(vocabulary.terms), seed)
    top_terms = _top_terms(model, vocabulary)
    term_weights = _dirichlet_geometric_mean(model, axis=1)

    @F.arrow_udf("struct<topic:int,strength:double>")
    def infer_dominant_topic(counts: pa.Array) -> pa.Array:
        weights = np.hstack(
            [batch_weights for batch_weights, _, _ in _infer(counts, term_weights)]
        ).astype(float)
        columns = weights.argmax(axis=0).astype(np.int32), weights.max(
            axis=0
        ) / weights.sum(axis=0)
        return pa.StructArray.from_arrays(columns, ["topic", "strength"])

    labels = [
        ", ".join(term for term_topic, _, term, _ in top_terms if term_topic == topic)
        for topic in range(count)
    ]
    assigned_df = (
        posts_df.withColumn(
            "main", F.when(F.size("counts.indices") > 0, infer_dominant_topic("counts"))
        )
        .select(
            "*",
            "main.topic",
            "main.strength",
            literal_array(labels)[F.col("main.topic")].alias("topic_terms"),
        )
        .drop("counts", "main")
    )
    return Topics(
        assigned_df, create_literal_df(texts_df.sparkSession, top_terms, _TERM_COLUMNS)
    )


def fit_topics(posts_df: DataFrame, count: int, terms: int, seed: int) -> np.ndarray:
    """Fit LDA on the sparse ``counts``. Return expected ``[topic, term]`` counts plus a prior of 1 / ``count``."""
    model = np.random.default_rng(seed).gamma(2, 1, (count, terms)) + 1
    topic_cols = [f"topic{k}" for k in range(count)]
    schema = ", ".join(["term long", *(f"{name} double" for name in topic_cols)])
    for _ in range(PASSES if terms else 0):
        term_weights = _dirichlet_geometric_mean(model, axis=1)

        def sum_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            expected_counts = np.zeros(term_weights.shape)
            for batch in batches:
                for _, indices, topic_counts in _infer(batch["counts"], term_weights):
                    expected_counts += [
                        np.bincount(indices, row, terms) for row in topic_counts
                    ]
            yield pa.record_batch(
                [np.arange(terms), *expected_counts], ["term", *topic_cols]
            )

        totals = (
            sum_per_key(posts_df.mapInArrow(sum_expected_counts, schema), ["term"])
            .toArrow()
            .sort_by("term")
        )
        model = np.array([totals[name].to_numpy() for name in topic_cols]) + 1 / count
    return model


def _infer(
    counts: pa.StructArray, term_weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``[topic, post]`` weights, term indices and expected term counts per topic for each batch of posts."""
    for start in range(0, len(counts), _POSTS_PER_BATCH):
        batch = counts[start : start + _POSTS_PER_BATCH]
        indices, values = (
            batch.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        sizes = batch.field("indices").value_lengths().to_numpy()
        offsets = (sizes.cumsum() - sizes)[sizes > 0]
        batch_term_weights = term_weights.take(indices, axis=1)
        post_weights = np.ones((len(term_weights), len(batch)), np.float32)
        values = values.astype(np.float32)
        for _ in range(STEPS_PER_POST):
            topic_counts = batch_term_weights * np.repeat(
                _dirichlet_geometric_mean(post_weights, axis=0), sizes, axis=1
            )
            topic_counts *= values / topic_counts.sum(axis=0)
            post_weights[:, sizes > 0] = np.add.reduceat(
                topic_counts, offsets, axis=1
            ) + 1 / len(term_weights)
        yield post_weights, indices, topic_counts


def _dirichlet_geometric_mean(alpha: np.ndarray, axis: int) -> np.ndarray:
    """Return the geometric means, ``exp(E[log p])``, of Dirichlet distributions with concentrations ``alpha``."""

    def digamma(x: np.ndarray) -> np.ndarray:
        return np.log(x + 1.5) + 1 / (24 * (x + 1.5) ** 2) - 1 / x - 1 / (x + 1)

    return np.exp(
        digamma(alpha) - digamma(alpha.sum(axis=axis, keepdims=True).clip(1e-9))
    ).astype(np.float32)


def _top_terms(
    model: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int, str, float]]:
    topic_term_probs = model / model.sum(axis=1, keepdims=True)
    corpus_probs = model.sum(axis=0) / model.sum()
    relevance = np.log(topic_term_probs) - LIFT_WEIGHT * np.log(corpus_probs)
    return [
        (topic, rank, vocabulary.terms[index], float(topic_term_probs[topic, index]))
        for topic in range(len(model))
        for rank, index in enumerate(
            np.argsort(-relevance[topic])[:TERMS_PER_TOPIC], start=1
        )
    ]
