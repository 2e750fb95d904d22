"""Term weighting (TF-IDF).

Fitting counts terms in a single aggregation. The vocabulary has a fixed size, so it is then embedded in the
query, and weighting a post is a projection that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import let, literal_array
from postvigil.functions.text import index_terms, empty_if_null
from postvigil.operators.sizing import collect_small

VOCABULARY_SIZE = 5000
TOP_TERMS = 10


def term_statistics(
    texts: DataFrame,
    stop_words: Sequence[str],
    *extra_aggs: Column,
    with_total: bool = False,
) -> DataFrame:
    """Compute ``occurrences``, ``doc_count`` and any ``extra_aggs`` for each ``term`` in the ``text`` column.

    ``with_total`` adds a row with a null term, whose ``doc_count`` is the total number of texts.
    """
    terms = index_terms(empty_if_null("text"))
    distinct_terms = F.array_distinct("terms")
    if with_total:
        distinct_terms = F.array_append(distinct_terms, F.lit(None).cast("string"))
    # Prepend each post's distinct terms so documents can be counted without a distinct aggregation.
    posts = texts.withColumn("terms", terms).withColumn("once", distinct_terms)
    exploded = posts.select(
        "*", F.posexplode(F.concat("once", "terms")).alias("pos", "term")
    )
    in_prefix = F.col("pos") < F.size("once")
    return (
        exploded.filter(F.isnull("term") | ~F.col("term").isin(*stop_words))
        .groupBy("term")
        .agg(
            F.count_if(~in_prefix).alias("occurrences"),
            F.count_if(in_prefix).alias("doc_count"),
            *extra_aggs,
        )
    )


def build_vocabulary_table(
    texts: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms with their counts and smoothed inverse document frequency."""
    # The total row sorts first and is kept with the top terms, so one pass counts both terms and documents.
    is_term = F.isnotnull("term")
    counts = term_statistics(texts, stop_words, with_total=True)
    frequent_terms = counts.orderBy(is_term, F.desc("occurrences"), "term").limit(
        size + 1
    )
    num_docs = F.max("doc_count").over(Window.partitionBy())
    return frequent_terms.withColumn(
        "idf", F.log((1 + num_docs) / (1 + F.col("doc_count"))) + 1
    ).filter(is_term)


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in code-point order. A term's position in this order is its ``index``."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(
        cls, texts: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
    ) -> Vocabulary:
        """Learn the vocabulary from the ``text`` column; every row is one document."""
        rows = sorted(
            collect_small(
                build_vocabulary_table(texts, stop_words, size), "The vocabulary"
            )
        )
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))

    def with_counts(self, texts: DataFrame) -> DataFrame:
        """Add ``counts``, the sparse term frequency vector of ``text``."""
        # Like CountVectorizerModel.from_vocabulary, but with one call into the JVM instead of one per term.
        jvm = texts.sparkSession._jvm
        terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(self.terms))
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        vectorizer = vectorizer.setInputCol("_terms").setOutputCol("counts")
        return vectorizer.transform(
            texts.withColumn("_terms", index_terms("text"))
        ).drop("_terms")

    def with_weights(self, texts: DataFrame) -> DataFrame:
        """Add ``weights``: the L2-normalized TF-IDF ``weight``, ``index`` and ``tf`` per term, ordered by index."""
        idf = literal_array(self.idf, "double")

        def compute_weights(counts: Column) -> Column:
            def map_terms(func):
                return F.zip_with(counts["indices"], counts["values"], func)

            squares = map_terms(lambda index, tf: (tf * idf[index]) * (tf * idf[index]))
            l2_norm = F.sqrt(
                F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
            )
            return let(
                l2_norm,
                lambda norm: map_terms(
                    lambda index, tf: F.struct(
                        (tf * idf[index] / norm).alias("weight"),
                        index.alias("index"),
                        tf.cast("int").alias("tf"),
                    )
                ),
            )

        weights = let(F.unwrap_udt("counts"), compute_weights)
        return self.with_counts(texts).withColumn("weights", weights).drop("counts")

    def term(self, index: Column) -> Column:
        """Return the term at ``index``."""
        return literal_array(self.terms)[index]

    def top_terms(self, weights: Column, count: int = TOP_TERMS) -> Column:
        """Return the terms for the entries selected by :func:`top_by_weight`."""
        return F.transform(
            top_by_weight(weights, count)["index"], lambda index: self.term(index)
        )


def top_by_weight(weights: Column, count: int = TOP_TERMS) -> Column:
    """Return the top ``count`` entries by descending weight, breaking ties by descending index."""
    return F.slice(F.sort_array(weights, asc=False), 1, count)
