"""Substring matching against a table of terms that is too large to embed in a query.

Each term is indexed by its rarest byte n-gram, the one shared with the fewest other terms. Every n-gram of a text is
looked up with an equi-join, and each candidate term is verified against the text at that position. The cost therefore
scales with text length rather than the number of terms, and the terms never leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array
from postvigil.operators.groups import lookup_join, salted_lookup_join
from postvigil.operators.sizing import MIN_TASK_BYTES, is_broadcastable
from postvigil.sources.scratch import Scratch

# Each term uses the largest of these n-gram sizes that fits. Longer n-grams are more selective, but each size in use
# costs one more lookup per byte of text.
NGRAM_BYTE_SIZES = (1, 3, 6, 12)

# Matches for common phrases can use up to 100 times the memory of the input text.
TASK_TEXT_BYTES = 4 << 20


class TermIndex:
    """An n-gram index of distinct lowercased ``term`` values, stored in ``scratch``. Null and empty terms are dropped.

    The ``tags`` columns of ``terms`` are included in every match. A term with several tag sets matches once per set.
    """

    def __init__(self, terms: DataFrame, scratch: Scratch, tags: Sequence[str] = ()):
        length = F.octet_length("term")
        ngram_size = F.array_max(
            F.filter(F.lit(list(NGRAM_BYTE_SIZES)), lambda size: size <= length)
        )
        distinct_terms = (
            terms.select(F.lower("term").alias("term"), *tags)
            .filter(length > 0)
            .distinct()
        )
        ngrams = _explode_ngrams(
            distinct_terms.withColumns(
                {"bytes": F.col("term").cast("binary"), "size": ngram_size}
            )
        )
        ngrams = scratch.store(
            ngrams.select("term", *tags, "size", F.col("start").alias("offset"), "gram")
        )
        ngram_counts = lookup_join(
            ngrams, scratch.store(ngrams.groupBy("gram").count()), ["gram"], ["term"]
        )
        rarest_offset = (
            F.min(F.shiftleft("count", 32) + F.col("offset"))
            .bitwiseAND((1 << 32) - 1)
            .cast("int")
        )
        entries = ngram_counts.groupBy("term", *tags, "size").agg(
            rarest_offset.alias("offset")
        )
        self._entries, metrics = scratch.store_and_measure(
            entries.withColumn(
                "gram", _hash_ngram(F.col("term").cast("binary"), F.col("offset"))
            ),
            sizes=F.collect_set("size"),
        )
        self._sizes = sorted(metrics["sizes"])
        self.terms = self._entries.select("term", *tags)

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``term`` that is a substring of a lowercased ``text``, with that row's other columns.

        ``row_id`` must be unique. If the index is small enough to broadcast, only the matches are shuffled.
        When the matches are larger than the texts, apply :func:`repartition_by_text_size` first to avoid that shuffle.
        """
        passthrough_cols = texts.drop("text").columns
        entries = self._entries.drop("size")
        lowercased = texts.select(
            *passthrough_cols, F.lower("text").cast("binary").alias("bytes")
        )
        ngrams = _explode_ngrams(
            lowercased.withColumn("size", F.explode(literal_array(self._sizes, "int")))
        )
        if is_broadcastable(entries):
            candidates = ngrams.join(F.broadcast(entries), "gram")
        else:
            positions = salted_lookup_join(
                ngrams.select("row_id", "start", "gram"), entries, ["gram"], ["row_id"]
            )
            candidates = positions.dropna(subset="term").join(lowercased, "row_id")
        substring = F.col("bytes").substr(
            F.col("start") - F.col("offset") + 1, F.octet_length("term")
        )
        is_match = (F.col("start") >= F.col("offset")) & (
            substring == F.col("term").cast("binary")
        )
        return (
            candidates.filter(is_match)
            .select(*passthrough_cols, *self.terms.columns)
            .distinct()
        )


def repartition_by_text_size(texts: DataFrame) -> DataFrame:
    """Repartition ``texts`` by ``row_id`` into as many partitions as needed for about ``TASK_TEXT_BYTES`` of text each.

    Adaptive query execution would size partitions by the text alone, ignoring the memory needed for the matches.
    """
    size_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(
        max(
            min(cores, size_bytes // MIN_TASK_BYTES), size_bytes // TASK_TEXT_BYTES + 1
        ),
        "row_id",
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``bytes`` into n-grams of length ``size``, each with its 1-based ``start`` and its hash as ``gram``."""
    last_start = F.length("bytes") - F.col("size") + 1
    starts = F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    return df.withColumn("start", starts).withColumn(
        "gram", _hash_ngram(F.col("bytes"), F.col("start"))
    )


def _hash_ngram(data: Column, start: Column) -> Column:
    return F.xxhash64(data.substr(start, F.col("size")))
