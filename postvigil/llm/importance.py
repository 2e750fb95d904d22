"""Importance resampling: select the documents most similar to a target corpus (Xie et al., 2023).

Word n-grams are hashed into buckets, giving one distribution for the corpus and one for the target. A document's
weight is the log-likelihood ratio of its features under the target versus the corpus. Adding Gumbel noise and taking
the top scores yields a weighted sample without replacement.

Weights are integers scaled by 1000, so their sums are exact in any order. The text is scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.llm.byte_words import read_words
from postvigil.llm.span_crc import crc32_of_spans
from postvigil.llm.words import record
from postvigil.operators.groups import lookup_join
from postvigil.sources.scratch import Scratch

PERCENT, MIN_WORDS, SEED = 10, 20, 2024

# Capped because the log ratios of all buckets are serialized with each task.
MAX_BUCKETS = 1 << 22

_UNITS, _QUANTILE_ACCURACY = 1000, 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Hashed features: all space-joined n-grams of 1 to ``longest`` words, mapped by CRC-32 modulo ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Runs need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each chunk and n-gram length, yield that length and the row and bucket of each n-gram."""
        for words in read_words(texts, overlap=self.longest - 1):
            for length in range(1, self.longest + 1):
                last = np.arange(max(words.repeated, length - 1), len(words.row))
                last = last[words.row[last] == words.row[last - length + 1]]
                hashes = crc32_of_spans(
                    words.data,
                    words.offsets[last - length + 1],
                    words.offsets[last + 1] - 1,
                )
                yield length, words.row[last], hashes % self.buckets


def count_features(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features of the ``text`` column per bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, _, buckets in features.of(batch["text"]):
                np.add.at(counts, buckets, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "features": counts[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, features long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, features: HashedNgrams
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target`` to ``docs``, with add-one smoothing."""
    source_counts, target_counts = (
        count_features(texts, features) + 1.0 for texts in (docs, target)
    )
    return np.floor(
        _UNITS
        * np.log(
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
    ).astype(np.int64)


def with_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Add ``importance``: ``n_words``, ``n_features`` and ``weight`` (summed log ratios). All are 0 for null text."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for length, rows, buckets in features.of(texts):
            ngram_counts = np.bincount(rows, minlength=len(texts))
            n_words += ngram_counts * (length == 1)
            n_features += ngram_counts
            np.add.at(weight, rows, log_ratios[buckets])
        return record(n_words=n_words, n_features=n_features, weight=weight)

    return docs.withColumn(
        "importance",
        F.arrow_udf(compute_weights, "n_words long, n_features long, weight long")(
            "text"
        ),
    )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    features: HashedNgrams = HashedNgrams(),
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    Samples ``percent`` of the documents with at least ``min_words`` words, rounded down. These are ranked from 1 by
    descending score, with ties broken by ascending ``doc_id``; all others have a null rank. The noise depends only on
    ``seed`` and ``doc_id``.

    Null text has no words, and text of any length is read in bounded chunks. Duplicate rows each count and get
    consecutive ranks. A row with a null id contributes to the log ratios, but has no score and is never sampled. An
    empty target is treated as uniform over the buckets, and empty ``docs`` produce no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    weighted = with_importance_weights(
        docs.select("doc_id", "text"), fit_log_ratios(docs, target, features), features
    )
    scored = weighted.select("doc_id", "importance.*").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Sort only scores above an approximate quantile, set low enough that its error can't exclude a sampled row.
    cutoff_quantile = max(1 - percent / 100 - 10 / _QUANTILE_ACCURACY, 0.0)
    cutoff = F.percentile_approx(
        F.when(is_eligible, F.col("score")), cutoff_quantile, _QUANTILE_ACCURACY
    )
    with Scratch(docs.sparkSession) as scratch:
        scored, totals = scratch.store_and_measure(
            scored, eligible=F.count_if(is_eligible), cutoff=zero_if_null(cutoff)
        )
        is_candidate = is_eligible & (F.col("score") >= totals["cutoff"])
        ranked = _with_global_rank(
            scored.filter(is_candidate), [F.desc("score"), F.asc("doc_id")], scratch
        )
        all_docs = ranked.unionByName(
            scratch.keep(scored).filter(~is_candidate), allowMissingColumns=True
        )
    rank = F.when(
        F.col("rank") <= totals["eligible"] * percent // 100, F.col("rank")
    ).alias("rank")
    return all_docs.select("doc_id", "n_features", "weight", "score", rank)


def filter_sampled(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose id was ranked by :func:`importance_resample`."""
    sampled_ids = (
        ranked.dropna(subset="rank")
        .select("doc_id", F.lit(True).alias("drawn"))
        .distinct()
    )
    flagged = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        sampled_ids,
        ["doc_id"],
        ["row.text"],
    )
    return flagged.filter("drawn").select("row.*")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_UNITS * F.log(-F.log(uniform)))


def _with_global_rank(
    df: DataFrame, order_by: list[Column], scratch: Scratch
) -> DataFrame:
    """Add a global ``rank``: number the rows of each range partition, then offset by the preceding partition sizes."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize so that both downstream uses see the same generated ids.
    numbered = scratch.store(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partitions = numbered.groupBy("range").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = partitions.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - F.col("last")).alias("shift"),
    )
    rank = (F.col("place") + F.col("shift")).alias("rank")
    return (
        scratch.keep(numbered)
        .join(F.broadcast(offsets), "range")
        .select(*df.columns, rank)
    )
