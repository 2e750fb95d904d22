"""Assign topics to an unlabelled corpus with k-means over hashed words, using only DataFrame functions.

A text's longer words are hashed into 64 buckets. Its signature sets a bit for each bucket that is overrepresented
relative to its language's baseline, so the clusters don't just reproduce the languages. A topic's centroid is the
bitwise majority of its signatures. Fitting scans the text once, and every iteration covers all documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import histogram, let
from postvigil.functions.text import empty_if_null
from postvigil.operators.groups import lookup_join, sum_per_key
from postvigil.sources.scratch import Scratch

TOPICS, MAX_STEPS, SHORTEST_WORD = 8, 6, 5

_BITS, _DRAWS_PER_TOPIC = 64, 8


def word_profile(text: Column) -> Column:
    """Count the text's distinct words of at least ``SHORTEST_WORD`` letters per hash bucket."""
    words = F.array_distinct(
        F.regexp_extract_all(
            empty_if_null(text), F.lit(rf"\p{{L}}{{{SHORTEST_WORD},}}"), 0
        )
    )
    return histogram(
        F.transform(words, lambda word: F.pmod(F.hash(F.lower(word)), _BITS)), _BITS
    )


def with_topics(
    docs: DataFrame, n_topics: int = TOPICS, profile: Column | None = None
) -> DataFrame:
    """Add a ``topic`` column with one of ``n_topics`` learned topics, or return ``docs`` unchanged if it has one.

    ``profile`` may reference a precomputed :func:`word_profile`. A null ``lang`` is treated as a separate language.
    Identical texts in the same language get the same topic, as do all texts with no sufficiently long word. The
    result is deterministic for the same input rows.
    """
    if n_topics < 1:
        raise ValueError(f"There must be at least one topic, not {n_topics}")
    if "topic" in docs.columns:
        return docs
    profile = word_profile(F.col("text")) if profile is None else profile
    language_key = F.xxhash64("lang") if "lang" in docs.columns else F.lit(0)
    keyed_df = docs.select(
        language_key.alias("language"),
        "doc_id",
        profile.alias("profile"),
        F.struct("*").alias("row"),
    )
    with Scratch(docs.sparkSession) as scratch:
        profiles_df = scratch.store(keyed_df.drop("row"))
        buckets_df = profiles_df.select(
            "language", F.posexplode("profile").alias("bucket", "words")
        )
        bucket_totals = F.sort_array(F.collect_list(F.struct("bucket", "words")))[
            "words"
        ].alias("uses")
        baseline_df = scratch.store(
            sum_per_key(buckets_df, ["language", "bucket"])
            .groupBy("language")
            .agg(bucket_totals)
        )

        def with_signature(df: DataFrame) -> DataFrame:
            return lookup_join(df, baseline_df, ["language"], ["doc_id"]).withColumn(
                "signature", _profile_signature()
            )

        centroids = _fit_centroids(
            scratch.store(with_signature(profiles_df).groupBy("signature").count()),
            n_topics,
        )
        scratch.keep(baseline_df)
    topic = F.concat(
        F.lit("topic "), _nearest_centroid(centroids).cast("string")
    ).alias("topic")
    return with_signature(keyed_df).select("row.*", topic)


def _profile_signature() -> Column:
    def sum_counts(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)

    def build_signature(profile: Column) -> Column:
        def exceeds_baseline(scale: Column) -> Column:
            return F.zip_with(
                profile,
                "uses",
                lambda count, baseline: (count > scale * baseline).cast("long"),
            )

        bits = let(
            sum_counts(profile) / F.greatest(sum_counts(F.col("uses")), F.lit(1.0)),
            exceeds_baseline,
        )
        return F.aggregate(
            bits,
            F.lit(0).cast("long"),
            lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit),
        )

    return let(F.col("profile"), build_signature)


def _nearest_centroid(centroids: Sequence[int]) -> Column:
    distances = F.array(
        *(
            F.bit_count(F.col("signature").bitwiseXOR(centroid))
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances))


def _fit_centroids(signatures: DataFrame, n_topics: int) -> list[int]:
    """Fit centroids to each ``signature`` weighted by ``count``, seeded farthest-first from a small sample."""
    sample = [
        row.signature
        for row in signatures.orderBy(F.xxhash64("signature")).take(
            n_topics * _DRAWS_PER_TOPIC
        )
    ] or [0]
    centroids = sample[:1]
    while len(centroids) < min(n_topics, len(sample)):
        centroids.append(
            max(
                sample,
                key=lambda sig: min(
                    ((sig ^ other) % 2**_BITS).bit_count() for other in centroids
                ),
            )
        )

    bit_index = F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))).alias("bit")
    majority_vote = F.sum((2 * F.bit_get("signature", "bit") - 1) * F.col("count")) > 0
    for _ in range(MAX_STEPS):
        previous = list(centroids)
        votes_df = signatures.withColumn("topic", _nearest_centroid(centroids)).select(
            "*", bit_index
        )
        for topic, bit, is_set in (
            votes_df.groupBy("topic", "bit").agg(majority_vote).collect()
        ):
            # The most significant bit is the sign bit.
            mask = 1 << bit if bit < _BITS - 1 else -1 << bit
            centroids[topic - 1] = centroids[topic - 1] & ~mask | mask * is_set
        if centroids == previous:
            break
    return centroids
