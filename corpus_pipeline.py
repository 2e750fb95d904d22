"""Five-stage pipeline that builds a training mixture from raw documents. Each stage consumes the previous output.

A stage takes a SparkSession, the current documents and the corpus directory. All stages except the last preserve the
input columns. Documents with null or empty text are never flagged as toxic or contaminated, but they are treated as
duplicates of each other. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.columns import column_named
from postvigil.llm import decontamination, mixing, repeats, simhash, topics, toxicity
from postvigil.llm.corpus import read_table, read_with_topic
from postvigil.operators.sizing import spread
from postvigil.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored_df = toxicity.score_toxicity(_pack_extra_columns(docs), model)
    return scored_df.filter(F.col("toxicity.score") < toxicity.THRESHOLD).select(
        *_unpacked_columns(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ``doc_id`` in each group of near-duplicates."""
    return simhash.drop_near_duplicates(_pack_extra_columns(docs)).select(
        *_unpacked_columns(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that become blank as a result."""
    has_repeats = F.size("repeats") > 0
    deduped_df = repeats.remove_repeats(_pack_extra_columns(docs)).filter(
        ~has_repeats | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_repeats, F.length("text")).otherwise(F.col("rest.n_chars"))
        deduped_df = deduped_df.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return deduped_df.select(*_unpacked_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    items_df = decontamination.split_questions(read_table(spark, sf_dir, "benchmark"))
    return (
        decontamination.find_leaks(_pack_extra_columns(docs), items_df)
        .filter(F.size("leaks") == 0)
        .select(*_unpacked_columns(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Return one row per sampled document, with its ``weight`` and ``copies``.

    An existing ``topic`` is preserved. Otherwise, topics are inferred from the text.
    """
    mixture_df = mixing.compute_mixture(topics.with_topics(spread(docs, "doc_id")))
    return mixture_df.filter(F.col("copies") > 0)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_with_topic(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch.keep(docs)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``rest`` so new columns cannot overwrite them."""
    extra_columns = [column_named(name) for name in docs.columns if name != "text"]
    return spread(docs, "doc_id").select(
        "doc_id", "text", F.struct(*extra_columns).alias("rest")
    )


def _unpacked_columns(docs: DataFrame) -> list[Column]:
    return [
        F.col("text") if name == "text" else F.col("rest")[name].alias(name)
        for name in docs.columns
    ]
