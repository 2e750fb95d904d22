"""Queries that run each operator on its full table, given a Spark session and a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.llm import (
    decontamination,
    importance,
    language_id,
    lexical_search,
    mixing,
    multiset_hash,
    perplexity,
    pii,
    simhash,
    token_counts,
    topics,
    toxicity,
    url_filter,
)
from postvigil.llm.corpus import in_fold, read_documents, read_table, read_with_topic
from postvigil.operators.sizing import create_literal_df, spread
from postvigil.sources.scratch import Scratch

CONTEXT_TOKENS = 2048

# The (verdict, host, path) rules applied by `url_verdicts`.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels for a quarter of the documents are held out."""
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), labels.filter(~held_out)
    )
    predicted = (
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )
    scored_df = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        predicted,
        "toxicity.spans",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and copy count in a mixture of half the tokens, downweighting dominant labels.

    The labels are source, language and topic. If the documents have no ``topic``, one is learned from their words.
    """
    docs = spread(read_with_topic(spark, data_dir), "doc_id")
    text = F.col("text")
    feature_cols = {
        "n_tokens": mixing.word_count(text),
        "profile": topics.word_profile(text),
    }
    with Scratch(spark) as scratch:
        features_df = scratch.keep(
            scratch.store(docs.withColumns(feature_cols).drop("text", "n_chars"))
        )
    labelled_df = topics.with_topics(features_df, profile=F.col("profile")).drop(
        "profile"
    )
    mixture_df = mixing.compute_mixture(labelled_df, tokens=F.col("n_tokens"))
    return mixture_df.withColumns(
        {"probability": F.least("weight", F.lit(1.0)), "sampled": F.col("copies") > 0}
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report where the items occur."""
    items = decontamination.split_questions(read_table(spark, data_dir, "benchmark"))
    leaks_df = decontamination.find_leaks(read_documents(spark, data_dir), items)
    return leaks_df.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ``doc_id`` of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint of each document that is independent of paragraph order."""
    fingerprints_df = multiset_hash.with_fingerprints(read_documents(spark, data_dir))
    return fingerprints_df.select(
        "doc_id", multiset_hash.to_hex(F.col("fingerprint")).alias("fingerprint")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer_path
    )
    return counts_df.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language and per-language spans. A third of the documents are held out."""
    held_out = in_fold(1, 3)
    model = language_id.fit_languages(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    lang_df = language_id.identify_languages(read_documents(spark, data_dir), model)
    return lang_df.select(
        "doc_id", held_out.alias("held_out"), "language.*"
    ).withColumnRenamed("code", "lang_pred")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likelihood and perplexity under a model fit on the corpus, with a tenth held out."""
    held_out = in_fold(0, 10)
    scored_df = perplexity.score_texts(read_documents(spark, data_dir), ~held_out)
    return scored_df.select("doc_id", held_out.alias("held_out"), "likelihood.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's position in the link graph."""
    rules = create_literal_df(spark, URL_RULES, url_filter.RULE_COLUMNS)
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules).drop(
        "url", "html"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by lexical similarity to the benchmark, then draw and rank a weighted 10% sample."""
    return importance.importance_resample(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def benchmark_search(
    spark: SparkSession, data_dir: str, *, hits: int = lexical_search.DEFAULT_TOP_K
) -> DataFrame:
    """Return the documents with the highest BM25 scores for each benchmark item."""
    return lexical_search.search(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), hits
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("pii", lambda span: span.by_pattern)
    pii_df = pii.find_pii(
        read_documents(spark, data_dir),
        pii.fit_pii(read_table(spark, data_dir, "documents")),
    )
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        digest,
        format_spans(F.col("pii")).alias("spans"),
    )


def _n_bytes() -> Column:
    return zero_if_null(F.octet_length("text")).cast("long").alias("n_bytes")
