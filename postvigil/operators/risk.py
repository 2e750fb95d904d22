"""Rule-based risk classification, with summary, evidence and evaluation reports."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import labels, utc
from postvigil.functions.columns import literal_array, zero_if_null
from postvigil.functions.terms import contains_any, matched_terms
from postvigil.functions.text import WORD_CHARACTER, full_text
from postvigil.operators.groups import (
    get_latest_per_key,
    sum_per_key,
    with_subtotal_rows,
)
from postvigil.operators.ordered import OrderedGroups, compute_exact_medians
from postvigil.operators.sentiment import score_sentiment
from postvigil.operators.sizing import create_literal_df, materialize
from postvigil.operators.tfidf import Vocabulary
from postvigil.wordlists import WatchTerms

SNIPPET_MARGIN = 30


def score_posts(texts: DataFrame, terms: WatchTerms, lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` with its term match counts, sentiment scores, ``sentiment`` and ``risk_level``."""
    matched = texts.withColumns(
        {
            "high_risk_matches": F.size(matched_terms("text", terms.high)),
            "moderate_concern_matches": F.size(matched_terms("text", terms.moderate)),
        }
    )
    level = labels.risk_level(
        F.col("high_risk_matches"),
        F.col("moderate_concern_matches"),
        F.col("sentiment"),
    )
    return score_sentiment(matched, lexicon).withColumn("risk_level", level)


def classify_risk_level(
    texts: DataFrame, terms: WatchTerms, lexicon: DataFrame
) -> DataFrame:
    """Replace ``text`` with its ``risk_level`` only.

    Cheaper than :func:`score_posts`: matching short-circuits on the first term that determines the level,
    and sentiment is only scored for posts with no matching term.
    """
    term_level = F.when(contains_any("text", terms.high), labels.HIGH_RISK).when(
        contains_any("text", terms.moderate), labels.MODERATE_CONCERN
    )
    text_to_score = F.when(F.isnull("risk_level"), F.col("text")).otherwise("")
    scored = score_sentiment(
        texts.withColumn("risk_level", term_level).withColumn("text", text_to_score),
        lexicon,
    )
    level = F.coalesce(
        "risk_level", labels.risk_level(F.lit(0), F.lit(0), F.col("sentiment"))
    )
    return scored.select(*texts.drop("text").columns, level.alias("risk_level"))


def classify(
    posts: DataFrame,
    terms: WatchTerms,
    lexicon: DataFrame,
    stop_words: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add full text, sentiment, term match counts, top terms and risk level to ``posts``.

    TF-IDF weights are fitted on these posts only; after that, classification is row-wise.
    ``keep`` is an optional callback to cache or persist the scored posts. The fit and all downstream actions
    use the DataFrame it returns, so ``posts`` is read and scored only once.
    """
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    nested = posts.select(F.struct("*").alias("post"))
    text = full_text("post.title", "post.content")
    scored = score_posts(nested.withColumn("text", text), terms, lexicon)
    if keep:
        nested = scored = keep(scored)
    vocabulary = Vocabulary.fit(nested.select(text.alias("text")), stop_words)
    scored = vocabulary.with_weights(scored.withColumn("text", text))
    derived_cols = {
        "full_text": F.col("text"),
        "sentiment_scores": F.struct("neg", "neu", "pos", "compound"),
        "compound_score": F.col("compound"),
        **{
            name: F.col(name)
            for name in ("sentiment", "high_risk_matches", "moderate_concern_matches")
        },
        "top_terms": vocabulary.top_terms(F.col("weights")),
        "risk_level": F.col("risk_level"),
    }
    output_cols = {name: F.col("post")[name] for name in posts.columns} | derived_cols
    return scored.select(*(value.alias(name) for name, value in output_cols.items()))


def compute_risk_level_changes(
    edits: DataFrame, terms: WatchTerms, lexicon: DataFrame
) -> DataFrame:
    """Score the ``old`` and ``new`` text of each ``id`` and add the ``direction`` of the risk level change."""
    versions = ["old", "new"]
    scored = score_posts(edits.unpivot("id", versions, "side", "text"), terms, lexicon)
    pivoted = scored.groupBy("id").agg(
        *(
            F.max(F.when(F.col("side") == version, F.col(metric))).alias(
                f"{version}_{metric}"
            )
            for metric in ("risk_level", "compound")
            for version in versions
        )
    )
    delta = labels.severity(F.col("new_risk_level")) - labels.severity(
        F.col("old_risk_level")
    )
    return pivoted.withColumn(
        "direction", F.when(delta > 0, "up").when(delta < 0, "down").otherwise("same")
    )


def count_posts_by(scored: DataFrame, *columns: str) -> DataFrame:
    """Return the ``count`` of posts grouped by ``columns``."""
    return scored.groupBy(*columns).count()


def sum_counts_by_label(tallies: DataFrame, column: str) -> DataFrame:
    """Sum the ``count`` from :func:`count_posts_by` per value of ``column``, largest first."""
    return sum_per_key(tallies.select(column, "count"), [column]).orderBy(
        F.desc("count"), column
    )


def with_percent(counts: DataFrame) -> DataFrame:
    """Add each label's ``percent`` of the total to the small result of :func:`sum_counts_by_label`."""
    return counts.withColumn(
        "percent", 100 * F.col("count") / F.sum("count").over(Window.partitionBy())
    )


def build_risk_crosstab(
    scored: DataFrame, column: str, count: Column | int = 1
) -> DataFrame:
    """Cross-tabulate posts by ``column`` and risk level. Each input row represents ``count`` posts."""
    level_aggs = [
        F.sum(F.when(F.col("risk_level") == level, count).otherwise(0)).alias(name)
        for level, name in sorted(labels.LEVEL_COLUMNS.items())
    ]
    return scored.groupBy(column).agg(*level_aggs)


def run_statistics(tallies: DataFrame) -> dict[str, DataFrame]:
    """Return the four summary tables of a run, keyed by name.

    ``tallies`` is the output of :func:`count_posts_by`, grouped by community, sentiment and risk level.
    """
    count = F.col("count")
    return {
        "sentiment_counts": sum_counts_by_label(tallies, "sentiment"),
        "risk_counts": with_percent(sum_counts_by_label(tallies, "risk_level")),
        "sentiment_risk_crosstab": build_risk_crosstab(
            tallies, "sentiment", count
        ).orderBy("sentiment"),
        "subreddit_risk_crosstab": build_risk_crosstab(
            tallies.dropna(), "subreddit", count
        ).orderBy("subreddit"),
    }


def compute_dashboard_totals(scored: DataFrame) -> DataFrame:
    """Cube posts, authors, engagement and mean compound score by community, month, sentiment and risk level.

    ``cube()`` with a distinct count would shuffle each post sixteen times. Instead, pre-aggregate at the
    finest grain and repartition by author, so the per-author subtotals need no further shuffle.
    """
    dimensions = ["subreddit", "month", "sentiment", "risk_level"]
    posts = scored.withColumn("month", utc.month_label()).select(
        F.when(labels.has_known_author(), F.col("author")).alias("author"),
        *dimensions,
        F.lit(1).alias("posts"),
        "likes",
        "comments",
        "compound",
    )
    per_author = sum_per_key(posts, ["author", *dimensions]).repartition("author")
    return (
        sum_per_key(with_subtotal_rows(per_author, dimensions), ["author", *dimensions])
        .groupBy(*dimensions)
        .agg(
            F.sum("posts").alias("posts"),
            F.count("author").alias("authors"),
            zero_if_null(F.sum("likes")).alias("total_likes"),
            zero_if_null(F.sum("comments")).alias("total_comments"),
            (F.sum("compound") / F.sum("posts")).alias("mean_compound"),
        )
    )


def compute_engagement_by_level(scored: DataFrame) -> DataFrame:
    """Compute mean and exact median likes and comments, and the unanswered share, per community and risk level.

    All statistics come from one histogram, so no task has to hold all of a community's values.
    """
    group_cols = ["subreddit", "risk_level"]
    metrics = ["likes", "comments"]
    unpivoted = scored.unpivot(group_cols, metrics, "metric", "value")
    histogram = materialize(unpivoted.groupBy(*group_cols, "metric", "value").count())
    value, count = F.col("value"), F.col("count")
    non_null_count = F.sum(F.when(value.isNotNull(), count))
    summaries = histogram.groupBy(*group_cols, "metric").agg(
        F.sum(count).alias("posts"),
        (F.sum(value * count) / non_null_count).alias("mean"),
        (F.sum(F.when(value == 0, count).otherwise(0)) / non_null_count).alias(
            "zero_share"
        ),
    )
    medians = compute_exact_medians(
        histogram.dropna(subset="value"), [*group_cols, "metric"]
    )

    def get_stat(stat: str, metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(stat)))

    return (
        summaries.join(medians, [*group_cols, "metric"], "left")
        .groupBy(*group_cols)
        .agg(
            F.max("posts").alias("posts"),
            *(
                get_stat(stat, metric).alias(f"{stat}_{metric}")
                for metric in metrics
                for stat in ("mean", "median")
            ),
            get_stat("zero_share", "comments").alias("unanswered_share"),
        )
    )


def rank_unanswered_posts(posts: DataFrame) -> DataFrame:
    """Rank each community's posts with ``high_risk_matches`` and no comments: most matches first, then newest."""
    unanswered = materialize(
        posts.filter((F.col("high_risk_matches") > 0) & (F.col("comments") == 0))
    )
    order_by = [F.desc("high_risk_matches"), F.desc("timestamp"), "row_id"]
    ranked = (
        OrderedGroups.of(unanswered, ["subreddit"], order_by)
        .with_running_total("place", F.lit(1))
        .result()
    )
    position = F.col("place").cast("int").alias("queue_position")
    return ranked.select(
        "post_id", "subreddit", "timestamp", "high_risk_matches", position
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``label`` and ``fold`` from the latest labelled review of each ``row_id``."""
    order_by = ["reviewed_at", "review_id"]
    labelled = reviews.dropna(subset="label").select(
        "row_id", "label", "fold", *order_by
    )
    return get_latest_per_key(labelled, ["row_id"], order_by).drop(*order_by)


def build_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Build the confusion matrix of ``label`` against ``risk_level``, including zero-count cells.

    On the diagonal, ``share_of_label`` is recall and ``share_of_level`` is precision.
    """
    cells = itertools.product(labels.RISK_LEVELS, labels.RISK_LEVELS, [0])
    zero_counts = create_literal_df(
        labelled.sparkSession, cells, "label string, risk_level string, posts int"
    )
    observed = labelled.select("label", "risk_level", F.lit(1).alias("posts"))
    return sum_per_key(
        observed.unionByName(zero_counts), ["label", "risk_level"]
    ).withColumns(
        {
            "share_of_label": F.try_divide(
                "posts", F.sum("posts").over(Window.partitionBy("label"))
            ),
            "share_of_level": F.try_divide(
                "posts", F.sum("posts").over(Window.partitionBy("risk_level"))
            ),
        }
    )


def compute_term_precision(
    labelled: DataFrame, crisis_terms: Sequence[str]
) -> DataFrame:
    """Compute each crisis term's precision against ``label``, overall and where it is the only match."""
    matches = labelled.select(
        "label", matched_terms("text", crisis_terms).alias("held")
    )
    is_confirmed = F.col("label") == labels.HIGH_RISK
    is_sole_match = F.size("held") == 1
    return (
        matches.withColumn("term", F.explode_outer("held"))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("*").alias("posts"),
            F.avg(is_confirmed.cast("int")).alias("confirmed_share"),
            F.count_if(is_sole_match).alias("sole_posts"),
            F.avg(F.when(is_sole_match, is_confirmed.cast("int"))).alias(
                "sole_confirmed_share"
            ),
        )
    )


def extract_term_evidence(
    texts: DataFrame, terms: WatchTerms, margin: int = SNIPPET_MARGIN
) -> DataFrame:
    """Return the occurrence count, first offset, snippet and whole-word flag per post and matched risk term."""
    entries = [
        {"list_name": name, "term": term}
        for name in ("high", "moderate")
        for term in getattr(terms, name)
    ]
    text, term = F.col("text"), F.col("term")
    matched_entries = F.filter(
        literal_array(entries, "struct<list_name: string, term: string>"),
        lambda entry: text.contains(entry.term),
    )
    matches = (
        texts.withColumn("text", F.lower(text))
        .select("*", F.inline(matched_entries))
        .withColumn("first_offset", F.instr(text, term) - 1)
    )
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    start = F.greatest(F.col("first_offset") - margin, F.lit(0))
    end = F.col("first_offset") + F.length(term) + margin
    whole_word_pattern = F.format_string(
        f"(?<!{WORD_CHARACTER})%s(?!{WORD_CHARACTER})",
        F.regexp_replace(term, r"\p{Punct}", r"\\$0"),
    )
    return matches.select(
        "row_id",
        "list_name",
        term,
        (matched_bytes / F.octet_length(term)).cast("int").alias("occurrences"),
        "first_offset",
        text.substr(start + 1, end - start).alias("snippet"),
        F.regexp_like(text, whole_word_pattern).alias("whole_word"),
    )
