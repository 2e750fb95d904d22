"""Author transitions between risk levels and communities. Reports are aggregated and expose no author names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.labels import has_known_author
from postvigil.operators.graph import page_rank
from postvigil.operators.groups import count_cooccurrences, salt
from postvigil.operators.ordered import OrderedGroups, compute_exact_medians
from postvigil.operators.sizing import materialize

BURST_GAP_SECONDS = 6 * utc.HOUR


def with_previous_post(posts: DataFrame, *columns: str) -> DataFrame:
    """Return posts by known authors, with ``columns`` from the author's previous post in the ``before`` struct."""
    authored_posts = materialize(
        posts.filter(has_known_author()).select(
            "author", "timestamp", "row_id", *columns
        )
    )
    timeline = OrderedGroups.of(authored_posts, ["author"], ["timestamp", "row_id"])
    return timeline.with_previous("before", F.struct("timestamp", *columns)).result()


def compute_risk_transitions(rated_posts: DataFrame) -> DataFrame:
    """Compute the frequency and median time gap of risk level transitions between an author's consecutive posts."""
    group_keys = ["from_level", "to_level"]
    transitions = (
        with_previous_post(rated_posts, "risk_level")
        .dropna(subset="before")
        .select(
            F.col("before.risk_level").alias("from_level"),
            F.col("risk_level").alias("to_level"),
            "author",
            utc.hours_between("before.timestamp", "timestamp").alias("value"),
        )
    )
    counts = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"), F.count_distinct("author").alias("authors")
    )
    medians = compute_exact_medians(
        materialize(transitions.groupBy(*group_keys, "value").count()), group_keys
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_level")
    )
    return counts.withColumn("share", share).join(
        medians.withColumnRenamed("median", "median_gap_hours"), group_keys
    )


def compute_cohort_retention(flagged_posts: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week and ``high_risk`` flag of the first post."""
    authors = (
        flagged_posts.filter(has_known_author())
        .groupBy("author")
        .agg(
            F.min(utc.week()).alias("cohort_week"),
            F.min_by("high_risk", F.struct("timestamp", "row_id")).alias(
                "began_high_risk"
            ),
            # The set is bounded by the number of calendar weeks, regardless of the author's post count.
            F.collect_set(utc.week()).alias("weeks"),
        )
    )
    cohort_keys = ["cohort_week", "began_high_risk"]
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        authors.withColumn("week", F.explode("weeks"))
        .groupBy(*cohort_keys, weeks_since)
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "retention",
            F.col("active_authors")
            / F.max("active_authors").over(Window.partitionBy(*cohort_keys)),
        )
    )


def compute_community_overlap(posts: DataFrame) -> DataFrame:
    """Compute the shared author count and Jaccard index for pairs of communities."""
    # The set is bounded by the number of communities, regardless of the author's post count.
    author_subreddits = (
        posts.filter(has_known_author())
        .groupBy("author")
        .agg(F.collect_set("subreddit").alias("homes"))
    )
    pairs = count_cooccurrences(author_subreddits, "homes").select(
        "a", "b", "with_a", "with_b", "both"
    )
    jaccard = F.col("both") / (F.col("with_a") + F.col("with_b") - F.col("both"))
    return pairs.withColumn("jaccard", jaccard).toDF(
        "subreddit_a",
        "subreddit_b",
        "authors_a",
        "authors_b",
        "shared_authors",
        "jaccard",
    )


def compute_community_flow(posts: DataFrame) -> DataFrame:
    """Compute each community's inbound and outbound author transitions, and its PageRank in the transition graph."""
    # Posts with no change of community become zero-weight edges, which keeps every community in the graph.
    source = F.coalesce("before.subreddit", "subreddit")
    transitions = with_previous_post(posts, "subreddit").select(
        source.alias("source"), F.col("subreddit").alias("target")
    )
    transition_counts = materialize(
        transitions.groupBy("source", "target").agg(
            F.count_if(F.col("source") != F.col("target")).alias("weight")
        )
    )
    edges = transition_counts.unionByName(
        transition_counts.withColumns(
            {"source": F.col("target"), "weight": F.lit(0)}
        ).distinct()
    )
    moves_in = transition_counts.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    moves_out = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        moves_in.join(moves_out, "node")
        .join(page_rank(edges), "node")
        .withColumnRenamed("node", "subreddit")
    )


def find_posting_bursts(
    flagged_posts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize posts by ``author`` into bursts, where consecutive posts are less than ``gap_seconds`` apart.

    Posts in the same ``gap_seconds`` time bucket always share a burst, so only the buckets need sorting. Their
    count is bounded by the time range, even for a bot that posts continuously. Buckets are salted for the join.
    """
    time_bucket = utc.period_number("timestamp", gap_seconds).alias("slot")
    posts = flagged_posts.groupBy("author", time_bucket, "post_id").agg(
        *_burst_bounds_aggs("row_id", "timestamp", "timestamp"),
        F.bool_or("high_risk").alias("high_risk"),
        salt("post_id"),
    )
    author_window = Window.partitionBy("author").orderBy("slot")
    gap_hours = utc.hours_between(F.lag("ended_at").over(author_window), "started_at")
    buckets = (
        posts.groupBy("author", "slot")
        .agg(*_burst_bounds_aggs(), F.collect_set("salt").alias("salts"))
        .withColumn("opens", gap_hours >= gap_seconds / utc.HOUR)
        .withColumn("burst", F.count_if("opens").over(author_window))
        .select("author", "slot", F.explode("salts").alias("salt"), "burst")
    )
    return (
        posts.join(buckets, ["author", "slot", "salt"])
        .groupBy("author", "burst", "post_id")
        .agg(*_burst_bounds_aggs(), F.bool_or("high_risk").alias("high_risk"))
        .groupBy("author", "burst")
        .agg(
            *_burst_bounds_aggs(),
            F.count("*").alias("posts"),
            F.count_if("high_risk").alias("high_risk_posts"),
        )
        .drop("burst")
    )


def _burst_bounds_aggs(
    row_id_col: str = "first_row_id",
    start_col: str = "started_at",
    end_col: str = "ended_at",
) -> list[Column]:
    return [
        F.min(row_id_col).alias("first_row_id"),
        F.min(start_col).alias("started_at"),
        F.max(end_col).alias("ended_at"),
    ]
