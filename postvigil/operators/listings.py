"""Operators on raw listing records. Each is one fetch of a post, and may be redelivered or contain edited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.columns import zero_if_null
from postvigil.functions.labels import DELETED_AUTHOR, UNKNOWN
from postvigil.functions.text import full_text, empty_if_null
from postvigil.operators.groups import (
    get_latest_per_key,
    get_top_n_per_key,
    deduplicate_by_key,
)
from postvigil.operators.ordered import OrderedGroups

FETCH_ORDER = ("fetched_at", "fetch_id")

# Lookback window of each listing, in seconds.
HORIZONS = {
    "hour": utc.HOUR,
    "day": utc.DAY,
    "week": 7 * utc.DAY,
    "month": 30 * utc.DAY,
    "year": 365 * utc.DAY,
    "all": None,
}
LISTING_LIMIT = 100

# Placeholders that the forum substitutes for a removed or deleted post body.
DELETED_BODY_MARKERS = ("[removed]", "[deleted]")

# Inclusive range of epoch seconds for the years 1 to 9999.
_VALID_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def submission_text() -> Column:
    """Return the combined title and body of a listing record."""
    return full_text("title", "selftext")


def deduplicate_fetches(submissions: DataFrame) -> DataFrame:
    """Drop redelivered records, keeping one row per ``fetch_id``."""
    return deduplicate_by_key(submissions, ["fetch_id"])


def latest_fetches(submissions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, ``fetched_at``, ``fetch_id`` and ``columns`` from each post's latest fetch.

    The columns are projected before the shuffle, so text that is only used to derive them is never shuffled.
    """
    return get_latest_per_key(
        submissions.select("id", *FETCH_ORDER, *columns), ["id"], FETCH_ORDER
    )


def created_epoch_seconds() -> Column:
    """Return a post's creation time in whole epoch seconds, or null if it is outside the years 1 to 9999."""
    min_epoch, max_epoch = _VALID_EPOCH_SECONDS_RANGE
    return F.when(
        (F.col("created_utc") >= min_epoch) & (F.col("created_utc") < max_epoch + 1),
        F.floor("created_utc"),
    )


def post_columns() -> list[Column]:
    """Return the columns that map a listing record to the post schema, with defaults for missing values."""
    return [
        F.col("id").alias("post_id"),
        F.timestamp_seconds(
            F.coalesce(created_epoch_seconds(), F.unix_seconds("fetched_at"))
        ).alias("timestamp"),
        F.coalesce("title", F.lit(UNKNOWN)).alias("title"),
        empty_if_null("selftext").alias("content"),
        zero_if_null("score").alias("likes"),
        zero_if_null("num_comments").alias("comments"),
        F.col("subreddit"),
        F.when(F.col("author") != "", F.col("author"))
        .otherwise(DELETED_AUTHOR)
        .alias("author"),
        empty_if_null("permalink").alias("permalink"),
        empty_if_null("url").alias("url"),
    ]


def faults() -> Column:
    """Return the names of the data quality checks that a listing record fails; empty for a valid record."""
    checks = {
        f"no_{name}": F.isnull(name)
        for name in ("created_utc", "title", "selftext", "score")
    } | {
        "no_link": F.isnull("permalink") | F.isnull("url"),
        "bad_num_comments": F.isnull("num_comments") | (F.col("num_comments") < 0),
        "created_after_fetch": F.col("created_utc") > utc.epoch_seconds("fetched_at"),
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )


def get_max_timestamp_micros(df: DataFrame, column: str) -> int:
    """Return the maximum of a timestamp ``column`` in epoch microseconds, or 0 if it has no non-null values."""
    return df.agg(zero_if_null(F.unix_micros(F.max(column)))).first()[0]


def is_within_horizon(
    horizon: str, now_micros: int, created_column: str = "created_utc"
) -> Column:
    """Check whether ``created_column`` (epoch seconds) is within ``horizon``, looking back from ``now_micros``.

    ``now_micros`` is a reference time as returned by :func:`get_max_timestamp_micros`.
    """
    if horizon not in HORIZONS:
        raise ValueError(
            f"Unknown horizon {horizon!r}; choose from {', '.join(HORIZONS)}"
        )
    if HORIZONS[horizon] is None:
        return F.lit(True)
    return (
        F.col(created_column)
        >= (now_micros - HORIZONS[horizon] * utc.MICROS) / utc.MICROS
    )


def get_top_listings(
    submissions: DataFrame,
    horizons: Sequence[str] = tuple(HORIZONS),
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Return each community's highest-scoring posts per horizon, looking back from the latest fetch.

    The output has ``horizon``, the lower-cased ``subreddit``, ``rank``, ``id``, ``likes`` and ``fetch_id``.
    """
    posts = latest_fetches(submissions, "subreddit", "score", "created_utc")
    return rank_posts(
        posts, get_max_timestamp_micros(submissions, "fetched_at"), horizons, limit
    ).drop("created_utc")


def rank_posts(
    posts: DataFrame, now_micros: int, horizons: Sequence[str], limit: int
) -> DataFrame:
    """Rank posts as in :func:`get_top_listings`, keeping ``created_utc``. Expects one fetch per post."""
    if limit < 1:
        raise ValueError(f"A listing needs a limit of at least 1, not {limit}")
    matched = F.array(
        *(
            F.when(is_within_horizon(horizon, now_micros), horizon)
            for horizon in dict.fromkeys(horizons)
        )
    )
    candidates = posts.withColumns(
        {"subreddit": F.lower("subreddit"), "likes": zero_if_null("score")}
    )
    candidates = candidates.withColumn("horizon", F.explode(matched)).dropna(
        subset="horizon"
    )
    ranked = get_top_n_per_key(
        candidates.select(
            "horizon", "subreddit", "id", "likes", "fetch_id", "created_utc"
        ),
        ["horizon", "subreddit"],
        [F.desc("likes"), "id"],
        limit,
    )
    return ranked.select(
        "horizon", "subreddit", "rank", "id", "likes", "fetch_id", "created_utc"
    )


def edit_history(submissions: DataFrame) -> DataFrame:
    """Return every version of each post's text with its validity interval (SCD Type 2)."""
    text_columns = [empty_if_null(name).alias(name) for name in ("title", "selftext")]
    fetches = deduplicate_fetches(submissions.select("id", *FETCH_ORDER, *text_columns))
    text = F.struct("title", "selftext")
    versioned = (
        OrderedGroups.of(fetches, ["id"], FETCH_ORDER)
        .with_next("next_fetched_at", F.col("fetched_at"))
        .with_previous("text_before", text)
        .with_running_total(
            "version", (~text.eqNullSafe(F.col("text_before"))).cast("int")
        )
        .result()
    )
    return (
        versioned.groupBy(
            "id", F.col("version").cast("int").alias("version"), "title", "selftext"
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.when(
                F.count("next_fetched_at") == F.count("*"), F.max("next_fetched_at")
            ).alias("valid_to"),
            F.count("*").alias("fetches"),
        )
        .withColumn("withdrawn", F.col("selftext").isin(*DELETED_BODY_MARKERS))
    )


def find_edited_texts(submissions: DataFrame) -> DataFrame:
    """Return ``id``, ``old`` and ``new`` for posts whose text differs between the first and latest fetch."""
    sort_key = F.struct(*FETCH_ORDER)
    return (
        submissions.groupBy("id")
        .agg(
            F.min_by(submission_text(), sort_key).alias("old"),
            F.max_by(submission_text(), sort_key).alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
    )


def engagement_growth(submissions: DataFrame) -> DataFrame:
    """Compute the likes and comments each post gained between its first and last fetch, and its hourly like rates."""
    counts = [
        F.col(name).cast("long").alias(name) for name in ("score", "num_comments")
    ]
    fetches = submissions.select("id", *FETCH_ORDER, *counts).dropna().distinct()
    fetch_pairs = (
        OrderedGroups.of(fetches, ["id"], FETCH_ORDER)
        .with_previous("before", F.struct("fetched_at", "score", "num_comments"))
        .result()
        .filter(F.col("before").isNotNull())
    )
    likes_delta = F.col("score") - F.col("before.score")
    totals = fetch_pairs.groupBy("id").agg(
        (F.count("*") + 1).alias("fetches"),
        utc.hours_between(F.min("before.fetched_at"), F.max("fetched_at")).alias(
            "hours"
        ),
        F.sum(likes_delta).alias("likes_gained"),
        F.sum(F.col("num_comments") - F.col("before.num_comments")).alias(
            "comments_gained"
        ),
        F.max(
            F.try_divide(
                likes_delta, utc.hours_between("before.fetched_at", "fetched_at")
            )
        ).alias("peak"),
    )
    return totals.filter(F.col("hours") > 0).select(
        "id",
        "fetches",
        "hours",
        "likes_gained",
        "comments_gained",
        (F.col("likes_gained") / F.col("hours")).alias("likes_per_hour"),
        F.col("peak").alias("peak_likes_per_hour"),
    )
