"""Explicit schemas for all input tables. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


POST_RECORD_SCHEMA = _build_schema(
    post_id=TEXT,
    timestamp=INSTANT,
    title=TEXT,
    content=TEXT,
    likes=INT,
    comments=INT,
    subreddit=TEXT,
    author=TEXT,
    permalink=TEXT,
    url=TEXT,
)
POSTS_SCHEMA = StructType([*_build_schema(row_id=LONG), *POST_RECORD_SCHEMA])
COLLECTED_POSTS_SCHEMA = StructType(
    [*POST_RECORD_SCHEMA, *_build_schema(cleaned_content=TEXT)]
)
CLASSIFIED_POSTS_SCHEMA = StructType(
    [
        *COLLECTED_POSTS_SCHEMA,
        *_build_schema(
            full_text=TEXT,
            sentiment_scores=TEXT,
            compound_score=DOUBLE,
            sentiment=TEXT,
            high_risk_matches=INT,
            moderate_concern_matches=INT,
            top_terms=TEXT,
            risk_level=TEXT,
        ),
    ]
)
MAPPED_POSTS_SCHEMA = _build_schema(
    post_id=TEXT,
    subreddit=TEXT,
    cleaned_content=TEXT,
    sentiment=TEXT,
    risk_level=TEXT,
    top_terms=TEXT,
    locations=TEXT,
    points=LONG,
    heat_weight=DOUBLE,
)

TABLE_SCHEMAS = {
    "submissions": _build_schema(
        fetch_id=LONG,
        id=TEXT,
        fetched_at=INSTANT,
        created_utc=DOUBLE,
        title=TEXT,
        selftext=TEXT,
        score=INT,
        num_comments=INT,
        subreddit=TEXT,
        author=TEXT,
        permalink=TEXT,
        url=TEXT,
    ),
    "posts": POSTS_SCHEMA,
    "post_files": _build_schema(
        file_id=LONG, file_name=TEXT, landed_at=INSTANT, body=TEXT
    ),
    "post_reviews": _build_schema(
        review_id=LONG,
        row_id=LONG,
        reviewer=TEXT,
        reviewed_at=INSTANT,
        label=TEXT,
        fold=TEXT,
    ),
    "geocode_responses": _build_schema(
        response_id=LONG,
        location=TEXT,
        answered_at=INSTANT,
        status=TEXT,
        answer=_build_schema(latitude=DOUBLE, longitude=DOUBLE, address=TEXT),
    ),
    "informal_posts": _build_schema(informal_id=LONG, text=TEXT),
    "marked_posts": _build_schema(
        marked_id=LONG,
        text=TEXT,
        fold=TEXT,
        places=ArrayType(_build_schema(pos=INT, words=INT)),
    ),
    "slang_reports": _build_schema(report_id=LONG, word=TEXT, term=TEXT),
    "requested_subreddits": _build_schema(ord=LONG, subreddit=TEXT),
    "watch_terms": _build_schema(ord=LONG, list_name=TEXT, term=TEXT),
    "stop_words": _build_schema(word=TEXT, list_name=TEXT),
    "sentiment_lexicon": _build_schema(token=TEXT, kind=TEXT, weight=DOUBLE),
    "sentiment_phrases": _build_schema(phrase=TEXT, kind=TEXT, weight=DOUBLE),
    "gazetteer": _build_schema(alias=TEXT, kind=TEXT),
    "geocodes": _build_schema(
        location=TEXT, latitude=DOUBLE, longitude=DOUBLE, full_address=TEXT
    ),
}
