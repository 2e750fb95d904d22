"""Sentiment labels, risk levels and the rules for assigning them to posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
HIGH_RISK = "High-Risk"
MODERATE_CONCERN = "Moderate Concern"
LOW_CONCERN = "Low Concern"
RISK_LEVELS = (HIGH_RISK, MODERATE_CONCERN, LOW_CONCERN)
LEVEL_COLUMNS = {
    HIGH_RISK: "high_risk",
    MODERATE_CONCERN: "moderate_concern",
    LOW_CONCERN: "low_concern",
}

# Compound scores with an absolute value below this threshold are neutral.
NEUTRAL_BAND = 0.05

# Placeholder values for deleted or unknown authors.
DELETED_AUTHOR, UNKNOWN = "[deleted]", "unknown"


def sentiment_label(compound: Column) -> Column:
    """Map a compound score to a sentiment label."""
    return (
        F.when(F.abs(compound) < NEUTRAL_BAND, NEUTRAL)
        .when(compound > 0, POSITIVE)
        .otherwise(NEGATIVE)
    )


def risk_level(
    high_matches: Column, moderate_matches: Column, sentiment: Column
) -> Column:
    """Assign a risk level: high for crisis terms, else moderate for distress terms or negative sentiment, else low."""
    return (
        F.when(high_matches > 0, HIGH_RISK)
        .when((moderate_matches > 0) | (sentiment == NEGATIVE), MODERATE_CONCERN)
        .otherwise(LOW_CONCERN)
    )


def severity(level: Column) -> Column:
    """Map a risk level to an ordinal for comparisons. Higher values are more severe."""
    return F.array_position(F.lit(list(reversed(RISK_LEVELS))), level)


def level_counts(*levels: str) -> list[Column]:
    """Build one aggregate expression per level, counting the rows with that ``risk_level``."""
    return [
        F.count_if(F.col("risk_level") == level).alias(LEVEL_COLUMNS[level])
        for level in levels
    ]


def has_known_author() -> Column:
    """Return whether ``author`` is a real user rather than a placeholder."""
    return ~F.col("author").isin(DELETED_AUTHOR, UNKNOWN)
