"""Engagement-based post weights for the heatmap.

Weights use fixed-point integers in units of 1/20, so sums are exact regardless of aggregation order or data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null

# The base weight is 1, plus 1/20 per like (up to 100 likes) and 1/10 per comment (up to 50 comments).
UNITS_PER_WEIGHT = 20
UNITS_PER_LIKE = 1
UNITS_PER_COMMENT = 2
MAX_LIKES, MAX_COMMENTS = 100, 50


def heat_units(
    likes: Column | str = "likes", comments: Column | str = "comments"
) -> Column:
    """Compute the weight in units of 1/20. Null counts are treated as 0; negative counts have no lower bound."""

    def cap_count(count: Column | str, max_count: int) -> Column:
        return F.least(zero_if_null(count).cast("long"), F.lit(max_count))

    return (
        UNITS_PER_WEIGHT
        + UNITS_PER_LIKE * cap_count(likes, MAX_LIKES)
        + UNITS_PER_COMMENT * cap_count(comments, MAX_COMMENTS)
    )


def heat_weight(units: Column) -> Column:
    """Convert :func:`heat_units`, or a sum of them, to a weight with two decimal places."""
    return units / UNITS_PER_WEIGHT
