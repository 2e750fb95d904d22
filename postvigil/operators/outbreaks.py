"""Local outbreak detection using the space-time permutation scan statistic (Kulldorff et al., 2005).

Cases are pre-aggregated by site and day, so later stages scale with the number of sites and days rather than posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.sphere import distance_km
from postvigil.operators.clusters import find_neighbours
from postvigil.sources.scratch import Scratch

RADII_KM = (0, 50, 100, 200)
MAX_DAYS, MIN_CASES = 7, 3

# Allows for floating-point error between equivalent coordinates at a pole or on the antimeridian.
_DISTANCE_TOLERANCE_KM = 1e-9
_SITE_COLUMNS = ["latitude", "longitude"]


def scan_outbreaks(
    cases: DataFrame,
    radii_km: Sequence[int] = RADII_KM,
    max_days: int = MAX_DAYS,
    min_cases: int = MIN_CASES,
) -> DataFrame:
    """Find the circles and date ranges with more ``cases`` (``latitude``, ``longitude``, ``day``) than expected.

    Each circle is centred on a site. Its expected count is its all-time share of cases times the total for the date
    range. A candidate cluster starts and ends on days when its circle has cases, and is scored by its log-likelihood
    ratio. It is returned only if it shares no cases with a higher-ranked candidate, whether or not that is returned.
    """
    with Scratch(cases.sparkSession) as scratch:
        case_counts = cases.groupBy(F.struct(*_SITE_COLUMNS).alias("site"), "day").agg(
            F.count("*").alias("cases")
        )
        cells, metrics = scratch.store_and_measure(case_counts, cases=F.sum("cases"))
        members = _build_scan_circles(cells.select("site.*").distinct(), radii_km).join(
            cells, "site"
        )
        candidates = _find_candidate_clusters(
            members, cells, metrics["cases"] or 0, max_days, min_cases
        )

        covered_days = F.explode(
            F.sequence("candidate.first_day", "candidate.last_day")
        )
        best_candidate = F.min("candidate").alias("candidate")
        best_per_circle = (
            candidates.withColumn("day", covered_days)
            .groupBy("circle", "day")
            .agg(best_candidate)
        )
        assignments = (
            members.join(best_per_circle, ["circle", "day"])
            .groupBy("site", "day", "cases")
            .agg(best_candidate)
        )
        clusters = (
            assignments.groupBy("candidate")
            .agg(F.sum("cases").alias("won"))
            .filter("won = candidate.observed")
        )
        return scratch.keep(
            scratch.store(
                clusters.select("candidate.*").select(
                    *_SITE_COLUMNS,
                    "first_day",
                    "last_day",
                    "radius_km",
                    "observed",
                    "expected",
                    (-F.col("weakness")).alias("score"),
                )
            )
        )


def _build_scan_circles(sites: DataFrame, radii_km: Sequence[int]) -> DataFrame:
    """Return one row per scan ``circle`` and ``site`` within it."""
    distance = distance_km(
        *(F.col(f"{side}.{name}") for side in "ab" for name in _SITE_COLUMNS)
    )
    return (
        find_neighbours(sites, max(radii_km) + 1)
        .withColumn("radius_km", F.explode(F.lit(list(radii_km))))
        .filter(distance <= F.col("radius_km") + _DISTANCE_TOLERANCE_KM)
        .select(F.struct("radius_km", "a.*").alias("circle"), F.col("b").alias("site"))
    )


def _find_candidate_clusters(
    members: DataFrame, cells: DataFrame, total: int, max_days: int, min_cases: int
) -> DataFrame:
    """Return one row per ``circle`` and ``candidate`` cluster, a struct that sorts by descending score."""
    epoch_day = F.unix_date("day")
    cases = F.col("cases")
    # The unpartitioned window processes only one row per calendar day.
    daily_totals = (
        cells.groupBy("day")
        .agg(F.sum(cases).alias("cases"))
        .select(
            "day",
            cases.alias("anywhere"),
            F.sum(cases).over(Window.orderBy(epoch_day)).alias("anywhere_so_far"),
        )
    )
    window = Window.partitionBy("circle").orderBy(epoch_day)
    circle_days = (
        members.groupBy("circle", "day")
        .agg(F.sum(cases).alias("cases"))
        .join(daily_totals, "day")
        .withColumns(
            {
                "so_far": F.sum(cases).over(window),
                "ever": F.sum(cases).over(Window.partitionBy("circle")),
            }
        )
    )
    end_days = F.collect_list(F.struct("day", "so_far", "anywhere_so_far")).over(
        window.rangeBetween(0, max_days - 1)
    )
    observed = F.col("last.so_far") - F.col("so_far") + cases
    interval_total = (
        F.col("last.anywhere_so_far") - F.col("anywhere_so_far") + F.col("anywhere")
    )
    expected = F.col("ever").cast("double") * interval_total / total
    score = observed * F.ln(observed / expected) + (total - observed) * F.ln(
        (total - observed) / (total - expected)
    )
    candidate = F.struct(
        (-F.round(score, 6)).alias("weakness"),
        "circle.radius_km",
        F.col("day").alias("first_day"),
        F.col("last.day").alias("last_day"),
        "circle.latitude",
        "circle.longitude",
        observed.alias("observed"),
        expected.alias("expected"),
    )
    intervals = circle_days.withColumn("ends", end_days).withColumn(
        "last", F.explode("ends")
    )
    return intervals.filter((observed >= min_cases) & (observed > expected)).select(
        "circle", candidate.alias("candidate")
    )
