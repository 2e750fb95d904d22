"""Risk aggregations by place, region and grid cell.

The functions take geocoded mentions. A post is counted once per area, regardless of its number of mentions there.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import labels, utc
from postvigil.functions.engagement import heat_weight
from postvigil.operators.groups import ALL
from postvigil.operators.series import days_window, fill_missing_periods, rolling_ratio
from postvigil.operators.sizing import materialize

NO_AREA = "(none)"


def _address_part(position_from_end: int) -> Column:
    """Return a component of ``full_address``, indexed from the end (1 is the country). Postcodes are skipped."""
    parts = F.transform(F.split("full_address", ","), lambda part: F.trim(part))
    names = F.filter(parts, lambda part: part.rlike("[^0-9]"))
    return F.coalesce(
        F.try_element_at(names, F.lit(-position_from_end)), F.lit(NO_AREA)
    )


def _post_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("posts"),
        F.count_if("high_risk").alias("high_risk_posts"),
    ]


def compute_risk_profile(scored: DataFrame) -> DataFrame:
    """Compute risk level counts and mean sentiment for each place in the scored posts' ``places``."""
    return (
        scored.select("risk_level", "compound", F.inline("places"))
        .groupBy("location", "latitude", "longitude")
        .agg(
            F.count("*").alias("posts"),
            *labels.level_counts(*labels.RISK_LEVELS),
            (F.count_if(F.col("risk_level") == labels.HIGH_RISK) / F.count("*")).alias(
                "high_risk_share"
            ),
            F.avg("compound").alias("mean_compound"),
        )
    )


def aggregate_by_region(points: DataFrame) -> DataFrame:
    """Roll up mentions, heat weight, posts and ``high_risk`` posts by region, by country and overall."""
    country = F.col("country")
    region = F.col("region")
    all_areas = F.lit(ALL)
    rollup_levels = [(country, region), (country, all_areas), (all_areas, all_areas)]
    areas = F.array(
        *(F.struct(c.alias("country"), r.alias("region")) for c, r in rollup_levels)
    )
    per_post = (
        points.withColumns({"country": _address_part(1), "region": _address_part(2)})
        .select("row_id", "high_risk", "heat_units", F.inline(areas))
        .groupBy("country", "region", "row_id", "high_risk")
        .agg(F.count("*").alias("mentions"), F.sum("heat_units").alias("heat_units"))
    )
    return per_post.groupBy("country", "region").agg(
        F.sum("mentions").alias("mentions"),
        heat_weight(F.sum("heat_units")).alias("heat_weight"),
        *_post_count_aggs(),
    )


def compute_weekly_country_trends(
    points: DataFrame, first_week: Column, last_week: Column
) -> DataFrame:
    """Count weekly posts and ``high_risk`` posts per country, with the weekly change and rolling four-week share."""
    weekly_counts = (
        points.select(
            _address_part(1).alias("country"),
            utc.week().alias("week"),
            "row_id",
            "high_risk",
        )
        .distinct()
        .groupBy("country", "week")
        .agg(*_post_count_aggs())
    )
    previous_count = F.lag("high_risk_posts").over(
        Window.partitionBy("country").orderBy("week")
    )
    return (
        fill_missing_periods(
            weekly_counts, ["country"], "week", 7, first_week, last_week
        )
        .fillna(0)
        .withColumns(
            {
                "change": F.col("high_risk_posts") - previous_count,
                "high_risk_share_4w": rolling_ratio(
                    "high_risk_posts", "posts", days_window(["country"], "week", -21, 0)
                ),
            }
        )
    )


def detect_hotspots(points: DataFrame, min_z: float = 3.0) -> DataFrame:
    """Test each one-degree cell, with its eight neighbours, for an excess of ``high_risk`` posts."""

    def make_cell(latitude: Column, longitude: Column) -> Column:
        wrapped_lon = F.pmod(longitude + 180, F.lit(360)) - 180
        return F.struct(
            latitude.cast("int").alias("cell_lat"),
            wrapped_lon.cast("int").alias("cell_lon"),
        )

    def get_neighbourhood(cell: Column) -> Column:
        offsets = itertools.product((-1, 0, 1), repeat=2)
        return F.array(
            *(
                make_cell(cell.cell_lat + d_lat, cell.cell_lon + d_lon)
                for d_lat, d_lon in offsets
            )
        )

    post_cells = F.collect_set(
        make_cell(F.floor("latitude"), F.floor("longitude"))
    ).alias("cells")
    posts = materialize(points.groupBy("row_id", "high_risk").agg(post_cells))
    baseline_rate = posts.agg(F.avg(F.col("high_risk").cast("double"))).scalar()
    neighbourhood_cells = F.array_distinct(
        F.flatten(F.transform("cells", get_neighbourhood))
    )
    areas = (
        posts.withColumn("cell", F.explode(neighbourhood_cells))
        .groupBy("cell")
        .agg(
            *_post_count_aggs(),
            F.bool_or(F.array_contains("cells", F.col("cell"))).alias("occupied"),
        )
        .filter("occupied")
        .withColumn("overall", baseline_rate)
    )
    expected = F.col("posts") * F.col("overall")
    z_score = F.round(
        F.try_divide(
            F.col("high_risk_posts") - expected,
            F.sqrt(expected * (1 - F.col("overall"))),
        ),
        6,
    )
    return areas.select(
        "cell.*",
        F.col("posts").alias("area_posts"),
        F.col("high_risk_posts").alias("area_high_risk"),
        z_score.alias("z_score"),
        F.coalesce(z_score >= min_z, F.lit(False)).alias("hotspot"),
    )
