"""Tests that queries that fit a model, iterate or maintain a table handle empty input without spurious rows."""

import pytest

from postvigil.catalog import get_entry_points
from postvigil.plans.authors import approx_distinct_authors
from postvigil.plans.places import geolocation_run_counters
from tests.support import rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "name",
    [
        "collect_classify_geolocate",
        "listing_top_posts",
        "refresh_term_statistics",
        "engagement_growth",
        "map_center",
        "hotspot_clusters",
        "regional_map_centers",
        "subreddit_flow_rank",
        "post_topics",
        "daily_volume_forecast",
        "stream_subreddit_totals",
        "stream_posting_bursts",
        "classification_statistics",
        "crisis_outbreak_scan",
        "risk_term_neighbors",
        "consolidate_post_files",
        "backtest_candidate_terms",
        "build_listing_store",
        "repair_geocodes",
        "address_mentions",
        "inexact_place_lookup",
        "statistical_place_recognition",
        "adopt_watch_terms",
    ],
)
def test_empty_input_returns_no_rows(spark, make_tables, name):
    assert rows(get_entry_points()[name](spark, make_tables())) == []


def test_empty_input_returns_zero_counts(spark, make_tables):
    assert collect_sorted_tuples(geolocation_run_counters(spark, make_tables())) == [
        (0,) * 6
    ]
    assert collect_sorted_tuples(approx_distinct_authors(spark, make_tables())) == [
        ("(all)", "(all)", 0, 0)
    ]
