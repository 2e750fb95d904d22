"""Boundary tests for reports, using small synthetic datasets and hand-computed results."""

import itertools
import math
from datetime import date

import pytest

from postvigil.jobs.publish import aggregated_location_release
from postvigil.plans import authors, intake, places, trends
from tests.support import at, make_submission, post, collect_sorted_tuples

HIGH = "High-Risk"
MODERATE = "Moderate Concern"
LOW = "Low Concern"


def day(number: int) -> date:
    return at(days=number).date()


def make_posts(*groups: tuple) -> list[dict]:
    """Build posts from ``(count, content[, column_overrides])`` tuples."""
    post_specs = itertools.chain.from_iterable(
        [(content, dict(*values))] * count for count, content, *values in groups
    )
    return [
        post(row_id, content, **values)
        for row_id, (content, values) in enumerate(post_specs)
    ]


def values_on_day(number: int, **values) -> dict:
    return {"timestamp": at(days=number), **values}


def make_reviews(*labels: tuple) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "row_id": row_id,
            "reviewer": "r",
            "reviewed_at": at(),
            "label": label,
            "fold": "train",
        }
        for review_id, (row_id, label) in enumerate(labels)
    ]


@pytest.fixture
def check(spark, make_tables):
    """Return a helper that asserts a query's output on the given tables, optionally filtered by ``where``."""

    def assert_query_rows(query, expected, where="true", **tables):
        actual = collect_sorted_tuples(
            query(spark, make_tables(**tables)).filter(where)
        )
        expected_approx = [
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
        assert actual == expected_approx

    return assert_query_rows


def test_cell_release_requires_five_known_authors(check):
    posts = make_posts(
        (4, "Zor"),
        (2, "suicide in Zor and ZOR", {"author": "twice"}),
        (4, "Postcodeonly"),
        (1, "Postcodeonly", {"author": "[deleted]"}),
    )
    check(
        aggregated_location_release, [(10, 20, date(2024, 11, 1), 5, 6, 2)], posts=posts
    )


def test_hotspots_require_z_score_of_three_and_wrap_at_antimeridian(check):
    posts = make_posts(
        (5, "suicide in Dateline"), (4, "suicide in Overline"), (9, "Zor")
    )
    expected = [
        (-17, -180, 9, 9, 3.0, True),
        (-16, -180, 9, 9, 3.0, True),
        (10, 20, 9, 0, -3.0, False),
    ]
    check(places.crisis_hotspots, expected, posts=posts)


def test_outbreak_scan_requires_three_cases_and_suppresses_weaker_overlapping_clusters(
    check,
):
    posts = make_posts(
        (2, "suicide in Dateline, then Zor"),
        (1, "suicide in Overline", values_on_day(6)),
        (1, "suicide in Overline", values_on_day(7)),
        (2, "suicide in Nullisland", values_on_day(20)),
        (3, "suicide in Zor", values_on_day(40)),
        (1, "suicide in Nullisland", values_on_day(20, post_id="edited")),
        (1, "fine", {"post_id": "edited"}),
    )
    expected = [
        (
            -16.1,
            -179.9,
            day(0),
            day(6),
            50,
            3,
            4 / 3,
            3 * math.log(9 / 4) + 6 * math.log(18 / 23),
        ),
        (
            10.0,
            20.0,
            day(40),
            day(40),
            0,
            3,
            1.0,
            3 * math.log(3) + 6 * math.log(6 / 8),
        ),
    ]
    check(places.crisis_outbreak_scan, expected, posts=posts)


def test_heat_tiles_cover_poles_and_antimeridian(check):
    posts = [post(1, "Northcap"), post(2, "Southcap and Dateline", likes=-30)]
    expected = [
        (0, 0, 0, 3, 0.0),
        (2, 2, 0, 1, 1.0),
        (2, 2, 3, 1, -0.5),
        (2, 3, 2, 1, -0.5),
    ]
    check(places.heat_tiles, expected, "zoom IN (0, 2)", posts=posts)


def test_heat_density_at_pole_spans_two_full_grid_rows(check):
    def kernel_density(degrees):
        return (1 - (6371 * math.radians(degrees) / 100) ** 2) ** 2

    expected = [
        (row, column, 1, kernel_density(degrees))
        for row, degrees in ((358, 0.75), (359, 0.25))
        for column in range(720)
    ]
    check(places.heat_density, expected, posts=[post(1, "Northcap")])


def test_suspect_geocodes_require_three_posts_and_majority_distant(check):
    posts = make_posts(
        (2, "Zor and Nullisland"),
        (2, "Zor and ZOR"),
        (1, "Nullisland and Northcap"),
        (1, "Dateline"),
    )
    expected = [
        ("Northcap", 1, 1, False),
        ("Nullisland", 3, 3, True),
        ("ZOR", 2, 0, False),
        ("Zor", 4, 2, False),
    ]
    check(places.suspect_geocodes, expected, posts=posts)


def test_location_spellings_geocode_statuses_and_backlog(check):
    posts = make_posts((1, "Zor and Zor and ZOR"), (1, "ZOR and Nowhere"))
    check(
        places.merge_location_spellings,
        [(10.0, 20.0, "ZOR", "Zor, Zorland", 2, 4, 2)],
        posts=posts,
    )
    expected = [
        ("Nowhere", 1, 1, "not_found", None, None, None),
        ("ZOR", 2, 2, "found", 10.0, 20.0, "Zor, Zorland"),
    ]
    check(places.geocode_locations, expected, "location != 'Zor'", posts=posts)
    error_response = {
        "response_id": 1,
        "location": "Nowhere",
        "answered_at": at(),
        "status": "error",
    }
    check(
        places.geocode_backlog,
        [("Nowhere", 1, 1, at())],
        posts=posts,
        geocode_responses=[error_response] * 2,
    )
    check(
        places.geocode_backlog,
        [],
        posts=posts,
        geocode_responses=[error_response | {"status": "not_found"}],
    )


def test_regional_distribution_skips_postcodes_and_counts_distinct_posts(check):
    check(
        places.regional_distribution,
        [
            ("(all)", "(all)", 3, 3.0, 1, 1),
            ("(none)", "(all)", 1, 1.0, 1, 1),
            ("(none)", "(none)", 1, 1.0, 1, 1),
            ("Zorland", "(all)", 2, 2.0, 1, 1),
            ("Zorland", "Vale", 1, 1.0, 1, 1),
            ("Zorland", "Zor", 1, 1.0, 1, 1),
        ],
        posts=[post(1, "suicide in Zor or ZOR or Postcodeonly")],
    )


def test_country_trends_use_four_week_rolling_window(check):
    posts = make_posts(
        (1, "suicide in Zor"),
        (1, "Zor", values_on_day(6)),
        (1, "no place", values_on_day(28)),
    )
    weekly_metrics = [
        (2, 1, None, 0.5),
        (0, 0, -1, 0.5),
        (0, 0, 0, 0.5),
        (0, 0, 0, 0.5),
        (0, 0, 0, None),
    ]
    check(
        places.weekly_country_trends,
        [("Zorland", day(7 * week), *row) for week, row in enumerate(weekly_metrics)],
        posts=posts,
    )


def test_spikes_require_four_weeks_of_history_and_z_score_of_three(check):
    posts = make_posts(
        (1, "fine"),
        (9, "suicide", values_on_day(27, subreddit="Early")),
        (3, "suicide", values_on_day(28)),
        (2, "suicide", values_on_day(28, subreddit="Few")),
        (3, "suicide", values_on_day(28, subreddit="Copied", post_id="same")),
    )
    check(trends.high_risk_spikes, [("Calm", day(28), 3, 0.0, 0.0, 3.0)], posts=posts)


def test_change_points_require_ten_posts_on_each_side(check):
    small_subreddit = {"subreddit": "Small"}
    posts = make_posts(
        (10, "fine"),
        (5, "suicide", values_on_day(3)),
        (5, "fine", values_on_day(4)),
        (9, "fine", small_subreddit),
        (30, "suicide", values_on_day(3, **small_subreddit)),
    )
    check(
        trends.risk_change_points,
        [("Calm", day(3), 10, 10, 0.0, 0.5, 0.5 * math.sqrt(5))],
        posts=posts,
    )


def test_trends_handle_periods_without_posts(check):
    posts = make_posts(
        (1, "xoverdose ptsd"),
        (1, "xx"),
        (2, "xptsd", {"timestamp": at(days=13, hours=23.9)}),
    )
    expected = [
        ("Calm", day(0), 2, 1, 0, 0.0, 0.5),
        ("Calm", day(6), 0, 0, 0, None, 0.5),
        ("Calm", day(7), 0, 0, 0, None, None),
    ]
    check(
        trends.daily_risk_trend,
        expected,
        "day(day) IN (4, 10, 11)",
        posts=posts,
        sentiment_lexicon=[],
    )
    expected = [
        (1, 0, 2, 1, 0.5, 2.0),
        (1, 23, 0, 0, None, None),
        (7, 0, 0, 0, None, None),
        (7, 23, 2, 0, 0.0, 0.0),
    ]
    check(
        trends.hour_of_week_profile,
        expected,
        "weekday IN (1, 7) AND hour IN (0, 23)",
        posts=posts,
    )
    check(
        trends.keyword_weekly_trends,
        [("ptsd", day(0), 1, 0.5, None), ("ptsd", day(7), 2, 1.0, 1.0)],
        "term = 'ptsd'",
        posts=posts,
    )


def test_cohort_retention_and_author_overlap(check):
    posts = make_posts(
        (1, "suicide", values_on_day(6, author="ann")),
        (2, "fine", values_on_day(7, author="ann", subreddit="calm")),
        (1, "suicide", {"author": "bo"}),
        (1, "fine", {"author": "bo"}),
        (1, "fine", {"author": "unknown"}),
    )
    check(
        authors.author_cohort_retention,
        [(day(0), True, 0, 2, 1.0), (day(0), True, 1, 1, 0.5)],
        posts=posts,
    )
    check(
        authors.subreddit_author_overlap, [("Calm", "calm", 2, 1, 1, 0.5)], posts=posts
    )


def test_post_records_fill_missing_fields_with_defaults(check):
    minimal_submission = {
        "fetch_id": 1,
        "id": "a",
        "fetched_at": at(seconds=1.9),
        "subreddit": "Calm",
        "author": "",
    }
    expected = [
        (1, "a", at(seconds=1), "unknown", "", 0, 0, "Calm", "[deleted]", "", "")
    ]
    check(intake.post_records, expected, submissions=[minimal_submission] * 2)


def test_screening_reports_use_latest_fetch(check):
    fetches = [
        make_submission(1, "a", "overdose ptsd"),
        make_submission(2, "a", "overdose"),
        make_submission(3, "b", "overdose ptsd ptsd", subreddit="CALM"),
    ]
    fetches += [make_submission(4, "c", "ptsd", subreddit="Elsewhere")] * 2
    expected = [("calm", "ptsd", 1, 0.5, True), ("elsewhere", "ptsd", 1, 1.0, False)]
    check(intake.keyword_counts_by_subreddit, expected, submissions=fetches)
    expected = [("overdose", 2, 1, 0.5), ("suicide", 0, 0, None)]
    check(
        intake.keyword_filter_misses,
        expected,
        "term IN ('overdose', 'suicide')",
        submissions=fetches,
    )
    check(intake.collection_run_counters, [(5, 4, 3, 2, 1)], submissions=fetches)
