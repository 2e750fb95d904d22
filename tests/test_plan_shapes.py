"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest

from postvigil.catalog import get_entry_points
from postvigil.operators import sizing
from postvigil.operators.risk import classify
from postvigil.sources.tables import TableReader
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture
def plan(spark, data_dir, monkeypatch):
    """Return a function that gets a query's physical plan, with small-input repartitioning disabled."""
    monkeypatch.setattr(sizing, "SMALL_SPLIT_BYTES", 0)
    return (
        lambda name: get_entry_points()[name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("heat_points", 0),
        ("relevant_submissions", 1),
        ("top_locations", 1),
    ],
)
def test_text_processing_runs_in_jvm_without_extra_shuffles(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize("name", ["location_risk_profile"])
def test_post_text_is_not_shuffled(spark, data_dir, plan, capsys, name):
    get_entry_points()[name](spark, data_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not re.search(
        r"\b(title|content|text|whole)#", " ".join(shuffle_inputs)
    )


def test_classification_is_a_projection_after_fitting(spark, data_dir):
    tables = TableReader(spark, data_dir)
    classified = classify(
        tables.read("posts"),
        tables.watch_terms,
        tables.lexicon,
        tables.stop_words.weighting,
    )
    plan_text = classified._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("FileScan") == 1 and not re.search(
        "Exchange|Python", plan_text
    )


def test_listings_apply_limit_before_shuffle_and_prune_text_column(plan):
    plan_text = plan("listing_top_posts")
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)
    assert "selftext" not in plan_text


@pytest.mark.parametrize("name", ["purge_withdrawn_posts", "heat_points"])
def test_lookups_too_large_to_broadcast_use_shuffle_join(
    spark, data_dir, plan, monkeypatch, request, name
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    assert "Broadcast" not in plan(name)
    assert_same_rows(
        get_entry_points()[name](spark, data_dir), run_sql_definition(data_dir, name)
    )
