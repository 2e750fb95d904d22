"""Classification run statistics are aggregated in parallel in every job that computes them."""

import pytest

from postvigil.catalog import get_entry_points
from postvigil.operators import risk


@pytest.mark.parametrize(
    "job",
    [
        "classification_statistics",
        "classify_post_files",
        "classify_posts",
        "collect_classify_geolocate",
    ],
)
def test_counts_are_aggregated_before_single_partition_shuffle(
    spark, samples, monkeypatch, job
):
    original_run_statistics = risk.run_statistics
    plans = []

    def capture_plan(counts):
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        return original_run_statistics(counts)

    monkeypatch.setattr(risk, "run_statistics", capture_plan)
    get_entry_points()[job](spark, str(samples / "sf0.001"))
    [plan_after_aggregation] = (plan.partition("HashAggregate")[0] for plan in plans)
    assert (
        "Exchange SinglePartition" in plan_after_aggregation
        and "Coalesce" not in plan_after_aggregation
    )
