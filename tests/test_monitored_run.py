"""The monitored stream writes the same rows as the batch jobs and keeps its counters consistent across failures."""

import pytest
from pyspark.errors import StreamingQueryException

from postvigil.functions.labels import LEVEL_COLUMNS
from postvigil.sources.store import MergedTable
from postvigil.streaming.monitored import (
    COUNTERS,
    MonitoredTables,
    stream_monitored_run,
)
from postvigil.streaming.runner import StreamRun
from tests.support import make_submission, read_table, collect_sorted_tuples


def make_monitored_tables(spark, data_dir, tmp_path):
    return MonitoredTables(
        StreamRun(spark, data_dir, "monitored", output_dir=f"{tmp_path}/out")
    )


@pytest.mark.parametrize("table", ["points", "counters"])
def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    spark, make_tables, tmp_path, monkeypatch, table
):
    fetches = [
        *[make_submission(1, "a", "suicide in Zor or Nowhere")] * 2,
        make_submission(2, "b"),
        make_submission(3, "c", "ptsd", subreddit="x"),
    ]
    tables = make_tables(submissions=fetches)
    original_merge = MergedTable.merge

    def failing_merge(self, batch, rows):
        if self.path.endswith(table):
            raise OSError("a failure made up for the test")
        original_merge(self, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(MergedTable, "merge", failing_merge)
        stream_monitored_run(spark, tables, output_dir=f"{tmp_path}/out")
    totals = dict(
        collect_sorted_tuples(
            stream_monitored_run(spark, tables, output_dir=f"{tmp_path}/out")
        )
    )
    assert [totals[name] for name in COUNTERS] == [4, 3, 1, 1, 0, 0, 1, 2, 1]
    output_tables = make_monitored_tables(spark, tables, tmp_path)
    assert (
        collect_sorted_tuples(output_tables.posts.read(), "fetch_id")
        == collect_sorted_tuples(output_tables.points.read(), "fetch_id")
        == [(1,)]
    )


@pytest.mark.parametrize("fetches", [[], [make_submission(1, "a", subreddit="x")]])
def test_counters_default_to_zero(spark, make_tables, fetches):
    totals = stream_monitored_run(
        spark, make_tables(submissions=fetches, requested_subreddits=[], gazetteer=[])
    )
    assert dict(collect_sorted_tuples(totals)) == dict.fromkeys(COUNTERS, 0) | {
        "records": len(fetches)
    }
