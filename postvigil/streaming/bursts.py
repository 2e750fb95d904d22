"""Incrementally update authors' posting bursts, recomputing only the time ranges around each batch's posts.

Time is bucketed into slots as long as the inactivity gap that ends a burst, so all of an author's posts in one slot
belong to the same burst. A new post can only affect bursts that overlap its own slot or the two adjacent ones.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.operators.authors import BURST_GAP_SECONDS, find_posting_bursts
from postvigil.operators.groups import get_latest_per_key, lookup_join
from postvigil.operators.sizing import cached
from postvigil.streaming.runner import StreamRun

# Maximum number of range predicates used to read the slots that a batch needs.
MAX_RANGES = 32

_BURST_KEY = [
    "author",
    "first_row_id",
    "started_at",
    "ended_at",
    "first_slot",
    "last_slot",
]
_BURST_SCHEMA = (
    "author string, first_row_id long, started_at timestamp, ended_at timestamp, first_slot long, last_slot long, "
    "posts long, high_risk_posts long, batch long"
)


class BurstTables:
    """Tables of ingested posts and their bursts, both sorted by time. An isolated post is stored as a burst of one."""

    def __init__(self, run: StreamRun, posts: DataFrame):
        self.activity = run.table(
            "activity",
            posts.withColumn("slot", _time_slot("timestamp")).schema,
            sort_by="slot",
        )
        # A row with a null post count is a tombstone: it deletes the burst, unless the same batch re-emits it.
        self.bursts = run.table(
            "bursts",
            _BURST_SCHEMA,
            lambda df: get_latest_per_key(df, _BURST_KEY, ["batch", "posts"]),
            sort_by="last_slot",
        )

    def merge(self, posts: DataFrame, batch_id: int) -> None:
        """Write a batch of posts and replace the bursts that it extends or merges."""
        with cached(posts.withColumn("slot", _time_slot("timestamp"))) as new_posts:
            self.activity.merge(batch_id, new_posts)
            with cached(
                _slots(new_posts, F.col("slot") - 1, F.col("slot") + 1).distinct()
            ) as nearby_slots:
                range_filter = _slot_range_filter(
                    nearby_slots, "first_slot", "last_slot"
                )
                candidates = self.bursts.read(
                    lambda df: df.filter(range_filter)
                ).dropna()
                overlaps = _slots(
                    candidates, "first_slot", "last_slot", *_BURST_KEY[1:]
                ).join(nearby_slots, ["author", "slot"])
                with cached(overlaps.select(*_BURST_KEY).distinct()) as affected_bursts:
                    history = self._history(
                        _slots(affected_bursts, "first_slot", "last_slot").union(
                            nearby_slots
                        )
                    )
                    self._replace(affected_bursts, history, batch_id)

    def read(self) -> DataFrame:
        """Return the current bursts of two or more posts, without the author column."""
        current = self.bursts.read().filter(F.col("posts") > 1)
        return current.select(
            "first_row_id", "started_at", "ended_at", "posts", "high_risk_posts"
        )

    def _history(self, slots: DataFrame) -> DataFrame:
        range_filter = _slot_range_filter(slots, "slot", "slot")
        target_slots = slots.distinct().withColumn("wanted", F.lit(True))
        posts = self.activity.read(lambda df: df.filter(range_filter))
        return lookup_join(posts, target_slots, ["author", "slot"], ["row_id"]).filter(
            "wanted"
        )

    def _replace(
        self, affected_bursts: DataFrame, history: DataFrame, batch_id: int
    ) -> None:
        recomputed = find_posting_bursts(history).withColumns(
            {
                "first_slot": _time_slot("started_at"),
                "last_slot": _time_slot("ended_at"),
            }
        )
        changes = recomputed.unionByName(affected_bursts, allowMissingColumns=True)
        self.bursts.merge(
            batch_id, changes.withColumn("batch", F.lit(batch_id).cast("long"))
        )


def _time_slot(timestamp_col: str) -> Column:
    return utc.period_number(timestamp_col, BURST_GAP_SECONDS)


def _slots(
    df: DataFrame, first_slot: Column | str, last_slot: Column | str, *columns: str
) -> DataFrame:
    return df.select(
        "author", F.explode(F.sequence(first_slot, last_slot)).alias("slot"), *columns
    )


def _slot_range_filter(slots: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a predicate for rows whose range from ``start_col`` to ``end_col`` may overlap any of ``slots``.

    The predicate is pushed down to the Parquet page level.
    """
    # Safe to collect: the number of distinct slots is bounded by the time span of the data.
    slot_ids = np.sort(slots.select("slot").distinct().toArrow()["slot"].to_numpy())
    gaps = np.diff(slot_ids)
    top_gap_indices = np.argsort(-gaps)[: MAX_RANGES - 1]
    ranges = [
        chunk
        for chunk in np.split(
            slot_ids, np.sort(top_gap_indices[gaps[top_gap_indices] > 1]) + 1
        )
        if len(chunk)
    ]
    predicates = (
        (F.col(end_col) >= int(chunk[0])) & (F.col(start_col) <= int(chunk[-1]))
        for chunk in ranges
    )
    return functools.reduce(operator.or_, predicates, F.lit(False))
