"""Streaming sums over the latest version of each key, where a newer version retracts the older one's contribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.operators.groups import get_latest_per_key, sum_per_key
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.scratch import Scratch
from postvigil.streaming.runner import StreamRun


def sum_latest(
    run: StreamRun,
    stream: DataFrame,
    key: str,
    order_cols: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Maintain the ``totals`` table: per ``group_col``, the sums of all other columns over each key's latest row.

    Rows are ordered by ``order_cols``, the last of which is the arrival sequence number. Keyed state holds each key's
    latest row and its range of sequence numbers. The ``counted`` table holds each key's current contribution, sorted
    by sequence number. A batch therefore reads only as far back as its own keys appear, and shuffles only their rows.
    """
    sequence_col = order_cols[-1]
    metric_cols = [
        name for name in stream.columns if name not in (key, group_col, *order_cols)
    ]

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            group_col,
            *((sign * F.col(name).cast("long")).alias(name) for name in metric_cols),
        )

    totals = run.table(
        "totals", to_deltas(stream, 1).schema, lambda df: sum_per_key(df, [group_col])
    )
    contributions = run.table(
        "counted",
        stream.schema,
        lambda df: get_latest_per_key(df, [key], order_cols),
        sort_by=sequence_col,
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with Scratch(run.spark) as scratch:
            updates, bounds = scratch.store_and_measure(
                updates, low=F.min("low"), high=F.max("high")
            )
            latest = updates.select("latest.*")
            updated_keys = broadcast_if_small(updates.select(key))
            range_filter = F.col(sequence_col).between(
                F.lit(bounds["low"]), F.lit(bounds["high"])
            )
            retractions = contributions.read(
                lambda df: df.filter(range_filter).join(updated_keys, key, "left_semi")
            )
            # Write the totals first, so that a batch replayed after a restart never retracts its own rows.
            totals.merge(
                batch_id, to_deltas(latest, 1).union(to_deltas(retractions, -1))
            )
            contributions.merge(batch_id, latest)

    state = stream.groupBy(key).agg(
        F.max_by(F.struct(*stream.columns), F.struct(*order_cols)).alias("latest"),
        F.min(sequence_col).alias("low"),
        F.max(sequence_col).alias("high"),
    )
    run.for_each_batch(state, write_batch, "update")
    return totals.read()
