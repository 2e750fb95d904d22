"""Window calculations over ordered groups that stay parallel under data skew.

A window sends each group to a single task. That is the cheapest plan when all groups are small, so it is
used when a count finds no hot keys. Otherwise the rows are range-partitioned by group and sort order,
which splits large groups into slices. Windows then run per slice, and values that cross slice boundaries
(a boundary value, a subtotal) are computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.operators.sizing import materialize

# A key is hot if its row count exceeds both this threshold and the average shuffle partition size.
HOT_KEY_MIN_ROWS = 1000

# Smaller slices balance the load better when hash-partitioned across tasks.
SLICES_PER_PARTITION = 8

_SLICE = "_slice"
_POSITION = "_position"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and totally ordered within each group. Create instances with :meth:`of`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Count rows per group and slice if skewed. This runs an action on ``df``, so persist it first if costly."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_group_rows, total_rows = (
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        if total_rows is None or max_group_rows <= max(
            HOT_KEY_MIN_ROWS, total_rows / num_partitions
        ):
            return cls(df, keys, order, sliced=False)
        partitioned = df.repartitionByRange(
            num_partitions, *keys, *order
        ).sortWithinPartitions(*keys, *order)
        indexed = materialize(
            partitioned.withColumn(_POSITION, F.monotonically_increasing_id())
        )
        slice_rows = total_rows // (SLICES_PER_PARTITION * num_partitions) + 1
        return cls(
            indexed.withColumn(_SLICE, F.expr(f"{_POSITION} DIV {slice_rows}")),
            keys,
            [_POSITION],
            sliced=True,
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add ``value`` from the previous row (lag); null in a group's first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add ``value`` from the next row (lead); null in a group's last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of the non-null ``value`` within the group, including the current row."""
        local_sum = F.sum(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.sliced:
            return replace(self, rows=self.rows.withColumn(name, local_sum))
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        rows = self._with_carried(F.sum(value), F.sum(_CARRIED).over(preceding_slices))
        return replace(
            self,
            rows=rows.withColumn(name, local_sum + zero_if_null(_CARRIED)).drop(
                _CARRIED
            ),
        )

    def with_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the whole group."""
        group_window = Window.partitionBy(*self.keys)
        if not self.sliced:
            return replace(
                self, rows=self.rows.withColumn(name, F.sum(value).over(group_window))
            )
        rows = self._with_carried(F.sum(value), F.sum(_CARRIED).over(group_window))
        return replace(self, rows=rows.withColumnRenamed(_CARRIED, name))

    def result(self) -> DataFrame:
        """Return the rows with the added columns, dropping internal helper columns."""
        return self.rows.drop(_SLICE, _POSITION)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> OrderedGroups:
        local_value = offset_fn(value).over(self._window())
        if not self.sliced:
            return replace(self, rows=self.rows.withColumn(name, local_value))
        rows = self._with_carried(
            boundary_fn(value, _POSITION), offset_fn(_CARRIED).over(self._slices())
        )
        is_boundary = offset_fn(_POSITION).over(self._window()).isNull()
        neighbour = F.when(is_boundary, F.col(_CARRIED)).otherwise(local_value)
        return replace(self, rows=rows.withColumn(name, neighbour).drop(_CARRIED))

    def _with_carried(
        self, slice_aggregate: Column, cross_slice_expr: Column
    ) -> DataFrame:
        carryover = (
            self.rows.groupBy(*self.keys, _SLICE)
            .agg(slice_aggregate.alias(_CARRIED))
            .withColumn(_CARRIED, cross_slice_expr)
            .filter(F.col(_CARRIED).isNotNull())
        )
        return self.rows.join(carryover, [*self.keys, _SLICE], "left")


def compute_exact_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per key from a histogram with one row per distinct ``value`` and its ``count``.

    The median of an even number of values is the mean of the middle two. ``histogram`` is read more than
    once.
    """
    count = F.col("count")
    cumulative = F.col("through")
    total = F.col("total")
    ranked = OrderedGroups.of(histogram, keys, ["value"]).with_running_total(
        "through", count
    )
    middle = (
        ranked.with_total("total", count)
        .result()
        .filter(total.between(2 * (cumulative - count), 2 * cumulative))
    )
    return middle.groupBy(*keys).agg(F.avg("value").alias("median"))
