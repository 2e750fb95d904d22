"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A plain column would be inlined into the lambdas in ``body`` and re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal that is sent to the JVM in one call and constant-folded before execution."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def index_of_max(values: Column) -> Column:
    """Return the zero-based index of the first maximum in an array (argmax)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def histogram(values: Column, num_bins: int) -> Column:
    """Return occurrence counts, indexed by value, for an array of integers in ``[0, num_bins)``."""

    def find_run_starts(sorted_values: Column) -> Column:
        indices = F.transform(
            sorted_values,
            lambda value, i: F.when(value == F.get(sorted_values, i - 1), -1).otherwise(
                i
            ),
        )
        return F.array_remove(indices, -1)

    def compute_bin_counts(run_starts: Column) -> Column:
        return F.transform(
            F.slice(run_starts, 2, num_bins), lambda end, i: end - run_starts[i] - 1
        )

    # Append each bin index once so that every bin has a run in the sorted array.
    return let(
        let(
            F.sort_array(F.concat(values, F.sequence(F.lit(0), F.lit(num_bins)))),
            find_run_starts,
        ),
        compute_bin_counts,
    )


def concat_ordered(value_col: str, order_col: str, separator: str = ", ") -> Column:
    """Concatenate a group's values into one string, sorted by ``order_col``. Intended for small groups."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col],
        separator,
    )
