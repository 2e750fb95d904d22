"""Gibbs step for a Pitman-Yor Chinese restaurant process: resample the seating of all customers of one dish.

Predictions depend on a seating arrangement only through each dish's table count. The step therefore samples that
count, conditioned on the rest of the franchise, by marginalising over all arrangements that produce it. These sums
are generalised Stirling numbers (Teh, 2006).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from postvigil.llm.stirling import table_weights

# Stirling numbers come from a lookup table up to this many customers, and from numerical integration above it.
TABULATED_CUSTOMERS = 256

_SIZE_CLASSES, _CHOICES_AT_ONCE = 20, 1 << 15


@dataclass
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    @classmethod
    def from_counts(cls, once: int, twice: int, strength: float) -> PitmanYor:
        """Create an instance with the discount estimated from the numbers of dishes observed once and twice."""
        return cls(min(max((once + 1) / (once + 2 * twice + 2), 0.05), 0.95), strength)

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its probability ``parent`` in the parent restaurant."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        random_bits: np.ndarray,
    ) -> np.ndarray:
        """Sample each dish's table count given its ``customers``, using 64 ``random_bits`` per dish."""
        tables = np.minimum(customers, 1)
        first_table_weight = self.strength + self.discount * other_tables
        for rows, min_tables, weights in self.weigh_tables(
            customers, first_table_weight, parent
        ):
            cum_weights = weights.cumsum(axis=0)
            tables[rows] = min_tables + (
                cum_weights[:-1] < random_bits[rows] / 2.0**64 * cum_weights[-1]
            ).sum(axis=0)
        return tables

    def weigh_tables(
        self, customers: np.ndarray, first_table_weight: np.ndarray, parent: np.ndarray
    ) -> Iterator[tuple]:
        """Yield table count weights like :func:`table_weights`, for all dishes with more than one customer."""
        # Batch dishes of similar size. Table counts above a dish's customer count have no weight.
        widths = np.unique(
            np.geomspace(1, TABULATED_CUSTOMERS, _SIZE_CLASSES).round().astype(int)
        )
        for prev_width, width in itertools.pairwise(widths):
            bucket = np.flatnonzero((customers > prev_width) & (customers <= width))
            for rows in np.array_split(
                bucket, len(bucket) * width // _CHOICES_AT_ONCE + 1
            ):
                new_table_weights = (
                    first_table_weight[rows] + self.discount * np.arange(width)[:, None]
                ) * parent[rows]
                log_weights = self._log_stirling[
                    customers[rows], 1 : width + 1
                ].T + np.log(new_table_weights).cumsum(axis=0)
                # Without clipping, most terms would underflow, which is many times slower.
                yield rows, 1, np.exp(
                    (log_weights - log_weights.max(axis=0)).clip(-100)
                )
        large = np.flatnonzero(customers > TABULATED_CUSTOMERS)
        for rows, *result in table_weights(
            self.discount, customers[large], first_table_weight[large], parent[large]
        ):
            yield large[rows], *result

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Lookup table of log generalised Stirling numbers, indexed by ``[customers, tables]``."""
        table = np.full((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf)
        table[1, 1] = 0
        for n in range(1, TABULATED_CUSTOMERS):
            k = np.arange(1, n + 1)
            table[n + 1, k] = table[n, k] + np.log(n - self.discount * k)
            table[n + 1, k + 1] = np.logaddexp(table[n + 1, k + 1], table[n, k])
        return table
