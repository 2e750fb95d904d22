"""Table count weights for dishes with too many customers to precompute the Stirling numbers.

Let ``w(z) = 1 - (1 - z) ** discount``. Up to factorials, the Stirling number of ``n`` customers at ``1 + j`` tables is
the coefficient of ``z ** (n - 1)`` in ``w ** j * (1 - z) ** (discount - 1)``, which Cauchy's formula expresses as a
contour integral. The integrand barely oscillates on a contour through the saddle point, so a few dozen quadrature
nodes cover every ``j`` with non-negligible weight, to about six digits, at a cost independent of ``n``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NODES = 80

# Evaluate table counts within this many standard deviations of the mode, plus a margin. The rest get zero weight.
_DEVIATIONS, _FEW_MORE = 9, 16

# Curvature of the contour around the branch cut, and its maximum step sizes: relative to the distance to the cut,
# and relative to the width of the saddle.
_BEND = 0.4
_STEP_BY_CUT = 0.1
_STEP_BY_SADDLE = 0.3
_TERMS_PER_BATCH = 1 << 19


def table_weights(
    discount: float,
    customers: np.ndarray,
    first_table_weight: np.ndarray,
    parent: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of dish indices, their minimum table counts, and ``weights[tables above the minimum, dish]``.

    A dish's ``k``-th table (zero-based) is created with weight ``(first_table_weight + discount * k) * parent``.
    """
    extra_customers = customers - 1
    shape = first_table_weight / discount + 1
    saddle = _SaddlePoint.find(discount, extra_customers, shape, parent)
    half_width = _DEVIATIONS * saddle.table_deviation + _FEW_MORE
    j_min = (saddle.further - half_width).clip(0).astype(np.int64)
    counts = (
        np.minimum(saddle.further + half_width, extra_customers).astype(np.int64)
        - j_min
        + 1
    )
    widths = 1 << np.ceil(np.log2(counts)).astype(np.int64)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        offsets = np.arange(width)[:, None]
        for rows in np.array_split(
            bucket,
            min(len(bucket) * width * NODES // _TERMS_PER_BATCH + 1, len(bucket)),
        ):
            shift, node_weights = _integration_contour(
                saddle.depth[rows, None], saddle.customer_deviation[rows, None]
            )
            log_one_minus_z = np.log(-np.expm1(-saddle.depth[rows, None] - shift))
            w = np.expm1(discount * log_one_minus_z)
            w_ratio, j = w / w[:, :1], j_min[rows] + offsets
            exponent = (
                j_min[rows, None] * np.log(w_ratio)
                + (discount - 1) * log_one_minus_z
                + extra_customers[rows, None] * shift
            )
            new_table_weights = (
                (shape[rows] + j - 1) / np.maximum(j, 1) * parent[rows] * saddle.w[rows]
            )
            terms = new_table_weights[:, :, None] * w_ratio
            terms[0] = np.exp(exponent) * node_weights
            yield rows, 1 + j_min[rows], terms.cumprod(axis=0).real.sum(axis=2).clip(
                0
            ) * (offsets < counts[rows])


class _SaddlePoint:
    """Seating distribution with an unconstrained customer count, where each customer has weight ``z = exp(-depth)``."""

    def __init__(
        self, discount: float, depth: np.ndarray, shape: np.ndarray, parent: np.ndarray
    ):
        one_minus_z = -np.expm1(-depth)
        self.depth = depth
        self.w = -np.expm1(discount * np.log(one_minus_z))
        self.further = shape * parent * self.w / (1 - parent * self.w)
        odds = np.exp(-depth) / one_minus_z
        mean_first = (1 - discount) * odds
        mean_other = discount * odds * one_minus_z**discount / self.w
        self.later_customers = mean_first + self.further * mean_other
        variance = mean_first / one_minus_z + self.further * mean_other * (
            1 + mean_first - mean_other
        ).clip(0)
        self.customer_deviation = np.sqrt(variance)
        self.table_deviation = (
            (1 - parent * self.w) / self.further + mean_other**2 / variance
        ) ** -0.5

    @classmethod
    def find(
        cls,
        discount: float,
        extra_customers: np.ndarray,
        shape: np.ndarray,
        parent: np.ndarray,
    ) -> _SaddlePoint:
        """Bisect on log depth to find the saddle point with a mean of ``extra_customers`` customers after the first."""
        log_depth = np.full(len(extra_customers), -20.0)
        step = 23.0
        for _ in range(40):
            saddle = cls(discount, np.exp(log_depth), shape, parent)
            step = step / 2
            log_depth = log_depth + np.where(
                saddle.later_customers > extra_customers, step, -step
            )
        return saddle


def _integration_contour(
    depth: np.ndarray, stddev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``[dish, node]`` arrays of half-contour nodes, as ``-log(z)`` offsets from the saddle, and their weights."""
    nodes = np.arange(NODES)
    step = np.minimum(_STEP_BY_SADDLE / stddev, _STEP_BY_CUT * depth)
    angle = nodes * step / depth
    circle = 1j * np.linspace(0, np.pi, NODES)
    hyperbola = depth * (1j * np.sinh(angle) - _BEND * (np.cosh(angle) - 1))
    # Integrate over the full circle when the saddle is too broad for the integrand to decay.
    use_circle = step >= circle[1].imag
    out_of_range = hyperbola.imag > np.pi
    weights = np.where(
        use_circle, 1, ~out_of_range * (np.cosh(angle) + 1j * _BEND * np.sinh(angle))
    )
    weights[:, [0, -1]] /= 2
    return np.where(use_circle, circle, ~out_of_range * hyperbola), weights
