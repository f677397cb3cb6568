"""Blocked Gibbs sampling of the table counts per dish in a Pitman-Yor Chinese restaurant process.

With discount ``d`` and strength ``s``, the probability of a seating arrangement with ``T`` tables includes the factor
``(s + d)(s + 2d) ... (s + (T - 1)d)``, which couples the dishes. Up to a constant, it is the expectation of
``(d g) ** T`` for an auxiliary variable ``g ~ Gamma(s / d)``. The dishes are conditionally independent given ``g``:
``c`` customers occupy ``t`` tables with probability proportional to ``S(c, t) * (d * g * parent probability) ** t``,
where the generalised Stirling number ``S`` sums over seating arrangements. All dishes can therefore be resampled in
parallel, regardless of how they are partitioned.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickerlake.llm import arrays

# Stirling numbers are precomputed for up to this many customers per dish.
MAX_EXACT_CUSTOMERS = 1024

_OPTIONS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Restaurant:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def new_table_weight(self, table_counts: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table, i.e. backing off to the parent distribution."""
        return self.strength + self.discount * table_counts

    def draw_pull(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample the scaled auxiliary variable ``d * g`` for restaurants with the given table counts."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. ``weights`` is its restaurant's ``d * g`` times its parent probability."""
        weights = np.maximum(weights, 1e-300, dtype=np.float64)
        table_counts = np.minimum(customers, 1)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= MAX_EXACT_CUSTOMERS)
        )
        for batch in arrays.slice_by_weight(
            customers[exact_indices], _OPTIONS_PER_BATCH
        ):
            table_counts[exact_indices[batch]] = self._draw_exactly(
                customers[exact_indices[batch]], weights[exact_indices[batch]], rng
            )
        approx_mask = customers > MAX_EXACT_CUSTOMERS
        table_counts[approx_mask] = self._draw_in_the_limit(
            customers[approx_mask], weights[approx_mask], rng
        )
        return table_counts

    def _draw_exactly(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        offsets = arrays.lengths_to_offsets(customers)
        candidate_counts = arrays.ranges(1, customers)
        logits = self._log_stirling.take(
            np.repeat(customers * (MAX_EXACT_CUSTOMERS + 1), customers)
            + candidate_counts
        )
        logits += candidate_counts * np.repeat(np.log(weights), customers)
        logits -= np.repeat(np.maximum.reduceat(logits, offsets[:-1]), customers)
        cumulative_mass = np.append(0, np.cumsum(np.exp(np.maximum(logits, -50))))
        samples = rng.uniform(
            cumulative_mass[offsets[:-1]], cumulative_mass[offsets[1:]]
        )
        return np.clip(
            np.searchsorted(cumulative_mass, samples, "right") - offsets[:-1],
            1,
            customers,
        )

    def _draw_in_the_limit(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for large customer counts, approximating the tables after the first as binomial.

        The mean is evaluated at the saddle point of ``S``: the ``y`` in (0, 1) that satisfies
        ``weight * (1 - y) * y ** (d - 1) = customers``, found by bisection.
        """
        low = np.full(len(weights), -700.0)
        high = np.zeros(len(weights))
        for _ in range(60):
            log_y = (low + high) / 2
            below_root = np.log(-np.expm1(log_y)) + (
                self.discount - 1
            ) * log_y > np.log(customers) - np.log(weights)
            low = np.where(below_root, log_y, low)
            high = np.where(below_root, high, log_y)
        mean = -weights * np.expm1(self.discount * low) / self.discount
        return 1 + rng.binomial(customers - 1, np.minimum(mean / customers, 1))

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Tabulate ``log S(c, t)`` by recurrence: a customer opens a table or joins one of ``t`` with weight ``c - d * t``."""
        log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
        log_s[1, 1] = 0
        for c in range(1, MAX_EXACT_CUSTOMERS):
            log_s[c + 1, 1 : c + 1] = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 2 : c + 2] = np.logaddexp(
                log_s[c + 1, 2 : c + 2], log_s[c, 1 : c + 1]
            )
        return log_s
