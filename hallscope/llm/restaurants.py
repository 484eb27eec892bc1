"""Chinese restaurant process computations for a Pitman-Yor model, vectorised over (restaurant, dish) cells.

Follows Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney" (2006). Predictions depend on a
seating arrangement only through the table count of each dish, so table counts are sampled directly,
with customer assignments marginalised out using generalised Stirling numbers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hallscope.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Stirling numbers are tabulated up to this many customers. Above that, a saddle-point approximation is accurate enough.
_MAX_TABULATED_CUSTOMERS = 512
_CHOICES_PER_BATCH = 1 << 17


class Seating(NamedTuple):
    """Customer and table counts for each cell, and the totals for its restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    all_customers: np.ndarray | int
    all_tables: np.ndarray | int


def log_stirling_numbers(n_customers: int, discount: float) -> np.ndarray:
    """Return a matrix whose [c, t] entry is the log total weight of all seatings of c customers at t tables."""
    log_stirling = np.full((n_customers + 1, n_customers + 1), -np.inf)
    log_stirling[0, 0] = 0.0
    for n in range(n_customers):
        existing_table_term = (
            np.log(n - discount * np.arange(1, n + 1)) + log_stirling[n, 1 : n + 1]
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return log_stirling


def _sample_from_stirling_table(
    rng: np.random.Generator,
    customers: np.ndarray,
    rate: np.ndarray,
    log_stirling: np.ndarray,
):
    offsets = lengths_to_offsets(customers)
    tables = concat_ranges(1, customers)
    weights = log_stirling[
        np.repeat(customers, customers), tables
    ] + tables * np.repeat(np.log(rate), customers)
    weights = np.exp(
        weights - np.repeat(np.maximum.reduceat(weights, offsets[:-1]), customers)
    )
    cumulative = np.append(0.0, np.cumsum(weights))
    sampled_indices = np.searchsorted(
        cumulative, rng.uniform(cumulative[offsets[:-1]], cumulative[offsets[1:]])
    )
    return np.clip(sampled_indices - offsets[:-1], 1, customers)


def _sample_by_saddle_point(
    rng: np.random.Generator, customers: np.ndarray, rate: np.ndarray, discount: float
):
    """Sample a binomial with the mean and variance given by the generating function exp(rate (1 - (1 - z)^d) / d)."""
    low = np.full(len(rate), -700.0)
    high = np.zeros(len(rate))
    n_others = customers - 1
    for _ in range(60):
        gap = np.exp(midpoint := (low + high) / 2)
        exceeds_target = (
            rate * (1 - gap) * gap**discount + (1 - discount) * (1 - gap)
            > n_others * gap
        )
        low = np.where(exceeds_target, midpoint, low)
        high = np.where(exceeds_target, high, midpoint)
    mean = rate * (1 - gap**discount) / discount
    customer_mean = rate * (1 - gap) * gap ** (discount - 1)
    customer_variance = (
        customer_mean * (1 + (1 - discount) * (1 - gap) / gap)
        + (1 - discount) * (1 - gap) / gap**2
    )
    trials = np.clip(
        np.ceil((mean / customer_mean) ** 2 * customer_variance), 1, n_others
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1.0))


def sample_table_counts(
    rng: np.random.Generator, customers: np.ndarray, rate: np.ndarray, discount: float
) -> np.ndarray:
    """Sample each cell's table count t with probability proportional to S(customers, t) rate^t."""
    tables = np.minimum(customers, 1)
    rate = np.maximum(rate, 1e-100)
    small_cells = np.flatnonzero(
        (customers > 1) & (customers <= _MAX_TABULATED_CUSTOMERS)
    )
    large_cells = np.flatnonzero(customers > _MAX_TABULATED_CUSTOMERS)
    if len(small_cells):
        log_stirling = log_stirling_numbers(customers[small_cells].max(), discount)
        for batch in np.split(
            small_cells,
            run_offsets(np.cumsum(customers[small_cells]) // _CHOICES_PER_BATCH)[1:-1],
        ):
            tables[batch] = _sample_from_stirling_table(
                rng, customers[batch], rate[batch], log_stirling
            )
    tables[large_cells] = _sample_by_saddle_point(
        rng, customers[large_cells], rate[large_cells], discount
    )
    return tables


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants with the same context length."""

    discount: float
    strength: float = 1.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("need 0 < discount < 1 and strength > 0")

    def predict(self, seating: Seating, parent_prob: np.ndarray | float) -> np.ndarray:
        """Return the predictive probability of each dish, given its probability in the parent restaurant."""
        discounted_count = seating.customers - self.discount * seating.tables
        backoff_weight = self.strength + self.discount * seating.all_tables
        return (discounted_count + backoff_weight * parent_prob) / (
            self.strength + seating.all_customers
        )

    def reseat(
        self,
        rng: np.random.Generator,
        customers: np.ndarray,
        all_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Resample each cell's table count with one Gibbs step.

        The rising factorial that couples a restaurant's dishes is a moment of an auxiliary gamma variable.
        Given a sample of that variable and of ``parent_prob``, the cells are conditionally independent.
        """
        gamma_sample = rng.standard_gamma(
            self.strength / self.discount + all_tables, len(customers)
        )
        return sample_table_counts(
            rng, customers, self.discount * gamma_sample * parent_prob, self.discount
        )
