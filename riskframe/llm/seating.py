"""Gibbs sampling of table counts in a two-level Pitman-Yor Chinese restaurant franchise.

In the standard terminology, contexts are restaurants, words are dishes and occurrences are
customers. Each table adds one customer to the root restaurant shared by all contexts (Teh, "A
hierarchical Bayesian language model based on Pitman-Yor processes", 2006). Predictions depend on
the seating arrangement only through each dish's table count, so a Gibbs step samples that count
directly (Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process", 2012). The cost of
a step does not grow with the number of customers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from riskframe.llm.arrays import GOLDEN_GAMMA, mix64

# Maximum customers per dish for exact sampling; larger counts use a normal approximation.
EXACT_CUSTOMERS = 256

# Maps dish indices and their table counts to the weight of adding a new table.
NewTableWeight = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix64(keys) >> 12) + 0.5) * 2.0**-52


def _cumsum_in_place(matrix: np.ndarray) -> np.ndarray:
    """Compute cumulative sums along axis 0 in place. Faster than ``cumsum`` for a few long rows."""
    for prev_row, row in pairwise(matrix):
        row += prev_row
    return matrix


@cache
def log_stirling(size: int, discount: float) -> np.ndarray:
    """Return a lookup table of log generalized Stirling numbers, indexed by [customers, tables]."""
    log_weights = np.full((size + 1, size + 1), -np.inf)
    log_weights[0, 0] = 0
    for customers in range(size):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_weights[customers, tables] + np.log(
            customers - discount * tables
        )
        log_weights[customers + 1, 1:] = log_weights[customers, :-1]
        log_weights[customers + 1, tables] = np.logaddexp(
            log_weights[customers + 1, tables], existing_table_term
        )
    return log_weights


def _sample_normal_approximation(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample from the normal limit, with moments from the generating function's saddle point."""
    low = np.full(len(keys), -60.0)
    high = np.full(len(keys), 60.0)
    for _ in range(50):
        odds = np.exp(mid := (low + high) / 2)
        other_customers = new_table_weights * odds * (1 + odds) ** -discount
        exceeds_target = 1 + (1 - discount) * odds + other_customers > customers
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = new_table_weights / discount * (1 - (1 + odds) ** -discount)
    variance = mean - other_customers**2 / (
        other_customers + (1 - discount) * odds * (1 + odds + other_customers)
    )
    normal = np.sqrt(-2 * np.log(_uniform(keys))) * np.cos(
        2 * np.pi * _uniform(keys + GOLDEN_GAMMA)
    )
    return np.clip(np.rint(1 + mean + np.sqrt(variance.clip(0)) * normal), 1, customers)


def sample_table_counts(
    customers: np.ndarray,
    tables: np.ndarray,
    new_table_weight: NewTableWeight,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count conditional on all others, using ``keys`` as random seeds."""
    sampled_counts = np.minimum(customers, 1)
    log_stirling_numbers = log_stirling(EXACT_CUSTOMERS, discount)
    non_singletons = np.flatnonzero(customers > 1)
    # Batch dishes of similar size into a matrix with one column per dish and row per table count.
    size_class = np.ceil(np.log2(customers[non_singletons]))
    for power in range(1, EXACT_CUSTOMERS.bit_length()):
        dishes = non_singletons[size_class == power]
        max_tables = 2**power
        weights = log_stirling_numbers.T[1 : max_tables + 1].take(
            customers[dishes], axis=1
        )
        weights[1:] += _cumsum_in_place(
            np.log(new_table_weight(dishes, np.arange(1, max_tables)[:, None]))
        )
        cum_weights = _cumsum_in_place(np.exp(weights - weights.max(axis=0)))
        sampled_counts[dishes] += (
            cum_weights < cum_weights[-1] * _uniform(keys[dishes])
        ).sum(axis=0)
    frequent = non_singletons[customers[non_singletons] > EXACT_CUSTOMERS]
    weights = new_table_weight(frequent, tables[frequent])
    sampled_counts[frequent] = _sample_normal_approximation(
        customers[frequent], weights, discount, keys[frequent]
    )
    return sampled_counts


@dataclass(frozen=True)
class RootCounts:
    """Corpus-wide counts of training tokens, distinct words, root customers and root tables."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters: discount and strength per level, and Gibbs burn-in and sample counts.

    The root's base distribution is uniform over the vocabulary plus one out-of-vocabulary token.
    """

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 100.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.root_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and the burn-in not negative"
            )

    def keys(self, hashes: np.ndarray, sweep: int) -> np.ndarray:
        """Derive random keys from only the dish, sweep and seed, so retries are deterministic."""
        return mix64(hashes + np.uint64(self.seed % 2**64)) + np.uint64(sweep)

    def root_opening(
        self, root: RootCounts, extra_tables: np.ndarray | int = 0
    ) -> np.ndarray | float:
        """Return the per-word weight of adding a new table at the root."""
        tables = root.tables + extra_tables
        return (self.root_strength + self.root_discount * tables) / (root.words + 1)

    def root_probability(
        self, root: RootCounts, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each word's root predictive probability, given its customer and table counts."""
        weight = customers - self.root_discount * np.minimum(tables, customers)
        return (weight + self.root_opening(root)) / (
            self.root_strength + root.customers
        )
