"""Vectorised Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables per dish, so the assignments of customers to tables
are marginalised out. The sum over assignments is a generalised Stirling number. Given an auxiliary
gamma variable for each restaurant, its dishes are conditionally independent:

    P(t tables for c customers) is proportional to Stirling(c, t) * table_weight ** t,
    table_weight = discount * Gamma(concentration / discount + total tables) * P(dish in parent).

Draws are deterministic functions of their keys, so partitioning and retries do not affect them.
"""

import numpy as np

from tillwise.llm.arrays import hash_keys

# Stirling numbers are tabulated for dishes with up to this many customers. Larger counts use a
# saddle-point approximation of the same distribution, whose cost does not grow with the count.
MAX_TABULATED_CUSTOMERS = 128


def uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Draw a uniform sample from the open interval (0, 1) for each key."""
    return ((hash_keys(keys, stream) >> np.uint64(12)) + 0.5) / 2**52


def normal(keys: np.ndarray, stream: int) -> np.ndarray:
    """Draw a standard normal sample for each key, using the Box-Muller transform."""
    stream_keys = hash_keys(keys, stream)
    return np.sqrt(-2 * np.log(uniform(stream_keys, 0))) * np.cos(
        2 * np.pi * uniform(stream_keys, 1)
    )


def gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw a unit-scale gamma sample for each key (Marsaglia and Tsang, 2000)."""
    draws = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    attempt = 1
    while len(pending):
        shifted_shapes = shapes[pending] + 2 / 3
        z = normal(keys[pending], 2 * attempt)
        cube = np.maximum(1 + z / np.sqrt(9 * shifted_shapes), 1e-30) ** 3
        log_acceptance = z**2 / 2 + shifted_shapes * (1 - cube + np.log(cube))
        draws[pending] = shifted_shapes * cube
        pending = pending[
            np.log(uniform(keys[pending], 2 * attempt + 1)) >= log_acceptance
        ]
        attempt += 1
    # The method requires shape >= 1, so the draws used shape + 1. Convert to the requested shape.
    return np.maximum(draws * uniform(keys, 0) ** (1 / shapes), 1e-100)


def sample_table_counts(
    customers: np.ndarray, table_weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the table count of each dish, between one and its customer count."""
    tables = customers.copy()
    log_stirling = np.zeros(1)
    exact_indices = np.flatnonzero(
        (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.uint8), kind="stable")
    ]
    offsets = np.searchsorted(
        customers[exact_indices], np.arange(MAX_TABULATED_CUSTOMERS + 2)
    )
    for count in range(2, customers[exact_indices].max(initial=0) + 1):
        # Stirling recurrence: each customer either opens a new table or joins an existing one.
        log_existing = log_stirling + np.log(count - 1 - discount * np.arange(1, count))
        log_stirling = np.logaddexp(
            np.append(-np.inf, log_stirling), np.append(log_existing, -np.inf)
        )
        indices = exact_indices[offsets[count] : offsets[count + 1]]
        logits = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
            table_weights[indices]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[indices] = 1 + (
            cumulative < cumulative[-1] * uniform(keys[indices], 0)
        ).sum(axis=0)

    approx_indices = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = _saddle_point_moments(
        customers[approx_indices], table_weights[approx_indices], discount
    )
    draws = np.rint(mean + np.sqrt(variance) * normal(keys[approx_indices], 0))
    tables[approx_indices] = draws.clip(1, customers[approx_indices])
    return tables


def _saddle_point_moments(
    customers: np.ndarray, table_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count for large customer counts.

    The model is a Poisson number of independent table sizes, conditioned on summing to the customer
    count. Bisection finds the exponential tilt z = 1 - gap that makes this count the expected sum.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        log_gap = (low + high) / 2
        exceeds_count = -np.expm1(log_gap) * table_weights > customers * np.exp(
            (1 - discount) * log_gap
        )
        low = np.where(exceeds_count, log_gap, low)
        high = np.where(exceeds_count, high, log_gap)
    gap = np.exp(low)
    rate = table_weights * -np.expm1(discount * low) / discount
    variance = (rate - customers * gap / (gap + (1 - discount) * (1 - gap))).clip(0)
    # Mean correction: with fewer tables, one extra table is likelier to hold all other customers.
    return rate + variance / rate, variance
