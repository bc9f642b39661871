"""Vectorized sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. Given the `weight`
of a new table, the probability that `c` customers occupy `t` tables is proportional to
`S(c, t) * weight**t`, where the generalised Stirling number `S` sums over seating arrangements
(Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

import numpy as np

# Stirling numbers are tabulated up to this many customers. Larger counts use a saddle-point
# approximation, whose mean is within about one table of the exact mean.
MAX_TABULATED_CUSTOMERS = 512
# Maximum number of probabilities held in memory at once.
_CELLS = 2**20


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute `log S(c, t)` for all `c` and `t` up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        log_existing = log_s[c, 1 : c + 1] + np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            log_s[c, : c + 1], np.append(log_existing, -np.inf)
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, from 1 to its customer count, or 0 if it has no customers."""
    table_counts = np.minimum(customer_counts, 1)
    log_s = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    to_sample = np.flatnonzero(customer_counts > 1)
    size_buckets = np.ceil(np.log2(customer_counts[to_sample]))
    for power in range(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        support = np.arange(1, 2**power + 1)
        bucket = to_sample[size_buckets == power]
        for indices in np.array_split(bucket, 1 + len(bucket) * len(support) // _CELLS):
            logits = log_s[customer_counts[indices], 1 : len(support) + 1]
            logits += np.log(weights[indices])[:, None] * support
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            draws = rng.random((len(indices), 1)) * cumulative[:, -1:]
            table_counts[indices] = 1 + (cumulative < draws).sum(axis=1)
    large_indices = to_sample[customer_counts[to_sample] > MAX_TABULATED_CUSTOMERS]
    mean, variance = _estimate_saddle_point_moments(
        customer_counts[large_indices], weights[large_indices], discount
    )
    table_counts[large_indices] = np.clip(
        np.rint(rng.normal(mean, variance**0.5)), 1, customer_counts[large_indices]
    )
    return table_counts


def _estimate_saddle_point_moments(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table counts.

    Table sizes have the generating function `f(z) = (1 - (1 - z)**d) / d`. Bisection finds the `z`
    at which a Poisson table count with mean `weight * f(z)` yields the given customer count in
    expectation.
    """
    low = np.full(len(customer_counts), -600.0)
    high = np.zeros(len(customer_counts))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            weights * -np.expm1(mid) * np.exp((discount - 1) * mid) > customer_counts
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = weights * -np.expm1(discount * low) / discount
    explained_variance = customer_counts / (1 + (1 - discount) * np.expm1(-low))
    return mean, np.maximum(mean - explained_variance, 0)
