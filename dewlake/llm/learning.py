"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in [0, 1). This is deterministic, so a retried task samples the same rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / (1 << 52)


def sampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return the `hash_uniform` threshold expected to select slightly more than `sample_size` of `total_rows` rows."""
    return (1.1 * sample_size + 50) / max(total_rows, 1)


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Uniformly sample up to `max_rows` rows by hashing `keys`. The result does not depend on partitioning."""
    sample_key = hash_uniform(*keys)
    return (
        df.filter(sample_key < sampling_fraction(max_rows, df.count()))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Create weights using LeCun normal initialization, which preserves the variance of the inputs."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def optimize_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update `weights` in place using AdamW with weight decay `decay`. The learning `rate` decays linearly to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        current_rate = rate * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= current_rate * (direction + decay * weights[name])
