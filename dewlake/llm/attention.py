"""Gated attention over bags of instances (Ilse, Tomczak and Welling, 2018).

    encoded   = tanh(features @ encoder + encoder_bias)
    attention = softmax within each bag of (tanh(encoded @ content) * sigmoid(encoded @ gate)) @ relevance
    score     = sigmoid(sum(attention * encoded) @ output + bias)

Bags lie end to end in `features`, and `sizes` tells how many instances each has, at least one.
"""

from typing import NamedTuple

import numpy as np

from dewlake.llm.arrays import bounds_of
from dewlake.llm.learning import Weights, random_matrix, sigmoid


class Reading(NamedTuple):
    """The score of each bag and the attention on each instance, with the values that led to them."""

    scores: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray


def initial_weights(random: np.random.Generator, features: int, units: int) -> Weights:
    return {
        "encoder": 0.3 * random_matrix(random, features, units),
        "encoder_bias": np.zeros(units, np.float32),
        "content": random_matrix(random, units, units),
        "gate": random_matrix(random, units, units),
        "relevance": random_matrix(random, units, 1)[:, 0],
        "output": random_matrix(random, units, 1)[:, 0],
        "bias": np.zeros(1, np.float32),
    }


def read_bags(weights: Weights, features: np.ndarray, sizes: np.ndarray) -> Reading:
    firsts = bounds_of(sizes)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    relevance = (content * gate) @ weights["relevance"]
    attention = np.exp(relevance - np.maximum.reduceat(relevance, firsts).repeat(sizes))
    attention /= np.add.reduceat(attention, firsts).repeat(sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, firsts)
    return Reading(
        sigmoid(pooled @ weights["output"] + weights["bias"]),
        attention,
        pooled,
        encoded,
        content,
        gate,
    )


def gradients(
    weights: Weights, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Of the mean cross-entropy between the bags' scores and their labels. Instances have no labels."""
    scores, attention, pooled, encoded, content, gate = read_bags(
        weights, features, sizes
    )
    errors = (scores - labels) / len(labels)
    of_pooled = np.outer(errors.repeat(sizes), weights["output"])
    of_relevance = attention * (
        of_pooled * (encoded - pooled.repeat(sizes, axis=0))
    ).sum(axis=1)
    of_product = np.outer(of_relevance, weights["relevance"])
    of_content = of_product * gate * (1 - content**2)
    of_gate = of_product * content * gate * (1 - gate)
    of_encoded = (
        attention[:, None] * of_pooled
        + of_content @ weights["content"].T
        + of_gate @ weights["gate"].T
    )
    of_encoded *= 1 - encoded**2
    return {
        "encoder": features.T @ of_encoded,
        "encoder_bias": of_encoded.sum(axis=0),
        "content": encoded.T @ of_content,
        "gate": encoded.T @ of_gate,
        "relevance": of_relevance @ (content * gate),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }
