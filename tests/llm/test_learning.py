"""Tests that analytic gradients match numerical gradients and that sampling is bounded and deterministic."""

import numpy as np
import pytest

from dewlake.llm import attention, gru
from dewlake.llm.learning import bounded_sample
from tests.helpers import values


def assert_gradients(weights, loss_fn, gradients):
    rng = np.random.default_rng(1)
    for name, value in weights.items():
        for _ in range(3):
            delta = 1e-6 * rng.normal(size=value.shape)
            central_diff = (
                loss_fn(weights | {name: value + delta})
                - loss_fn(weights | {name: value - delta})
            ) / 2
            assert central_diff == pytest.approx(
                (gradients[name] * delta).sum(), rel=1e-4
            ), name


def to_float64(weights):
    return {name: value.astype(float) for name, value in weights.items()}


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    weights = to_float64(gru.initial_weights(rng, 5, 3))
    windows = rng.integers(9, size=(12, 4))
    classes = [0, 2, 1, 2]
    windows[7:, 1] = gru.PADDING

    def loss_fn(params):
        return -np.log(
            gru.predict_position_probabilities(params, windows)[:, classes, range(4)][
                windows != gru.PADDING
            ]
        ).mean()

    assert_gradients(
        weights, loss_fn, gru.gradients(weights, windows, np.array(classes))
    )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.initial_weights(np.random.default_rng(0), 5, 3)
    center_probs = gru.predict_position_probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[1, 0]
    assert len(set(center_probs)) == 3
    padded_probs = gru.predict_position_probabilities(
        weights, np.array([[1, 2, 3, gru.PADDING, gru.PADDING]]).T
    )
    assert (
        padded_probs[1, 0, 0] == pytest.approx(center_probs[0])
        and not padded_probs[3:].any()
    )


def test_gated_attention_gradients():
    rng = np.random.default_rng(0)
    weights = to_float64(attention.init_weights(rng, 6, 4))
    features = 3 * rng.normal(size=(9, 6))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss_fn(params):
        return -np.log(
            np.abs(1 - labels - attention.forward_pass(params, features, sizes).scores)
        ).mean()

    assert_gradients(
        weights, loss_fn, attention.gradients(weights, features, sizes, labels)
    )


def test_sample_spans_whole_table_regardless_of_partitioning(spark):
    first, second = (
        values(bounded_sample(spark.range(0, 9000, 1, num_partitions), 100, "id"), "id")
        for num_partitions in (1, 7)
    )
    assert (
        first == second and len(first) == 100 and first[0] < 1000 and first[-1] > 8000
    )
