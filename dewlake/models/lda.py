"""Latent Dirichlet allocation by variational Bayes (Hoffman et al., 2010), using the full corpus in every iteration.

Runtime is dominated by the E-step, which infers each document's topic mixture. Tasks vectorize it over blocks of
documents, and Spark sums the results. A document is a row with its `terms`, as feature indices, and their `weights`.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-3
_ACCELERATED_ITERATIONS = 100
_BLOCK_TERMS = 1 << 17


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: `topics` is a feature-by-topic matrix, and `prior` is the document-topic prior."""

    topics: np.ndarray
    prior: np.ndarray

    def with_mix(self, documents: DataFrame) -> DataFrame:
        """Replace each document's terms and weights with its topic mixture, `mix`; null if no weight is nonzero."""

        def infer_mixtures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mixtures = np.zeros((len(batch), len(self.prior)))
                for rows, _, _, _, gamma in self._settled(batch):
                    mixtures[rows] = gamma / gamma.sum(1, keepdims=True)
                offsets = pa.array(
                    np.arange(len(batch) + 1) * len(self.prior), pa.int32()
                )
                column = pa.ListArray.from_arrays(
                    offsets, mixtures.ravel(), mask=pa.array(~mixtures.any(1))
                )
                yield batch.drop_columns(["terms", "weights"]).append_column(
                    "mix", column
                )

        passthrough_schema = StructType([*documents.drop("terms", "weights").schema])
        return documents.mapInArrow(
            infer_mixtures, passthrough_schema.add("mix", ArrayType(DoubleType()))
        )

    def evidence(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the batch's sufficient statistics, with one column per topic.

        The rows hold each feature's expected weight, the summed expected log topic proportions and the document count.
        """
        stats = np.zeros((len(self.topics) + 2, len(self.prior)))
        for rows, terms, weights, likelihoods, gamma in self._settled(batch):
            theta = _unnormalized_topic_weights(gamma)
            expected_weights = (
                likelihoods
                * theta[:, :, None]
                * (weights[:, None] / (theta[:, None] @ likelihoods))
            )
            for topic in range(len(self.prior)):
                stats[:-2, topic] += np.bincount(
                    terms.ravel(), expected_weights[:, topic].ravel(), len(self.topics)
                )
            stats[-2] += _dirichlet_expectation(gamma).sum(0)
            stats[-1] += len(rows)
        return stats

    def updated(self, stats: np.ndarray, rate: float) -> "TopicModel":
        """Return the model after an M-step on `stats` with learning rate `rate`. The prior takes one Newton step."""
        gradient = stats[-2] / np.maximum(stats[-1], 1) - _dirichlet_expectation(
            self.prior
        )
        hessian_diag = -_trigamma(self.prior)
        prior = self.prior
        if len(prior) > 1 and stats[-1].all():
            correction = (gradient / hessian_diag).sum() / (
                1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
            )
            prior = prior - rate * (gradient - correction) / hessian_diag
        topics = (1 - rate) * self.topics + rate * (stats[:-2] + 1 / len(prior))
        return TopicModel(topics, prior if (prior > 0).all() else self.prior)

    def document_bound(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the documents' contribution to the evidence lower bound (ELBO), as a 1x1 matrix."""
        log_scales = _dirichlet_expectation(self.topics.T).max(0)
        bound = np.zeros((1, 1))
        for _, terms, weights, likelihoods, gamma in self._settled(batch):
            phi_norm = (np.exp(_dirichlet_expectation(gamma))[:, None] @ likelihoods)[
                :, 0
            ]
            bound += (
                weights * (np.log(phi_norm) + log_scales[terms])
            ).sum() - _dirichlet_kl_divergence(gamma, self.prior)
        return bound

    def topic_bound(self) -> float:
        """Return the topics' contribution to the ELBO."""
        return -_dirichlet_kl_divergence(
            self.topics.T, np.full(len(self.topics), 1 / len(self.prior))
        )

    def _settled(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each padded block with its scaled term likelihoods by topic and each document's converged `gamma`."""
        expected_log_beta = _dirichlet_expectation(self.topics.T)
        scaled_beta = np.ascontiguousarray(
            np.exp(expected_log_beta - expected_log_beta.max(0)).T, np.float32
        )
        for rows, terms, weights in _iter_padded_blocks(batch):
            likelihoods = np.ascontiguousarray(
                scaled_beta.take(terms, 0).transpose(0, 2, 1)
            )
            yield rows, terms, weights, likelihoods, _run_e_step(
                likelihoods, weights, self.prior.astype(np.float32)
            )


def fit(
    documents: DataFrame,
    num_features: int,
    topics: int,
    steps: int = 15,
    starts: int = 2,
) -> TopicModel:
    """Fit `starts` randomly initialized models and return the one with the highest ELBO over all documents.

    A single initialization often merges two topics and splits another. Each iteration scans the materialized
    `documents` once for all models and updates them with a learning rate close to 1.
    """
    initializations = (
        np.random.default_rng(seed).gamma(100, 0.01, (num_features, topics))
        for seed in range(starts)
    )
    models = [
        TopicModel(initial_topics, np.full(topics, 1 / topics))
        for initial_topics in initializations
    ]
    for step in range(steps):
        model_stats = _sum_over_documents(
            documents,
            [partial(TopicModel.evidence, model) for model in models],
            (num_features + 2, topics),
        )
        models = [
            model.updated(stats, (step + 2) ** -0.01)
            for model, stats in zip(models, model_stats)
        ]
    bounds = _sum_over_documents(
        documents,
        [partial(TopicModel.document_bound, model) for model in models],
        (1, 1),
    )
    return models[np.argmax(bounds.ravel() + [model.topic_bound() for model in models])]


def _sum_over_documents(
    documents: DataFrame, batch_funcs: Sequence[Callable], shape: tuple[int, int]
) -> np.ndarray:
    """Sum each of `batch_funcs` over all documents. Each function maps a batch to a matrix of the given `shape`."""
    value_cols = [f"column_{index}" for index in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(batch_funcs) * shape[0], shape[1]))
        for batch in batches:
            total += np.concatenate([func(batch) for func in batch_funcs])
        rows = np.flatnonzero(total.any(1))
        yield pa.record_batch([rows, *total[rows].T], ["row", *value_cols])

    schema = ", ".join(["row long", *(f"{name} double" for name in value_cols)])
    sums = (
        documents.select("terms", "weights")
        .mapInArrow(sum_partition, schema)
        .groupBy("row")
        .sum(*value_cols)
    )
    rows, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.zeros((len(batch_funcs) * shape[0], shape[1]))
    totals[rows] = np.column_stack(columns)
    return totals.reshape(len(batch_funcs), *shape)


def _iter_padded_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, terms and weights for blocks of similar-length documents, padded with zero-weight terms."""
    lengths = batch["terms"].value_lengths().to_numpy()
    terms, weights = (batch[name].flatten().to_numpy() for name in ("terms", "weights"))
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        rows, remaining = np.split(
            remaining, [math.ceil(_BLOCK_TERMS / len(positions))]
        )
        in_bounds = positions < lengths[rows, None]
        flat_indices = offsets[rows, None] + positions * in_bounds
        padded_weights = (weights[flat_indices] * in_bounds).astype(np.float32)
        has_weight = padded_weights.any(1)
        yield rows[has_weight], terms[flat_indices[has_weight]].astype(
            np.intp
        ), padded_weights[has_weight]


def _run_e_step(
    likelihoods: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Update each document's `gamma` until the mean change per topic is within `_TOLERANCE` or rounding error.

    Uses adaptive overrelaxation (Salakhutdinov and Roweis, 2003): the step size grows while a document's updates keep
    their direction. After `_ACCELERATED_ITERATIONS` it falls back to plain updates, which always converge.
    """
    final_gamma = np.empty(likelihoods.shape[:2])
    gamma = np.ones(likelihoods.shape[:2], np.float32)
    rows, is_active, ones = (
        np.arange(len(likelihoods)),
        np.ones(len(likelihoods), bool),
        np.ones_like(prior),
    )
    tolerances = np.maximum(_TOLERANCE * len(prior), 1e-5 * weights.sum(1))
    delta = np.zeros_like(gamma)
    step_sizes = np.zeros_like(tolerances)
    iteration = 0
    while len(rows):
        theta = _unnormalized_topic_weights(gamma)
        ratios = weights / (theta[:, None] @ likelihoods)[:, 0]
        updated = prior + theta * (likelihoods @ ratios[:, :, None])[:, :, 0]
        prev_delta = delta
        delta = updated - gamma
        iteration = iteration + 1
        converged = np.flatnonzero(is_active & ~(np.abs(delta) @ ones > tolerances))
        final_gamma[rows[converged]], is_active[converged] = updated[converged], False
        keeps_direction = (prev_delta * (delta - 0.4 * prev_delta)) @ ones > 0
        step_sizes = (1.5 * step_sizes + 1) * (
            keeps_direction & (iteration < _ACCELERATED_ITERATIONS)
        )
        gamma = np.maximum(updated + step_sizes[:, None] * delta, (updated + prior) / 2)
        if np.count_nonzero(is_active) < 0.6 * len(rows):
            state = (
                rows,
                likelihoods,
                weights,
                tolerances,
                gamma,
                delta,
                step_sizes,
                is_active,
            )
            (
                rows,
                likelihoods,
                weights,
                tolerances,
                gamma,
                delta,
                step_sizes,
                is_active,
            ) = [x[is_active] for x in state]
    return final_gamma


def _unnormalized_topic_weights(gamma: np.ndarray) -> np.ndarray:
    """Return unnormalized topic proportions, clipped from below because subnormal products are very slow."""
    return np.exp(np.maximum(_digamma(gamma), -40), dtype=np.float32)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to six decimals, using the asymptotic series at `x + 3` and the recurrence back to `x`."""
    inverse = 1 / (x + 3)
    inverse_squared = inverse * inverse
    series = inverse / 2 + inverse_squared * (
        1 / 12 - inverse_squared * (1 / 120 - inverse_squared / 252)
    )
    return -(np.log(inverse) + series + 1 / x + 1 / (x + 1) + 1 / (x + 2))


def _trigamma(x: np.ndarray) -> np.ndarray:
    return (_digamma(x * 1.0001) - _digamma(x * 0.9999)) / (x * 0.0002)


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    return _digamma(parameters) - _digamma(parameters.sum(-1, keepdims=True))


def _dirichlet_kl_divergence(posteriors: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergence from `prior` of the Dirichlet distribution in each row of `posteriors`."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_norms, prior_log_norm = (
        log_gamma(alpha.sum(-1)) - log_gamma(alpha).sum(-1)
        for alpha in (posteriors, prior)
    )
    return (log_norms - prior_log_norm).sum() + (
        (posteriors - prior) * _dirichlet_expectation(posteriors)
    ).sum()
