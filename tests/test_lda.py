"""Tests that blockwise LDA inference matches the standard per-document update."""

import numpy as np
import pyarrow as pa
import pytest

from dewlake.models import lda


def make_synthetic_documents(count):
    """Generate synthetic documents, each sampled from one of three disjoint ranges of 20 terms."""
    rng = np.random.default_rng(0)
    terms = [
        n % 3 * 20 + rng.choice(20, rng.integers(5, 20), replace=False)
        for n in range(count)
    ]
    weights = [rng.uniform(0.5, 4, len(doc_terms)) for doc_terms in terms]
    return pa.record_batch({"id": np.arange(count), "terms": terms, "weights": weights})


def test_digamma_matches_known_values():
    expected = -np.euler_gamma + np.array([-2 * np.log(2), 0, 1.5])
    assert lda._digamma(np.array([0.5, 1, 3])) == pytest.approx(expected, abs=1e-6)


def test_blockwise_sufficient_statistics_match_per_document_updates(monkeypatch):
    monkeypatch.setattr(lda, "_BLOCK_TERMS", 100)
    batch = make_synthetic_documents(30)
    model = lda.TopicModel(1 + 5 * np.eye(3).repeat(20, 0), np.ones(3))
    exp_elog_beta = np.exp(lda._dirichlet_expectation(model.topics.T)).T
    expected = np.zeros((60, 3))
    for document in batch.to_pylist():
        gamma = np.ones(3)
        for _ in range(200):
            weighted_phi = exp_elog_beta[document["terms"]] * np.exp(
                lda._digamma(gamma)
            )
            weighted_phi *= (document["weights"] / weighted_phi.sum(1))[:, None]
            gamma = model.prior + weighted_phi.sum(0)
        expected[document["terms"]] += weighted_phi
    actual = model.evidence(batch)
    assert (
        actual[:-2] == pytest.approx(expected, rel=5e-3)
        and actual[-1].tolist() == [30] * 3
    )


def test_all_initializations_share_one_corpus_scan_per_iteration(spark):
    read_counter = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    documents_df = spark.createDataFrame(
        pa.Table.from_batches([make_synthetic_documents(90)])
    ).coalesce(2)
    model = lda.fit(
        documents_df.mapInArrow(count_reads, documents_df.schema),
        60,
        3,
        steps=4,
        starts=6,
    )
    assert read_counter.value == 90 * (4 + 1)
    assignments = {
        (row.id % 3, np.argmax(row.mix))
        for row in model.with_mix(documents_df).collect()
    }
    assert len(assignments) == len({topic for _, topic in assignments}) == 3
