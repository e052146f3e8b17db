"""Tests for training the quality model on document labels and attributing scores to passages via attention."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dewlake.llm import attention, queries
from dewlake.llm.quality import (
    PASSAGE_WORDS,
    fit_quality_model,
    extract_passage_features,
    score_quality,
)
from tests.helpers import values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_document(seed, spam_index=None, passages=8):
    """Generate a document of random passages, with synthetic spam at `spam_index` if given."""
    spam = " ".join(
        random.Random(seed).choices(["BUY!!", "$$$", "NOW!!", "WIN"], k=PASSAGE_WORDS)
    )
    return " ".join(
        spam if i == spam_index else random_text(f"{seed} {i}", PASSAGE_WORDS)
        for i in range(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, make_document(n, n // 2 % 8 if n % 2 else None)) for n in range(240)]
    labels = [(n, 1 - n % 2) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
        (300, 0),
    ]
    docs_df = make_documents_df(spark, [*texts, texts[0], (300, None), (None, "no id")])
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )


def test_spam_passage_has_highest_attention_weight(spark, model):
    texts = [make_document(f"new {n}", n) for n in range(8)] + [
        make_document(f"new {n}") for n in range(8, 16)
    ]
    results = collect_by_doc_id(
        score_quality(
            make_documents_df(spark, texts + [make_document("long", 39, passages=40)]),
            model,
        )
    )
    assert [np.argmax(results[n].attention) for n in [*range(8), 16]] == [*range(8), 39]
    assert [results[n].score > 0.5 for n in range(17)] == [False] * 8 + [True] * 8 + [
        False
    ]
    assert all(
        sum(row.attention) == pytest.approx(1, abs=1e-4) for row in results.values()
    )


def test_model_learns_from_single_spam_passage_in_long_documents(spark):
    texts = [
        make_document(n, n % 48 if n % 2 else None, passages=48) for n in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(120)], LABELS_SCHEMA
    )
    trained_model = fit_quality_model(make_documents_df(spark, texts), labels_df)
    held_out_texts = [
        make_document(f"new {n}", 5 * n if n % 2 else None, passages=48)
        for n in range(10)
    ]
    results = collect_by_doc_id(
        score_quality(make_documents_df(spark, held_out_texts), trained_model)
    )
    assert [results[n].score > 0.5 for n in range(10)] == [True, False] * 5


def test_sampling_keeps_whole_documents_within_passage_limit(spark, monkeypatch):
    sampled_sizes = set()
    original_gradients = attention.gradients

    def gradients_spy(weights, features, sizes, labels):
        sampled_sizes.update(sizes.tolist())
        return original_gradients(weights, features, sizes, labels)

    monkeypatch.setattr(attention, "gradients", gradients_spy)
    sizes = [30, 31, 32, 33, 34, 101]
    docs_df = make_documents_df(spark, [make_document(n, passages=n) for n in sizes])
    fit_quality_model(
        docs_df,
        spark.createDataFrame([(n, n % 2) for n in range(6)], LABELS_SCHEMA),
        total_passages=100,
        steps=3,
    )
    assert (
        len(sampled_sizes) == 3
        and sampled_sizes <= set(sizes)
        and sum(sampled_sizes) <= 100
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "a b a b a b",
        "b a b",
        None,
        "  ",
        "b",
        "b b " * 100,
        random_text(0, 130),
        "",
    ]
    batch_features, sizes = extract_passage_features(pa.array(texts))
    assert sizes.tolist() == [1, 1, 1, 1, 1, 4, 3, 1]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                extract_passage_features(pa.array([text], pa.string()))[0]
                for text in texts
            ]
        ),
    )


def test_scoring_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "é🙂"),
        (None, "é🙂"),
        (3, random_text(0, 200_000)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    results = collect_by_doc_id(scored_df)
    assert scored_df.count() == 5 and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert (
        results[1].score == pytest.approx(results[2].score)
        and len(results[3].attention) == 200_000 / PASSAGE_WORDS
    )
    assert_input_columns_preserved(scored_df, "score")
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert values(score_quality(docs_df, untrained_model), "score") == [0.5, 0.5]


def test_document_quality_query_classifies_held_out_documents(spark, large_data):
    results = collect_by_doc_id(queries.document_quality(spark, large_data))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in results.values())
    held_out = [
        row for row in read(large_data, "labels") if results[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    results[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.95
        )
