"""Tests that retrieval is exact and that benchmark leaks are distinguished from coincidental overlap."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from dewlake.llm import queries, wand
from dewlake.llm.decontamination import (
    LeakRule,
    bm25_postings,
    drop_contaminated,
    find_leaks,
    tokenize_items,
)
from dewlake.llm.words import ngram_hashes, tokenize_alphanumeric
from tests.helpers import values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    normalize_alphanumeric,
    random_text,
    read,
    with_conflicting_columns,
)


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "_MAXIMA_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 61) ** 0.7
    impacts = (rng.random((90, 60)) < frequency) * rng.random((90, 60))
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_matrix = np.vstack([rng.random((70, 60)) < 2 * frequency, impacts[:9] > 0])
    entries, terms = impacts.nonzero()
    index = wand.BlockMaxIndex(terms * 7, entries, impacts[entries, terms], threshold)

    query_ids, query_terms = query_matrix.nonzero()
    term_ids = index.term_numbers(query_terms * 7)
    actual = {
        (q, entry): score
        for q, entry, score in index.search(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )
    }
    scores = query_matrix @ impacts.T
    assert actual and actual == pytest.approx(
        {idx: scores[idx] for idx in zip(*(scores >= threshold - 1e-9).nonzero())}
    )


def test_impacts_match_bm25_formula(spark):
    texts = ["a a b c", "a d", "b e e e f g"]
    item_term_counts = [Counter(text.split()) for text in texts]
    expected = []
    for term_counts in item_term_counts:
        weights = []
        for term, tf in term_counts.items():
            doc_freq = sum(term in other for other in item_term_counts)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            weights.append(
                idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * term_counts.total() / 4))
            )
        expected += [weight / sum(weights) for weight in weights]
    postings = bm25_postings(
        tokenize_items(make_benchmark_df(spark, *enumerate(texts))), 16
    )
    assert values(postings, "impact") == pytest.approx(sorted(expected))


@pytest.mark.parametrize("index_words", [1_000_000, 400])
def test_finds_items_at_any_offset_with_single_or_multiple_indexes(spark, index_words):
    items = [random_text(f"item {n}", 7 + 3 * n) for n in range(20)]
    exact_leaks = [
        f"{random_text(n, n)} {items[n % 20]} {random_text(-n, n % 7)}"
        for n in range(60)
    ]
    fuzzy_leaks = [
        items[5].upper().replace(" ", " |\n"),
        replace_random_words(items[15], 0, 3),
        " ".join(items[19].split()[21:36]),
    ]
    shuffled = " ".join(random.Random(0).sample(items[3].split(), 16))
    clean = [shuffled, " ".join(items[12].split()[:6]), random_text("clean", 500)]
    docs_df = make_documents_df(
        spark, exact_leaks + fuzzy_leaks + clean + [" ".join(items)]
    )
    actual = collect_by_doc_id(
        find_leaks(
            docs_df,
            make_benchmark_df(spark, *enumerate(items)),
            index_words=index_words,
        )
    )
    expected = [[n % 20] for n in range(60)] + [
        [5],
        [15],
        [19],
        [],
        [],
        [],
        list(range(20)),
    ]
    assert [
        [leak.item_id for leak in actual[n].leaks] for n in range(len(expected))
    ] == expected
    assert all(row.contaminated == bool(row.leaks) for row in actual.values())


def test_question_and_answer_are_verified_separately(spark):
    question = random_text("question", 20)
    answer = "forty two"
    items_df = spark.createDataFrame(
        [(1, question, answer), (2, None, None)], ["item_id", "question", "answer"]
    )
    actual = collect_by_doc_id(
        find_leaks(
            make_documents_df(
                spark,
                [f"{question}? {random_text(0, 90)} Key: forty-two", question, answer],
            ),
            items_df,
        )
    )
    assert [[leak[2:] for leak in actual[n].leaks] for n in range(3)] == [
        [(1, 1)],
        [(1, 0)],
        [],
    ]


def test_short_question_without_answer_is_a_leak(spark):
    question = random_text("short question", 8)
    items_df = spark.createDataFrame(
        [(1, question, random_text("its answer", 8))], ["item_id", "question", "answer"]
    )
    docs_df = make_documents_df(
        spark,
        [f"{random_text(1, 40)} {question} {random_text(2, 40)}", random_text(3, 80)],
    )
    assert values(drop_contaminated(docs_df, items_df), "doc_id") == [1]


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(entry_words=5, phrase_words=3, min_words=4, run_words=9)],
)
def test_retrieval_matches_exhaustive_verification(spark, rule):
    sizes = [
        (8, 8),
        (4, 3),
        (3, 4),
        (6, 1),
        (1, 6),
        (0, 9),
        (7, 0),
        (10, 30),
        (45, 44),
        (2, 1),
    ]
    items = [
        (random_text(f"q {n}", question_len), random_text(f"a {n}", answer_len))
        for n, (question_len, answer_len) in enumerate(sizes)
    ]
    items += [
        ("la " * 9, "la di " * 12),
        *(
            (f"{items[0][0]} {random_text(n, 3)}", random_text(-n, 5))
            for n in range(1, 4)
        ),
    ]
    texts = []
    for question, answer in items:
        words = f"{question} {answer}".split()
        texts += [question, answer, f"{answer} {random_text('gap', 70)} {question}"]
        texts += [
            f"{random_text(i, i % 9)} {' '.join(words[i : i + n])}"
            for i in range(len(words))
            for n in (12, 13)
        ]
        for step in (4, 5, 6):
            chunks = [" ".join(words[i : i + 4]) for i in range(0, len(words), step)]
            texts.append(f" {random_text('gap', 40)} ".join(chunks))

    def verify_all_items(words):
        get_ngrams = cache(lambda n: np.unique(ngram_hashes(words, n)))
        eligible_ids = [
            n for n in range(len(items)) if len(item_tokens.of(n)) >= rule.min_words
        ]
        return [
            n
            for n in eligible_ids
            if rule.verify(item_tokens.of(n), len(items[n][0].split()), get_ngrams)
        ]

    item_tokens = tokenize_alphanumeric(pa.array([" ".join(item) for item in items]))
    doc_tokens = tokenize_alphanumeric(pa.array(texts))
    expected = [verify_all_items(doc_tokens.of(n)) for n in range(len(texts))]
    items_df = spark.createDataFrame(
        [(n, *item) for n, item in enumerate(items)], ["item_id", "question", "answer"]
    )
    actual = collect_by_doc_id(
        find_leaks(make_documents_df(spark, texts), items_df, rule)
    )
    assert any(expected) and not all(expected)
    assert [
        [leak.item_id for leak in actual[n].leaks] for n in range(len(texts))
    ] == expected


def test_handles_edge_case_rows(spark):
    item = random_text("item", 30)
    items_df = make_benchmark_df(
        spark, (1, item), (1, item), (None, item), (2, None), (3, ""), (4, "the")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "the"),
        (3, "the"),
        (None, item),
        (4, f"{random_text(0, 200_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(items_df))
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        1,
        2,
        3,
        3,
    ]
    assert_input_columns_preserved(clean_df)
    assert values(find_leaks(docs_df, make_benchmark_df(spark)), "contaminated") == [
        False
    ] * len(rows)
    assert find_leaks(make_documents_df(spark, []), items_df).collect() == []


def test_query_matches_substring_search(spark, data):
    items = {
        row["item_id"]: normalize_alphanumeric(row["text"])
        for row in read(data, "benchmark")
    }
    actual = collect_by_doc_id(queries.benchmark_leaks(spark, data))
    assert any(row.contaminated for row in actual.values())
    for row in read(data, "documents"):
        text = normalize_alphanumeric(row["text"])
        assert [leak.item_id for leak in actual[row["doc_id"]].leaks] == [
            n for n in items if items[n] in text
        ]
