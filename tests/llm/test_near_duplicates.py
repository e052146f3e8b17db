"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from dewlake.llm import near_duplicates, queries
from dewlake.llm.arrays import splitmix64
from dewlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dewlake.llm.superminhash import choose_bands, compute_signatures
from dewlake.llm.words import GOLDEN_GAMMA
from tests.helpers import assert_same_rows, connect_duckdb, settings, values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(texts, threshold_percent):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in range(len(shingles))
    ]


def naive_superminhash(elements, signature_size):
    """Compute a SuperMinHash signature without early stopping, generating each element's full permutation."""
    signature = [2**64 - 1] * signature_size
    for element in elements:
        permutation = list(range(signature_size))
        draws = splitmix64(
            element + np.arange(signature_size, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw >> 32) * (signature_size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(2**63, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 9, 40, 700)
    ]
    assert compute_signatures(sets, 32).tolist() == [
        naive_superminhash(elements, 32) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(2000, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :30]), 128)
        == compute_signatures(list(unions[:, 10:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1])
def test_lsh_bands_meet_false_negative_rate(similarity):
    num_bands, rows_per_band = choose_bands(similarity, 1e-7)
    assert (1 - similarity**rows_per_band) ** num_bands <= 1e-7


@pytest.mark.parametrize(("percent", "block_documents"), [(80, 256), (85, 4)])
def test_chains_clusters_and_borderline_pairs_match_brute_force_across_block_sizes(
    spark, monkeypatch, percent, block_documents
):
    monkeypatch.setattr(near_duplicates, "_BROADCAST_IDS", 0)
    chain = [random_text("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    cluster = [
        replace_random_words(random_text("crowd", 150), seed, 1 + seed % 3)
        for seed in range(70)
    ]
    overlapping = [
        f"{random_text('passage', 60)} {random_text(seed, seed % 14)}"
        for seed in range(50)
    ]
    borderline = [
        random_text(seed, num_words)
        for seed in "ab"
        for num_words in (24, 21 if seed == "a" else 20)
    ]
    texts = chain + cluster + overlapping + borderline + cluster[:3] * 5
    random.Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = near_duplicate_groups(
            make_documents_df(spark, texts),
            NearDuplicateConfig(percent / 100, block_documents=block_documents),
        )
        assert_same_rows(
            groups_df.select(*RESULT_COLUMNS),
            brute_force_near_duplicates(texts, percent),
        )


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of input rows for each verification pass."""
    counts, verify = [], near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: counts.append(args[0].count()) or verify(*args),
    )
    return counts


def test_verification_scales_linearly_for_large_groups_and_shared_passages(
    spark, dealt
):
    base_text = random_text("copy", 100)
    passage = random_text("passage", 60)
    texts = [f"{base_text} {n}" for n in range(3000)] + [
        f"{passage} {random_text(n, 25)}" for n in range(3000)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), NearDuplicateConfig(block_documents=64)
    )
    assert values(groups_df.filter("kept"), "doc_id") == [0, *range(3000, 6000)]
    assert dealt[0] < 12 * len(texts) and dealt[1] == 0


def test_clusters_just_below_threshold_skip_pairwise_comparison(spark, dealt):
    boilerplate = random_text("form", 90)
    passage = random_text("passage", 60)
    original = random_text("original", 104)
    variants = [
        f"{boilerplate} {random_text(variant, 14)} {variant}{n}"
        for variant in "ab"
        for n in range(600)
    ]
    extended = [f"{text} {random_text(text, 40)}" for text in variants[::100]]
    duplicate_pairs = [
        f"{passage} {random_text(n, 25)} {suffix}"
        for n in range(600)
        for suffix in (n, -1 - n)
    ]
    reworded = [
        f"{original.rsplit(' ', 14)[0]} {random_text(-1 - n, 14)}"
        for n in range(1000, 1600)
    ]
    docs_df = make_documents_df(spark, variants + extended + duplicate_pairs + reworded)
    groups_df = near_duplicate_groups(docs_df, NearDuplicateConfig(block_documents=64))
    assert (
        values(groups_df.filter("kept"), "group_size")
        == [1] * 612 + [2] * 600 + [600] * 2
    )
    assert dealt[1] < 600


def test_no_matches_missed_with_unequal_lengths_or_duplicate_ids(spark):
    rng = random.Random(0)
    words = random_text("cut", 90).split()
    excerpts = [
        " ".join(words[rng.randrange(12) : rng.randint(50, 90)]) for _ in range(90)
    ]
    texts = [
        f"{excerpt} {random_text(n, rng.randrange(20))}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [random_text("second", 400), f"{random_text('second', 400)} end"]
    labels = [
        component for _, _, component, _ in brute_force_near_duplicates(texts, 80)
    ]
    docs_df = make_documents_df(spark, list(zip([*range(90), 7, 90], texts)))
    groups_df = near_duplicate_groups(docs_df, NearDuplicateConfig(block_documents=1))
    assert values(groups_df, "doc_id", "component_id") == list(
        enumerate([*labels[:90], labels[7]])
    )


def test_handles_edge_case_texts(spark):
    long_text = random_text("long", 200_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x x x x x",
        long_text,
        f"{long_text} end",
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, texts)).select(*RESULT_COLUMNS),
        brute_force_near_duplicates(texts, 80),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(0, 80)
    rows = [
        (5, text),
        (-2, f"{text} more"),
        (-2, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, -2, 7, 8]
    assert_input_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data):
    expected = (
        connect_duckdb(data, "documents")
        .sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL)
        .fetchall()
    )
    assert_same_rows(queries.near_duplicate_documents(spark, data), expected)
