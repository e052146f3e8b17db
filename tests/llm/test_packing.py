"""Tests that packing preserves the tokenizer's IDs and produces full, cost-balanced sequences."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dewlake.llm import queries
from dewlake.llm.packing import Packer, assemble_sequences, pack_documents
from dewlake.llm.tokens import Encoder, resolve_vocabulary_path
from tests.helpers import values
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1f\x85\xa0 　.,!'<|é中🙂7",
    " ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(resolve_vocabulary_path(request.param)).read_text(encoding="utf-8")
    )


def expected_token_ids(vocabulary_path, texts):
    encodings = Tokenizer.from_file(vocabulary_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def reassemble_chunks(chunks, group_col, offset_col):
    """Group chunks by `group_col` in `offset_col` order, asserting that there are no gaps or overlaps."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert (
            chunk[offset_col]
            == sum(previous.length for previous in groups[chunk[group_col]])
            and chunk.length > 0
        )
        groups[chunk[group_col]].append(chunk)
    return groups


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_fragment_encoding_matches_tokenizer(encoder, texts):
    batches = encoder.encode(
        [pa.array(texts[i : i + 2], pa.string()) for i in range(0, len(texts), 2)]
    )
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        tokens.tolist()
        for ids, offsets in batches
        for tokens in np.split(ids, offsets[1:-1])
    ] == expected


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    sequences = [[] for _ in range(-(-sum(lengths) // 20))]
    expected = []
    for chunk_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        if all(sum(sequence) + length > 20 for sequence in sequences):
            sequences.append([])
        candidates = [
            i for i, sequence in enumerate(sequences) if sum(sequence) + length <= 20
        ]
        target = min(candidates, key=lambda i: sum(n + n * n / 8 for n in sequences[i]))
        expected.append((chunk_index, 0, length, target, sum(sequences[target])))
        sequences[target].append(length)
    assert Packer(capacity=20, attention_span=8, min_cut=21).assign(lengths) == expected


def test_balances_cost_better_than_sequential_concatenation():
    rng = random.Random(0)
    packer = Packer(attention_span=1024)
    lengths = [min(int(rng.lognormvariate(4.5, 1)) + 1, 500) for _ in range(4000)]
    _, _, chunk_lengths, sequence_ids, _ = np.array(packer.assign(lengths)).T
    boundaries = np.union1d(np.cumsum([0, *lengths]), np.arange(0, sum(lengths), 1024))
    baseline_costs = np.bincount(
        boundaries[:-1] // 1024, packer.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, packer.cost(chunk_lengths))[:-1].std()
        < 0.5 * baseline_costs.std()
    )
    assert sum(lengths) > 0.995 * 1024 * (sequence_ids.max() + 1)


def test_documents_and_sequences_can_be_reassembled(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|>b",
        " the" * 63,
        " the" * 64,
        random_text("long", 30_000),
    ]
    texts += [random_text(n, n % 40) for n in range(300)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    packer = Packer(capacity=64, min_cut=2)
    chunks_df = pack_documents(docs_df, vocabulary, 0, packer, group_bytes=60_000)
    rows = chunks_df.collect()
    chunks_by_doc = reassemble_chunks(rows, "doc_id", "start")
    for doc_id, ids in enumerate(expected_token_ids(vocabulary, texts)):
        assert b"".join(chunk.ids for chunk in chunks_by_doc[doc_id]) == ids.tobytes()
        assert {chunk.doc_tokens for chunk in chunks_by_doc[doc_id]} == {len(ids)}

    sequences = {
        key: b"".join(chunk.ids for chunk in chunks)
        for key, chunks in reassemble_chunks(rows, "sequence_id", "offset").items()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert (
        dict(values(assemble_sequences(chunks_df), "sequence_id", "ids")) == sequences
    )
    assert sorted(
        pack_documents(docs_df.repartition(5), vocabulary, 0, packer, 60_000).collect()
    ) == sorted(rows)


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, " the" * 9)] * 25_000 + [(None, "a"), (None, None)]
    )
    chunks = pack_documents(
        docs_df, vocabulary, 0, Packer(capacity=40), group_bytes=1000
    ).collect()
    assert sum(chunk.length for chunk in chunks) == 250_003
    sequences = reassemble_chunks(chunks, "sequence_id", "offset")
    assert all(
        sequence[-1].offset + sequence[-1].length <= 40
        for sequence in sequences.values()
    )
    assert pack_documents(make_documents_df(spark, []), vocabulary, 0).collect() == []


def test_query_has_correct_checksums_and_low_padding(spark, data, vocabulary):
    docs = read(data, "documents")
    chunks = queries.packed_documents(spark, data).collect()
    chunks_by_doc = reassemble_chunks(chunks, "doc_id", "start")
    for row, ids in zip(
        docs, expected_token_ids(vocabulary, [row["text"] for row in docs])
    ):
        doc_chunks = chunks_by_doc[row["doc_id"]]
        assert sum(chunk.length for chunk in doc_chunks) == len(ids)
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length].tobytes())
            for chunk in doc_chunks
        )
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in reassemble_chunks(chunks, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.995 * 1024
