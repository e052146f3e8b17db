"""Tests that tokenization and token hashing match the reference patterns."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dewlake.llm.arrays import iter_text_slices
from dewlake.llm.words import tokenize_alphanumeric, tokenize_whitespace


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé\0 \t\n\v\xa0🙂", max_size=40), min_size=2))
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    tokens = tokenize_whitespace(pa.array(texts, pa.string())[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts[1:]
    ]
    assert [len(tokens.of(row)) for row in range(len(expected))] == list(
        map(len, expected)
    )
    flat_tokens = [token for row in expected for token in row]
    assert (
        len(set(zip(flat_tokens, tokens.hashes)))
        == len(set(flat_tokens))
        == len(set(tokens.hashes))
    )


def test_long_token_hashes_depend_on_every_byte_and_chunk_order():
    texts = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes)) == len(texts)


def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_splits_ideographs():
    tokens = tokenize_alphanumeric(
        pa.array(["“ÉTÉ”—it's\xa012,5🙂 x中文。", "été it s 12 5 x 中 文"])
    )
    assert len(tokens.of(0)) == 8 and list(tokens.of(0)) == list(tokens.of(1))


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 7, None, "b" * 50, "", "c"] * 3)
    slices = list(iter_text_slices(texts, 16))
    assert (
        len(slices) > 2
        and pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    )
