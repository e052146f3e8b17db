"""Vectorized tokenization of text batches into 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewlake.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64, text_bytes

# An odd multiplier (2 ** 64 divided by the golden ratio) that makes hashes position-dependent.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_IS_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_MAY_BE_IN_WORD = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Character ranges, keyed by their first two UTF-8 bytes. Symbols: Latin-1 signs, general punctuation through arrows,
# CJK and full-width punctuation, emoji. CJK: kana and ideographs, which are written without spaces.
_SYMBOL_RANGES = [
    (0xC280, 0xC2BF),
    (0xE280, 0xE2AF),
    (0xE380, 0xE380),
    (0xEFB8, 0xEFBC),
    (0xF09F, 0xF09F),
]
_CJK_RANGE = (0xE381, 0xE9BF)


class TokenizedBatch(NamedTuple):
    """All words of a batch in order: their hashes, their start and end byte offsets, and the per-text word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def tokenize_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return _tokenize_by_mask(data, offsets, _byte_mask(data, _IS_NOT_SPACE), offsets)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedBatch:
    """Split into lowercase alphanumeric words, dropping punctuation. Each kana or ideograph is a separate word."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_word_byte = _byte_mask(data, _MAY_BE_IN_WORD)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    prefixes = data[multibyte_starts].astype(np.int32) << 8 | data[multibyte_starts + 1]
    symbol_starts = multibyte_starts[
        np.any(
            [(low <= prefixes) & (prefixes <= high) for low, high in _SYMBOL_RANGES],
            axis=0,
        )
    ]
    is_word_byte[
        concat_ranges(
            symbol_starts,
            2 + (data[symbol_starts] >= 0xE0) + (data[symbol_starts] >= 0xF0),
        )
    ] = False
    cjk_starts = multibyte_starts[
        (_CJK_RANGE[0] <= prefixes) & (prefixes <= _CJK_RANGE[1])
    ]
    return _tokenize_by_mask(
        data,
        offsets,
        is_word_byte,
        np.concatenate([offsets, cjk_starts, cjk_starts + 3]),
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per word n-gram, or an empty array if there are fewer than `n` words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return ngrams


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def _tokenize_by_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_byte: np.ndarray,
    forced_breaks: np.ndarray,
) -> TokenizedBatch:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[forced_breaks] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return TokenizedBatch(
        _hash_spans(data, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - remaining, 0)
        return splitmix64(
            (uint64_view[positions] << excess_bits.view(np.uint64))
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(starts[span_ids] + chunk_offsets, sizes[span_ids] - chunk_offsets),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes
