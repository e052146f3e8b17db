"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import os
import string
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dewlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    text_bytes,
    iter_text_slices,
)

# Bytes that cannot start an added token or whitespace. Non-ASCII whitespace has UTF-8 lead bytes C2 and E1 to E3.
_VISIBLE_START_TABLE = bytes(
    byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
_IS_WHITESPACE = bytes(byte in b" \n" for byte in range(256))
_WORDS_PER_CALL = 64


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Produces the same ids as the tokenizer serialized in `tokenizer_json`, without adding special tokens.

    A byte-level tokenizer never merges across a word start or a letter-to-punctuation boundary. For these tokenizers,
    texts are split at those boundaries and each distinct fragment is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.token_bytes = (
            _token_byte_lengths(config) if _can_split_at_words(config) else None
        )

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets of each batch. Null texts are treated as empty.

        All batches share one fragment dictionary, while the working arrays hold one batch at a time.
        """
        if self.token_bytes is None:
            encoded = (
                (self._encode_each(*text_bytes(texts)), slice(None))
                for texts in batches
            )
        else:
            fragments, text_offsets = zip(*map(_split_fragments, batches))
            merged_fragments = pa.concat_arrays(
                [batch.dictionary for batch in fragments]
            ).dictionary_encode()
            fragment_tokens = self._encode_fragments(
                *text_bytes(merged_fragments.dictionary)
            )
            dictionary_offsets = sizes_to_offsets(
                [len(batch.dictionary) for batch in fragments]
            )
            fragment_indices = (
                merged_fragments.indices[start:].take(batch.indices)
                for start, batch in zip(dictionary_offsets, fragments)
            )
            encoded = zip(map(fragment_tokens.take, fragment_indices), text_offsets)
        for token_lists, text_boundaries in encoded:
            yield token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[
                text_boundaries
            ].astype(np.int64)

    def _encode_fragments(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Concatenate word-initial fragments for tokenization, then split the ids per fragment by byte length."""
        joins_previous = _word_start_mask(data.tobytes())[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        ids = self._encode_each(data, offsets[np.append(~joins_previous, True)]).values
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _encode_each(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        texts = to_binary_array(data, offsets).cast(pa.large_string())
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for row_slice in iter_text_slices(texts, 1 << 13):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


def _can_split_at_words(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added tokens that splitting could affect."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
    )
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]

    def is_split_safe(token: dict) -> bool:
        may_be_split = set(token["content"]) & set(" \n.,;:!?") or not token[
            "content"
        ].startswith("<")
        return not (
            may_be_split or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    if (
        not is_byte_level_bpe
        or any(unsupported_options)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return False
    return all(map(is_split_safe, config["added_tokens"]))


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _byte_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking each space or newline followed by a visible character."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (
        _byte_mask(data, _IS_WHITESPACE)[:-1]
        & _byte_mask(data, _VISIBLE_START_TABLE)[1:]
    )
    return is_word_start


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded fragments of all texts in order, and the per-text offsets into them."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    is_boundary = _word_start_mask(raw)
    is_boundary[1:-1] |= (
        _byte_mask(raw, _IS_LETTER)[:-1] & _byte_mask(raw, _IS_PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, fragment_offsets).dictionary_encode(), np.searchsorted(
        fragment_offsets, offsets
    )
