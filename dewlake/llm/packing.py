"""Pack tokenized documents into training sequences with balanced compute cost.

With attention restricted to each chunk, a chunk of n tokens costs `n + n * n / attention_span`: linear in the dense
layers and quadratic in attention. Documents are split map-side into chunks of at most one sequence, then
hash-partitioned into groups of a few thousand sequences, which mixes sources and bounds task memory. Each group starts
with the fewest sequences that can hold it, then assigns chunks in descending cost order to the lowest-cost sequence
with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    text_bytes,
    iter_text_slices,
)
from dewlake.llm.frames import sanitize_utf8
from dewlake.llm.memory import release_memory
from dewlake.llm.tokens import Encoder

_CHUNK_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Packer:
    """Bin-pack chunks into sequences of `capacity` tokens. `attention_span` is the chunk length at which attention
    costs as much as everything else, about twelve times the model width. A chunk that fits in no sequence is split to
    fill the largest gap if that gap holds at least `min_cut` tokens; otherwise it starts a new sequence.
    """

    capacity: int = 1024
    attention_span: float = 12 * 768
    min_cut: int = 16

    def cost(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        return num_tokens + num_tokens * num_tokens / self.attention_span

    def assign(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign chunks to sequences. Return `(chunk, offset in chunk, length, sequence, offset in sequence)` tuples."""
        pending = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
        heapq.heapify(pending)
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        # Two heaps: sequences that fit the current chunk, lowest cost first, and the rest, most free capacity first.
        available = [(0.0, sequence_id, 0) for sequence_id in range(num_sequences)]
        deferred = []
        placements = []
        while pending:
            neg_length, chunk_idx, chunk_offset = heapq.heappop(pending)
            length = -neg_length
            while deferred and deferred[0][0] + length <= self.capacity:
                used, sequence_id, cost = heapq.heappop(deferred)
                heapq.heappush(available, (cost, sequence_id, used))
            if available:
                cost, sequence_id, used = heapq.heappop(available)
            elif self.capacity - deferred[0][0] >= max(self.min_cut, 1):
                used, sequence_id, cost = heapq.heappop(deferred)
                gap = self.capacity - used
                heapq.heappush(pending, (gap - length, chunk_idx, chunk_offset + gap))
                length = gap
            else:
                cost, sequence_id, used, num_sequences = (
                    0.0,
                    num_sequences,
                    0,
                    num_sequences + 1,
                )
            placements.append((chunk_idx, chunk_offset, length, sequence_id, used))
            heapq.heappush(
                deferred, (used + length, sequence_id, cost + self.cost(length))
            )
        return placements

    def cut(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Split documents, delimited in `token_ids` by `offsets`, into chunks of at most `capacity` tokens."""
        sizes = np.diff(offsets)
        chunk_counts = -(-sizes // self.capacity)
        doc_idx = sizes_to_segment_ids(chunk_counts)
        starts = self.capacity * concat_ranges(0, chunk_counts)
        lengths = np.minimum(sizes[doc_idx] - starts, self.capacity)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "doc_tokens": sizes[doc_idx],
            "start": starts,
            "length": lengths,
        }
        return pa.record_batch(
            columns
            | {
                "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)).cast(
                    pa.binary()
                )
            }
        )

    def pack(self, chunks: pa.Table, first_sequence_id: int) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        chunk_idx, chunk_offsets, lengths, sequence_ids, offsets = np.array(
            sorted(self.assign(chunks["length"].to_pylist()))
        ).T
        token_ids = text_bytes(chunks["ids"].combine_chunks())[0].view(_TOKEN_ID_DTYPE)
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk_idx),
                "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
                "start": chunks["start"].to_numpy()[chunk_idx] + chunk_offsets,
                "length": lengths,
                "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)).cast(
                    pa.binary()
                ),
                "sequence_id": first_sequence_id + sequence_ids,
                "offset": offsets,
                "cost": self.cost(lengths),
            }
        )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    packer: Packer = Packer(),
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Every token belongs to exactly one chunk.

    Each document is encoded with the `tokenizers` file at `vocabulary_path` and terminated with `end_id`; null text is
    treated as empty. A chunk has its document's `doc_id` and `doc_tokens`, its `start` in that document, its `length`,
    its token `ids` as little-endian 32-bit integers and its `cost`. It is placed at `offset` in `sequence_id`; offsets
    are contiguous, but sequence ids are not. Each group covers about `group_bytes` of text. All rows are packed,
    including duplicates and rows with a null id."""
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            release_memory()
            sub_batches = [batch[rows] for rows in iter_text_slices(batch["text"])]
            for sub_batch, (token_ids, offsets) in zip(
                sub_batches,
                encoder.encode([sub_batch["text"] for sub_batch in sub_batches]),
            ):
                terminated_ids = np.insert(
                    token_ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id
                )
                yield packer.cut(
                    sub_batch["doc_id"],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                )
        del encoder
        release_memory()

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for chunks in _split_group(batches, 8 * group_bytes):
            packed = packer.pack(chunks, next_sequence_id)
            next_sequence_id = packed["sequence_id"].to_numpy().max() + 1
            yield from packed.to_batches()

    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    group_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids"),
        F.lit(math.ceil(total_bytes / group_bytes)),
    )
    chunks = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).mapInArrow(tokenize, _CHUNK_SCHEMA)
    groups = chunks.withColumn("group", group_id).groupBy("group")
    return groups.applyInArrow(
        pack_group, f"{_CHUNK_SCHEMA}, sequence_id long, offset long, cost double"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids`, its `cost`, and its chunks' `doc_ids` and `lengths`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    sequences = chunks.groupBy("sequence_id").agg(parts, F.sum("cost").alias("cost"))
    columns = {
        "ids": token_ids,
        "doc_ids": F.col("parts.doc_id"),
        "lengths": F.col("parts.length"),
    }
    return sequences.withColumns(columns).drop("parts")


def _split_group(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a group as one table, or as several if skew from a heavily duplicated row pushes it past `max_bytes`."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffered)
