"""A large string set stored as sorted arrays of 64-bit xxHash digests in memory-mapped files.

Each shard file contains the shard ID and entry count, the sorted digests, the string offsets, one flag per string, and
the string data. Workers on the same machine share the mapped pages, and a lookup touches only a few of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.llm.arrays import text_bytes
from dewlake.sources import files
from dewlake.sources.scratch import new_folder

NOT_FOUND = -1

# Must match the seed of Spark's `xxhash64`, which hashes the stored strings.
_SEED = 42
_BYTES_PER_ENTRY = 17


class Shard:
    def __init__(self, path: str) -> None:
        buffer = np.memmap(path, np.uint8, "r").view(np.ndarray)
        self.number, num_entries = buffer[:16].view("<i8").tolist()
        digests, offsets, self.flags, self.strings = np.split(
            buffer[16:], np.cumsum([8 * num_entries, 8 * num_entries + 8, num_entries])
        )
        self.digests = digests.view("<i8")
        self.bounds = offsets.view("<i8")

    @staticmethod
    def pack(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by([("digest", "ascending"), ("key", "ascending")])
        key_bytes, offsets = text_bytes(entries["key"].combine_chunks())
        header_and_index = np.concatenate(
            [
                [entries["shard"][0].as_py(), len(entries)],
                entries["digest"].to_numpy(),
                offsets,
            ]
        )
        sections = (
            header_and_index.astype("<i8"),
            entries["flag"].to_numpy().astype(np.uint8),
            key_bytes,
        )
        return pa.table(
            {"content": [b"".join(section.tobytes() for section in sections)]}
        )

    def look_up(self, digests: np.ndarray, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's flag or `NOT_FOUND`. Binary-search the digests, then compare keys to resolve collisions."""
        starts, ends = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        flags = np.full(len(keys), NOT_FOUND)
        for key_idx in np.flatnonzero(starts < ends):
            for entry_idx in range(starts[key_idx], ends[key_idx]):
                if (
                    self.strings[
                        self.bounds[entry_idx] : self.bounds[entry_idx + 1]
                    ].tobytes()
                    == keys[key_idx]
                ):
                    flags[key_idx] = self.flags[entry_idx]
        return flags


@dataclass(frozen=True)
class DigestArray:
    """A serializable handle to the shard files that Spark has distributed to the executors."""

    file_names: list[str]
    shards: int
    digest_bits: int

    def look_up(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the flag stored for each key, or `NOT_FOUND`."""
        hashes = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in keys], np.uint64
        )
        digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        flags = np.full(len(keys), NOT_FOUND)
        shard_ids = digests % self.shards
        for shard in (Shard(SparkFiles.get(name)) for name in self.file_names):
            key_indices = np.flatnonzero(shard_ids == shard.number)
            flags[key_indices] = shard.look_up(
                digests[key_indices], [keys[i] for i in key_indices]
            )
        return flags


def build_digest_array(
    entries: DataFrame,
    max_bytes: int = 16 << 30,
    shard_bytes: int = 32 << 20,
    digest_bits: int = 64,
) -> DigestArray:
    """Write each distinct `key` and its `flag` (0 to 255) to shard files and distribute them to every executor.

    Tasks write shards of about `shard_bytes` to the shared folder, where newly added executors can also fetch them.
    Shards use disk rather than heap on each machine; a ValueError is raised if they would exceed `max_bytes` in total.
    Lowering `digest_bits` causes more hash collisions but does not affect lookup results.
    """
    spark = entries.sparkSession
    total_bytes = (
        entries.agg(F.sum(F.octet_length("key") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"the entries need {total_bytes} bytes on every executor, and max_bytes is {max_bytes}"
        )
    if not total_bytes:
        return DigestArray([], 1, digest_bits)
    num_shards = math.ceil(total_bytes / shard_bytes)
    folder = new_folder(spark)
    digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits)
    hashed_df = entries.select(
        "key",
        "flag",
        digest.alias("digest"),
        F.pmod(digest, F.lit(num_shards)).alias("shard"),
    )
    packed_df = hashed_df.groupBy("shard").applyInArrow(Shard.pack, "content binary")
    # The text writer copies bytes verbatim, so it can commit one binary file per row on any file system.
    writer = (
        packed_df.select(F.col("content").cast("string"))
        .write.mode("append")
        .option("maxRecordsPerFile", 1)
    )
    writer.text(folder, compression="none")
    part_files = [path.name for path in files.glob_paths(spark, folder, "part-*")]
    shard_files = [
        name for name in part_files if files.get_size_bytes(spark, f"{folder}/{name}")
    ]
    for name in shard_files:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{folder}/{name}"))
    return DigestArray(shard_files, num_shards, digest_bits)
