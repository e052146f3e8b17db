"""Near-duplicate document clustering using SuperMinHash, LSH banding, exact verification and union-find.

1. Sketch each text map-side. Documents with identical shingle sets are deduplicated to the lowest id.
2. Documents that match in a band share an LSH bucket. Buckets with the same lowest id are merged, with that id as their
   key (`cell`). Every candidate pair therefore falls within a merged bucket, without pairs ever being enumerated.
3. Each task verifies a bucket on the full shingle sets and returns a spanning forest of its edges. A bucket too large
   for one task is hash-partitioned into blocks. Its lowest-id document is replicated to every block, which resolves a
   large cluster of near duplicates in one pass.
4. If such a bucket still spans several components, the remaining edges are found exactly. A new edge can only come from
   shingles shared across components, and their count gives an upper bound on the size of a member's match (`room`).
   This prunes members that only share a passage, heavily edited copies, and whole clusters that are only loosely similar.
5. Members whose bound is below their own size (`is_cramped`) are compared with the smaller members within that bound.
   Of the others, those outside the largest component are compared with all, one block pair at a time.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_starts,
)
from dewlake.llm.frames import (
    map_text_batches,
    materialize_with_cleanup,
    sanitize_utf8,
    with_struct_fields,
)
from dewlake.llm.superminhash import (
    band_keys,
    choose_bands,
    shingle_sets,
    compute_signatures,
)
from dewlake.operators.components import connected_components, build_edges_by_key
from dewlake.operators.groups import top_per_group
from dewlake.operators.joins import salted_lookup, union_by_name

_BASELINE_SHINGLE_COUNT = 4096
_COLUMN_BATCH_SIZE = 8192
_BROADCAST_IDS = 3_000_000
# Pruning members tightens the bounds of the others, so it is repeated. Any remaining members are compared exactly.
_PRUNING_PASSES = 3
_MEMBER_COLUMNS = ("cell", "doc_id", "n_shingles", "weight", "component")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if their sets of `shingle_words`-word
    shingles have a Jaccard similarity of at least `similarity`. LSH banding misses a pair exactly at the threshold with
    probability below `miss_rate`, and more similar pairs far less often. A block holds about `block_documents`
    documents, or fewer if they are long; this bounds task memory and does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-7
    block_documents: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("similarity and miss_rate must lie between 0 and 1")

    def sketch(self, texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, self.shingle_words)
        num_bands, band_width = choose_bands(self.similarity, self.miss_rate)
        keys = band_keys(compute_signatures(sets, num_bands * band_width), num_bands)
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        return (
            [len(hashes) for hashes in sets],
            digests,
            to_list_array(keys.ravel(), num_bands * np.arange(len(sets) + 1)),
        )

    def shingles(self, texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, self.shingle_words)
        return (
            to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets([len(hashes) for hashes in sets]),
            ),
        )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def reaches(
        self, overlap: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether `overlap / union` meets the threshold, using integer arithmetic so that ties are exact."""
        return overlap * self.ratio.denominator >= union * self.ratio.numerator

    def room(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of `size` shingles while sharing at most `overlap`."""
        return (
            F.floor(overlap * self.ratio.denominator / self.ratio.numerator)
            + overlap
            - size
        )

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Compare a block's full shingle sets and link each document to the lowest id in its connected component."""
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        sets = shingle_sets(block["text"].combine_chunks(), self.shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        overlaps = _intersection_sizes(sets)
        adjacency = (overlaps > 0) & self.reaches(
            overlaps, sizes + sizes[:, None] - overlaps
        )
        root_ids = ids[_union_find(len(ids), *adjacency.nonzero())]
        return pa.table(
            {"node": ids[ids != root_ids], "parent": root_ids[ids != root_ids]}
        )


def near_duplicate_groups(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id`, `kept` and `group_size`.

    `component_id` is the lowest id in the connected component, and that document is marked `kept`. A text shorter than
    a shingle counts as one shingle; a null or blank text has none and matches nothing. Rows with a null id are dropped.
    Rows that share an id are treated as one document, which can match on any of its texts and reports its largest set.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).filter(F.col("doc_id").isNotNull())
    sketch = map_text_batches(
        likeness.sketch, "n_shingles long, digest binary, keys array<long>"
    )
    sketches = materialize_with_cleanup(with_struct_fields(texts, sketch).drop("text"))
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    non_empty = sketches.filter(F.col("n_shingles") > 0)

    buckets = materialize_with_cleanup(_build_lsh_buckets(non_empty, sizes, likeness))
    candidates = materialize_with_cleanup(
        _join_on_doc_id(texts, buckets, "left_semi").distinct()
    )
    links = _verify(_assign_blocks(buckets), candidates, likeness)
    links = union_by_name(
        [links, *_find_cross_block_edges(buckets, links, candidates, likeness)]
    )
    groups = connected_components(
        union_by_name([links, build_edges_by_key(non_empty, "doc_id", "digest")])
    )

    component = F.coalesce("component", "doc_id")
    return sizes.join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row for the lowest `doc_id` in each group. Rows with a null id cannot be identified and are all kept."""
    duplicate_ids = (
        near_duplicate_groups(docs, likeness).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    repeated_ids = (
        rows.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    repeated_rows = _join_on_doc_id(
        rows, repeated_ids.subtract(duplicate_ids), "left_semi"
    )
    deduplicated_dfs = [
        _join_on_doc_id(rows, duplicate_ids.union(repeated_ids), "left_anti"),
        top_per_group(repeated_rows, ["doc_id"], ["row.text"], 1),
    ]
    return (
        union_by_name(deduplicated_dfs)
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _join_on_doc_id(
    df: DataFrame, ids: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join `df` to the distinct `doc_id` and `extra_cols` of `ids`. Broadcast up to three million ids, else shuffle."""
    ids = materialize_with_cleanup(ids.select("doc_id", *extra_cols).distinct())
    return df.join(
        F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc_id", how
    )


def _build_lsh_buckets(
    sketches: DataFrame, sizes: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return one row per merged bucket (`cell`) and member, with its `weight` and the bucket's number of `blocks`."""
    distinct_sets = sketches.groupBy("digest", "keys").agg(
        F.min("doc_id").alias("doc_id")
    )
    links = build_edges_by_key(
        distinct_sets.select("doc_id", F.explode("keys").alias("key")), "doc_id", "key"
    )
    members = links.select(
        F.col("parent").alias("cell"),
        F.explode(F.array("node", "parent")).alias("doc_id"),
    )
    weight = F.greatest(F.col("n_shingles") / _BASELINE_SHINGLE_COUNT, F.lit(1.0))
    weighted = materialize_with_cleanup(
        members.distinct().join(sizes, "doc_id").withColumn("weight", weight)
    )
    block_counts = weighted.groupBy("cell").agg(
        _required_block_count(F.col("weight"), likeness).alias("blocks")
    )
    return salted_lookup(weighted, block_counts, "cell", "doc_id")


def _required_block_count(weight: Column, likeness: NearDuplicateConfig) -> Column:
    return F.ceil(F.sum(weight) / likeness.block_documents)


def _assign_blocks(buckets: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members into blocks, replicating its lowest-id document to every block."""
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("cell"), all_blocks).otherwise(
        hashed_block
    )
    return buckets.select("cell", "doc_id", F.explode(blocks).alias("block"))


def _verify(
    dealt: DataFrame, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    def verify_block(block: pa.Table) -> pa.Table:
        return likeness.spanning_links(block)

    blocks = salted_lookup(dealt, texts, "doc_id", "block").groupBy("cell", "block")
    return materialize_with_cleanup(
        blocks.applyInArrow(verify_block, "node long, parent long")
    )


def _find_cross_block_edges(
    buckets: DataFrame,
    links: DataFrame,
    texts: DataFrame,
    likeness: NearDuplicateConfig,
) -> list[DataFrame]:
    """Find edges that splitting large buckets into blocks may have missed. Return an empty list if none was split."""
    split_buckets = buckets.filter(F.col("blocks") > 1)
    if split_buckets.isEmpty():
        return []
    components = connected_components(links).select(
        F.col("node").alias("doc_id"), "component"
    )
    members = split_buckets.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    members = _filter_multi_component_buckets(members, split_buckets)
    block_pair_dfs = []
    for _ in range(_PRUNING_PASSES):
        candidates = _filter_by_overlap_bound(members, texts, likeness)
        block_pair_dfs.append(
            _build_block_pairs(
                _filter_compatible_members(candidates),
                F.col("is_cramped"),
                likeness,
                mutual=False,
            )
        )
        members = _filter_multi_component_buckets(
            candidates.filter(~F.col("is_cramped")), candidates
        )
        if members.filter(F.col("strays") > likeness.block_documents).isEmpty():
            break
    block_pair_dfs.append(
        _build_block_pairs(
            members, F.col("component") != F.col("largest"), likeness, mutual=True
        )
    )
    rekeyed_dfs = (
        df.withColumn("block", F.xxhash64("block", F.lit(index)))
        for index, df in enumerate(block_pair_dfs)
    )
    return [
        _verify(materialize_with_cleanup(union_by_name(rekeyed_dfs)), texts, likeness)
    ]


def _filter_multi_component_buckets(members: DataFrame, hot_in: DataFrame) -> DataFrame:
    """Keep buckets with several components, adding the `largest` one and the member count outside it (`strays`)."""
    component_sizes = members.groupBy("cell", "component").agg(
        F.count("*").alias("members")
    )
    largest = F.max(F.struct("members", "component"))["component"].alias("largest")
    bucket_stats = component_sizes.groupBy("cell").agg(
        largest, (F.sum("members") - F.max("members")).alias("strays")
    )
    return materialize_with_cleanup(
        salted_lookup(
            members.select(*_MEMBER_COLUMNS),
            bucket_stats.filter("strays > 0"),
            "cell",
            "doc_id",
            hot_in=hot_in,
        )
    )


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Keep members that could still match another component, adding `size`, `room` and `is_cramped` (`room < size`).

    A document with several texts has no single size. Its size is set to 0, which can only widen its candidate set.
    """
    member_texts = _join_on_doc_id(texts, members, "inner", "component")
    sets = with_struct_fields(
        member_texts, map_text_batches(likeness.shingles, "keys array<long>")
    )
    shingles = sets.select("doc_id", "component", F.explode("keys").alias("key"))
    key_flags = shingles.groupBy("key").agg(
        (F.min("component") != F.max("component")).alias("is_common")
    )
    common_keys = materialize_with_cleanup(key_flags.filter("is_common").select("key"))
    overlaps = (
        salted_lookup(shingles, common_keys, "key", "doc_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )
    single_text_flags = member_texts.groupBy("doc_id").agg(
        (F.count("*") == 1).alias("has_one_text")
    )

    size = F.when(F.col("has_one_text"), F.col("n_shingles")).otherwise(0)
    member_stats = members.join(
        overlaps.join(single_text_flags, "doc_id"), "doc_id"
    ).withColumn("size", size)
    candidates = member_stats.filter(likeness.reaches(F.col("shared"), F.col("size")))
    max_match_size = likeness.room(F.col("shared"), F.col("size"))
    return materialize_with_cleanup(
        candidates.select(
            *_MEMBER_COLUMNS,
            "size",
            max_match_size.alias("room"),
            (max_match_size < F.col("size")).alias("is_cramped"),
        )
    )


def _filter_compatible_members(members: DataFrame) -> DataFrame:
    """Keep members whose size bounds allow a match with the opposite `is_cramped` flag. Two flagged ones never match."""
    opposite_side = members.groupBy("cell", (~F.col("is_cramped")).alias("is_cramped"))
    size_bounds = opposite_side.agg(
        F.min("size").alias("least_size"), F.max("room").alias("most_room")
    )
    with_bounds = salted_lookup(members, size_bounds, ["cell", "is_cramped"], "doc_id")
    return materialize_with_cleanup(
        with_bounds.filter(
            (F.col("least_size") <= F.col("room"))
            & (F.col("size") <= F.col("most_room"))
        )
    )


def _build_block_pairs(
    members: DataFrame, is_probe: Column, likeness: NearDuplicateConfig, mutual: bool
) -> DataFrame:
    """Pair each probe block in a bucket with every non-probe block, and also with every probe block if `mutual`."""
    block_counts = members.groupBy("cell").agg(
        _required_block_count(F.when(is_probe, F.col("weight")), likeness).alias(
            "stray_blocks"
        ),
        _required_block_count(F.when(~is_probe, F.col("weight")), likeness).alias(
            "main_blocks"
        ),
    )
    num_probe = F.col("stray_blocks")
    num_main = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    own_block = F.when(is_probe, F.pmod(doc_hash, num_probe)).otherwise(
        num_probe + F.pmod(doc_hash, num_main)
    )
    probe_targets = F.sequence(
        F.lit(0) if mutual else num_probe, num_probe + num_main - 1
    )
    other_blocks = F.when(is_probe, probe_targets).otherwise(
        F.sequence(F.lit(0), num_probe - 1)
    )
    paired = salted_lookup(members, block_counts.dropna(), "cell", "doc_id").withColumn(
        "other", F.explode(other_blocks)
    )
    pair_id = F.least(own_block, "other") * (num_probe + num_main) + F.greatest(
        own_block, "other"
    )
    return paired.select("cell", "doc_id", pair_id.alias("block"))


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, as the incidence matrix times its transpose."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(shingles))
    rows = sizes_to_segment_ids([len(hashes) for hashes in sets])[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        columns = sizes_to_segment_ids(doc_freqs[start : start + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[rows[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's lowest connected node over the `left`-`right` edges, by vectorized union and path compression."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
