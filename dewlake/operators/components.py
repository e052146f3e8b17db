"""Connected components by star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): every step redirects edges towards
lower nodes while preserving connectivity, until each component is a star around its lowest node. A chain shrinks
by a constant factor per step. Their small-star step is strengthened here: each task contracts its edges a million at a
time, which subsumes that step and resolves the components that lie within such a chunk in one pass.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.operators.joins import MAX_HOT_KEYS, salted_lookup, union_by_name
from dewlake.sources.scratch import RollingCheckpoint, materialize


def build_edges_by_key(df: DataFrame, node_col: str, *keys: str) -> DataFrame:
    """Connect all nodes with equal `keys` by an edge from each `node` to the group's lowest node, its `parent`.

    A key shared by n nodes therefore produces O(n) edges instead of O(n^2). Rows with a null in any key are skipped.
    """
    members = df.select(F.col(node_col).alias("node"), *keys).dropna()
    key_stats = members.groupBy(*keys).agg(
        F.min("node").alias("parent"),
        F.max("node").alias("last"),
        F.count("*").alias("members"),
    )
    shared_keys = materialize(key_stats.filter(F.col("parent") != F.col("last")))
    hot_keys = shared_keys.orderBy(F.desc("members")).limit(MAX_HOT_KEYS)
    edges = salted_lookup(
        members, shared_keys.select(*keys, "parent"), keys, "node", hot_in=hot_keys
    )
    return edges.filter(F.col("node") != F.col("parent")).select("node", "parent")


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return each `node` of `edges` with its `component`, identified by its lowest node, and that component's `size`.

    Every edge must point from a `node` to a lower `parent`, as those from `build_edges_by_key` do. A task holds about
    `chunk_edges` edges in memory, regardless of partition size.
    """
    checkpoint = RollingCheckpoint()
    edges = checkpoint.advance(edges.select("node", "parent"))
    coalesced = edges.coalesce(edges.count() // chunk_edges + 1)
    stars = checkpoint.advance(_contract_edges(coalesced, chunk_edges))
    while not _is_forest_of_stars(stars):
        # Contracting first leaves at most one edge per node and chunk, so a high-degree node cannot skew the shuffle.
        contracted = _contract_edges(_large_star(stars), chunk_edges)
        stars = checkpoint.advance(
            _contract_edges(
                contracted.repartition("node").sortWithinPartitions("node"), chunk_edges
            )
        )
    sizes = stars.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    members = union_by_name(
        [
            salted_lookup(stars, sizes, "parent", "node"),
            sizes.withColumn("node", F.col("parent")),
        ]
    )
    return members.select("node", F.col("parent").alias("component"), "size")


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: point every edge at its parent's lowest parent."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_lookup(edges, grandparents, "parent", "node", how="left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("role") == "node").alias("parents"),
        F.count("*").alias("edges"),
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()


def _contract_edges(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Replace each chunk of a partition's edges with stars that connect the same nodes."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ).sort()
        endpoints = [
            pc.index_in(table[name], node_ids).to_numpy() for name in ("node", "parent")
        ]
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            left = root[endpoints[0]]
            right = root[endpoints[1]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            [node_ids.take(children), node_ids.take(root[children])],
            schema=table.schema,
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                # The highest node may have more edges in later batches, so carry its edge over to the next chunk.
                stars = contract_chunk(chunk)
                yield stars[:-1]
                chunk = [stars[-1:]]
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema)
