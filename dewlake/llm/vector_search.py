"""Approximate nearest neighbour search under Euclidean distance, using multi-index hashing of learned binary codes.

Each vector is encoded once and assigned to the *cell* of the pivot nearest to its code. A query is routed only to cells
that can contain a code within its Hamming radius; this pruning is lossless. Each cell is hash-partitioned by id into
bounded shards, so duplicate vectors cannot cause skew, and its queries into blocks. For each shard-block pair,
pigeonhole probing retrieves every code within the radius, and only the top `k` rows by exact distance are shuffled.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    text_bytes,
)
from dewlake.llm.frames import materialize_with_cleanup, with_struct_fields
from dewlake.llm.learning import bounded_sample
from dewlake.llm.multi_index import (
    Cells,
    MultiIndex,
    Quantiser,
    hamming_distances,
    fit_pivots,
    pivot_distances,
)
from dewlake.operators.groups import top_per_group

_CALIBRATION_QUERIES = 400
_ROUTING_BATCH_SIZE = 1024
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HashModel:
    """A fitted quantiser and the Hamming `radius` that achieved `sample_recall` on the training sample."""

    quantiser: Quantiser
    radius: int
    sample_recall: float
    sample_codes: np.ndarray

    def search_shard(self, shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
        """Return each query's top `k` rows in a shard. In its home cell, the radius expands to cover `k` other rows."""
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(query_block):
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            vectors = _embeddings_to_matrix(shard["embedding"])
            index = MultiIndex(_deserialize_codes(shard))
            query_columns = (
                query_block["vec_id"].to_numpy(),
                _embeddings_to_matrix(query_block["embedding"]),
                _deserialize_codes(query_block),
                query_block["home"].to_pylist(),
            )
            for query_id, query, code, is_home in zip(*query_columns):
                radius = self.radius
                min_candidates = min(k + 1, len(ids)) if is_home else 0
                while len(candidates := index.within(code, radius)) < min_candidates:
                    radius += len(code)
                top_rows, distances = _exact_top_k(
                    vectors, candidates[ids[candidates] != query_id], query, k
                )
                results.append(
                    (np.full(len(top_rows), query_id), ids[top_rows], distances)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows`, each with its `code` and `cell`, reusable across searches."""

    rows: DataFrame
    model: HashModel
    cells: Cells
    block_rows: int

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours; see `nearest_neighbours`."""
        model = self.model
        probes_df = self.visits(queries, k)

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return model.search_shard(shard, query_block, k)

        def count_buckets(cell_sizes: np.ndarray) -> Column:
            return F.lit([math.ceil(size / self.block_rows) for size in cell_sizes])[
                F.col("cell")
            ]

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64("vec_id"), bucket_counts[salt_col])
            replica_ids = F.sequence(F.lit(0), bucket_counts[replica_col] - 1)
            return (
                df.filter(bucket_counts[replica_col] > 0)
                .withColumn(salt_col, salt.cast("int"))
                .withColumn(replica_col, F.explode(replica_ids))
            )

        (query_counts,) = _aggregate_by_cell(
            probes_df, len(self.cells.pivots), F.count("*")
        )
        bucket_counts = {
            "shard": count_buckets(self.cells.sizes),
            "block": count_buckets(query_counts),
        }
        cogroup_keys = ("cell", "shard", "block")
        shards_df = salt_and_replicate(self.rows, "shard", "block")
        blocks_df = salt_and_replicate(probes_df, "block", "shard")
        candidates_df = (
            shards_df.groupBy(*cogroup_keys)
            .cogroup(blocks_df.groupBy(*cogroup_keys))
            .applyInArrow(search_shard, _RESULT_SCHEMA)
        )
        top_k_df = top_per_group(candidates_df, ["query_id"], ["score", "vec_id"], k)
        return top_k_df.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of `search`. The ground truth is an exhaustive search with a radius of all bits."""
        exact_df = replace(
            self, model=replace(self.model, radius=self.model.quantiser.bits)
        ).search(queries, k)
        joined_df = exact_df.select("query_id", "vec_id").join(
            self.search(queries, k), ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(
            F.coalesce(F.avg(F.col("rank").isNotNull().cast("int")), F.lit(1.0))
        ).first()[0]

    def visits(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return one row per query and `cell` to probe, with `home` flagging the query's home cell."""
        cells, model = self.cells, self.model

        def route_batch(embeddings: pa.Array) -> pa.Array:
            codes = model.quantiser.encode(_embeddings_to_matrix(embeddings))
            is_probed, is_home = cells.route(codes, model.radius, k + 1)
            probes = pa.StructArray.from_arrays(
                [is_probed.nonzero()[1], is_home[is_probed]], ["cell", "home"]
            )
            fields = {
                "code": _serialize_codes(codes),
                "stops": to_list_array(probes, sizes_to_offsets(is_probed.sum(axis=1))),
            }
            return pa.record_batch(fields).to_struct_array()

        @F.arrow_udf("code binary, stops array<struct<cell: long, home: boolean>>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            batch_starts = range(0, len(embeddings), _ROUTING_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    route_batch(embeddings.slice(start, _ROUTING_BATCH_SIZE))
                    for start in batch_starts
                ]
            )

        routed_df = materialize_with_cleanup(
            with_struct_fields(
                _deduplicate_vectors(queries, model), route_queries("embedding")
            )
        )
        return routed_df.select("vec_id", "embedding", "code", F.inline("stops"))


def fit_hash_model(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    bits: int = 128,
    sample_rows: int = 8192,
    seed: int = 0,
) -> HashModel:
    """Learn `bits`-bit codes from at most `sample_rows` valid vectors, and calibrate the search radius.

    The radius is the smallest that achieves `recall` against the sample's brute-force `k` nearest neighbours. A larger
    table has closer neighbours, so its recall is no worse. The model uses the most common embedding dimension.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension = (
        valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    sample_table = bounded_sample(
        valid_df.filter(F.size("embedding") == dimension), sample_rows, "vec_id"
    ).toArrow()
    sample = (
        np.unique(_embeddings_to_matrix(sample_table["embedding"]), axis=0)
        if len(sample_table)
        else np.zeros((1, dimension))
    )
    quantiser = Quantiser.learn(sample, bits, seed)
    codes = quantiser.encode(sample)
    row_indices = np.arange(len(sample))
    if len(sample) <= k + 1:
        return HashModel(quantiser, bits, 1.0, codes)
    calibration_rows = np.random.default_rng(seed).permutation(len(sample))[
        :_CALIBRATION_QUERIES
    ]
    distances = [
        hamming_distances(
            codes[
                _exact_top_k(sample, row_indices[row_indices != row], sample[row], k)[0]
            ],
            codes[row],
        )
        for row in calibration_rows
    ]
    radius = int(np.quantile(distances, recall, method="higher"))
    return HashModel(
        quantiser, radius, float(np.mean(np.array(distances) <= radius)), codes
    )


def build_index(
    vectors: DataFrame,
    model: HashModel,
    block_rows: int = 16_384,
    max_cells: int = 1024,
) -> VectorIndex:
    """Encode and materialize all valid vectors, using one cell per `block_rows` rows, capped at `max_cells` cells."""
    pivots = fit_pivots(
        model.sample_codes, min(math.ceil(vectors.count() / block_rows), max_cells)
    )
    quantiser = model.quantiser

    @F.arrow_udf("code binary, cell long, gap int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        codes = quantiser.encode(_embeddings_to_matrix(embeddings))
        distances = pivot_distances(codes, pivots)
        fields = {
            "code": _serialize_codes(codes),
            "cell": distances.argmin(axis=1),
            "gap": distances.min(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    indexed_df = materialize_with_cleanup(
        with_struct_fields(
            _deduplicate_vectors(vectors, model), assign_cells("embedding")
        )
    )
    cells = Cells(
        pivots, *_aggregate_by_cell(indexed_df, len(pivots), F.count("*"), F.max("gap"))
    )
    return VectorIndex(indexed_df.drop("gap"), model, cells, block_rows)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    model: HashModel,
    k: int = 10,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score` (exact distance).

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id and gets all rows if there are
    fewer than `k`; ties go to the lower id. Rows are dropped if the id is null, or if the vector is null, zero, of the
    wrong dimension or has a null or non-finite component. Duplicate ids keep the lexicographically smallest vector.
    Each task holds about `block_rows` vectors and as many queries.
    """
    return build_index(vectors, model, block_rows).search(queries, k)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    model: HashModel,
    k: int = 10,
    block_rows: int = 16_384,
) -> float:
    """Return the recall@k of `nearest_neighbours` against a brute-force search."""
    return build_index(vectors, model, block_rows).recall(queries, k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    return (
        df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding").dropna()
    )


def _deduplicate_vectors(df: DataFrame, model: HashModel) -> DataFrame:
    valid_df = _filter_valid_vectors(df).filter(
        F.size("embedding") == len(model.quantiser.centre)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _aggregate_by_cell(
    df: DataFrame, num_cells: int, *aggregates: Column
) -> np.ndarray:
    """Return a matrix with one row per aggregate and one column per cell. Empty cells are 0."""
    values = np.zeros((len(aggregates), num_cells), np.int64)
    for cell, *cell_values in df.groupBy("cell").agg(*aggregates).collect():
        values[:, cell] = cell_values
    return values


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def _serialize_codes(codes: np.ndarray) -> pa.Array:
    return to_binary_array(
        codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
    ).cast(pa.binary())


def _deserialize_codes(table: pa.Table) -> np.ndarray:
    return (
        text_bytes(table["code"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(table), -1)
    )


def _exact_top_k(
    vectors: np.ndarray, candidate_rows: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` candidates nearest to `query` and their distances. `candidate_rows` must be sorted ascending."""
    differences = vectors.take(candidate_rows, axis=0)
    differences -= query
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    top_indices = np.argsort(distances, kind="stable")[:k]
    return candidate_rows[top_indices], distances[top_indices]
