"""Approximate nearest neighbour search by inner product, merging results from per-shard HNSW graphs.

Vectors are hash-partitioned by id, so dense regions are spread evenly across shards. Each query
block is sent to every shard, so search cost scales with the number of queries times shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pendopo.llm.arrays import offsets_from_lengths, row_indices
from pendopo.llm.hnsw import NO_LINK, Graph
from pendopo.llm.steps import group_by_partition_id
from pendopo.sources.scratch import materialize

_SHARD_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, vec_ids array<long>,"
    " id_bounds array<long>, layer_sizes array<int>, links array<int>"
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index, stored one graph per row in a DataFrame that can be saved and loaded.

    Identical vectors in a shard share one node. `id_bounds` holds each node's offsets in `vec_ids`.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        degree: int = 48,
        candidates: int = 64,
    ) -> "VectorIndex":
        """Build an index over `embeddings` (`vec_id`, `embedding`); other columns are ignored.

        Rows are skipped if their id is null, or their vector is null, zero, or contains a null or
        non-finite component. Each vector dimensionality gets separate graphs.
        """
        vectors_df, num_shards = _partition_vectors(embeddings, "shard", shard_rows)
        graphs_df = group_by_partition_id(vectors_df, "shard", num_shards).applyInArrow(
            lambda table: _build_shard(table, degree, candidates), _SHARD_SCHEMA
        )
        return cls(materialize(graphs_df))

    def search(
        self, queries: DataFrame, k: int = 20, beam: int = 128, block_rows: int = 4096
    ) -> DataFrame:
        """Find the top `k` neighbours of each query (`vec_id`, `embedding`), excluding its own id.

        Returns `query_id`, `rank`, `vec_id` and `score`, the inner product of the original vectors
        in double precision. Ties are broken by ascending id. Queries are filtered like indexed rows
        and only match vectors of the same dimensionality. Duplicate id pairs are deduplicated,
        keeping the highest score. The result is empty if there are no queries or candidates.
        """
        queries_df, num_blocks = _partition_vectors(queries, "block", block_rows)
        num_shards = (self.shards.agg(F.max("shard")).first()[0] or 0) + 1
        cogroup_key = (col("shard") * num_blocks + col("block")).cast("int")
        grouped_graphs, grouped_queries = (
            group_by_partition_id(
                df.withColumn("visit", cogroup_key), "visit", num_shards * num_blocks
            )
            for df in (
                self.shards.withColumn("block", _explode_range(num_blocks)),
                queries_df.withColumn("shard", _explode_range(num_shards)),
            )
        )
        matches_df = grouped_graphs.cogroup(grouped_queries).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, max(beam, k + 1)),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            matches_df.groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _partition_vectors(
    embeddings: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a hash partition id column, and the number of partitions."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )
    num_partitions = max(math.ceil(valid_df.count() / rows_per_partition), 1)
    return (
        valid_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _filter_by_dimensions(table: pa.Table, dimensions: pa.Scalar) -> pa.Table:
    return table.filter(pc.equal(table["dimensions"], dimensions))


def _build_shard(table: pa.Table, degree: int, candidates: int) -> pa.Table:
    groups = (
        _filter_by_dimensions(table, dimensions)
        for dimensions in table["dimensions"].unique()
    )
    return pa.concat_tables(_build_graph(group, degree, candidates) for group in groups)


def _build_graph(table: pa.Table, degree: int, candidates: int) -> pa.Table:
    vectors, nodes = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes]
    nodes, vec_ids = np.unique(np.column_stack([nodes, table["vec_id"]]), axis=0).T
    arrays = {
        "vectors": vectors.ravel(),
        "vec_ids": vec_ids,
        "id_bounds": offsets_from_lengths(np.bincount(nodes)),
        **Graph.build(vectors, degree, candidates)._asdict(),
    }
    keys = {name: table[name][:1] for name in ("dimensions", "shard")}
    return pa.table(
        keys | {name: pa.array([values]) for name, values in arrays.items()}
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    result_batches = [
        batch
        for row_idx, dimensions in enumerate(shard["dimensions"])
        for batch in _search_top_k(
            shard.slice(row_idx, 1), _filter_by_dimensions(block, dimensions), k, beam
        )
    ]
    return pa.Table.from_batches(result_batches, schema)


def _search_top_k(
    shard: pa.Table, block: pa.Table, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Search the graph, rerank the candidates by exact score, and yield the top `k` per query."""
    flat_vectors, vec_ids, id_bounds, *graph_fields = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "vec_ids", "id_bounds", *Graph._fields)
    )
    vectors = flat_vectors.reshape(len(id_bounds) - 1, -1)
    vectors_by_dim = np.ascontiguousarray(vectors.T)
    for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries, query_ids = _to_matrix(batch), batch["vec_id"].to_numpy()
        candidates = Graph(*graph_fields).search(vectors, queries, beam)
        query_idx, nodes = (
            np.nonzero(candidates != NO_LINK)[0],
            candidates[candidates != NO_LINK],
        )
        scores = sum(q[query_idx] * v[nodes] for q, v in zip(queries.T, vectors_by_dim))

        # Only the k + 1 smallest ids per node are needed; the extra one allows for a self-match.
        offsets = offsets_from_lengths(np.minimum(np.diff(id_bounds)[nodes], k + 1))
        match_idx = row_indices(offsets)
        ids = vec_ids[
            id_bounds[nodes[match_idx]] + np.arange(len(match_idx)) - offsets[match_idx]
        ]
        not_self = ids != query_ids[query_idx[match_idx]]
        query_idx, scores, ids = (
            query_idx[match_idx[not_self]],
            scores[match_idx[not_self]],
            ids[not_self],
        )
        top_idx = np.lexsort((ids, -scores, query_idx))
        top_idx = top_idx[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_idx]],
                "vec_id": ids[top_idx],
                "score": scores[top_idx],
            }
        )
