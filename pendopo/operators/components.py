"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and picks a root for each.
Nodes that aren't a root in any task are dropped, and roots that share a node are linked for the
next iteration. The graph thus shrinks geometrically regardless of its diameter, and the edges of a
high-degree node are distributed across tasks like any others.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from pendopo.operators.joins import lookup_join
from pendopo.shipping import register_module_by_value
from pendopo.sources.scratch import keeping_only_its_result, materialize

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


@keeping_only_its_result
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component`.

    A component is identified by one of its member nodes.
    """
    parent_maps = []
    while True:
        roots = materialize(_local_roots(edges, len(parent_maps), edges_per_task))
        rank = struct(xxhash64("root", lit(len(parent_maps))), "root")
        parents = roots.groupBy("node").agg(min_by("root", rank).alias("component"))
        parent_maps.append(parents)
        edges = materialize(
            lookup_join(roots, parents, ["node"], "inner")
            .filter(col("root") != col("component"))
            .select(col("component").alias("src"), col("root").alias("dst"))
            .distinct()
        )
        num_tasks = math.ceil(edges.count() / edges_per_task)
        if num_tasks <= 1:
            break
        edges = edges.repartitionByRange(
            2 * num_tasks, "src", "dst"
        ).sortWithinPartitions("src")

    # The remaining edges were just counted and fit in one task, so its local roots are final.
    labels = _local_roots(edges.coalesce(1), len(parent_maps), edges_per_task).toDF(
        "node", "component"
    )
    for parents in reversed(parent_maps):
        relabelled = lookup_join(
            parents, labels.toDF("component", "final"), ["component"]
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    labelled = lookup_join(nodes, connected_components(edges), ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def with_first_member(members: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each component's `size`, and its minimum `order_cols` tuple as the struct `first`."""
    summary = members.groupBy("component").agg(
        F.min(struct(*order_cols)).alias("first"), count("*").alias("size")
    )
    return lookup_join(members, summary, ["component"])


def _local_roots(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Map each node to the roots of its task-local components.

    All tasks rank candidate roots by the same hash, which is reseeded in each iteration.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    ranks = [
        xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    return edges.select("src", "dst", *ranks).mapInArrow(
        partial(_contract_in_chunks, size=edges_per_task),
        f"node {node_type}, root {node_type}",
    )


def _contract_in_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Contract about `size` edges at a time, so memory use doesn't depend on partition size."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= size:
            yield from _contract_edges(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield from _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, using vectorized union-find."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(rank)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(rank))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.table({"node": nodes, "root": nodes.take(root)}).to_batches(
        max_chunksize=65_536
    )
