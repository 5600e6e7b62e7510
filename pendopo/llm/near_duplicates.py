"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

1. Weight shingles by their corpus-wide document frequency. Filter out texts with too much weight in
   unique shingles to reach the threshold with any other text. This removes most texts.
2. Compute a MinHash signature for each distinct remaining text and band it into LSH buckets.
3. Select each bucket's best-connected member as its hub. Buckets with the same hub form a hub
   group, so a set of similar texts is shuffled roughly once rather than once per band.
4. Within each hub group, compare texts that share a bucket by exact weighted Jaccard similarity,
   and emit only the edges needed to connect them. Oversized groups are split into chunks, with the
   hub replicated to each. Texts still disconnected from the hub are then compared against all other
   chunks, so chunking loses no connections.

Texts are tokenized on whitespace and lowercased. A text shorter than the shingle size becomes a
single shingle, so null, empty and blank texts form one cluster. Texts are never truncated, other
columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pendopo.llm.arrays import pack_binary_rows, row_sums, take_rows
from pendopo.llm.counting import BLOCK_BYTES, apply_with_counts
from pendopo.llm.steps import group_without_coalescing
from pendopo.llm.texts import select_ids_and_texts, sanitize_text
from pendopo.llm.weighted_minhash import (
    PROFILE_DTYPE,
    Profiles,
    Shingles,
    band_keys,
    inverse_document_frequency,
    term_frequency,
    minhash_signature,
)
from pendopo.operators.components import with_component
from pendopo.operators.joins import lookup_join
from pendopo.operators.projection import unique_column_name
from pendopo.sources.scratch import keeping_only_its_result, materialize

# Per-text overhead added to the profile size. This bounds the number of texts in a chunk.
_BYTES_PER_TEXT = 4096


@dataclass(frozen=True)
class DedupConfig:
    """Texts are linked if the weighted Jaccard similarity of their shingles reaches `threshold`.

    With the default bands, the false negative rate at the 0.8 threshold is three in a million.
    `chunk_bytes` and `block_bytes` control task size and don't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 4
    chunk_bytes: int = 8 << 20
    block_bytes: int = BLOCK_BYTES


def classify_duplicates(
    documents: DataFrame, settings: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return the `class_id` and `class_size` for each row of `documents` (`doc_id`, `text`).

    A cluster is a connected component of similar texts, identified by its minimum `doc_id`. Rows
    with null or duplicate IDs are all returned and counted; a cluster containing only null IDs has
    a null `class_id`.
    """
    members_df = _assign_components(documents, settings)
    clusters_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup_join(members_df, clusters_df, ["component"]).select(
        "doc_id", "class_id", "class_size"
    )


def without_duplicates(
    documents: DataFrame, settings: DedupConfig = DedupConfig()
) -> DataFrame:
    """Keep one row per cluster, with all columns, choosing the lowest `doc_id` (nulls last)."""
    key_col = unique_column_name(documents, "row")
    sort_key = struct(col("doc_id").isNull(), "doc_id", "node")
    canonical_df = (
        _assign_components(documents, settings)
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    canonical_keys_df = canonical_df.select(
        _row_key(col("first.doc_id"), col("first.node")).alias(key_col)
    )
    keyed_df = documents.withColumn(key_col, _row_key(col("doc_id"), _text_node_id()))
    return (
        keyed_df.join(canonical_keys_df, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@keeping_only_its_result
def _assign_components(documents: DataFrame, settings: DedupConfig) -> DataFrame:
    """Return each row's `doc_id`, text hash (`node`) and connected `component`."""
    texts_df = select_ids_and_texts(documents, _text_node_id().alias("node"))
    doc_nodes_df = materialize(texts_df.drop("text"))
    edges_df = _find_duplicate_edges(
        _build_bucketed_profiles(texts_df, doc_nodes_df, settings), settings
    )
    members_df = with_component(doc_nodes_df, edges_df)
    _clean_up_shuffle_files(members_df)
    return members_df


def _clean_up_shuffle_files(df: DataFrame) -> None:
    """Trigger a JVM GC. Spark only deletes shuffle files after one, which may be 30 minutes away."""
    df.sparkSession._jvm.System.gc()


def _build_bucketed_profiles(
    texts_df: DataFrame, doc_nodes_df: DataFrame, settings: DedupConfig
) -> DataFrame:
    profiles_df = apply_with_counts(
        texts_df,
        partial(_count_shingles, settings=settings),
        partial(
            _build_candidate_profiles, documents=doc_nodes_df.count(), settings=settings
        ),
        "doc_id long, node binary, profile binary",
        settings.block_bytes,
    )
    # A broadcast join would put the next Python UDF in the same stage, doubling the Python workers.
    canonical_df = (
        doc_nodes_df.groupBy("node").agg(F.min("doc_id").alias("doc_id")).hint("merge")
    )
    deduped_df = lookup_join(
        profiles_df, canonical_df, ["node", "doc_id"], "semi"
    ).drop("doc_id")

    def compute_buckets(blobs: pa.Array) -> pa.Array:
        num_hashes = settings.bands * settings.band_samples
        signatures = (
            minhash_signature(np.frombuffer(blob.as_py(), PROFILE_DTYPE), num_hashes)
            for blob in blobs
        )
        return pa.array(
            [band_keys(signature, settings.bands) for signature in signatures],
            pa.list_(pa.int64()),
        )

    return materialize(
        deduped_df.withColumn(
            "buckets", arrow_udf(compute_buckets, "array<long>")("profile")
        )
    )


def _count_shingles(
    block: pa.RecordBatch, settings: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    shingles = Shingles.of(block["text"], settings.shingle_words)
    return shingles.hashes, np.bincount(shingles.codes)


def _build_candidate_profiles(
    block: pa.RecordBatch, holders: np.ndarray, documents: int, settings: DedupConfig
) -> pa.Table:
    hashes, codes, term_counts, offsets = Shingles.of(
        block["text"], settings.shingle_words
    )
    weights = (
        term_frequency(term_counts)
        * inverse_document_frequency(holders, documents)[codes]
    )
    shared_weights = row_sums(weights * (holders > 1)[codes], offsets)
    row_indices = _first_occurrences(block)
    row_indices = row_indices[
        (shared_weights / row_sums(weights, offsets))[row_indices] >= settings.threshold
    ]
    entry_indices, candidate_offsets = take_rows(offsets, row_indices)
    entries = np.empty(len(entry_indices), PROFILE_DTYPE)
    entries["shingle"], entries["weight"] = (
        hashes[codes[entry_indices]],
        weights[entry_indices],
    )
    candidates = block.select(["doc_id", "node"]).take(row_indices)
    return pa.table(
        candidates.append_column(
            "profile", pack_binary_rows(entries, candidate_offsets)
        )
    )


def _first_occurrences(block: pa.RecordBatch) -> np.ndarray:
    """Return the index of the row with the lowest `doc_id` for each distinct text.

    Rows with the same ID and text are always in the same block.
    """
    sorted_indices = pc.sort_indices(block["doc_id"])
    nodes = block["node"].take(sorted_indices)
    return (
        sorted_indices.take(pc.index_in(nodes.unique(), nodes))
        .to_numpy()
        .astype(np.intp)
    )


def _find_duplicate_edges(profiles_df: DataFrame, settings: DedupConfig) -> DataFrame:
    hub_groups_df = _build_hub_groups(profiles_df, settings.chunk_bytes)
    _clean_up_shuffle_files(hub_groups_df)
    own_chunk = array(_chunk_id(col("chunks")))
    chunk_ids = when(col("node") == col("hub"), _index_range(col("chunks"))).otherwise(
        own_chunk
    )
    assignments_df = hub_groups_df.select(
        "hub", "node", explode(chunk_ids).alias("chunk")
    ).withColumns({"other": col("chunk"), "component": col("node")})
    edges_df = materialize(
        _compare_chunk_pairs(assignments_df, profiles_df, settings.threshold)
    )
    oversized_df = hub_groups_df.filter("chunks > 1")
    if oversized_df.isEmpty():
        return edges_df
    assignments_df = _assign_chunk_pairs(
        with_component(oversized_df, edges_df), settings.chunk_bytes
    )
    return edges_df.union(
        materialize(
            _compare_chunk_pairs(assignments_df, profiles_df, settings.threshold)
        )
    )


def _build_hub_groups(profiles_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the members (`node`, `bytes`) of each `hub` group and its number of `chunks`."""
    size_bytes = (octet_length("profile") + _BYTES_PER_TEXT).alias("bytes")
    entries_df = profiles_df.select(
        "node", size_bytes, explode("buckets").alias("bucket")
    )
    shared_buckets_df = entries_df.groupBy("bucket").count().filter("count > 1")
    entries_df = materialize(
        lookup_join(entries_df, shared_buckets_df, ["bucket"], "inner")
    )
    collision_counts_df = entries_df.groupBy("node").agg(F.sum("count").alias("mates"))
    hubs_df = (
        entries_df.join(collision_counts_df, "node")
        .groupBy("bucket")
        .agg(F.max(struct("mates", "node"))["node"].alias("hub"))
    )
    members_df = (
        lookup_join(entries_df, hubs_df, ["bucket"])
        .select("hub", "node", "bytes")
        .distinct()
    )
    chunk_counts_df = members_df.groupBy("hub").agg(
        _chunk_count(lit(True), chunk_bytes).alias("chunks")
    )
    return materialize(lookup_join(members_df, chunk_counts_df, ["hub"]))


def _assign_chunk_pairs(members_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign texts to chunk pairs for the second comparison pass.

    Chunks of texts disconnected from the hub are numbered first and paired with every chunk. The
    remaining chunks are paired only with the disconnected ones.
    """
    hubs_df = members_df.filter("node = hub").select(
        "hub", col("component").alias("main")
    )
    members_df = materialize(lookup_join(members_df, hubs_df, ["hub"]))
    is_disconnected = col("component") != col("main")
    chunk_counts_df = members_df.groupBy("hub").agg(
        _chunk_count(is_disconnected, chunk_bytes).alias("outer"),
        _chunk_count(~is_disconnected, chunk_bytes).alias("inner"),
    )
    disconnected_chunks = col("outer")
    connected_chunks = col("inner")
    return lookup_join(
        members_df, chunk_counts_df.filter(disconnected_chunks > 0), ["hub"], "inner"
    ).select(
        "hub",
        "node",
        "component",
        when(is_disconnected, _chunk_id(disconnected_chunks))
        .otherwise(disconnected_chunks + _chunk_id(connected_chunks))
        .alias("chunk"),
        explode(
            _index_range(
                when(is_disconnected, disconnected_chunks + connected_chunks).otherwise(
                    disconnected_chunks
                )
            )
        ).alias("other"),
    )


def _chunk_count(condition: Column, chunk_bytes: int) -> Column:
    return ceil(F.sum(when(condition, col("bytes")).otherwise(0)) / chunk_bytes)


def _compare_chunk_pairs(
    assignments_df: DataFrame, profiles_df: DataFrame, threshold: float
) -> DataFrame:
    """Compare the texts assigned to each (`chunk`, `other`) pair and return similarity edges."""
    pair_key = struct("hub", least("chunk", "other"), greatest("chunk", "other"))
    joined_df = assignments_df.join(profiles_df, "node").withColumn("meeting", pair_key)
    return group_without_coalescing(joined_df, "meeting").applyInArrow(
        lambda table: _link_similar_texts(table, threshold), "src binary, dst binary"
    )


def _link_similar_texts(table: pa.Table, threshold: float) -> pa.Table:
    """Return edges between similar texts, skipping pairs that are already connected.

    The hub is processed first because it usually connects most of the texts.
    """
    nodes = table["node"].to_pylist()
    chunk_ids = table["chunk"].to_numpy()
    profiles = Profiles(table["profile"].to_pylist())
    buckets = (
        table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    components = np.array(
        table["component"].combine_chunks().dictionary_encode().indices
    )
    hub = table["hub"][0].as_py()
    is_pending = chunk_ids == table["other"][0].as_py()
    edges = []
    for src in sorted(
        np.flatnonzero(chunk_ids == chunk_ids[0]), key=lambda i: nodes[i] != hub
    ):
        is_pending[src] = False
        candidates = np.flatnonzero(is_pending & (components != components[src]))
        candidates = candidates[profiles.ceilings(src, candidates) >= threshold]
        candidates = candidates[(buckets[candidates] == buckets[src]).any(axis=1)]
        if len(candidates):
            matches = candidates[profiles.similarities(src, candidates) >= threshold]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [
                {"src": nodes[src], "dst": nodes[dst]} for dst in matches[first_indices]
            ]
            components[np.isin(components, matched_components)] = components[src]
    return pa.Table.from_pylist(
        edges, pa.schema({"src": pa.binary(), "dst": pa.binary()})
    )


def _text_node_id() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def _row_key(doc_id: Column, node: Column) -> Column:
    return concat_ws(":", F.hex(node), doc_id)


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("node"), num_chunks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
