"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors (Malkov and Yashunin).

Nodes are numbered in random order, and each layer holds the first sixteenth of the one below, so
node 0 is the entry point. All layers are stored in one flat array with a fixed number of links per
node. Nodes are inserted in batches of a few hundred and find neighbors by searching the partial graph.

Inner product alone would link every node to the same few large-norm vectors, so each node alternates
between neighbors by inner product and by cosine similarity (Liu et al., 2020). The two are
equivalent for vectors of equal norm.
"""

from typing import NamedTuple

import numpy as np

from pendopo.llm.arrays import offsets_from_lengths

NO_LINK = -1
_EMPTY_SLOT = np.iinfo(np.int64).max - 1
_LAYER_RATIO = 16
_NODES_PER_BATCH = 256
_MAX_COMPONENT = 1e15


class Graph(NamedTuple):
    layer_sizes: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, candidates: int) -> "Graph":
        """Build the graph. Each node selects half of its `degree` links; the rest are reverse links."""
        unit_vectors = _normalize_vectors(vectors)
        vectors = _to_scaled_float32(vectors)
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * _LAYER_RATIO:
            sizes.append(sizes[-1] // _LAYER_RATIO)
        norms = np.linalg.norm(vectors, axis=1)
        spaces = [vectors] if np.allclose(norms, norms[0]) else [unit_vectors, vectors]
        layers = []
        for size in reversed(sizes):
            layers.insert(
                0,
                _build_layer(
                    [space[:size] for space in spaces], layers, degree, candidates
                ),
            )
        return cls(np.array(sizes, np.int32), np.concatenate(layers).ravel())

    def search(self, vectors: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's approximate top `beam` nodes by inner product, padded with `NO_LINK`."""
        offsets = offsets_from_lengths(self.layer_sizes)
        layers = np.split(self.links.reshape(offsets[-1], -1), offsets[1:-1])
        return _descend(
            layers, _to_scaled_float32(vectors), _normalize_vectors(queries), beam
        )


def _to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale by the median magnitude, and outliers further, so products don't underflow or overflow."""
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors / np.maximum(np.median(magnitudes), magnitudes / _MAX_COMPONENT)
    ).astype(np.float32)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_layer(
    spaces: list[np.ndarray],
    upper_layers: list[np.ndarray],
    degree: int,
    candidates: int,
) -> np.ndarray:
    """Insert a layer's nodes in order. An upper layer is searched once all its nodes are inserted."""
    links = np.full((len(spaces[0]), degree), NO_LINK, np.int32)
    ranks = np.zeros_like(links)
    for start in range(0, len(links), _NODES_PER_BATCH):
        nodes = np.arange(start, min(start + _NODES_PER_BATCH, len(links)))
        partial_graph = [
            links[:start],
            *(layer for layer in upper_layers if len(layer) <= start),
        ]
        choices = [
            _rerank_for_diversity(
                space,
                *_find_candidate_neighbors(partial_graph, space, nodes, candidates)
            )[:, : degree // 2]
            for space in spaces
        ]
        _add_bidirectional_links(links, ranks, nodes, _interleave_neighbors(choices))
    return links


def _find_candidate_neighbors(
    layers: list[np.ndarray], vectors: np.ndarray, nodes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each new node's candidates and scores, best first, from the graph and its own batch."""
    batch = vectors[nodes]
    candidates = np.where(nodes < nodes[:, None], nodes, NO_LINK)
    scores = batch @ batch.T
    if nodes[0]:
        graph_candidates = _descend(layers, vectors, batch, count)
        candidates = np.hstack([candidates, graph_candidates])
        scores = np.hstack([scores, _products(vectors, graph_candidates, batch)])
    scores[candidates == NO_LINK] = -np.inf
    top_k = _top_k_indices(scores, count)
    top_k = _take_per_row(
        top_k, np.argsort(-_take_per_row(scores, top_k), axis=1, kind="stable")
    )
    return _take_per_row(candidates, top_k), _take_per_row(scores, top_k)


def _rerank_for_diversity(
    vectors: np.ndarray, neighbors: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Demote to the end each candidate closer to a higher-ranked, retained one than to the node."""
    pairwise_scores = vectors[neighbors] @ vectors[neighbors].transpose(0, 2, 1)
    is_demoted = neighbors == NO_LINK
    for rank in range(neighbors.shape[1] - 1):
        tail = slice(rank + 1, None)
        is_demoted[:, tail] |= ~is_demoted[:, [rank]] & (
            pairwise_scores[:, rank, tail] > scores[:, tail]
        )
    return _take_per_row(neighbors, np.argsort(is_demoted, axis=1, kind="stable"))


def _interleave_neighbors(choices: list[np.ndarray]) -> np.ndarray:
    """Interleave and deduplicate each node's neighbor lists, truncating to the length of one list."""
    num_nodes, count = choices[0].shape
    links = np.stack(choices, axis=2).reshape(num_nodes, -1)
    links[np.triu(links[:, :, None] == links[:, None, :], 1).any(axis=1)] = NO_LINK
    return _take_per_row(
        links, np.argsort(links == NO_LINK, axis=1, kind="stable")[:, :count]
    )


def _add_bidirectional_links(
    links: np.ndarray, ranks: np.ndarray, nodes: np.ndarray, neighbors: np.ndarray
) -> None:
    """Link new nodes both ways. A full node keeps reverse links to the nodes that ranked it best.

    `ranks` holds 0 for a forward link, and for a reverse link the node's rank in the source's list.
    """
    links[nodes, : neighbors.shape[1]] = neighbors
    rows, cols = np.nonzero(neighbors != NO_LINK)
    order = np.lexsort((cols, neighbors[rows, cols]))
    sources = nodes[rows[order]]
    targets = neighbors[rows, cols][order]
    new_ranks = cols[order] + 1
    round_ids = np.arange(len(targets)) - np.searchsorted(targets, targets)
    for round_id in range(min(round_ids.max(initial=-1) + 1, links.shape[1])):
        source, target, rank = (
            values[round_ids == round_id] for values in (sources, targets, new_ranks)
        )
        current_ranks = np.where(
            links[target] == NO_LINK, links.shape[1] + 1, ranks[target]
        )
        is_better = rank < current_ranks.max(axis=1)
        worst_slots = target[is_better], current_ranks.argmax(axis=1)[is_better]
        links[worst_slots], ranks[worst_slots] = source[is_better], rank[is_better]


def _descend(
    layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Search the upper layers greedily from the top, then beam-search the base layer, `layers[0]`."""
    base_layer, *upper_layers = layers
    entries = np.zeros(len(queries), np.int32)
    for links in reversed(upper_layers):
        entries = _beam_search(links, vectors, queries, entries, 1)[:, 0]
    return _beam_search(base_layer, vectors, queries, entries, beam)


def _beam_search(
    links: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run all queries in lockstep: each expands its best unexpanded node until none remain."""
    results = np.full((len(queries), beam), _EMPTY_SLOT)
    results[:, 0] = _waiting(np.einsum("ij,ij->i", queries, vectors[entries]), entries)
    active = np.arange(len(queries))
    beams = results.copy()
    # One row of flags per query; column 0 is a sentinel for `NO_LINK`.
    unvisited = np.ones((len(queries), len(links) + 1), bool)
    unvisited[:, 0] = unvisited[active, entries + 1] = False

    while len(active):
        expanded = np.arange(len(active)), (beams & 1).argmax(axis=1)
        beams[expanded] -= 1
        neighbors = links.take(_decode_node_ids(beams[expanded]), axis=0)
        flag_indices = neighbors + (active * unvisited.shape[1] + 1)[:, None]
        scores = _products(vectors, neighbors, queries)
        candidates = np.where(
            unvisited.take(flag_indices), _waiting(scores, neighbors), _EMPTY_SLOT
        )
        unvisited.put(flag_indices, False)

        improved = np.flatnonzero(candidates.min(axis=1) < beams[:, -1])
        beams[improved] = np.sort(np.hstack([beams[improved], candidates[improved]]))[
            :, :beam
        ]
        has_unexpanded = np.bitwise_or.reduce(beams, axis=1) & 1 == 1
        if not has_unexpanded.all():
            results[active] = beams
            active = active[has_unexpanded]
            beams = beams[has_unexpanded]
            queries = queries[has_unexpanded]
    return np.where(results == _EMPTY_SLOT, NO_LINK, _decode_node_ids(results))


def _products(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the inner products of each query with its corresponding row of nodes."""
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _waiting(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Encode beam entries that sort best first: score, node ID, and a flag that is 1 until expanded."""
    bits = (-scores).view(np.int32)
    sort_keys = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sort_keys.astype(np.int64) << 32 | nodes << 1 | 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` highest scores, unsorted."""
    count = min(count, scores.shape[1])
    return np.argpartition(scores, -count, axis=1)[:, -count:]


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)
