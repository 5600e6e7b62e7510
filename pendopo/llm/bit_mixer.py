"""Logistic context mixing, computed locally by each task on its partition of the corpus.

Each byte is predicted bit by bit. For each context order, log-odds are computed from the counts of
zeros and ones seen after the preceding bytes and the byte's earlier bits. The mixer takes their
weighted sum, with a gate selecting the weights from the confidence levels of the longest contexts.
An adaptive map, indexed by the bit prefix and the quantized sum, then corrects it (Mahoney, 2005).

A byte and its context are packed into one integer, a window, so duplicates are processed only once.
An n-gram is a window truncated to one order. N-grams are keyed by their raw bytes rather than by a
hash, so contexts never collide unless the caller opts for a fixed-size table.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pendopo.llm.arrays import offsets_from_lengths, distinct, row_sums, mix64
from pendopo.llm.texts import slice_bounds

ORDERS = (1, 2, 3, 4, 5)
# The number of short n-grams is bounded by the alphabet. Long ones keep growing with the corpus.
SHORT_ORDERS, LONG_ORDERS = ORDERS[:2], ORDERS[2:]

# This byte never occurs in UTF-8. It terminates each text and pads the context at its start.
_END_MARKER = b"\xff"
_CONTEXT_BITS = 8 * max(ORDERS)

# For each byte value: its bits, MSB first, and each bit's tree node (a 1 followed by its prefix).
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(bool)
_NODES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)

# The gate buckets the counts of the longest contexts into confidence levels.
_GATED_ORDERS = 3
_CONFIDENCE_THRESHOLDS = (1, 3, 10, 40, 200)
_CONFIDENCE_LEVELS = np.searchsorted(
    _CONFIDENCE_THRESHOLDS, np.arange(256), side="right"
).astype(np.uint8)
_CONFIDENCE_LEVEL_COUNT = len(_CONFIDENCE_THRESHOLDS) + 1
_GATE_COUNT = _CONFIDENCE_LEVEL_COUNT**_GATED_ORDERS
_MAP_CELLS = 24

_PRIOR_COUNT = np.float32(0.2)
_LEARNING_RATE = 0.05
_WINDOWS_PER_BATCH = 2048
_WINDOWS_PER_LOOKUP = 64 * _WINDOWS_PER_BATCH
_SLICE_BYTES = 1 << 20

WEIGHT_COUNT = len(ORDERS) * _GATE_COUNT
PARAMETER_COUNT = WEIGHT_COUNT + 256 * _MAP_CELLS


def extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one window per byte and end marker, and each text's offsets into those windows."""
    encoded = texts.cast(pa.binary()).to_pylist()
    stream = (
        b"".join(_END_MARKER * 7 + text + _END_MARKER for text in encoded)
        + _END_MARKER * 7
    )
    spans = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
    lengths = np.array([len(text) + 1 for text in encoded], np.int64)
    is_valid = np.ones(len(spans), bool)
    is_valid[np.cumsum(lengths + 7)[:, None] - np.arange(1, 8)] = False
    windows = spans[is_valid]
    windows >>= 56 - _CONTEXT_BITS
    return windows, offsets_from_lengths(lengths)


def _distinct_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    windows, offsets = extract_windows(texts)
    windows, inverse = distinct(windows)
    return windows, inverse.astype(np.int32), offsets


class WindowIndex:
    """An index of the `distinct` windows in a batch of texts and their occurrences.

    Windows use eight times as much memory as their text, so they are deduplicated per slice first.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._edges = list(slice_bounds(texts, _SLICE_BYTES))
        slices = [_distinct_windows(texts[start:stop]) for start, stop in self._edges]
        windows, self._places, self._bounds = zip(*slices)
        self.distinct, global_indices = distinct(np.concatenate(windows))
        self._overall = np.split(
            global_indices, np.cumsum(list(map(len, windows)))[:-1]
        )

    def repeats(self, mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each distinct window in the texts selected by `mask`."""
        frequencies = np.zeros(len(self.distinct), np.int64)
        slices = zip(self._edges, self._overall, self._places, self._bounds)
        for (start, stop), global_indices, inverse, offsets in slices:
            selected = inverse[mask[start:stop].repeat(np.diff(offsets))]
            frequencies[global_indices] += np.bincount(
                selected, minlength=len(global_indices)
            )
        return frequencies

    def sums(self, costs: np.ndarray) -> np.ndarray:
        """Return the total cost of each text, given the cost of each distinct window."""
        slices = zip(self._overall, self._places, self._bounds)
        return np.concatenate(
            [
                row_sums(costs[indices][inverse], offsets)
                for indices, inverse, offsets in slices
            ]
        )


class Counts(NamedTuple):
    """Distinct n-grams in ascending order, with the prefix sums of their counts starting at 0.

    N-grams with the same context and bit prefix are contiguous, so the count of a bit is the
    difference of two prefix sums.
    """

    grams: np.ndarray = np.empty(0, np.uint64)
    running: np.ndarray = np.zeros(1, np.int64)

    @classmethod
    def of(cls, ngrams: np.ndarray, frequencies: np.ndarray) -> "Counts":
        sort_indices = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[sort_indices]
        is_boundary = np.ones(len(ngrams) + 1, bool)
        is_boundary[1:-1] = ngrams[1:] != ngrams[:-1]
        return cls(
            ngrams[is_boundary[:-1]],
            offsets_from_lengths(frequencies[sort_indices])[is_boundary],
        )

    def plus(
        self, windows: np.ndarray, frequencies: np.ndarray, orders: Sequence[int]
    ) -> "Counts":
        tables = [
            self,
            *(Counts.of(_ngram_keys(windows, order), frequencies) for order in orders),
        ]
        ngram_counts = np.concatenate([np.diff(table.running) for table in tables])
        return Counts.of(
            np.concatenate([table.grams for table in tables]), ngram_counts
        )

    def entries(self, orders: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of the given orders and their counts."""
        mask = np.isin(self.grams >> _CONTEXT_BITS + 8, orders)
        return self.grams[mask], np.diff(self.running)[mask]

    def of_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones for each of the eight predicted bits of each n-gram."""

        def count_below(limits: np.ndarray) -> np.ndarray:
            return self.running[np.searchsorted(self.grams, limits)]

        counts = np.empty((len(ngrams), 8, 2), np.float32)
        low = count_below(ngrams >> 8 << 8)
        high = count_below((ngrams | 255) + 1)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = count_below((ngrams >> shift | 1) << shift)
            counts[:, bit, 0], counts[:, bit, 1] = middle - low, high - middle
            is_one = (ngrams >> shift & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts


class FixedTable(NamedTuple):
    """A fixed-size hash table of bit counts. Colliding contexts share their counts."""

    slots: np.ndarray

    @classmethod
    def of_size(cls, slots: int) -> "FixedTable":
        return cls(np.zeros((slots, 2), np.float32))

    def plus(
        self, windows: np.ndarray, frequencies: np.ndarray, orders: Sequence[int]
    ) -> "FixedTable":
        ngrams, ngram_counts = (
            Counts().plus(windows, frequencies, orders).entries(orders)
        )
        cells = 2 * self._locate(ngrams) + _BITS[ngrams & 255]
        increments = np.bincount(cells.ravel(), ngram_counts.repeat(8), self.slots.size)
        return FixedTable(self.slots + increments.reshape(-1, 2).astype(np.float32))

    def of_bits(self, ngrams: np.ndarray) -> np.ndarray:
        return self.slots.take(self._locate(ngrams), axis=0)

    def _locate(self, ngrams: np.ndarray) -> np.ndarray:
        orders, contexts = np.divmod(ngrams >> 8, 1 << _CONTEXT_BITS)
        base_slots = (mix64(contexts << 8 | orders) >> 32) * np.uint64(
            len(self.slots) - 256
        ) >> 32
        return base_slots.astype(np.intp)[:, None] + _NODES[ngrams & 255]


def initial_parameters() -> np.ndarray:
    """Return the initial gated mixer weights, followed by the adaptive map's corrections."""
    parameters = np.zeros(PARAMETER_COUNT, np.float32)
    parameters[:WEIGHT_COUNT] = 0.3
    return parameters


class Model(NamedTuple):
    """A trained model: n-gram counts and mixing parameters."""

    counts: Counts | FixedTable
    parameters: np.ndarray

    @property
    def log_odds(self) -> np.ndarray:
        """The log-odds of a 1 for the eight bits of each counted n-gram, or per fixed-table slot."""
        if isinstance(self.counts, FixedTable):
            return counts_to_log_odds(self.counts.slots)
        return counts_to_log_odds(self.counts.of_bits(self.counts.grams))

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text, including its end marker."""
        index = WindowIndex(texts)
        return index.sums(self.window_bits(index.distinct))

    def window_bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each window."""
        costs = np.empty(len(windows), np.float32)
        for batch_slice, (inputs, gates, nodes, bits) in _iter_feature_batches(
            windows, self.counts
        ):
            _, _, refined = _mix(self.parameters, inputs, gates, nodes)
            log_loss = np.log1p(np.exp(np.where(bits, -refined, refined)))
            costs[batch_slice] = log_loss.reshape(-1, 8).sum(axis=1)
        return costs / np.log(np.float32(2))


class _BitFeatures(NamedTuple):
    """Per-bit features for a batch of windows: log-odds per order, gate, node and bit value."""

    inputs: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


class OnlineLearner:
    """Trains online: each chunk is predicted and trained on before it is added to the counts."""

    def __init__(self, counts: Counts | FixedTable) -> None:
        self.counts = counts
        self.parameters = initial_parameters()
        self.seen = 0
        self._squared_gradients = np.ones(PARAMETER_COUNT)
        self._shuffler = np.random.default_rng(0)

    def learn(self, texts: pa.Array) -> None:
        """Train in chunks that grow with the data seen, so the counts lag by at most half of it."""
        windows, _ = extract_windows(texts)
        while len(windows):
            chunk, windows = np.split(windows, [max(self.seen, _WINDOWS_PER_BATCH)])
            chunk.sort()
            run_starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
            self._learn_stretch(
                chunk[run_starts], np.diff(run_starts, append=len(chunk))
            )
            self.seen += len(chunk)

    def _learn_stretch(self, windows: np.ndarray, frequencies: np.ndarray) -> None:
        permutation = self._shuffler.permutation(len(windows))
        for batch_slice, features in _iter_feature_batches(
            windows[permutation], self.counts
        ):
            self._descend(
                features,
                frequencies[permutation[batch_slice]].astype(np.float32).repeat(8),
            )
        self.counts = self.counts.plus(windows, frequencies, ORDERS)

    def _descend(self, features: _BitFeatures, sample_weights: np.ndarray) -> None:
        """Take one AdaGrad step on the log loss, updating the mixer weights and the adaptive map."""
        inputs, gates, nodes, bits = features
        mixed, cells, refined = _mix(self.parameters, inputs, gates, nodes)
        error = (bits - _sigmoid(mixed)) * sample_weights
        gradient = np.concatenate(
            [
                *(
                    np.bincount(gates, error * order_inputs, _GATE_COUNT)
                    for order_inputs in inputs
                ),
                np.bincount(
                    cells, (bits - _sigmoid(refined)) * sample_weights, 256 * _MAP_CELLS
                ),
            ]
        )
        self._squared_gradients += gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)


def counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log-odds of a 1 from counts whose last axis is (zeros, ones)."""
    return np.log((counts[..., 1] + _PRIOR_COUNT) / (counts[..., 0] + _PRIOR_COUNT))


def counts_to_confidence_levels(counts: np.ndarray) -> np.ndarray:
    return _CONFIDENCE_LEVELS.take(
        np.minimum(counts[..., 0] + counts[..., 1], 255).astype(np.intp)
    )


def _ngram_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Pack n-gram keys, from high bits to low: the order, that many context bytes, the next byte."""
    contexts = (windows & ((1 << _CONTEXT_BITS) - 1)) >> (_CONTEXT_BITS - 8 * order)
    return (contexts | order << _CONTEXT_BITS) << 8 | windows >> _CONTEXT_BITS


def _iter_feature_batches(
    windows: np.ndarray, counts: Counts | FixedTable
) -> Iterator[tuple[slice, _BitFeatures]]:
    """Yield feature batches. Lookups span batches, as most n-grams repeat and sorted search is fast."""
    for offset in range(0, len(windows), _WINDOWS_PER_LOOKUP):
        chunk = windows[offset : offset + _WINDOWS_PER_LOOKUP]
        ngrams, inverse = np.unique(
            [_ngram_keys(chunk, order) for order in ORDERS], return_inverse=True
        )
        bit_counts = counts.of_bits(ngrams)
        inverse = inverse.reshape(len(ORDERS), -1)
        log_odds = counts_to_log_odds(bit_counts)
        levels = counts_to_confidence_levels(bit_counts)
        for start in range(0, len(chunk), _WINDOWS_PER_BATCH):
            stop = start + _WINDOWS_PER_BATCH
            indices = inverse[:, start:stop]
            byte_values = (chunk[start:stop] >> _CONTEXT_BITS).astype(np.intp)
            features = _BitFeatures(
                log_odds.take(indices, axis=0).reshape(len(ORDERS), -1),
                _gate_indices(
                    levels.take(indices[-_GATED_ORDERS:], axis=0).reshape(
                        _GATED_ORDERS, -1
                    )
                ),
                _NODES.take(byte_values, axis=0).ravel(),
                _BITS.take(byte_values, axis=0).ravel(),
            )
            yield slice(offset + start, offset + stop), features


def _gate_indices(confidence_levels: np.ndarray) -> np.ndarray:
    gates = confidence_levels[0]
    for level in confidence_levels[1:]:
        gates = gates * _CONFIDENCE_LEVEL_COUNT + level
    return gates.astype(np.intp)


def _mix(
    parameters: np.ndarray, inputs: np.ndarray, gates: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mixed log-odds of a 1, their cells in the adaptive map, and the refined log-odds."""
    weights = (
        parameters[:WEIGHT_COUNT].reshape(len(ORDERS), _GATE_COUNT).take(gates, axis=1)
    )
    clip_limit = _MAP_CELLS / 2
    mixed = (weights * inputs).sum(axis=0).clip(-clip_limit, clip_limit - 0.01)
    cells = nodes * _MAP_CELLS + (mixed + clip_limit).astype(np.intp)
    return mixed, cells, mixed + parameters[WEIGHT_COUNT:].take(cells)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
