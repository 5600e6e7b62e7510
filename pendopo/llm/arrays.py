"""NumPy helpers for ragged arrays, where row i is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_rows(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the selected rows and the offsets of the gathered result."""
    starts = offsets[rows]
    lengths = offsets[rows + 1] - starts
    new_offsets = offsets_from_lengths(lengths)
    return (
        np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1]),
        new_offsets,
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in order of first appearance, and the inverse indices."""
    # Most values are duplicates, and a hash table sized for the full input would exceed CPU cache.
    codes, uniques = pd.factorize(values, size_hint=len(values) // 8)
    return uniques, codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram within each row and return the hashes with their row offsets."""
    mixed = mix64(values.astype(np.uint64, copy=False))
    num_windows = max(len(values) - n + 1, 0)
    window_hashes = np.full(num_windows, n, np.uint64)
    for i in range(n):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += mixed[i : i + num_windows]
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    mask_run_lengths = np.column_stack(
        [ngram_counts, np.diff(offsets) - ngram_counts]
    ).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(ngram_counts)), mask_run_lengths)
    return mix64(window_hashes[valid_mask[:num_windows]]), offsets_from_lengths(
        ngram_counts
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, byte-shuffling first so low-entropy bytes compress well."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_array(blob: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into an Arrow binary array with one element per row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
