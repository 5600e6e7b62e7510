"""Weighted MinHash: shingling, consistent weighted sampling (Ioffe, 2010), and Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pendopo.llm.arrays import (
    offsets_from_lengths,
    distinct,
    ngram_hashes,
    hash_strings,
    row_sums,
    row_indices,
    mix64,
)
from pendopo.llm.texts import Words

# A profile is a text's distinct shingles in ascending order, each with its weight.
PROFILE_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4")])

_DRAWS_PER_STEP = 1 << 15
_UNIFORM_STEPS = np.float32(1 << 16)


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes for a batch of texts, with per-text occurrence counts."""

    hashes: np.ndarray
    codes: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "Shingles":
        """Build lowercase `n`-word shingles. Shorter texts are padded to form one shingle."""
        words = Words.of(texts)
        lengths = np.diff(words.bounds)
        padding = np.maximum(n - lengths, 0)
        word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        padded = np.insert(word_hashes, words.bounds[1:].repeat(padding), 0)
        ngrams, offsets = ngram_hashes(
            padded, offsets_from_lengths(lengths + padding), n
        )
        hashes, codes = np.unique(ngrams, return_inverse=True)
        pairs, counts = np.unique(
            row_indices(offsets) << 32 | codes, return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(offsets)) << 32)
        return cls(hashes, pairs & 0xFFFFFFFF, counts, offsets)


def term_frequency(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled term frequency, so a heavily repeated line doesn't dominate a text."""
    return 1 + np.log(counts, dtype=np.float32)


def inverse_document_frequency(doc_freq: np.ndarray, documents: int) -> np.ndarray:
    """Return log-scaled IDF, from 2 for a shingle in one document to 1 for a shingle in all.

    Without the floor of 1, heavily duplicated texts would lose the weight of their shared shingles.
    """
    return (2 - np.log(doc_freq) / np.log(max(documents, 2))).astype(np.float32)


def minhash_signature(profile: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return a signature whose per-hash collision probability is the weighted Jaccard similarity."""
    shingles = profile["shingle"].copy()
    log_weights = np.log(profile["weight"])
    seeds = mix64(np.arange(num_hashes, dtype=np.uint64))[:, None]
    chunk_size = max(_DRAWS_PER_STEP // len(shingles), 1)
    samples = []
    for start in range(0, num_hashes, chunk_size):
        r, c, beta = _draw_variates(shingles ^ seeds[start : start + chunk_size])
        levels = np.floor(log_weights / r + beta)
        min_indices = (np.log(c) - r * (levels - beta + 1)).argmin(axis=1)
        selected_levels = (
            levels[np.arange(len(min_indices)), min_indices]
            .astype(np.int64)
            .view(np.uint64)
        )
        samples.append(shingles[min_indices] ^ mix64(selected_levels))
    return np.concatenate(samples)


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a signature into `num_bands` equal LSH bands and return one hash per band."""
    positional_hashes = mix64(
        signature ^ mix64(np.arange(len(signature), dtype=np.uint64))
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _draw_variates(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministically draw two Gamma(2, 1) variates and one uniform variate per seed."""
    bits = mix64(seeds)
    uniform = bits.view(np.uint16).astype(np.float32)
    uniform += 0.5
    uniform /= _UNIFORM_STEPS
    gammas = -np.log(uniform[:, ::2] * uniform[:, 1::2])
    beta = (bits ^ seeds).view(np.uint16)[:, ::4] / _UNIFORM_STEPS
    return gammas[:, ::2], gammas[:, 1::2], beta


class Profiles:
    """A batch of profiles laid out for vectorized one-to-many comparisons."""

    def __init__(self, blobs: list[bytes]) -> None:
        entries = np.frombuffer(b"".join(blobs), PROFILE_DTYPE)
        offsets = offsets_from_lengths(
            [len(blob) // PROFILE_DTYPE.itemsize for blob in blobs]
        )
        shingles, codes = distinct(entries["shingle"].copy())
        self._codes = np.split(codes, offsets[1:-1])
        self._weights = np.split(entries["weight"].copy(), offsets[1:-1])
        self._scratch = np.zeros(len(shingles), np.float32)
        self.totals = row_sums(entries["weight"], offsets)
        self.shared = row_sums(
            entries["weight"] * (np.bincount(codes) > 1)[codes], offsets
        )

    def ceilings(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return similarity upper bounds: only shingles found in multiple profiles can overlap."""
        return self._jaccard(
            query, candidates, np.minimum(self.shared[query], self.shared[candidates])
        )

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        codes, weights = (
            [arrays[i] for i in candidates] for arrays in (self._codes, self._weights)
        )
        self._scratch[self._codes[query]] = self._weights[query]
        min_weights = np.minimum(
            self._scratch.take(np.concatenate(codes)), np.concatenate(weights)
        )
        self._scratch[self._codes[query]] = 0
        return self._jaccard(
            query,
            candidates,
            row_sums(min_weights, offsets_from_lengths(list(map(len, codes)))),
        )

    def _jaccard(
        self, query: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return intersection / (
            self.totals[query] + self.totals[candidates] - intersection
        )
