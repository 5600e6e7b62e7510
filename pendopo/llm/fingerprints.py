"""Homomorphic multiset hashes of a text's paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo 2**32. Paragraph order therefore doesn't matter but multiplicity does, a paragraph is
inserted or deleted by adding or subtracting its vector, and a collection's fingerprint is the sum
of its texts' fingerprints. As the vectors are nearly orthogonal, the sums also estimate the overlap
between two texts. They detect accidental changes, but aren't sized to resist deliberate collisions.

A paragraph is a non-blank line. Null, empty and blank texts have a zero fingerprint, and a null
fingerprint is treated as zero. All functions except `collection_fingerprints` are row-wise column
expressions: texts may have any length, duplicate rows get equal results, and no names can collide.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pendopo.llm.arrays import pack_binary_rows
from pendopo.llm.texts import slice_batches, map_texts, sanitize_text

LANES = 256
_EMPTY_FINGERPRINT = bytes(4 * LANES)
_PARAGRAPHS_PER_BATCH = 1024


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as `LANES` little-endian 32-bit integers."""
    return map_texts(
        lambda texts: _pack(
            _hash_multisets(map(_count_paragraphs, _iter_bytes(texts)))
        ),
        text,
        "binary",
    )


def update_fingerprint(
    current: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by removing the paragraphs of `deleted` and adding those of `inserted`.

    The rest of the document isn't needed, and paragraphs on both sides cancel without being hashed.
    """

    def apply_deltas(fingerprints: pa.Array, old: pa.Array, new: pa.Array) -> pa.Array:
        deltas = map(_paragraph_delta, _iter_bytes(old), _iter_bytes(new))
        return _pack(_unpack(fingerprints) + _hash_multisets(deltas))

    return arrow_udf(apply_deltas, "binary")(
        current, sanitize_text(deleted), sanitize_text(inserted)
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of paragraphs two texts have in common from their fingerprints.

    This is the Tanimoto coefficient of the sums: 1 if they are equal, and otherwise within about
    0.04 of the Jaccard similarity of the paragraphs, provided no paragraph is repeated.
    """

    def tanimoto(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (_unpack(side).astype(np.float64) for side in (left, right))
        intersection = np.einsum("ij,ij->i", a, b)
        union = np.einsum("ij,ij->i", a, a) + np.einsum("ij,ij->i", b, b) - intersection
        return pa.array(
            np.divide(intersection, union, np.ones(len(a)), where=union > 0).clip(0, 1)
        )

    return arrow_udf(tanimoto, "double")(first, second)


def collection_fingerprints(documents: DataFrame, by: str = "source") -> DataFrame:
    """Return one combined `fingerprint` per value of the string column `by`, including null.

    The result is independent of row order and partitioning. Each task pre-aggregates its rows, so
    even a large collection shuffles only one row per task. Empty input gives empty output.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in slice_batches(batches):
            sums = _hash_multisets(map(_count_paragraphs, _iter_bytes(batch["text"])))
            for key, vector in zip(batch["key"].to_pylist(), sums):
                totals[key] = totals.get(key, 0) + vector
        if totals:
            keys = pa.array(list(totals), pa.string())
            sums = np.array(list(totals.values()))
            yield pa.record_batch({"key": keys, "fingerprint": _pack(sums)})

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _unpack(batch["fingerprint"]).sum(axis=0, dtype="<i4") for batch in batches
        )
        yield pa.record_batch(
            {"key": pa.repeat(key[0], 1), "fingerprint": _pack(total[None])}
        )

    schema = "key string, fingerprint binary"
    texts = documents.select(
        col(by).cast("string").alias("key"), sanitize_text().alias("text")
    )
    partial_sums = texts.mapInArrow(aggregate_partition, schema)
    return (
        partial_sums.groupBy("key")
        .applyInArrow(merge_partial_sums, schema)
        .toDF(by, "fingerprint")
    )


def _iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in texts.cast(pa.binary()))


def _count_paragraphs(text: bytes) -> Counter:
    return Counter(filter(bytes.strip, text.splitlines()))


def _paragraph_delta(old: bytes, new: bytes) -> dict[bytes, int]:
    counts = _count_paragraphs(new)
    counts.subtract(_count_paragraphs(old))
    return {paragraph: count for paragraph, count in counts.items() if count}


def _hash_multisets(multisets: Iterable[Mapping[bytes, int]]) -> np.ndarray:
    return np.fromiter(map(_hash_multiset, multisets), ("<i4", LANES))


def _hash_multiset(multiset: Mapping[bytes, int]) -> np.ndarray:
    """Sum the paragraphs' hash vectors, weighted by count.

    Vector components are 16-bit, so lanes overflow only after tens of thousands of repeats.
    """
    paragraphs = list(multiset)
    counts = np.fromiter(multiset.values(), "<i4")
    total = np.zeros(LANES, "<i4")
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch_slice = slice(start, start + _PARAGRAPHS_PER_BATCH)
        hashes = b"".join(
            hashlib.shake_128(text).digest(2 * LANES)
            for text in paragraphs[batch_slice]
        )
        total += np.einsum(
            "i,ij", counts[batch_slice], np.frombuffer(hashes, "<i2").reshape(-1, LANES)
        )
    return total


def _pack(sums: np.ndarray) -> pa.Array:
    return pack_binary_rows(sums.ravel(), LANES * np.arange(len(sums) + 1))


def _unpack(fingerprints: pa.Array) -> np.ndarray:
    buffer = b"".join(fingerprints.fill_null(_EMPTY_FINGERPRINT).to_pylist())
    return np.frombuffer(buffer, "<i4").reshape(len(fingerprints), LANES)
