"""Text processing utilities for Spark tasks: size-bounded slicing, words, and code points."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)

from pendopo.llm.arrays import offsets_from_lengths, take_rows

# Approximate amount of text a task processes at a time. A single text is never split.
SLICE_BYTES = 4 << 20
_BATCH_BYTES = 2 * SLICE_BYTES
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and repair invalid UTF-8.

    Also lowers the session's Arrow batch size limit unless it is already configured, because
    several copies of each batch sent to Python are held outside the JVM heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return coalesce(make_valid_utf8(text), lit(""))


def select_ids_and_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only an operator's input columns, avoiding name collisions with its internal ones."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, folds: int = 5) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` mod `folds` is `fold`; false for null IDs."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(fold)


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges of similar byte size, avoiding a tiny trailing slice."""
    offsets = offsets_from_lengths(pc.binary_length(texts).to_numpy())
    slice_ids = offsets[:-1] * round(offsets[-1] / size) // (offsets[-1] + 1)
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes in the `text` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[start:stop] for start, stop in slice_bounds(batch["text"], size)
            )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to a sanitized text column as an Arrow UDF, one slice of rows at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in slice_bounds(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = offsets_from_lengths(word_lists.value_lengths().to_numpy())
        empty_code = pc.index(vocabulary, "").as_py()
        if empty_code >= 0:
            empty_indices = np.flatnonzero(codes == empty_code)
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
            )
            codes = np.delete(codes, empty_indices)
            codes -= codes > empty_code
            offsets -= np.searchsorted(empty_indices, offsets)
        return cls(vocabulary, codes, offsets)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words = cls.of_lists(pc.ascii_split_whitespace(texts))
        # Release Arrow's pooled memory, which the subsequent NumPy steps can't otherwise reuse.
        pa.default_memory_pool().release_unused()
        return words

    def respelled(self, transform: Callable[[str], str]) -> "Words":
        """Map each word to zero or more words. `transform` receives one word per line."""
        if not len(self.codes):
            return self
        lines = "\n".join(self.vocabulary.to_numpy(zero_copy_only=False))
        replacements = Words.of(
            pc.split_pattern(pa.array([transform(lines)]), "\n").flatten()
        )
        indices, offsets = take_rows(replacements.bounds, self.codes)
        return Words(
            replacements.vocabulary, replacements.codes[indices], offsets[self.bounds]
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            self.bounds, self.vocabulary.take(self.codes)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, offsets_from_lengths(pc.utf8_length(texts).to_numpy())


def map_code_points(points: np.ndarray, convert: Callable[[str], str]) -> np.ndarray:
    """Map code points through a lookup table, calling `convert` once per distinct character."""
    lookup = np.zeros(sys.maxunicode + 1, np.uint32)
    lookup[points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [ord(convert(chr(point))) for point in distinct_points]
    return lookup[points]
