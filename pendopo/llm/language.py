"""Word-level language identification with character n-gram backoff (Jauhiainen et al.).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its known n-grams, using the largest n that has a match. The score
of a text is the sum of its word scores.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from pendopo.llm.arrays import (
    offsets_from_lengths,
    ngram_hashes,
    hash_strings,
    row_sums,
    row_indices,
    take_rows,
)
from pendopo.llm.texts import (
    Words,
    code_points,
    slice_batches,
    map_texts,
    sanitize_text,
)
from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import materialize

UNDETERMINED = "und"

# Default log frequency for a feature that was not seen in a language.
_MISSING_LOG_FREQUENCY = np.log(1e-8)
_WHOLE_WORD_KIND = 0
_NON_WORD_PATTERN = regex.compile(
    r"[^\p{L}\p{M}\n][^\p{L}\n]*|^\p{M}[^\p{L}\n]*", regex.MULTILINE
)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse table of per-language log frequencies, indexed by sorted feature hash.

    Frequencies are stored as gains over `_MISSING_LOG_FREQUENCY`, so missing entries are zero.
    Scoring allocates a dense word-by-language matrix per batch slice, which is practical for up to
    a few hundred languages.
    """

    languages: list[str]
    longest_gram: int
    features: np.ndarray
    entry_bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and confidence for each text.

        Words aren't independent, so scores are divided by the square root of the word count.
        """
        words = _extract_words(texts)
        word_counts = np.diff(words.bounds)
        predictions = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            gains = self._word_gains(words.vocabulary)
            sums = np.column_stack(
                [row_sums(g[words.codes], words.bounds) for g in gains.T]
            )
            has_words = word_counts > 0
            logits = sums[has_words] / np.sqrt(word_counts[has_words, None])
            predictions[has_words] = logits.argmax(axis=1)
            confidence[has_words] = 1 / np.exp(
                logits - logits.max(axis=1)[:, None]
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, confidence], ["lang_pred", "score"])

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        gains, is_known = self._mean_gains(
            hash_strings(vocabulary), np.arange(len(vocabulary) + 1)
        )
        unseen = np.flatnonzero(~is_known)
        for n in range(self.longest_gram, 0, -1):
            gains[unseen], is_known = self._mean_gains(
                *_char_ngrams(vocabulary.take(unseen), n)
            )
            unseen = unseen[~is_known]
        return gains

    def _mean_gains(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean gain per language over known features, and whether it has any."""
        indices = np.searchsorted(self.features, hashes)
        is_known = self.features.take(indices, mode="clip") == hashes
        rows = row_indices(offsets)[is_known]
        shape = (len(offsets) - 1, len(self.languages))
        entries, entry_offsets = take_rows(self.entry_bounds, indices[is_known])
        cells = (
            rows.repeat(np.diff(entry_offsets)) * shape[1]
            + self.entry_languages[entries]
        )
        sums = np.bincount(
            cells, self.entry_gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        known_counts = np.bincount(rows, minlength=shape[0])
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the predicted language (`lang_pred`) and its 0-1 confidence (`score`).

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name. The result depends only on the full text, so
    duplicate rows get the same result, column names can't collide, and filtering needs no shuffle.
    """
    return map_texts(model.identify, text, "struct<lang_pred string, score double>")


def fit_language_model(
    documents: DataFrame,
    sample_rows: int = 2000,
    max_entries: int = 2_000_000,
    longest_gram: int = 5,
) -> LanguageModel:
    """Fit a model on the full `text` of at most `sample_rows` documents per `lang`.

    Documents are sampled by text hash. The model keeps the `max_entries` highest frequencies to
    limit the data sent to each task. Duplicate texts count once. Rows with a null `lang` or no
    letters are ignored, as are other columns.
    """
    count_features = partial(_count_features, longest_gram=longest_gram)
    counts = materialize(
        _sample_per_language(documents, sample_rows)
        .mapInArrow(count_features, "lang string, kind long, feature long, count long")
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        counts.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    )
    gain = log(col("count") / col("total")) - _MISSING_LOG_FREQUENCY
    entries = lookup_join(counts, totals, ["lang", "kind"]).select(
        "lang", "feature", greatest(gain, lit(0)).cast("float").alias("gain")
    )
    if counts.count() > max_entries:
        entries = entries.orderBy(desc("gain"), "lang", "feature").limit(max_entries)
    return _build_model(entries.toArrow(), longest_gram)


def _sample_per_language(documents: DataFrame, sample_rows: int) -> DataFrame:
    """Sample up to `sample_rows` distinct texts per language.

    Prefiltering by hash leaves about twice the sample size to shuffle and rank. Duplicates share a
    hash and are kept or dropped together, so the sampling rate is based on the distinct count.
    """
    labelled = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = labelled.dropna(subset=["lang"])
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    counts = materialize(
        labelled.groupBy("lang").agg(count_distinct(sample_key).alias("count"))
    )
    candidates = lookup_join(labelled, counts, ["lang"]).filter(
        sample_key * col("count") < 2 * sample_rows
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    ranked = candidates.select("lang", "text").distinct().withColumn("rank", rank)
    return ranked.filter(col("rank") <= sample_rows).drop("rank")


def _build_model(entries: pa.Table, longest_gram: int) -> LanguageModel:
    languages = pc.unique(entries["lang"]).sort()
    hashes = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    features, entry_counts = np.unique(hashes, return_counts=True)
    return LanguageModel(
        languages.to_pylist(),
        longest_gram,
        features,
        offsets_from_lengths(entry_counts),
        pc.index_in(entries["lang"], languages).to_numpy()[order],
        entries["gain"].to_numpy()[order],
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            words = _extract_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield _build_count_batch(
                lang, _WHOLE_WORD_KIND, hash_strings(words.vocabulary), word_counts
            )
            for n in range(1, longest_gram + 1):
                hashes, offsets = _char_ngrams(words.vocabulary, n)
                ngrams, inverse = np.unique(hashes, return_inverse=True)
                yield _build_count_batch(
                    lang,
                    n,
                    ngrams,
                    np.bincount(inverse, word_counts[row_indices(offsets)]),
                )


def _build_count_batch(
    lang: pa.Scalar, kind: int, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(hashes)),
            "kind": np.full(len(hashes), kind),
            "feature": hashes.view(np.int64),
            "count": counts.astype(np.int64),
        }
    )


def _extract_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and their combining marks."""

    def normalize_lines(lines: str) -> str:
        return _NON_WORD_PATTERN.sub(" ", unicodedata.normalize("NFC", lines).lower())

    return Words.of(texts).respelled(normalize_lines)


def _char_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, padding both sides with a space when n > 1."""
    padding = " " if n > 1 else ""
    return ngram_hashes(
        *code_points(pc.binary_join_element_wise(padding, words, padding, "")), n
    )
