"""License detection: select candidates by winnowed fingerprints, then verify by banded alignment.

Texts are compared as lowercase alphanumeric tokens, ignoring punctuation, line breaks and comment
markers. The fingerprint index (Schleimer, Wilkerson and Aiken, 2003) depends only on the templates
and is sent to every task, so documents are scanned without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from pendopo.llm.arrays import pack_binary_rows, offsets_from_lengths, ngram_hashes
from pendopo.llm.license_texts import TEMPLATES
from pendopo.llm.texts import code_points, map_code_points, map_texts

# Alignment score for a matching word, and penalty for a substitution, deletion or insertion.
_MATCH, _PENALTY = 2, 1
# Minimum fraction of a template's fingerprints that a candidate must match within one band.
_MIN_VOTE_SHARE = 0.2
_MAX_BAND_WIDTH = 64
_UNKNOWN = -1

_MATCH_FIELDS = (
    "license string, coverage double, matched_words long, start long, end long"
)
_MATCH_TYPE = pa.struct(
    {"license": pa.string(), "coverage": pa.float64()}
    | dict.fromkeys(["matched_words", "start", "end"], pa.int64())
)


class Alignment(NamedTuple):
    """A local alignment of a text's words [`start`, `stop`), with `matched` template words."""

    score: int
    matched: int
    start: int
    stop: int


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.8,
    ngram_size: int = 3,
    window_size: int = 3,
) -> DataFrame:
    """Return one row per license template match in `documents` (`doc_id`, `text`).

    `matched_words` and `coverage` are the count and fraction of template words matched. The match
    spans the zero-based code point range [`start`, `end`). Any common run of
    `ngram_size + window_size - 1` words is guaranteed to share a fingerprint. When matches overlap,
    only the best is kept, with ties broken by `license` name.

    A document with no match, including null or empty text, gets one row with null match fields.
    Texts are scanned in full, null ids and duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    index = _TemplateIndex(templates, min_coverage, ngram_size, window_size)
    matches = map_texts(index.scan, "text", f"array<struct<{_MATCH_FIELDS}>>").alias(
        "matches"
    )
    return documents.select("doc_id", matches).select("doc_id", inline_outer("matches"))


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    reversed_argmin = windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + windows.shape[1] - 1 - reversed_argmin)


def align_in_band(
    template: np.ndarray, words: np.ndarray, diagonal: int, radius: int
) -> Alignment:
    """Find the best local alignment with template word i within `radius` of word `diagonal + i`."""
    width = 2 * radius + 1
    positions = np.arange(len(template))[:, None] + np.arange(width) + diagonal - radius
    in_bounds = (positions >= 0) & (positions < len(words))
    is_match = in_bounds & (words.take(positions, mode="clip") == template[:, None])
    match_scores = np.where(is_match, _MATCH, -_PENALTY)

    # The score matrix has a row of zeros, then one row per template word. In banded coordinates, a
    # cell's diagonal predecessor is directly above it.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_penalties = _PENALTY * np.arange(width)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best = np.maximum(
            prev_row[:-1] + row_match_scores, prev_row[1:] - _PENALTY
        ).clip(0)
        row[:-1] = np.maximum.accumulate(best + gap_penalties) - gap_penalties

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    match_positions = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                match_positions.append(int(positions[row, column]))
        elif score == scores[row - 1, column + 1] - _PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    start, stop = (
        (match_positions[-1], match_positions[0] + 1) if match_positions else (0, 0)
    )
    return Alignment(int(scores.max()), len(match_positions), start, stop)


class _Spans(NamedTuple):
    """Tokenized texts: flattened words, per-text offsets, and each word's span within its text."""

    words: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Spans":
        chars, char_offsets = code_points(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = map_code_points(
            chars, lambda char: char.lower()[0] if char.isalnum() else "\0"
        )
        in_word = normalized != 0
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        word_offsets = np.searchsorted(starts, char_offsets)
        text_starts = char_offsets[:-1].repeat(np.diff(word_offsets))
        words = pack_binary_rows(
            normalized[in_word], offsets_from_lengths(ends - starts)
        )
        return cls(words, word_offsets, starts - text_starts, ends - text_starts)


class _TemplateIndex:
    """Inverted index from winnowed fingerprints to (template, position) postings."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_coverage: float,
        ngram_size: int,
        window_size: int,
    ) -> None:
        self.min_coverage = min_coverage
        self.gram_words = ngram_size
        self.names = [name for name in sorted(templates) for _ in templates[name]]
        texts = [text for name in sorted(templates) for text in templates[name]]
        spans = _Spans.of(pa.array(texts, pa.string()))
        encoded = spans.words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = np.split(encoded.indices.to_numpy(), spans.bounds[1:])[:-1]

        self.postings = defaultdict(list)
        self.votes_needed = []
        for template_id, words in enumerate(self.words):
            if len(words) < ngram_size:
                raise ValueError(
                    f"a template of {self.names[template_id]} has too few words"
                )
            hashes, _ = ngram_hashes(
                words, offsets_from_lengths([len(words)]), ngram_size
            )
            positions = winnow(hashes, window_size)
            self.votes_needed.append(_MIN_VOTE_SHARE * len(positions))
            for fingerprint, position in zip(
                hashes[positions].tolist(), positions.tolist()
            ):
                self.postings[fingerprint].append((template_id, position))

    def scan(self, texts: pa.Array) -> pa.Array:
        spans = _Spans.of(texts)
        codes = pc.index_in(spans.words, self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        matches = [[] for _ in range(len(texts))]
        for row, seeds in self._seeds(codes, spans.bounds).items():
            row_slice = slice(*spans.bounds[row : row + 2])
            for template_id, match in self._best_matches(codes[row_slice], seeds):
                coverage = match.matched / len(self.words[template_id])
                span = (
                    spans.starts[row_slice][match.start],
                    spans.ends[row_slice][match.stop - 1],
                )
                matches[row].append(
                    (self.names[template_id], coverage, match.matched, *span)
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _seeds(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list[int]]]:
        """Return the start position implied by each shared fingerprint, by text and template."""
        hashes, ngram_offsets = ngram_hashes(codes, offsets, self.gram_words)
        fingerprints = pa.array(list(self.postings), pa.uint64())
        hits = np.flatnonzero(pc.is_in(hashes, fingerprints))
        rows = np.searchsorted(ngram_offsets, hits, side="right") - 1
        seeds = defaultdict(lambda: defaultdict(list))
        for row, text_pos, fingerprint in zip(
            rows, hits - ngram_offsets[rows], hashes[hits].tolist()
        ):
            for template_id, template_pos in self.postings[fingerprint]:
                seeds[row][template_id].append(text_pos - template_pos)
        return seeds

    def _alignments(
        self, template_id: int, words: np.ndarray, seeds: list[int]
    ) -> Iterator[Alignment]:
        """Yield the template's alignments that meet `min_coverage`.

        Bands are centered on the diagonals with the most votes, and are too narrow to span two
        occurrences of the template.
        """
        length = len(self.words[template_id])
        radius = min(length // 4, _MAX_BAND_WIDTH)
        diagonals, votes = np.unique(seeds, return_counts=True)
        for center in np.argsort(-votes, kind="stable"):
            band = slice(
                *np.searchsorted(diagonals, diagonals[center] + [-radius, radius + 1])
            )
            if votes[center] and votes[band].sum() >= self.votes_needed[template_id]:
                votes[band] = 0
                match = align_in_band(
                    self.words[template_id], words, diagonals[center], radius
                )
                if match.matched / length >= self.min_coverage:
                    yield match

    def _best_matches(
        self, words: np.ndarray, seeds: dict[int, list[int]]
    ) -> list[tuple[int, Alignment]]:
        """Greedily select non-overlapping matches by score minus unmatched template words."""
        ranked = sorted(
            (
                len(self.words[template_id]) - match.matched - match.score,
                template_id,
                match,
            )
            for template_id, diagonals in seeds.items()
            for match in self._alignments(template_id, words, diagonals)
        )
        is_covered = np.zeros(len(words), bool)
        selected = []
        for _, template_id, match in ranked:
            if not is_covered[match.start : match.stop].any():
                is_covered[match.start : match.stop] = True
                selected.append((template_id, match))
        return sorted(selected, key=lambda item: item[1].start)
