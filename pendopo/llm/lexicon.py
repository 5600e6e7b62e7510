"""Weighted lexicon matching for text that may be obfuscated to evade filters."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pendopo.llm.texts import Words, code_points, map_code_points

# Lowercase and uppercase Cyrillic, Greek and other letters that resemble a Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьЬβΒ",
    "c": "сС",
    "d": "ԁđĐ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һҺнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "łŁ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_TO_LATIN = {glyph: latin for latin, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}

# Digits and symbols used in place of letters. "!" and "|" map to 1, which matches both i and l.
_LEETSPEAK_TABLE = str.maketrans("0345789@$!|", "oeastbgas11")

_INVISIBLE = regex.compile(r"[\p{Mn}\p{Cf}]+")
_HOMOGLYPH = re.compile(f"[{''.join(_TO_LATIN)}]")
# Symbols are part of a word if the word continues after them, or if it ends in one or two of @ or $.
_WORD = regex.compile(r"(?:[@$!|]{0,2}+[\p{L}\p{Mc}\p{N}]++)+(?:[@$]{1,2}+(?![@$]))?")
_NON_PLAIN_LINE = re.compile(r"^(?![a-z]*+$).+", re.MULTILINE)
_CLOSING_PUNCTUATION = re.compile(r"[.,;:!?]{1,3}$", re.MULTILINE)

STEM_WILDCARD = "*"


def normalize_texts(texts: pa.Array) -> Words:
    """Return lowercase words, stripping invisible and combining marks and replacing look-alikes."""
    return Words.of(texts).respelled(_normalize_lines)


def density_per_hit(words: Words) -> np.ndarray:
    """Return the density that a single hit of weight 1 contributes to each text."""
    return 1 / np.sqrt(np.maximum(np.diff(words.bounds), 1))


def _normalize_lines(lines: str) -> str:
    lines = _HOMOGLYPH.sub(
        lambda match: _TO_LATIN[match[0]], unicodedata.normalize("NFKC", lines)
    )
    lines = _INVISIBLE.sub("", lines.casefold())
    return _NON_PLAIN_LINE.sub(_undo_substitutions, _CLOSING_PUNCTUATION.sub("", lines))


def _undo_substitutions(line: re.Match) -> str:
    """Decode leetspeak in words that contain a letter, leaving numbers unchanged."""
    words = _WORD.findall(re.sub(r"[@$!|]{3,}", " ", line[0]))
    return " ".join(
        w.translate(_LEETSPEAK_TABLE) if any(map(str.isalpha, w)) else w for w in words
    )


class Hit(NamedTuple):
    """A lexicon entry matched at [`start`, `stop`) in a normalized text."""

    entry: str
    start: int
    stop: int


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress the matches inside them.

    An entry is one or more whole words; a trailing `*` makes the last word a prefix match. An
    unaccented letter also matches its accented forms, while an accented letter matches only itself.
    A text's density is its total hit weight divided by the square root of its word count, so a long
    text needs more hits than a short one, but length alone can't mask them. The score rises from 0
    towards 1 and equals 0.5 when the density equals `threshold`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.1

    def hits(self, words: Words) -> Iterator[tuple[str, list[Hit]]]:
        """Yield each normalized, space-padded text with the hits not covered by an exception."""
        term_matcher = _AhoCorasickMatcher(list(self.weights))
        exception_matcher = _AhoCorasickMatcher(self.exceptions)
        for normalized, unpadded_skeleton in zip(words.joined(), _to_skeletons(words)):
            text = f" {normalized} "
            skeleton = f" {unpadded_skeleton} "
            hits = term_matcher.find(text, skeleton)
            if hits and (exception_hits := exception_matcher.find(text, skeleton)):
                exception_mask = np.zeros(len(text), bool)
                for exception_hit in exception_hits:
                    exception_mask[exception_hit.start : exception_hit.stop] = True
                hits = [
                    hit
                    for hit in hits
                    if not exception_mask[hit.start : hit.stop].all()
                ]
            yield text, hits

    def densities(self, texts: pa.Array) -> np.ndarray:
        words = normalize_texts(texts)
        weights = [
            sum(self.weights[hit.entry] for hit in hits) for _, hits in self.hits(words)
        ]
        return np.array(weights) * density_per_hit(words)

    def scores(self, texts: pa.Array) -> np.ndarray:
        densities = self.densities(texts)
        return densities / (densities + self.threshold)


def _strip_accent(char: str) -> str:
    return unicodedata.normalize("NFD", char)[0] if char < "\u0250" else char


def _to_skeletons(words: Words) -> pa.Array:
    """Return the joined texts with Latin accents stripped and l and 1 mapped to i.

    Character positions are preserved.
    """
    chars, _ = code_points(pc.binary_join_element_wise(words.vocabulary, "", " "))
    skeleton_chars = map_code_points(
        chars, lambda char: "i" if _strip_accent(char) in "l1" else _strip_accent(char)
    )
    skeletons = pc.split_pattern(
        pa.array([skeleton_chars.tobytes().decode("utf-32-le")]), " "
    ).flatten()
    return words._replace(vocabulary=skeletons).joined()


class _AhoCorasickMatcher:
    """Aho-Corasick matcher that searches skeletons, then verifies each match against the text."""

    def __init__(self, entries: Sequence[str]) -> None:
        words = normalize_texts(pa.array(entries, pa.string()))
        entries_by_skeleton = defaultdict(list)
        for entry, normalized, skeleton in zip(
            entries, words.joined(), _to_skeletons(words)
        ):
            if pattern := normalized.as_py():
                suffix = "" if entry.endswith(STEM_WILDCARD) else " "
                entries_by_skeleton[f" {skeleton}{suffix}"].append((entry, pattern))
        self._automaton = ahocorasick.Automaton()
        for skeleton, candidates in entries_by_skeleton.items():
            self._automaton.add_word(skeleton, (len(skeleton), candidates))
        self._automaton.make_automaton()

    def find(self, text: str, skeleton: str) -> list[Hit]:
        if not len(self._automaton):
            return []
        hits = []
        for end_index, (length, candidates) in self._automaton.iter(skeleton):
            start = end_index + 2 - length
            for entry, pattern in candidates:
                char_pairs = zip(text[start : start + len(pattern)], pattern)
                if all(
                    actual in (expected, "1") or _strip_accent(actual) == expected
                    for actual, expected in char_pairs
                ):
                    hits.append(Hit(entry, start, start + len(pattern)))
        return hits
