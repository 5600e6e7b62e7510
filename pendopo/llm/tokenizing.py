"""Batch tokenization with a cache, so each distinct word is tokenized only once."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pendopo.llm.arrays import pack_binary_rows, offsets_from_lengths, take_rows

_ID_TYPE = "<u4"
_REMEMBERED_BYTES = 8 << 20

# Texts are split where one of these delimiters follows a letter.
_DELIMITERS = " \n.,;:!?"
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# An optional leading space, then letters below U+0800, where all Unicode versions in use agree.
_PLAIN_WORD = r"^ ?[^\PL\x{800}-\x{10FFFF}]+$"

# Byte-level vocabularies represent non-printable Latin-1 bytes as U+0100, U+0101 and so on.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)}


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts, adding no special tokens.

    A byte-level pre-tokenizer always splits between a letter and a delimiter, and before a space
    that follows a visible character, with no lookbehind or lookahead across these boundaries. Texts
    are therefore split there into chunks, whose token IDs are cached. For any other tokenizer, each
    text is a single chunk.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = _supports_word_splitting(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks, chunk_offsets = self._cut(texts)
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = encoded.dictionary
        pa.default_memory_pool().release_unused()
        self._learn(self._chunks[num_cached:])
        indices, token_offsets = take_rows(
            self._bounds, encoded.indices.to_numpy()[num_cached:]
        )
        return self._ids[indices], token_offsets[chunk_offsets]

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, _ID_TYPE), offsets_from_lengths([])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = offsets_from_lengths(list(map(len, encoded)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[_word_ends(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary_rows(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _learn(self, chunks: pa.Array) -> None:
        word_mask = pc.match_substring_regex(chunks.cast(pa.string()), _PLAIN_WORD)
        token_ids = [
            (
                self._word_ids(chunk)
                if is_word and self._by_words
                else self._text_ids(chunk)
            )
            for chunk, is_word in zip(np.asarray(chunks), np.asarray(word_mask))
        ]
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(token_ids), _ID_TYPE)
        )
        lengths = np.fromiter(map(len, token_ids), np.int64)
        self._bounds = offsets_from_lengths(np.append(np.diff(self._bounds), lengths))

    def _word_ids(self, word: bytes) -> list[int]:
        """Tokenize a plain word directly with the model, as the pre-tokenizer wouldn't split it."""
        byte_level_word = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return [token.id for token in self._model.tokenize(byte_level_word)]

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Locate delimiters after ASCII letters, and spaces after visible ASCII or U+00C0 to U+07FF."""
    positions = np.flatnonzero(_IS_DELIMITER.take(data[2:])) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return positions[
        _IS_LETTER.take(prev_byte) | is_visible & (data[positions] == ord(" "))
    ]


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer with no added tokens that word splitting could break."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.content.isalpha()
            or set(token.content) & set(_DELIMITERS)
            for token in added_tokens
        )
    )
