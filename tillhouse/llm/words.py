"""Vectorized word tokenization and n-gram fingerprinting for batches of text."""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import lengths_to_offsets, mix64

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts:
    """The words of a batch of texts, indexed as one flat sequence. A null text has no words.

    Word `i` is `raw[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to
    `bounds[t + 1]`. `separators` must be ASCII bytes and include the space. `lower` affects A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        text_bytes = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        raw = b" ".join([b"", *text_bytes, b""])
        self.raw = raw.lower() if lower else raw
        is_word_byte = np.frombuffer(
            self.raw.translate(_build_word_byte_mask(separators)), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in text_bytes])
        )
        self._separators = separators
        self._fingerprints: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """For each word, its index in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def fingerprints(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word.

        Equal n-grams have equal hashes across batches. The value is undefined where fewer than
        `n` words remain in the text.
        """
        if n not in self._fingerprints:
            if n == 1:
                distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
                hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
                    self.ids
                ]
            else:
                prefix_len = (n + 1) // 2
                suffix_hashes = np.roll(self.fingerprints(n - prefix_len), -prefix_len)
                hashes = mix64(self.fingerprints(prefix_len)) + suffix_hashes
            self._fingerprints[n] = hashes
        return self._fingerprints[n]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self.raw.translate(None, self._separators)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()


@cache
def _build_word_byte_mask(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))
