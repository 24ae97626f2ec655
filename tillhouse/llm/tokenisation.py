"""Batch encoding of text into token ids using a tokenizer file."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.tasks import make_list_array
from tillhouse.llm.words import TokenizedTexts

_CACHE_BYTES = 150 << 20
_BYTES_PER_CACHED_WORD = 130
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized `tokenizers` tokenizer and its end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and never merges tokens across it. Each
    distinct word is then encoded only once, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load the tokenizer file on the driver; executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        encoder = _get_cached_encoder(self.definition)
        ids, offsets = encoder.by_word(texts) if self.by_word else encoder.whole(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, packed in enumerate(packed_ids) if packed is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, packed in zip(
                indices, self._learn([distinct_words[i] for i in indices])
            ):
                packed_ids[i] = packed
        lengths = np.fromiter(map(len, packed_ids), np.int64) // 4
        lookup_table = make_list_array(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(packed_ids), np.uint32)
        )
        word_tokens = lookup_table.take(words.ids)
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[words.bounds],
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode new words and cache them until the cache is full.

        There is no eviction, since frequent words tend to appear early.
        """
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        id_bytes = np.array(encoding.ids, np.uint32).tobytes()
        byte_offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        packed_ids = [
            id_bytes[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
        if self._known_bytes < _CACHE_BYTES:
            self._known.update(zip(words, packed_ids))
            self._known_bytes += _BYTES_PER_CACHED_WORD * len(words) + 2 * len(id_bytes)
        return packed_ids


_get_cached_encoder = lru_cache(maxsize=1)(_Encoder)
