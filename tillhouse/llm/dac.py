"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first
chunk, and each later level stores the next chunk of the values that have one. A continuation bitmap
per level flags those values, so a value's index on the next level is its rank (the number of set
bits before it), which a rank directory provides in constant time. This stores small values
compactly while still allowing random access.

Binary layout (all integers little-endian):

    number of levels (8 bytes), then per level its chunk width and chunk count (8 bytes each)
    per level: the packed chunks; and on all but the last level the continuation bitmap, followed
               by the number of set bits before each 512-bit block (4 bytes each)
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_BITS_PER_FLAG = 1 + 32 / _BLOCK_BITS
_VALUES_PER_STEP = 1 << 16


def encode(values: np.ndarray) -> bytes:
    remaining = values.astype("<u4")
    widths = _choose_chunk_widths(remaining)
    header, buffers = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        buffers += _pack_bits(remaining, width)
        if level < len(widths):
            remaining = remaining >> width
            has_next_chunk = remaining > 0
            block_popcounts = np.add.reduceat(
                has_next_chunk, np.arange(0, len(remaining), _BLOCK_BITS), dtype="<u4"
            )
            rank_directory = (np.cumsum(block_popcounts) - block_popcounts).astype(
                "<u4"
            )
            buffers += [np.packbits(has_next_chunk, bitorder="little"), rank_directory]
            remaining = remaining[has_next_chunk]
    return b"".join([np.array(header, "<u8"), *buffers])


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DacReader:
    """Random-access decoder that fetches only the bytes it needs through `read(offset, size)`."""

    def __init__(self, read: Callable[[int, int], bytes]):
        n_levels = int.from_bytes(read(0, 8), "little")
        level_headers = (
            np.frombuffer(read(8, 16 * n_levels), "<u8").reshape(-1, 2).tolist()
        )
        self._read = read
        self._count = level_headers[0][1]
        self._levels = []
        offset = 8 + 16 * n_levels
        for width, count in level_headers:
            bitmap_offset = offset + _ceil_div(count * width, 8)
            directory_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + 4 * _ceil_div(count, _BLOCK_BITS)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"values {start} to {stop} of {len(self)}")
        return self._from_level(0, start, stop - start)

    def _from_level(self, level_index: int, start: int, count: int) -> np.ndarray:
        level = self._levels[level_index]
        values = self._chunks(level, start, count)
        if level_index + 1 < len(self._levels) and count:
            rank, has_next_chunk = self._marks(level, start, count)
            continued_indices = np.flatnonzero(has_next_chunk)
            values[continued_indices] |= (
                self._from_level(level_index + 1, rank, len(continued_indices))
                << level.width
            )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        size = _ceil_div(first_bit + count * level.width, 8)
        padded = self._read(level.chunks_at + first_byte, size) + bytes(8)
        unaligned_words = np.ndarray(size + 1, "<i8", padded, strides=1)
        bit_offsets = first_bit + np.arange(count) * level.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << level.width) - 1
        ).astype("<u4")

    def _marks(self, level: _Level, start: int, count: int) -> tuple[int, np.ndarray]:
        """Return the number of set bits before `start` and the next `count` continuation bits."""
        block, bit_offset = divmod(start, _BLOCK_BITS)
        block_rank = int.from_bytes(
            self._read(level.directory_at + 4 * block, 4), "little"
        )
        bitmap = self._read(
            level.bitmap_at + block * _BLOCK_BITS // 8, _ceil_div(bit_offset + count, 8)
        )
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(
            bool
        )
        return (
            block_rank + int(bits[:bit_offset].sum()),
            bits[bit_offset : bit_offset + count],
        )


def _choose_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Choose the chunk widths that minimise the encoded size, using dynamic programming."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    value_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(start_bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (value_counts[start_bit] * (max_bits - start_bit), (max_bits - start_bit,))
        ]
        for width in range(1, max_bits - start_bit):
            cost, widths = find_best_split(start_bit + width)
            candidates.append(
                (
                    value_counts[start_bit] * (width + _BITS_PER_FLAG) + cost,
                    (width, *widths),
                )
            )
        return min(candidates)

    return find_best_split(0)[1]


def _pack_bits(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Bit-pack the lowest `width` bits of each value."""
    packed = []
    for start in range(0, len(values), _VALUES_PER_STEP):
        batch_bytes = values[start : start + _VALUES_PER_STEP].view(np.uint8)
        bits = np.unpackbits(batch_bytes, bitorder="little").reshape(-1, 32)
        packed.append(np.packbits(bits[:, :width], bitorder="little"))
    return packed


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
