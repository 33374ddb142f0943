"""Words and word shingles of Arrow text batches as NumPy arrays, without a Python object per word.

A batch is cut into pieces of whole texts.  Words are byte ranges of a piece;
each has a 64-bit hash in which A-Z equal a-z, so equal words have equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FOLD = (0x94D049BB133111EB, 0xBF58476D1CE4E5B9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)

#: A random number for each byte, and the same with A-Z equal to a-z.
BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_code = BYTE_CODES.copy()
_code[65:91] = _code[97:123]

_byte = np.arange(256)
#: Bytes of words that hold letters and digits only; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122))
#: Bytes of words that end at white space only.
NOT_SPACE = ~np.isin(_byte, [32, 9, 10, 11, 12, 13])


@dataclass
class Piece:
    """Consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is row ``first_row + i``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Byte ranges and hashes of a piece's words; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cuts a text column into pieces of about ``piece_bytes``; a longer text is a piece of its own, null is empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(binary) == 0:
        return
    _, offsets, values = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(binary):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + piece_bytes, side="right")) - 1)
        stop = min(stop, len(binary))
        yield Piece(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << log_size) - 1, base, np.uint64)]) for base in (_BASE, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_FOLD[0])
    return values ^ (values >> np.uint64(29))


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``codes``, from one running sum over all of them."""
    power, inverse = _powers(max(20, len(codes).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


def words(piece: Piece, letters: np.ndarray) -> Words:
    """The maximal runs of ``letters`` (256 flags) inside each text."""
    inside = letters[piece.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[piece.bounds] = True
    before = np.r_[False, inside][:-1] & ~edge[:-1]
    after = np.r_[inside[1:], False][: len(inside)] & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, range_hashes(_code[piece.data], start, end), np.searchsorted(start, piece.bounds))


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the text of each; a shorter text is one shingle as a whole."""
    count = found.per_text()
    stop = np.repeat(found.first[1:], count)
    at = np.arange(len(found.hashes))
    short = np.repeat(count < width, count)
    chosen = np.flatnonzero(np.where(short, at == np.repeat(found.first[:-1], count), at + width <= stop))
    stop = stop[chosen]
    padded = np.r_[found.hashes, np.zeros(width, np.uint64)]
    total = np.zeros(len(chosen), np.uint64)
    for k in range(width):
        word = np.where(chosen + k < stop, padded[chosen + k], np.uint64(0))
        total = (total + word) * np.uint64(_FOLD[k % len(_FOLD)] + 2 * k)
    return mixed(total), found.text_of()[chosen]


def ranges(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``low[i]`` to ``low[i] + count[i]`` (excluded), one range after another."""
    end = np.cumsum(count)
    return np.repeat(low - end + count, count) + np.arange(end[-1] if len(end) else 0)
