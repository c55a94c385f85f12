"""Words of a column of texts as NumPy arrays: where they lie, and a 64-bit hash of each.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; these never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BREAKS = r"[\x20\x09-\x0D]+"

PIECE_BYTES = 4 << 20
LONG_WORD = 256
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of some neighbouring rows of a text column."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row(self) -> np.ndarray:
        """The row of each word, counted from the first row here."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hashed(self.data, self.starts, self.ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _SECOND
    values = (values ^ (values >> np.uint64(29))) * _FIRST
    return values ^ (values >> np.uint64(32))


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, eight bytes at a time over all spans at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    result = lengths.astype(np.uint64) * _FIRST
    at, left, which = starts, lengths, slice(None)
    while len(at):
        unused = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
        chunk = (eight[at] << unused) >> unused
        value = (result[which] ^ chunk) * _SECOND
        result[which] = value ^ (value >> np.uint64(31))
        more = np.flatnonzero((left > 8) & (lengths[which] <= LONG_WORD))
        which = more if isinstance(which, slice) else which[more]
        at, left = at[more] + 8, left[more] - 8
    for k in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        result[k] = np.frombuffer(digest, "<u8")[0]
    return mixed(result)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def split_rows(offsets: np.ndarray, most: int = PIECE_BYTES) -> Iterator[slice]:
    """Runs of whole rows of about ``most`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield slice(first, last)
        first = last


def letters_only() -> np.ndarray:
    """For ``fold``: lower-case ASCII letters, keep digits and all characters beyond ASCII, and blank the rest."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[48:58] = np.arange(48, 58)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def words(texts: pa.Array, most: int = PIECE_BYTES, fold: np.ndarray | None = None) -> Iterator[Words]:
    """The words of all rows, in pieces of about ``most`` bytes of text.

    ``fold`` gives a byte for each byte, to be put in its place beforehand.
    """
    data, offsets = text_bytes(texts)
    for rows in split_rows(offsets, most):
        begin, bounds = offsets[rows.start], offsets[rows.start : rows.stop + 1]
        bounds = bounds - begin
        piece = data[begin : begin + bounds[-1]]
        piece = piece if fold is None else fold[piece]
        inside = ~((piece == 32) | ((piece - np.uint8(9)) < 5))
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(bounds))
        starts[bounds[filled]] = inside[bounds[filled]]
        ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1] - 1]
        starts = np.flatnonzero(starts)
        yield Words(rows, piece, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every ``size`` neighbouring values, by their first position."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= _FIRST
        total += hashes[k : k + count]
    return mixed(total)


def full_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """The first position of every window of ``size`` words that lies within one row."""
    fits = np.maximum(np.diff(offsets) - size + 1, 0)
    total = int(fits.sum())
    shift = np.repeat(offsets[:-1] - (np.cumsum(fits) - fits), fits)
    return np.arange(total) + shift
