"""Vectorised splitting and hashing of words over a whole Arrow batch of texts.

Texts are handled as UTF-8 bytes laid end to end, so the cost per byte is a few
numpy operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial word hash modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of some rows: the row, first byte, byte after the end, hash, and hash of the first few bytes of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    head: np.ndarray


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and the offsets of its rows (NULL: empty)."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, head_bytes: int = 0) -> Words:
    """Maximal stretches of bytes whose entry in ``letters`` is not 0, within each row.

    ``letters`` maps a byte to the byte it counts as, which folds case while hashing.
    Equal words have equal hashes everywhere. With ``head_bytes``, ``head`` has the
    hash of that many first bytes of each word.
    """
    folded = letters[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    opens[borders] = inside[borders]
    start = np.flatnonzero(opens)
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64), np.empty(0, np.uint64))
    closes = inside[:-1] & ~inside[1:]
    cut = borders[borders > 0] - 1
    closes[cut] = inside[cut]
    end = np.flatnonzero(closes) + 1
    length = end - start
    letters_only = folded[inside[:-1]].astype(np.uint64)
    first = np.cumsum(length) - length
    place = np.arange(len(letters_only)) - np.repeat(first, length)
    terms = (letters_only + np.uint64(1)) * powers(int(length.max()))[place]
    value = np.add.reduceat(terms, first)
    row = np.searchsorted(offsets, start, side="right") - 1
    if head_bytes:
        terms[place >= head_bytes] = 0
        return Words(row, start, end, mixed(value), mixed(np.add.reduceat(terms, first)))
    return Words(row, start, end, mixed(value), np.empty(0, np.uint64))


def letters_table(fold_case: bool, marks: bool) -> np.ndarray:
    """Byte classes for ``split_words``.

    Words end at the six ASCII blanks; without ``marks``, at any ASCII
    character that is neither letter nor digit.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # a byte that no text has, as 0 stands for blanks
    if fold_case:
        table[65:91] += 32
    if not marks:
        table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table
