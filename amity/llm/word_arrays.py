"""Words of many texts at once, as numpy arrays.

Arrow hands a task its texts as one block of UTF-8 bytes. The functions here
find the words in that block, and hash words and runs of words, with a few
array operations for each block instead of Python steps for each word.

Hashes are polynomials over 64-bit values, so a run's hash follows from two
prefix sums. Equal words or runs always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans: True for the bytes inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[: len(values)], out=sums[1:])
    return sums


def _run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


class Texts(NamedTuple):
    """A block of texts: its first row, its bytes, and where each text begins and the last one ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts of about ``block_bytes``; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        after = min(after, len(column))
        yield Texts(row, data[bounds[row] : bounds[after]], bounds[row : after + 1] - bounds[row])
        row = after


class Words(NamedTuple):
    """Words of a block in text order: text index, first byte, byte after the last, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def find_words(texts: Texts, word_bytes: np.ndarray, fold_case: bool = False) -> Words:
    """The longest runs of ``word_bytes`` in each text; ``fold_case`` hashes A-Z as a-z."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    before, behind = inside[:-1].copy(), inside[1:].copy()
    before[edges - 1] = False
    behind[edges - 1] = False
    begins[1:] &= ~before
    finishes[:-1] &= ~behind
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = _prefix_sums((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data])
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, _run_hashes(sums, start, end))


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of ``length`` words of one text starts (word indexes), and the hashes of these runs."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    starts = np.flatnonzero(words.text[:n] == words.text[length - 1 :])
    return starts, _run_hashes(_prefix_sums(words.hash), starts, starts + length)


def sequence_hashes(words: Words, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``first`` up to ``after`` (word indexes)."""
    return _run_hashes(_prefix_sums(words.hash), first, after)


def cut_before_spaces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into parts in front of each run of white space.

    Returns the text index, first byte and end of each part. Behind a character
    that may itself be white space beyond ASCII no cut is made, so a run is
    always whole.
    """
    data, bounds = texts.data, texts.bounds
    space = ~NOT_SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    start = np.flatnonzero(cut)
    return np.searchsorted(bounds, start, "right") - 1, start, np.append(start[1:], len(data))


def distinct_parts(texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte strings among the parts, and for each part the index of its string.

    Parts count as equal if their 64-bit hashes are; in a block of a million
    parts, two different ones share a hash about once in 10^7 blocks.
    """
    hashes = _run_hashes(_prefix_sums(_BYTE_VALUES[texts.data]), start, end)
    _, first, index = np.unique(hashes, return_index=True, return_inverse=True)
    data = texts.data.tobytes()
    return [data[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)], index


def gather(lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Positions of the items of runs ``index``, in turn, where runs of ``lengths`` stand one after another."""
    begins = np.cumsum(lengths) - lengths
    wanted = lengths[index]
    return np.repeat(begins[index] - (np.cumsum(wanted) - wanted), wanted) + np.arange(wanted.sum())


def group_bounds(keys: np.ndarray, n_groups: int) -> np.ndarray:
    """For sorted ``keys`` in 0..n_groups-1: where each group starts, and the end of the last."""
    return np.searchsorted(keys, np.arange(n_groups + 1))
