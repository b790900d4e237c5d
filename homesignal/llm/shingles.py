"""Vectorised word and shingle hashing of text batches with NumPy.

A word is a maximal run of bytes that aren't separators: by default other than
space and the ASCII controls from tab to carriage return.  The words of a whole batch are hashed together:
a prefix sum of byte values times powers of an odd base gives every word's
polynomial hash modulo 2**64 by one subtraction, so no Python code runs per
word and the cost is linear in the bytes, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLOCK = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2**64, kept for later batches."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes, separators: np.ndarray = SPACE) -> np.ndarray:
    """The 64-bit hash of every word of UTF-8 text, in order."""
    if not data:
        return np.empty(0, dtype=np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    space = np.ones(len(raw) + 2, dtype=bool)
    space[1:-1] = separators[raw]
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = turns[::2], turns[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw))[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, repeats included."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[offset : offset + count]
    return mix(total)


def texts_words(
    texts: Sequence[str | None], separators: np.ndarray = SPACE, fold: bytes | None = None
) -> Iterator[np.ndarray]:
    """The word hashes of each text; a null text has none.

    ``fold`` maps each byte to another first; a line feed must separate words.
    Short texts are joined into blocks that fit the processor cache and hashed at once.
    """
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(fold)
        if block and size + len(data) > _BLOCK:
            yield from _block_words(block, separators)
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    yield from _block_words(block, separators)


def _block_words(block: list[bytes], separators: np.ndarray) -> Iterator[np.ndarray]:
    if not block:
        return
    data = b"\n".join(block)
    words = word_hashes(data, separators)
    raw = np.frombuffer(data, dtype=np.uint8)
    space = np.ones(len(raw) + 1, dtype=bool)
    space[1:] = separators[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.cumsum([len(x) + 1 for x in block])
    cuts = np.searchsorted(starts, ends)
    begin = 0
    for cut in cuts:
        yield words[begin:cut]
        begin = cut
