"""Hashing the words of many texts at once with numpy.

A batch of texts is one byte buffer.  Words are cut by a table of separator
bytes and hashed with a polynomial over their bytes, so no Python object is
made per word.  A-Z count as a-z.  Texts are UTF-8, and every separator is
an ASCII byte, so cutting bytes is the same as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20260302)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = int(_RNG.integers(2**62, 2**63)) | 5
_ORDER_KEYS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """Word hashes of several texts, in order.

    `offsets[i]:offsets[i + 1]` are the words of text i; `starts` and `ends`
    are byte positions in the joined buffer, `text_starts` where texts begin.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))

        def table(base: int) -> np.ndarray:
            steps = np.full(size, base % 2**64, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers, _inverse = table(_BASE), table(pow(_BASE, -1, 2**64))
    return _powers, _inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def combine(rows: list[np.ndarray]) -> np.ndarray:
    """One hash per position from an ordered list of equally long arrays."""
    total = np.zeros(len(rows[0]), dtype=np.uint64)
    for key, row in zip(_ORDER_KEYS, rows, strict=False):
        total += row * key
    return mix(total + np.uint64(len(rows)))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into consecutive runs of about `max_bytes` (one text at
    least), each with the position it starts at; nulls become empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]


def hash_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Words of a null-free large_string array, cut at `separators`."""
    bounds = _offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    n = len(raw)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separators[raw]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    touching = inside[cut] & inside[cut + 1]
    first[cut[touching]] = True
    last[cut[touching]] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, bounds)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of `size` words of each text, sorted; a shorter
    text is one shingle, a text without words has none."""
    hashes, offsets = words.hashes, words.offsets
    n = len(hashes) - size + 1
    rolling = combine([hashes[k:k + n] for k in range(size)]) if n > 0 else hashes[:0]
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(rolling[a:b - size + 1]))
        elif b > a:
            sets.append(combine([hashes[k:k + 1] for k in range(a, b)]))
        else:
            sets.append(hashes[:0])
    return sets
