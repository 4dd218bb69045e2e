"""Hashes of words and of word sequences for a whole column of texts at once.

All functions work on numpy arrays over the UTF-8 bytes of many texts, so no
Python code runs per word.  A hash is a polynomial over 64-bit integers whose
powers are shared by all texts: the hash of any stretch is a difference of two
prefix sums, shifted back to power zero (Rabin and Karp's rolling hash).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text handled at once, each of which takes some 50 bytes of working memory; a longer text is still handled
#: whole.
CHUNK_BYTES = 1 << 19
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Word hashes of several texts; text ``i`` owns words ``first[i]`` up to ``first[i + 1]``."""
    hashes: np.ndarray
    first: np.ndarray


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers[base]
    if len(known) < n:
        full = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        full[0] = 1
        known = _powers[base] = np.multiply.accumulate(full)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    at = _power(_BASE_INVERSE, len(values) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * at + (ends - starts).astype(np.uint64))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into (number of the first text, bytes, offsets) of about ``CHUNK_BYTES`` each."""
    whole = texts.cast(pa.large_string()).fill_null("")
    if not len(whole):
        return
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(whole):
        end = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, at + 1), len(whole))
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Hash every word, a longest run of bytes not in ``gaps``; ``lower`` treats A-Z as a-z."""
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], ~gaps[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(_stretches(data.astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, offsets))


def windows(found: Words, width: int) -> tuple[np.ndarray, Words]:
    """Hash every run of ``width`` words within one text; also gives each run's first word number."""
    counts = np.diff(found.first)
    limit = np.repeat(found.first[1:], counts)
    starts = np.flatnonzero(np.arange(len(found.hashes)) + width <= limit)
    hashes = _stretches(found.hashes, starts, starts + width)
    return starts, Words(hashes, np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))]))


def whole(found: Words) -> np.ndarray:
    """Hash each text's entire word sequence."""
    return _stretches(found.hashes, found.first[:-1], found.first[1:])
