"""Words and word shingles of many texts at once, as numpy arrays.

A batch of texts becomes one array of code points. Words are maximal runs of letters, marks
and digits, compared without case; each is represented by a 64-bit hash. Everything here works
on whole texts and costs a few array operations per character.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BATCH_CHARS = 200_000

_CHAR_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Of each code point up to U+FFFF: whether it is part of a word, and its lower case."""
    chars = [chr(i) for i in range(1 << 16)]
    word = np.fromiter((unicodedata.category(c)[0] in "LMN" for c in chars), bool, len(chars))
    lower = np.fromiter((ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars), np.uint32, len(chars))
    return word, lower


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n - 1, modulo 2**64."""
    out, value = np.empty(n, np.uint64), 1
    for i in range(n):
        out[i] = value
        value = value * base & _MASK
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(33))) * _MIX_1
    x = (x ^ (x >> np.uint64(33))) * _MIX_2
    return x ^ (x >> np.uint64(33))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Words:
    """Words of a batch: hashes, and text i has those from bounds[i] up to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_runs(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every maximal run of code points marked inside; also returns where the runs start."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    kept = codes[inside].astype(np.uint64)
    at = np.flatnonzero(first[inside])
    lengths = np.diff(at, append=len(kept))
    places = np.arange(len(kept)) - np.repeat(at, lengths)
    kept += np.uint64(1)
    kept *= powers(_CHAR_BASE, 1 << int(lengths.max()).bit_length())[places]
    return mix(np.add.reduceat(kept, at) + lengths.astype(np.uint64)), starts


def fold(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points, and which of them belong to words. Those past U+FFFF do."""
    word, lower = _tables()
    low = np.minimum(codes, 0xFFFF)
    past = codes > 0xFFFF
    return np.where(past, codes, lower[low]), word[low] | past


def words(texts: list[str]) -> Words:
    """The words of each text. A text without any has none."""
    codes, inside = fold(code_points("\n".join(texts)))
    hashes, starts = hash_runs(codes, inside)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(hashes, np.concatenate([[0], np.searchsorted(starts, ends)]))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hashes of every run of so many words. A shorter text has one shingle of all its words."""
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    base = powers(_WORD_BASE, size)
    rolled = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for j in range(size):
        rolled += h[j : len(h) - size + 1 + j] * base[j]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    places = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], per_text)
    out = np.zeros(len(places), np.uint64)
    whole = np.repeat(counts >= size, per_text)
    out[whole] = rolled[places[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        part = h[bounds[i] : bounds[i + 1]]
        out[out_bounds[i]] = (part * base[: len(part)]).sum(dtype=np.uint64) + np.uint64(len(part))
    return Words(mix(out), out_bounds)


def text_slices(batch: pa.RecordBatch, column: str, chars: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a batch, about so many characters at a time, with the first one's row.

    A null counts as an empty text. A longer text comes alone and whole.
    """
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, texts[start:]
