"""Vectorised 64-bit hashes of words and word shingles.

Whole batches of texts are hashed with numpy: every character is looked up in
a table that folds case and marks separators, prefix sums of a polynomial hash
give each word's value, and a second polynomial over word values gives each
shingle's. Equal word sequences always get equal hashes; different ones
collide with probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

BLOCK_CHARS = 1 << 19
_CHAR_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_SPACES = (0x20, *range(0x09, 0x0E))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _character_values(kind: str) -> np.ndarray:
    """Hash value of each code point, 0 for separators.

    ``spaced``: words end at ASCII white space and A-Z equal a-z.
    ``alphanumeric``: words are runs of letters and digits in any case.
    ``terms``: ASCII other than letters and digits separates, and A-Z equal a-z.
    """
    folded = np.arange(0x110000, dtype=np.uint64)
    if kind == "spaced":
        folded[0x41:0x5B] += np.uint64(0x20)
        separator = np.zeros(len(folded), dtype=bool)
        separator[list(_SPACES)] = True
    elif kind == "terms":
        folded[0x41:0x5B] += np.uint64(0x20)
        separator = np.array([i < 0x80 and not chr(i).isalnum() for i in range(len(folded))])
    elif kind == "alphanumeric":
        chars = [chr(i) for i in range(len(folded))]
        separator = ~np.fromiter((c.isalnum() for c in chars), bool, len(chars))
        folded = np.fromiter((ord(c.lower()[0]) for c in chars), np.uint64, len(chars))
    else:
        raise ValueError(f"unknown kind of word: {kind}")
    values = mix64(folded + np.uint64(_CHAR_BASE)) | np.uint64(1)
    values[separator] = 0
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the character base and of its inverse modulo 2**64."""
    up = np.full(size, _CHAR_BASE, dtype=np.uint64)
    down = np.full(size, pow(_CHAR_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _joined_word_hashes(text: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of one string and their start positions."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    values = _character_values(kind)[codes]
    in_word = np.zeros(len(values) + 2, dtype=np.int8)
    in_word[1:-1] = values != 0
    edges = np.flatnonzero(np.diff(in_word))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts]), starts


def blocks(texts: Sequence[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` characters each, one text at least."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "") + 1
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, and where each text's begin (one more at the end)."""
    texts = [t or "" for t in texts]
    hashes, starts = _joined_word_hashes("\n".join(texts), kind)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside each text, repeats kept.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(n)))
    out = np.empty(out_offsets[-1], dtype=np.uint64)
    base = np.uint64(_WORD_BASE)
    if len(words) >= width:
        rolling = words[: len(words) - width + 1].copy()
        for j in range(1, width):
            rolling = rolling * base + words[j : len(words) - width + 1 + j]
        rolling = mix64(rolling)
        inside = np.ones(len(rolling), dtype=bool)
        for j in range(1, width):
            cut = offsets[1:-1] - j
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        long_text = np.repeat(counts >= width, n)
        out[long_text] = rolling[inside]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.array([counts[i]], dtype=np.uint64)
        for j in range(offsets[i], offsets[i + 1]):
            value = value * base + words[j : j + 1]
        out[out_offsets[i]] = mix64(value)[0]
    return out, out_offsets


def shingle_sets(texts: Sequence[str | None], width: int, kind: str) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for start, end in blocks(texts):
        shingles, offsets = shingle_hashes(*word_hashes(texts[start:end], kind), width)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles[a:b])
