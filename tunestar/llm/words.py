"""Vectorized word and shingle hashing over UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  The functions work on many texts at once with
numpy, so short texts share the cost of a call and a text of any length costs
a few passes over its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

#: Characters hashed together; bounds the memory of one call to about 50 bytes each.
GROUP_CHARS = 300_000

_BLANK = re.compile(r"[ \t-\r]")
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def codes(count: int, seed: int = 0) -> np.ndarray:
    """``count`` repeatable 64-bit codes."""
    return mix(np.arange(1 + seed, 1 + seed + count, dtype=np.uint64) * GOLDEN)


BYTE_CODES = codes(256)


def encoded(text: str | None) -> bytes:
    """The text as UTF-8 (null: empty)."""
    return (text or "").encode("utf-8", "surrogatepass")


def grouped(texts: Iterable[str | None], limit: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts in groups of about ``limit`` characters; a longer text forms its own group."""
    group, size = [], 0
    for text in texts:
        length = len(text or "")
        if group and size + length > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of every word in ``data``.

    A word's hash is the sum of its byte codes, each times a code of its
    offset in the word, so it does not depend on where the word stands.
    """
    solid = ~IS_BLANK[data]
    edges = np.flatnonzero(np.diff(solid.view(np.int8), prepend=0, append=0))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    offset = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    weights = codes(int(lengths.max()), 1000)
    return starts, mix(np.add.reduceat(BYTE_CODES[data[solid]] * (weights | np.uint64(1))[offset], first))


def _pieces(text: str, width: int, limit: int) -> Iterator[str]:
    """Parts of a long text that together have its shingles and no others."""
    few, enough = (re.compile(rf"(?:[ \t-\r]*+[^ \t-\r]++){{{n}}}") for n in (width - 1, width))
    at = 0
    while len(text) - at > limit and (gap := _BLANK.search(text, at + limit)):
        more = few.match(text, gap.start())
        if more is None:   # the shingles that start here run to the end of the text
            break
        if enough.match(text, at, more.end()):
            yield text[at:more.end()]
        at = gap.start()
    if at == 0 or enough.match(text, at):
        yield text[at:]


def shingle_sets(texts: list[str | None], width: int, limit: int = 4 * GROUP_CHARS) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its ``width``-word shingles.

    A-Z count as a-z.  A text with fewer words gives its whole word sequence
    as one shingle; a null text or one without words gives an empty array.  Texts of more than ``limit``
    characters are read in parts.
    """
    if any(len(t or "") > limit for t in texts):
        return [np.unique(np.concatenate([shingle_sets([p], width, len(p))[0] for p in _pieces(t or "", width, limit)]))
                for t in texts]
    parts = [encoded(t) for t in texts]
    data = LOWER[np.frombuffer(b" ".join(parts) + b" ", np.uint8)]
    starts, words = word_hashes(data)
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    last = np.searchsorted(starts, text_ends)
    first = np.concatenate(([0], last[:-1]))
    room = np.repeat(last, last - first) - np.arange(len(words))  # words from here to the end of the text
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for k, weight in enumerate(codes(width, 2000) | np.uint64(1)):
        total += np.where(room > k, padded[k:k + len(words)] * weight, np.uint64(0))
    total = mix(total)
    return [np.unique(total[a:max(b - width + 1, a + 1)]) if b > a else total[:0] for a, b in zip(first, last)]
