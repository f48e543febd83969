"""Vectorised word hashing for Arrow batches of texts.

A word is a run of bytes other than space and tab to carriage return, so
UTF-8 text splits the same way by bytes as by characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * GROUP_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * GROUP_BYTES:
            _powers[base] = table
    return table[:size]


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in groups of bounded size, each with the position of its first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if group and size + len(data) > GROUP_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and each text's offset into them."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    if lower:
        data = LOWER[data]
    gap = SEPARATOR[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    # Prefix sums of byte * base^i; the inverse power moves a word back to position 0.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles, A-Z lower-cased.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives an empty set.
    """
    words, offsets = word_hashes(texts, lower=True)
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(_BASE) + words[i:i + len(rolled)]
    rolled = mix(rolled)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            yield np.unique(rolled[start:end - size + 1])
        else:
            short = int(end - start)
            for h in words[start:end].tolist():
                short = (short + h) * _BASE % (1 << 64)
            yield mix(np.array([short] if end > start else [], dtype=np.uint64))
