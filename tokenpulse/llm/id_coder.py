"""Compressed blocks of token ids: an adaptive model drives a range coder.

Three predictions are mixed for every id: the id that last followed the two
ids before it (order 2), the one that last followed the id before it (order 1),
and the frequencies of all ids so far (order 0). An id's probability is the
weighted sum of what the three give it. The weights are learned as well: they
follow how often each prediction was right when both were as sure as now.

A block is cut into lanes of equal length that advance together, so that one
numpy operation codes an id of every lane, and all lanes teach one model. Every
block starts with an empty model and carries checksums of its ids and its code:
it can be read alone, and damage is found.

Layout of a block, little-endian: ``magic, ids, lanes, vocabulary, crc32 of the
ids, crc32 of the rest`` (six 32-bit integers), then the number of code words
of each lane, then the code words of all lanes.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31444954
LANES = 4096
LEAST_LANE = 64
PAIR_SLOTS = 1 << 18
CONFIDENCES = 8
# What a miss, then what a hit changes in each confidence.
CHANGES = np.array([s // 2 - s for s in range(CONFIDENCES)] + [1] * (CONFIDENCES - 1) + [0], np.int32)
# Parts of order 0's range for which a decoder notes the ids that reach into them.
PLACES = 1 << 16
# Order 0 keeps at least this part of the range, so that every id can be coded.
LEAST_SHARE = 128
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class _Model:
    """What a block has taught so far; the same steps run when coding and decoding."""

    def __init__(self, vocabulary: int, count: int):
        self.vocabulary = vocabulary
        # Ranges of usual blocks fit 32 bits, which keeps the tables in the processor's cache.
        self.kind = np.int32 if (4 * count + vocabulary) * (LEAST_SHARE + 1) < 2 ** 31 else np.int64
        # For orders 2 and 1: the id that followed last, times CONFIDENCES, plus the confidence in it.
        self.after = [np.zeros(PAIR_SLOTS, self.kind), np.zeros(vocabulary, self.kind)]
        # By both confidences and whether both predict the same id: how often order 2, else order 1, else neither was right.
        self.outcomes = np.ones((CONFIDENCES * CONFIDENCES * 2, 3), np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
        self.widths = (self.counts * 4 + 1).astype(self.kind)
        self.ends = np.cumsum(self.widths, dtype=self.kind)
        self.starts = self.ends - self.widths
        self.total = int(self.ends[-1])
        self.reach = None

    def predict(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Mix the predictions for each lane; returns the size of each lane's whole range.

        Order 0 has ``widths`` in the range, and each predicted id gets its weight on top.
        """
        self.at = [(before * 40503 + last * 2654435) & (PAIR_SLOTS - 1), last]
        self.known = [after[at] for after, at in zip(self.after, self.at)]
        self.sure = [known & (CONFIDENCES - 1) for known in self.known]
        self.guess = [known // CONFIDENCES for known in self.known]
        self.case = ((self.sure[0] * CONFIDENCES + self.sure[1]) * 2 + (self.guess[0] == self.guess[1])).astype(np.int64)
        neither = np.maximum(self.outcomes[:, 2], self.outcomes.sum(axis=1) // LEAST_SHARE + 1)
        self.extra = [(self.outcomes[:, order] * self.total // neither).astype(self.kind)[self.case] for order in range(2)]
        return self.total + self.extra[0] + self.extra[1]

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in their lanes' ranges."""
        width, start = self.widths[ids], self.starts[ids]
        self.ids = ids = ids.astype(self.kind)
        self.hits = [guess == ids for guess in self.guess]
        for guess, extra, hit in zip(self.guess, self.extra, self.hits):
            start += extra * (guess < ids)
            width += extra * hit
        return start, width

    def find(self, place: np.ndarray) -> np.ndarray:
        """The ids at these places of the ranges: take out the extra widths, the smaller id's first."""
        place = place.astype(self.kind)
        least = np.where(self.guess[0] <= self.guess[1], *self.extra)
        for guess, extra in ((np.minimum(*self.guess), least), (np.maximum(*self.guess), self.extra[0] + self.extra[1] - least)):
            place = place - np.minimum(np.maximum(place - self.starts[guess], 0), extra)
        if self.reach is None:
            self.shift = max(0, self.total.bit_length() - PLACES.bit_length() + 1)
            self.reach = np.cumsum(np.bincount((self.ends >> self.shift) + 1, minlength=PLACES + 2), dtype=np.int32)
        # Frequent ids fill whole parts of the range; only where several ids share a part are they searched for.
        part = (place >> self.shift).astype(np.int64)
        ids = self.reach[part]
        shared = np.flatnonzero(ids != self.reach[part + 1])
        ids[shared] = np.searchsorted(self.ends, place[shared], side="right")
        return ids.astype(np.int64)

    def learn(self) -> None:
        """Take in the ids that :meth:`span` was last asked for."""
        outcome = np.where(self.hits[0], 0, 2 - self.hits[1])
        self.outcomes += np.bincount(self.case * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        fresh = self.ids * CONFIDENCES
        for after, at, known, sure, hit in zip(self.after, self.at, self.known, self.sure, self.hits):
            # A hit adds to the confidence, a miss halves it; an id without confidence is replaced.
            after[at] = np.where(hit | (sure > 1), known + CHANGES[sure + hit * CONFIDENCES], fresh)
        self.recent.append(self.ids)
        self.step += 1
        # Often at first, later every 32 steps.
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            self._refresh()


def _narrow(low: np.ndarray, size: np.ndarray, unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Narrow each lane's range to an id's part of it; returns the lanes whose top word is settled.

    Ranges that are too small for the next step are cut.
    """
    low += unit * start.astype(np.uint64)
    size[:] = unit * width.astype(np.uint64)
    small = np.flatnonzero(size <= _LOW)
    if len(small):
        at, width = low[small], size[small]
        apart = (at ^ (at + width - np.uint64(1))) >> _WORD != 0
        width[apart] = (np.uint64(0) - at[apart]) & _LOW
        size[small] = width << _WORD
    return small


def _shape(count: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, count // LEAST_LANE))
    return lanes, -(-count // lanes)


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block that holds ``ids``, each below ``vocabulary``."""
    ids = np.asarray(ids, dtype=np.int64)
    lanes, steps = _shape(len(ids))
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes * steps)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    owners, words = [], []

    every = np.arange(lanes)
    before = last = np.zeros(lanes, np.int64)
    for now in table:
        unit = size // model.predict(before, last).astype(np.uint64)
        settled = _narrow(low, size, unit, *model.span(now))
        owners.append(settled)
        words.append((low[settled] >> _WORD).astype(np.uint32))
        low[settled] <<= _WORD
        model.learn()
        before, last = last, now
    for shift in (_WORD, np.uint64(0)):
        owners.append(every)
        words.append(((low >> shift) & _LOW).astype(np.uint32))
    owner = np.concatenate(owners)
    code = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + code
    head = [MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)]
    return np.array(head, dtype="<u4").tobytes() + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    magic, count, lanes, vocabulary, ids_sum, body_sum = (int(x) for x in np.frombuffer(block, "<u4", 6)) if len(block) >= 24 else [0] * 6
    if magic != MAGIC or zlib.crc32(block[24:]) != body_sum:
        raise ValueError("damaged block of token ids")
    sizes = np.frombuffer(block, "<u4", lanes, 24).astype(np.int64)
    code = np.append(np.frombuffer(block, "<u4", offset=24 + 4 * lanes).astype(np.uint64), np.uint64(0))
    at = np.cumsum(sizes) - sizes
    value = (code[at] << _WORD) | code[at + 1]
    at += 2
    steps = -(-count // lanes)
    model = _Model(vocabulary, lanes * steps)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    table = np.zeros((steps, lanes), np.int64)
    before = last = np.zeros(lanes, np.int64)
    for step in range(steps):
        whole = model.predict(before, last).astype(np.uint64)
        unit = size // whole
        now = table[step] = model.find(np.minimum((value - low) // unit, whole - np.uint64(1)).view(np.int64))
        settled = _narrow(low, size, unit, *model.span(now))
        low[settled] <<= _WORD
        value[settled] = (value[settled] << _WORD) | code[at[settled]]
        at[settled] += 1
        model.learn()
        before, last = last, now
    ids = np.ascontiguousarray(table.T).reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_sum:
        raise ValueError("damaged block of token ids")
    return ids
