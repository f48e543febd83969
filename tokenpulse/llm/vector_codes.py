"""Compressed vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are turned into integers first, so codebooks, codes and errors are
exact and do not depend on how rows are spread over tasks.

The nearest entry is found with bitmasks. In every dimension the entries are
sorted by coordinate, and each position of that order carries a mask of the
entries before it. A first guess gives a radius that the nearest entry cannot
exceed. In each dimension that radius selects a range of the order, whose entries
are the difference of two masks; the masks of all dimensions are intersected.
What remains holds every entry within the radius, ties included, and only these
are measured, until their distance passes that of the guess.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.session import checkpoint_root

ENTRIES = 256
PARTS = 4
ROUNDS = 4
SCALE = 1024
# Entries next to a point in the first order that are measured for the first radius.
GUESSES = 8
# Points compared at once.
CHUNK = 2048
# Dimensions measured before entries that are already too far are dropped.
STEP = 4


class Codebook:
    """Up to 256 entries of integer coordinates, searched exactly by masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dims = entries.shape
        # The dimension that spreads the entries most gives the best first guess.
        self.widest = int(np.argmax(entries.max(axis=0) - entries.min(axis=0)))
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.ascontiguousarray(np.take_along_axis(entries, self.order, axis=0).T)
        words = -(-count // 64)
        bits = np.zeros((count, words), dtype=np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        # before[d, i]: the first i entries in the order of dimension d.
        self.before = np.zeros((dims, count + 1, words), dtype=np.uint64)
        for d in range(dims):
            self.before[d, 1:] = np.bitwise_or.accumulate(bits[self.order[:, d]], axis=0)

    def _radius(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to a near entry."""
        count = len(self.entries)
        at = np.searchsorted(self.sorted[self.widest], points[:, self.widest]) - GUESSES // 2
        best = None
        for k in range(min(GUESSES, count)):
            entry = self.order[np.clip(at + k, 0, count - 1), self.widest]
            apart = ((points - self.entries[entry]) ** 2).sum(axis=1)
            best = apart if best is None else np.minimum(best, apart)
        return best

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first of equally near ones) and its squared distance."""
        found = [self._nearest(points[i:i + CHUNK]) for i in range(0, len(points), CHUNK)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = self._radius(points)
        reach = np.ceil(np.sqrt(most.astype(np.float64))).astype(np.int64) + 1
        near = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for d, (line, masks) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(line, points[:, d] - reach, side="left")
            high = np.searchsorted(line, points[:, d] + reach, side="right")
            near &= masks[high] ^ masks[low]
        point, entry = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        apart = np.zeros(len(point), dtype=np.int64)
        for d in range(points.shape[1]):
            apart += (points[point, d] - self.entries[entry, d]) ** 2
            if d % STEP == STEP - 1:
                keep = apart <= most[point]
                point, entry, apart = point[keep], entry[keep], apart[keep]
        # Entries of a point stand in ascending order, so the first of the least distances is the right one.
        starts = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(apart, starts)
        first = np.flatnonzero(apart == least[point])
        return entry[first[np.unique(point[first], return_index=True)[1]]], least


def _integers(vectors: pa.Array, dims: int) -> np.ndarray:
    """Scaled integer components, kept so small that squared distances fit in 64 bits."""
    limit = int((2 ** 62 / dims) ** 0.5) // 2
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(values, -limit / SCALE, limit / SCALE) * SCALE).astype(np.int64).reshape(-1, dims)


def _part_sums(books: list[np.ndarray], dims: int):
    """Vectors to the sum and number of the parts at each codebook entry, added up over the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = dims // PARTS
        searched = [Codebook(b) for b in books]
        sums = np.zeros((PARTS, ENTRIES, width + 1), dtype=np.int64)
        for batch in batches:
            points = _integers(batch.column(0), dims)
            for part, book in enumerate(searched):
                own = points[:, part * width:(part + 1) * width]
                entry, _ = book.nearest(own)
                np.add.at(sums[part], entry, np.column_stack((own, np.ones(len(own), np.int64))))
        part, entry = np.nonzero(sums[:, :, -1])
        place = np.tile(np.arange(width + 1), len(part))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, width + 1), pa.int32()), pa.array(np.repeat(entry, width + 1), pa.int32()),
             pa.array(place, pa.int32()), pa.array(sums[part, entry].ravel())], ["part", "entry", "place", "total"])
    return run


def _code_rows(books: list[np.ndarray], dims: int):
    """(vector, id, label) to (id, label, code, error)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = dims // PARTS
        searched = [Codebook(b) for b in books]
        for batch in batches:
            points = _integers(batch.column(0), dims)
            entries, errors = zip(*(book.nearest(points[:, i * width:(i + 1) * width]) for i, book in enumerate(searched)))
            codes = np.stack(entries, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([codes[i:i + 2 * PARTS] for i in range(0, len(codes), 2 * PARTS)], pa.string()),
                 pa.array(np.sum(errors, axis=0, dtype=np.int64))], ["id", "label", "code", "error"])
    return run


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def train_codebooks(vectors: DataFrame, dims: int) -> list[np.ndarray]:
    """One codebook per part, from ``vectors`` (vector, id): the smallest ids start it, four rounds move it.

    Each round adds up the parts at every entry, first in each task, and moves
    the entries to their mean. What reaches the driver is the size of the
    codebooks, whatever the number of vectors.
    """
    first = vectors.orderBy("id", "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    books = [np.ascontiguousarray(b) for b in np.split(_integers(first, dims), PARTS, axis=1)]
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(_part_sums(books, dims), "part int, entry int, place int, total long") \
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas()
        table = np.zeros((PARTS, len(books[0]), dims // PARTS + 1), dtype=np.int64)
        table[sums["part"], sums["entry"], sums["place"]] = sums["total"]
        for book, own in zip(books, table):
            used = own[:, -1] > 0
            book[used] = own[used, :-1] // own[used, -1:]
    return books


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id_col, code, error, label_error, codebooks_sha256)`` for every usable vector.

    Each component x counts as ``floor(1024 * x)``, and a vector is cut into
    four parts. ``code`` has two hexadecimal digits for each part's nearest
    entry, ``error`` is the sum of the squared distances to them, and
    ``label_error`` sums the errors of all rows with the same label, null labels
    together.

    Rows whose vector is null, empty, or has null or non-finite components are
    left out, and so are vectors of another length than that of the smallest
    usable id, or whose length is no multiple of four. Components too large for
    64-bit distances count as the largest that fit. Repeated rows each get their
    result, extra columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    vectors = rows.select(F.col(vector_col).cast("array<double>").alias("vector"), F.col(id_col).alias("id"), F.col(label_col).alias("label")) \
        .where(f"size(vector) > 0 AND size(vector) % {PARTS} = 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    first = vectors.select("id", F.size("vector").alias("dims")).orderBy("id", "dims").first()
    dims = first.dims if first else PARTS
    vectors = vectors.where(F.size("vector") == dims)
    books = train_codebooks(vectors.select("vector", "id"), dims) if first else [np.zeros((1, 1), np.int64)] * PARTS
    codes = vectors.mapInArrow(_code_rows(books, dims), f"id {kinds['id']}, label {kinds['label']}, code string, error long").checkpoint()
    # Errors of huge vectors may add up to more than a long holds.
    whole = F.least(F.sum(F.col("error").cast("decimal(19,0)")), F.lit(2 ** 63 - 1).cast("decimal(38,0)")).cast("long")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(whole.alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))) \
        .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
