"""Exact Jaccard join of texts on word shingles, through size bands and bitmap tiles.

Texts whose shingle sets reach the similarity threshold are linked; the result
names each text's group of linked texts. The join is exact, and no step emits
all pairs of a group:

1. Texts with equal shingle sets collapse to one row before anything is compared.
2. Sets are put into size bands, so that similar sets lie in the same or the
   next band. In a band, two similar sets differ in at most D shingles. The
   hash space is cut into more than D segments, so some segments of two similar
   sets are equal: a *tile* is the group of sets that agree in a band's segment.
3. Inside a tile, hashed bitmap signatures are compared first. Differing bits
   bound the number of differing shingles from below, and so the overlap from
   above; only pairs that pass are intersected exactly.
4. Every tile is first compared with its smallest member only. Members that this
   leaves in different groups are then compared with each other, in blocks;
   further links inside a group could not change it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tokenpulse.operators.components import connected_components
from tokenpulse.llm.joins import broadcast_if_few
from tokenpulse.llm.words import mix, shingle_sets, text_groups
from tokenpulse.session import checkpoint_root

# Members of a large tile are compared in blocks of this many rows.
BLOCK = 1024
# Up to this many ids are broadcast to pick texts; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


class Bands:
    """Size bands of a similarity threshold ``percent`` (1 to 100)."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            # The largest size that can still be similar to the smallest size of this band.
            self.tops.append((self.tops[-1] + 1) * 100 // percent)
        self._tops = np.array(self.tops)

    def band(self, size: int) -> int:
        return int(np.searchsorted(self._tops, size))

    def differences(self, a: int, b: int) -> int:
        """Most shingles in which similar sets of sizes ``a`` and ``b`` can differ."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def reserve(self, band: int) -> int:
        """Segments beyond those that differences can spoil; so many may be empty without giving keys.

        It grows with the number of segments, as the number of empty ones does.
        Otherwise large sets would give keys for empty segments, which all sets
        of a band share.
        """
        d = self.differences(self.tops[band], self.tops[band])
        return 2 + d // 10 if d else 0

    def segments(self, band: int) -> int:
        return self.differences(self.tops[band], self.tops[band]) + 1 + self.reserve(band)

    def tile_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """One key per segment of the set; sets with equal keys agree in a segment.

        Segments without shingles give no key, unless there are more of them
        than the reserve: two similar sets whose equal segments are all empty
        then still meet.
        """
        count = self.segments(band)
        segment = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        at = np.searchsorted(segment, np.arange(count + 1, dtype=np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
        tags = np.arange(count, dtype=np.uint64) + np.uint64(band << 40)
        keys = mix(sums[at[1:]] - sums[at[:-1]] + mix(tags))
        full = at[1:] > at[:-1]
        return keys if count - full.sum() > self.reserve(band) else keys[full]

    def bitmap(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Parity bitmap of about one bit per shingle, and more for small sets; a differing bit proves a differing shingle."""
        words = self.tops[band] // 64 + 6
        slot = (mix(shingles) >> np.uint64(32)) * np.uint64(words * 64) >> np.uint64(32)
        bits = (np.bincount(slot.astype(np.int64), minlength=words * 64) & 1).astype(np.uint8)
        return np.packbits(bits).view(np.int64)


def _ids_and_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    ids = batch.column(0).to_pylist()
    for first, texts in text_groups(batch.column(1).to_pylist()):
        yield from zip(ids[first:], shingle_sets(texts, size))


def _set_rows(size: int, bands: Bands):
    """(id, text) to a 128-bit name of each shingle set and its bitmaps for its own and the next band."""
    def run(batches):
        kinds = [pa.int64()] * 4 + [pa.int32()] + [pa.list_(pa.int64())] * 2
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for i, s in _ids_and_sets(batch.slice(first, 256), size):
                    band = bands.band(len(s))
                    rows.append((i, len(s), int(np.sum(mix(s ^ np.uint64(11)), dtype=np.uint64).view(np.int64)),
                                 int(np.bitwise_xor.reduce(mix(s + np.uint64(7))).view(np.int64)) if len(s) else 0,
                                 band, bands.bitmap(s, band), bands.bitmap(s, band + 1)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "n", "set_a", "set_b", "band", "own", "next"])
    return run


def _key_rows(size: int, bands: Bands):
    """(id, text) to (tile, id), for the set's own band and the next larger one."""
    def run(batches):
        for batch in batches:
            keys, ids, held = [], [], 0
            for i, s in _ids_and_sets(batch, size):
                if len(s):
                    band = bands.band(len(s))
                    for k in (bands.tile_keys(s, band), bands.tile_keys(s, band + 1)):
                        keys.append(k)
                        ids.append(np.full(len(k), i, dtype=np.int64))
                        held += len(k)
                if held > 200_000:
                    yield _key_batch(keys, ids)
                    keys, ids, held = [], [], 0
            if keys:
                yield _key_batch(keys, ids)
    return run


def _key_batch(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))],
                                      ["tile", "id"])


def _shingle_rows(size: int):
    """(id, text) to (id, shingles): the sorted set itself."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                ids, sets = zip(*_ids_and_sets(batch.slice(first, 256), size))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                                  pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 ["id", "shingles"])
    return run


def _runs(batches, keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that each hold all rows of one value of the first columns."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (table if rest is None else pa.concat_tables([rest, table])).combine_chunks()
        if not table.num_rows:
            continue
        marks = np.stack([table.column(i).to_numpy() for i in range(keys)])
        starts = np.flatnonzero(np.any(np.diff(marks, axis=1) != 0, axis=0)) + 1
        bounds = [0, *starts.tolist()]
        for start, end in zip(bounds, bounds[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(bounds[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _block_pairs(bands: Bands):
    """Pairs of rows in different groups whose bitmaps leave enough overlap, for each pair of blocks."""
    def run(batches):
        for table in _runs(batches, 3):
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            ids, group, n, block, band = (table.column(c).to_numpy() for c in ("id", "group", "n", "block", "band"))
            bits = np.stack(table.column("bits").to_numpy(zero_copy_only=False)).view(np.uint64)
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            found = []
            for x in left:
                others = right[right > x] if i == j else right
                others = others[group[others] != group[x]]
                apart = np.bitwise_count(bits[others] ^ bits[x]).sum(axis=1, dtype=np.int64)
                near = others[apart * (100 + bands.percent) <= (100 - bands.percent) * (n[others] + n[x])]
                found.append(np.stack([np.minimum(ids[near], ids[x]), np.maximum(ids[near], ids[x])]))
            a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


class _Join:
    """One run of the join over ``texts`` (id, text).

    ``marks`` keeps the name and bitmaps of every set, a few bits per shingle,
    so that texts are read again only for tile keys and exact intersections.
    """

    def __init__(self, texts: DataFrame, size: int, percent: int):
        self.texts, self.size, self.bands = texts, size, Bands(percent)
        self.percent = percent
        self.marks = texts.mapInArrow(
            _set_rows(size, self.bands),
            "id long, n long, set_a long, set_b long, band int, own array<long>, next array<long>").checkpoint()

    def pick(self, ids: DataFrame, how: str = "left_semi") -> DataFrame:
        """The texts with (or without) the given ids; the ids are broadcast only while they are few."""
        return self.texts.join(broadcast_if_few(ids, BROADCAST_IDS), "id", how)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose shingle sets reach the threshold: bitmaps first, then exact intersections."""
        marks = self.marks.select("id", "n", "band", "own", "next")
        side = lambda df, s: df.select(*(F.col(c).alias(s if c == "id" else f"{s}_{c}") for c in df.columns))
        close = pairs.join(side(marks, "a"), "a").join(side(marks, "b"), "b") \
            .where("abs(a_band - b_band) <= 1") \
            .withColumn("x", F.expr("if(a_band < b_band, a_next, a_own)")) \
            .withColumn("y", F.expr("if(b_band < a_band, b_next, b_own)")) \
            .withColumn("apart", F.expr("aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (s, c) -> s + c)")) \
            .where(f"apart * {100 + self.percent} <= {100 - self.percent} * (a_n + b_n)") \
            .select("a", "b").checkpoint()
        ends = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = self.pick(ends).mapInArrow(_shingle_rows(self.size), "id long, shingles array<long>")
        return close.join(side(sets, "a"), "a").join(side(sets, "b"), "b") \
            .withColumn("common", F.expr("size(array_intersect(a_shingles, b_shingles))")) \
            .where(f"100 * common >= {self.percent} * (size(a_shingles) + size(b_shingles) - common)") \
            .select("a", "b").checkpoint()

    def links(self, copies: DataFrame) -> DataFrame:
        """Links between distinct sets that connect every group; ``copies`` are ids to leave out."""
        keys = self.pick(copies, "left_anti").mapInArrow(_key_rows(self.size, self.bands), "tile long, id long")
        tile = Window.partitionBy("tile")
        shared = keys.select("tile", "id", F.min("id").over(tile).alias("least"), F.count("*").over(tile).alias("rows")) \
            .where("rows > 1").checkpoint()
        stars = self.verify(shared.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct())
        # Tiles of three or more may hold links that do not touch their smallest member.
        groups = connected_components(stars).withColumnRenamed("component_id", "group")
        apart = shared.where("rows > 2").select("tile", "id").join(groups, "id", "left") \
            .withColumn("group", F.coalesce("group", "id")) \
            .withColumn("other", F.min("group").over(tile) != F.max("group").over(tile)).where("other") \
            .withColumn("block", F.floor((F.row_number().over(tile.orderBy("id")) - 1) / BLOCK)) \
            .withColumn("blocks", F.max("block").over(tile)) \
            .withColumns({f"members_{i}": F.sum(F.xxhash64(F.lit(i), "id") % (1 << 40)).over(tile) for i in (1, 2)}) \
            .drop("other").checkpoint()
        # Similar sets agree in many segments; of tiles with the same members, one is enough.
        apart = apart.join(apart.groupBy("members_1", "members_2").agg(F.min("tile").alias("tile")).select("tile"), "tile", "left_semi")
        # Each row takes along only the bitmap that its tile's largest band compares.
        apart = apart.join(self.marks.select("id", "band"), "id").withColumn("top", F.max("band").over(tile)).drop("band")
        more = apart.join(self.marks.select("id", "n", "band", "own", "next"), "id") \
            .withColumn("bits", F.expr("if(band < top, next, own)")).drop("own", "next") \
            .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("blocks")))) \
            .select("tile", F.least("block", "q").alias("i"), F.greatest("block", "q").alias("j"),
                    "id", "group", "n", "block", "band", "bits") \
            .repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j") \
            .mapInArrow(_block_pairs(self.bands), "a long, b long").distinct()
        return stars.union(self.verify(more))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 5, percent: int = 80) -> DataFrame:
    """Per text, its shingle count and the smallest id of its group of similar texts.

    Two texts link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` / 100. Returns ``(id_col, n_shingles,
    component_id)``, one row for every input row with an id.

    Null and empty texts have no shingles and stay alone; a text with fewer
    words than ``size`` counts as one shingle. Equal texts always link. Extra
    columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    join = _Join(texts, size, percent)
    sets = join.marks.select("id", F.col("n").alias("n_shingles"), "set_a", "set_b")
    named = ["set_a", "set_b", "n_shingles"]
    first = sets.where("n_shingles > 0").groupBy(*named).agg(F.min("id").alias("first"))
    sets = sets.join(first, named, "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first")).checkpoint()
    groups = connected_components(join.links(sets.where("id <> first").select("id")))
    return sets.join(groups.withColumnRenamed("id", "first"), "first", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
