"""Token ids of whole corpora, written as compressed blocks and read back.

Documents are range-partitioned by id, so the blocks follow each other in
ascending document order. The container is Parquet, whose committed writes
survive lost executors; each row holds one self-contained block of
:mod:`tokenpulse.llm.id_coder` with the ids and lengths of its documents.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenpulse.llm.id_coder import decode_ids, encode_ids
from tokenpulse.llm.joins import broadcast_if_few

END_ID = 0
# A block is closed at the end of the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
# A worker's tables of words and of pieces each keep the ids of up to twice this many, with the latest used among them.
TABLE_TEXTS = 300_000
LONGEST_TEXT = 64
BROADCAST_BLOCKS = 500_000


# How byte-level tokenizers first cut a text; no token reaches across such a cut.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same cuts for Python's own, faster expressions, whose classes differ in some characters.
PLAIN_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
PLAIN_CLASSES = ((r"[^\W\d_]", r"\p{L}"), (r"\d", r"\p{N}"), (r"\s", r"\s"))
# A space with a word after it always starts a piece.
WORD_START = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")


def _piece_finder():
    """A function that cuts a text by ``PIECES``."""
    signs = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    apart = set().union(*(set(re.findall(plain, signs)) ^ set(regex.findall(exact, signs)) for plain, exact in PLAIN_CLASSES))
    differs = re.compile(f"[{re.escape(''.join(sorted(apart)))}\U00010000-\U0010FFFF]").search
    plain, exact = re.compile(PLAIN_PIECES).findall, regex.compile(PIECES).findall
    return lambda text: exact(text) if differs(text) else plain(text)


def _byte_signs() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(hidden)}


class _IdTable(dict):
    """Ids of short texts by text; unknown ones are made by a function."""

    def __init__(self, make):
        super().__init__()
        self.make, self.earlier = make, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.earlier.get(text)
        if ids is None:
            ids = self.make(text)
        if len(text) <= LONGEST_TEXT:
            if len(self) >= TABLE_TEXTS:
                self.earlier = dict(self)
                self.clear()
            self[text] = ids
        return ids


class PieceTokenizer:
    """Encodes texts as the tokenizer itself does, with tables from known words and pieces to their ids.

    Tokenizers that change texts first, or cut them in another way, encode each text whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Strings that look like special tokens are ordinary text here.
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        parts = json.loads(definition)
        first = parts.get("pre_tokenizer") or {}
        byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
        whole = any(parts.get(p) for p in ("normalizer", "truncation", "padding")) \
            or not all(t["special"] for t in parts.get("added_tokens") or [])
        self.pieces = _piece_finder() if byte_level and not whole else None
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.piece_ids = _IdTable(self._piece)
        self.word_ids = _IdTable(lambda word: self._by_piece(" " + word))

    def _piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.signs))
        return array("I", [t.id for t in tokens]).tobytes()

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, self.pieces(text)))

    def encode(self, text: str) -> np.ndarray:
        if not self.pieces:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        start, *words = WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
        return np.frombuffer(b"".join([self._by_piece(start), *map(self.word_ids.__getitem__, words)]), "<u4")


@lru_cache(maxsize=1)
def _tokenizer(shared) -> PieceTokenizer:
    return PieceTokenizer(shared.value)


def _block_rows(shared):
    """(id, text) in order to one row per block."""
    def run(batches):
        tokenizer, part = _tokenizer(shared), TaskContext.get().partitionId()
        block, docs, parts, held = 0, [], [], 0

        def close():
            data = encode_ids(np.concatenate(parts), tokenizer.vocabulary)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([held], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                 pa.array([data], pa.binary())], ["part", "block", "n_ids", "docs", "lengths", "data"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(END_ID))
                docs.append(doc)
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield close()
                    block, docs, parts, held = block + 1, [], [], 0
        if docs:
            yield close()
    return run


def write_token_ids(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, end it with id 0, and write all ids to ``folder`` in ascending id order.

    A null text counts as empty and has only the end id. Repeated ids follow
    each other in no fixed order; extra columns are ignored. The tokenizer's
    definition is read on the driver and sent to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, "id").sortWithinPartitions("id") \
        .mapInArrow(_block_rows(shared), "part int, block int, n_ids long, docs array<long>, lengths array<long>, data binary") \
        .write.parquet(folder)


def _document_rows(batches):
    """Blocks with their first position to (id, start, n_tokens, ids_crc32)."""
    for batch in batches:
        for docs, lengths, data, start in zip(*(batch.column(c) for c in ("docs", "lengths", "data", "start"))):
            ids = decode_ids(data.as_py()).astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy())
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(np.append(0, ends[:-1]), ends)]
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(start.as_py() + ends - lengths.values.to_numpy()), lengths.values, pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Decode all blocks in ``folder``: per document its position among all ids, its length and its ids' crc32.

    Positions come from running sums over the partitions and over each
    partition's blocks, never over documents. A damaged block fails the job.
    """
    blocks = spark.read.schema("part int, block int, n_ids long, docs array<long>, lengths array<long>, data binary").parquet(folder)
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")) \
        .select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = blocks.select("part", "block", "n_ids") \
        .select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("start")) \
        .join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start"))
    return blocks.join(broadcast_if_few(starts, BROADCAST_BLOCKS), ["part", "block"]) \
        .select("docs", "lengths", "data", "start") \
        .mapInArrow(_document_rows, "id long, start long, n_tokens long, ids_crc32 long") \
        .withColumnRenamed("id", id_col)
