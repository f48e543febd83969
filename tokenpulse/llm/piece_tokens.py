"""SentencePiece encoding and decoding through a table of distinct marked words.

No piece of such a model reaches across the start of a word, so each distinct
word with its leading space marks is segmented once, and a text's ids are its
words' ids joined by position. The table lives in each Python worker and is
emptied when it reaches its size bound.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Distinct words held by a worker; about 150 bytes each.
TABLE_WORDS = 400_000
# Longer words are segmented anew each time.
LONGEST_WORD = 64


class PieceEncoder:
    """Encodes whole texts exactly as the model's own ``encode`` does."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # The word table needs pieces that stay inside a word, and plain space marks in front of it.
        self.by_word = not any(MARK in p.lstrip(MARK) for p in pieces) and self._plain_spaces()
        self.ends = [np.array([i], dtype="<u4").tobytes() if i >= 0 else b"" for i in (self.model.bos_id(), self.model.eos_id())]
        self.table: dict[str, bytes] = {}

    def _plain_spaces(self) -> bool:
        """Whether the model keeps its input as it is, with one mark put before the text."""
        probe = " a  B\téﬁ ① c "
        return self.model.decode(self.model.encode(probe)) == probe

    def _word(self, word: str) -> bytes:
        # The model puts one mark before its input, so the word goes in without its first. It leaves empty input empty.
        ids = np.array(self.model.encode(word[1:]) or [self.model.piece_to_id(MARK)], dtype="<u4").tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self.table) >= TABLE_WORDS:
                self.table.clear()
            self.table[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text with begin and end ids, as little-endian 32-bit integers."""
        if not text:
            return self.ends[0] + self.ends[1]
        if not self.by_word:
            return self.ends[0] + np.array(self.model.encode(text), dtype="<u4").tobytes() + self.ends[1]
        known = self.table.get
        words = re.findall(" +[^ ]*", " " + text.replace(MARK, " "))
        return b"".join([self.ends[0], *[known(w) or self._word(w) for w in words], self.ends[1]])

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, dtype="<u4").tolist())


@lru_cache(maxsize=1)
def _encoder(model) -> PieceEncoder:
    """The worker's encoder for a broadcast model, kept with its word table between batches."""
    return PieceEncoder(model.value)


def piece_round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return counts and digests of both.

    Returns ``(id_col, n_tokens, ids_sha256, decoded_sha256)`` per row: the
    number of ids with begin and end id, the digest of the ids as little-endian
    32-bit integers, and that of the decoded text in UTF-8. Null counts as the
    empty text, which has only the begin and end ids. Extra columns are ignored.

    The model file is read on the driver and sent to the executors.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts):
        import pandas as pd

        encoder = _encoder(shared)
        rows = []
        for text in texts:
            ids = encoder.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(encoder.decode(ids).encode("utf-8", "replace")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digest(F.col(text_col).cast("string")).alias("r")).select(id_col, "r.*")
