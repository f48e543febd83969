"""Quality filter: exact text measures with fixed limits, and a learned classifier.

The classifier is a logistic regression over hashed word and character n-grams,
trained on labelled rows and calibrated on rows it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm.logistic import calibrate, fit_sparse, sigmoid
from tokenpulse.llm.sampling import training_rows
from tokenpulse.llm.words import SEPARATOR, mix, text_groups, word_hashes

SLOTS = 1 << 16
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bytes that go on a character of several bytes.
CONTINUED = (np.arange(256) & 0xC0) == 0x80


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window which occurs twice or more in the text."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(REPEAT_WINDOW):
        rolled = mix(rolled + words[i:i + count])
    order = np.sort(rolled)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.isin(rolled, twice)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(REPEAT_WINDOW):
        covered[i:i + count] |= found
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measures(texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    words, offsets = word_hashes(texts)
    rows = []
    for i, text in enumerate(texts):
        data = np.frombuffer(text, dtype=np.uint8)
        own = words[offsets[i]:offsets[i + 1]]
        letters = len(data) - int(np.count_nonzero(SEPARATOR[data] | CONTINUED[data]))
        rows.append((len(own), letters, int(np.count_nonzero(SYMBOLS[data])), _repeated_lines(text), _repeated_words(own)))
    return rows


def features(text: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's words, word pairs and character trigrams; long texts weigh no more than short ones."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    shapes = (data[:-2] << np.uint32(16)) + (data[1:-1] << np.uint32(8)) + data[2:] if len(data) > 2 else data[:0]
    shapes = (shapes * np.uint32(0x9E3779B1)) >> np.uint32(17)
    pairs = mix(words[:-1] + words[1:] * np.uint64(3))
    terms = np.concatenate((words, pairs)) >> np.uint64(49)
    counts = np.bincount(np.concatenate((shapes.astype(np.int64), terms.astype(np.int64) + SLOTS // 2)), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    values = np.sqrt(counts[slots])
    return slots, values / max(1e-9, float(np.sqrt((values ** 2).sum())))


@dataclass
class QualityModel:
    """Feature weights with a last bias, and the slope and offset of the probability."""
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        raw = float((self.weights[slots] * values).sum() + self.weights[-1])
        return float(sigmoid(np.array(self.slope * raw + self.offset)))


def _feature_rows(batches):
    for batch in batches:
        labels, rows = batch.column(1).to_pylist(), []
        for first, texts in text_groups(batch.column(0).to_pylist()):
            words, offsets = word_hashes(texts)
            for i, text in enumerate(texts):
                slots, values = features(text, words[offsets[i]:offsets[i + 1]])
                rows.append((labels[first + i], slots.astype(np.int32), values.astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
             pa.array([r[2] for r in rows], pa.list_(pa.float32()))], ["label", "slots", "values"])


def train_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_rows: int = 5_000) -> QualityModel | None:
    """Fit the classifier on texts labelled 1 (good) or 0, on the driver.

    Of more than ``max_rows`` rows a hashed sample of that size is used, which
    bounds what the driver holds. A fifth of the rows only calibrates. Returns
    None without labels of both kinds.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
    table = training_rows(rows, id_col, max_rows).select(F.col(text_col), F.col(label_col).cast("int")) \
        .mapInArrow(_feature_rows, "label int, slots array<int>, values array<float>").toArrow().combine_chunks()
    labels = table.column("label").to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    entries = [np.asarray(table.column(c).combine_chunks().flatten()) for c in ("slots", "values")]
    ends = np.cumsum(np.asarray(table.column("slots").combine_chunks().value_lengths()))
    starts = np.concatenate(([0], ends[:-1]))

    def part(chosen: np.ndarray):
        at = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen])
        lengths = (ends - starts)[chosen]
        return entries[0][at], entries[1][at], np.concatenate(([0], np.cumsum(lengths)[:-1])), labels[chosen]

    # Every fifth row of either kind is kept for calibration, if there are enough.
    order = np.argsort(labels, kind="stable")
    held, fitted = order[::5], np.delete(order, np.s_[::5])
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[fitted])) < 2:
        held = fitted = order
    weights = fit_sparse(*part(fitted), SLOTS)
    slots, values, first, known = part(held)
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(slots))))
    raw = np.bincount(row, weights=weights[slots] * values, minlength=len(first)) + weights[-1]
    return QualityModel(weights, *calibrate(raw, known))


def judge_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                  least_score: float = 0.5) -> DataFrame:
    """Measures and verdict for every row.

    Returns ``(id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, quality)``. Texts fail the base rules
    with fewer than ten words, or with over a fifth of their words in repeated
    five-word windows. Others are kept if the classifier's probability of good
    quality is at least ``least_score``; without a model they are all kept.

    Null and empty texts have no words and fail. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", quality double")
    def judge(texts):
        import pandas as pd

        rows = []
        for _, group in text_groups([t if isinstance(t, str) else None for t in texts]):
            words, offsets = word_hashes(group)
            for i, (text, found) in enumerate(zip(group, measures(group))):
                score = shared.value.score(*features(text, words[offsets[i]:offsets[i + 1]])) if shared.value else 1.0
                rows.append((*found, score))
        return pd.DataFrame(rows, columns=[*counts, "quality"])

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return docs.select(F.col(id_col), judge(F.col(text_col).cast("string")).alias("r")).select(id_col, "r.*") \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= least_score)) \
        .select(id_col, *counts, "base_failed", "kept", "quality")
