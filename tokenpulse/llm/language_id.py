"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm.sampling import training_rows

SLOTS = 1 << 15
ORDERS = 3
# Characters that are scored at once; with many languages, fewer.
GROUP_CHARS = 1 << 19


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _text_slots(texts: list[str | None]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Per text, its position, whether it has a letter, and the slots of its 1- to 3-grams.

    Letters are lower-cased, and each run of other characters counts as one space.
    """
    for i, text in enumerate(texts):
        code = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = _letters()[code]
        kept = letter | np.concatenate(([True], letter[:-1]))
        code = np.where(letter, code, np.uint32(32))[kept]
        slots, rolled = [], np.zeros(len(code), dtype=np.uint32)
        for order in range(ORDERS):
            if len(code) <= order:
                break
            rolled = (rolled[:len(code) - order] + code[order:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            rolled ^= rolled >> np.uint32(15)
            slots.append((rolled * np.uint32(0x85EBCA6B)) >> np.uint32(17))
        yield i, bool(letter.any()), np.concatenate(slots)


@dataclass
class LanguageModel:
    """Log probabilities of each slot (rows) in each language (columns), and the languages' shares."""
    languages: list[str]
    slot_logs: np.ndarray
    prior_logs: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        for i, has_letter, slots in _text_slots(texts):
            if has_letter and self.languages:
                logs = self.prior_logs.copy()
                for at in range(0, len(slots), GROUP_CHARS):
                    logs += self.slot_logs[slots[at:at + GROUP_CHARS]].sum(axis=0, dtype=np.float64)
                odds = np.exp(logs - logs.max())
                names[i], scores[i] = self.languages[int(odds.argmax())], float(odds.max() / odds.sum())
        return names, scores


def _slot_counts(batches):
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        sizes: dict[str, int] = {}
        languages = batch.column(1).to_pylist()
        for i, _, slots in _text_slots(batch.column(0).to_pylist()):
            total = counts.setdefault(languages[i], np.zeros(SLOTS, dtype=np.int64))
            total += np.bincount(slots, minlength=SLOTS)
            sizes[languages[i]] = sizes.get(languages[i], 0) + 1
        for language, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(used) + 1)), pa.array(np.append(used, -1)),
                 pa.array(np.append(total[used], sizes[language]))], ["language", "slot", "n"])


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    max_rows: int = 20_000) -> LanguageModel:
    """Fit a model on rows with text and language; of more than ``max_rows``, on a hashed sample of that size.

    N-grams are counted in Spark; the driver gets one count per language and slot.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = training_rows(rows, id_col, max_rows).select(F.col(text_col), F.col(lang_col).cast("string")) \
        .mapInArrow(_slot_counts, "language string, slot long, n long") \
        .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((SLOTS, len(languages)), 0.5)
    sizes = np.ones(len(languages))
    column = np.searchsorted(np.array(languages, dtype=object), counts["language"].to_numpy(dtype=object)) if languages else []
    slot, n = counts["slot"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.float64)
    text = slot >= 0
    if languages:
        table[slot[text], column[text]] += n[text]
        sizes[column[~text]] = n[~text]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(sizes / sizes.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Null texts, texts without a letter, and every text if the model knows no
    language get ``und`` and score 0. Existing columns of these names are
    replaced; all other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame(dict(zip(("lang_pred", "score"), shared.value.predict(texts.tolist()))))

    return docs.withColumn("_language", predict(F.col(text_col).cast("string"))) \
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
