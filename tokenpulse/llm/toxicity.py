"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes common disguises: homoglyphs from other scripts, rare accents,
and digits or signs that stand for letters. A lexicon entry matches at the start of
a word. Exception phrases take back the entries inside them. A text's weights
are set against its length, and labelled texts turn that into a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm.logistic import calibrate, sigmoid
from tokenpulse.llm.sampling import training_rows

# Common English swear words and insults, which count before anything is learned, with their weight.
SEED_TERMS = ["asshole", "bastard", "bitch", "bullshit", "cunt", "dickhead", "dumbass", "fuck", "idiot", "imbecile", "moron",
              "motherfuck", "retard", "scumbag", "shithead", "slut", "stupid", "whore"]
SEED_WEIGHT = 4.0

# Harmless phrases that hold a word which can be an insult. Phrases that also occur inside
# insults, as in "you trash can go", are listed with the words that make them harmless.
EXCEPTIONS = [*(f"{word} trash {thing}" for word in ("a", "the", "my", "our", "your", "full", "empty") for thing in ("can", "bin", "bag")),
              "trash collection", "circus clown", "clown fish", "clownfish", "pond scum", "sore loser", "stupidly easy"]

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
              "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ո": "n", "α": "a", "β": "b", "ε": "e", "ι": "i",
              "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
# Digits and signs used for letters; "l" and "i" fold together, since "1" stands for either.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}

SHORTEST, LONGEST = 4, 10
# Words added to a text's length, so that one word does not decide over a short text.
ADDED_WORDS = 50


@cache
def _folding() -> dict[int, str]:
    table = {}
    for code in [*range(0x250), *range(0x370, 0x590), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = chr(code).lower()
        if not 0xDF <= ord(plain[0]) <= 0xFF:  # accented letters of western languages tell words apart
            plain = unicodedata.normalize("NFKD", plain)[:1]
        plain = HOMOGLYPHS.get(plain, plain)
        plain = SUBSTITUTES.get(plain, plain)
        table[code] = plain if plain.isalnum() else " "
    table |= {ord(c): SUBSTITUTES.get(x, x) for c, x in HOMOGLYPHS.items()}
    # Invisible characters and combining accents vanish.
    return table | dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)], "")


def fold(text: str | None) -> str:
    """Text in folded letters, with a space before every word."""
    return " " + (text or "").translate(_folding())


@dataclass
class ToxicityModel:
    """Weights of folded word beginnings, and the slope and offset of the probability."""
    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=lambda: list(EXCEPTIONS))
    slope: float = 4.0
    offset: float = -4.0

    @cache
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(" " + term, (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase) + 1, 0.0))
        if len(found):
            found.make_automaton()
        return found

    __hash__ = object.__hash__

    def strength(self, text: str | None) -> float:
        """Sum of the entries' weights, set against the text's length.

        Of entries at one place the longest counts, and exceptions beat the
        entries they cover. The weights are divided by the number of words;
        signs and spaces do not count as such.
        """
        folded, hits = fold(text), {}
        if not len(self.automaton()):
            return 0.0
        for end, (length, weight) in self.automaton().iter(folded):
            # Longer entries at the same start come later and replace shorter ones.
            hits[end - length + 1] = (end, weight)
        total, covered = 0.0, -1
        for start in sorted(hits):
            end, weight = hits[start]
            if start > covered:
                total += weight
            if weight == 0.0:
                covered = max(covered, end)
        return float(np.log1p(100 * total / (len(folded.split()) + ADDED_WORDS)))

    def score(self, texts) -> np.ndarray:
        return sigmoid(self.slope * np.array([self.strength(t) for t in texts], dtype=np.float64) + self.offset)


def _term_counts(batches):
    """(text, toxic) to (term, toxic, n): in how many texts each word beginning occurs."""
    for batch in batches:
        counts = Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w[:LONGEST] for w in fold(text).split()}
            terms = {w[:n] for w in words for n in range(SHORTEST, len(w) + 1)}
            counts.update((t, toxic) for t in terms)
            counts["", toxic] += 1
            if len(counts) > 500_000:
                yield _count_batch(counts)
                counts.clear()
        yield _count_batch(counts)


def _count_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.int32()),
                                       pa.array(counts.values(), pa.int64())], ["term", "toxic", "n"])


def train_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = 10_000, least_texts: int = 4, least_weight: float = 3.0) -> ToxicityModel:
    """Learn lexicon weights and the probability from labelled texts.

    Word beginnings that occur in at least ``least_texts`` toxic texts, and far
    more often there than elsewhere, join the seed terms; their weight is the
    log ratio of the two shares. Of more than ``max_rows`` labelled texts, a
    hashed sample of that size is used. Without labels of both kinds, the seed
    terms and a fixed probability curve remain.
    """
    rows = training_rows(labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)), id_col, max_rows) \
        .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    model = ToxicityModel({fold(t).strip(): SEED_WEIGHT for t in SEED_TERMS})
    counts = rows.mapInArrow(_term_counts, "term string, toxic int, n long").groupBy("term") \
        .agg(*(F.sum(F.when(F.col("toxic") == v, F.col("n")).otherwise(0)).alias(c) for v, c in ((1, "bad"), (0, "good")))) \
        .where(F.col("bad") >= least_texts)
    bad_texts, good_texts = next(((r.bad, r.good) for r in counts.where("term = ''").collect()), (0, 0))
    if not bad_texts or not good_texts:
        return model
    weight = F.log((F.col("bad") + 0.5) / (bad_texts + 1)) - F.log((F.col("good") + 0.5) / (good_texts + 1))
    learned = {r.term: r.weight for r in counts.where("term <> ''").withColumn("weight", weight)
               .where(F.col("weight") >= least_weight).select("term", "weight").collect()}
    # A beginning that is as telling as its extensions stands for them.
    terms = {t: w for t, w in learned.items() if learned.get(t[:-1], 0) < w - 0.5}
    model = ToxicityModel(model.weights | terms)
    seen = rows.select(_strength_udf(model)("text").alias("x"), "toxic").toPandas()
    slope, offset = calibrate(seen["x"].to_numpy(), seen["toxic"].to_numpy())
    return ToxicityModel(model.weights, model.exceptions, slope, offset)


def _strength_udf(model: ToxicityModel):
    @F.pandas_udf("double")
    def strength(texts):
        import pandas as pd

        return pd.Series([model.strength(t) for t in texts], dtype="float64")
    return strength


@lru_cache(maxsize=1)
def _model(shared) -> ToxicityModel:
    return shared.value


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a reader would call the text toxic.

    Null and empty texts score like harmless short ones. An existing column of
    this name is replaced; all other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(_model(shared).score(texts))

    return docs.withColumn("toxicity", score(F.col(text_col).cast("string")))
