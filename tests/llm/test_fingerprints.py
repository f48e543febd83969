"""Fingerprints against the true similarity of small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tokenpulse.llm.fingerprints import add_fingerprint, fingerprint_text, likeness


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def pairs_frame(spark, pairs):
    docs = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "doc_id long, text string, other string, x string")
    both = add_fingerprint(add_fingerprint(docs), "other", "other_fingerprint")
    return both.withColumn("near", likeness(F.col("fingerprint"), F.col("other_fingerprint"))).orderBy("doc_id")


def test_likeness_estimates_shared_shingles(spark):
    rng = random.Random(3)
    pairs = []
    for size in (6, 20, 60, 150, 400, 1500) * 12:
        a = [str(rng.randrange(10_000)) for _ in range(size)]
        cut = rng.randint(0, size)
        pairs.append((" ".join(a), " ".join(a[:cut] + [str(rng.randrange(10_000)) for _ in range(size - cut)])))
    rows = pairs_frame(spark, pairs).collect()
    off = [r.near - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for r, (a, b) in zip(rows, pairs)]
    # 128 bins estimate with a standard error of at most 0.05; the mean shows that chance hits are taken out.
    assert np.abs(off).max() < 0.25 and np.abs(off).mean() < 0.05 and abs(np.mean(off)) < 0.02


def test_odd_texts(spark):
    pairs = [(None, ""), ("", " \n"), ("one two", None), ("One  two", "one\ttwo"), ("a b c d e", "a b c d e f"), ("é " * 9, "é " * 9), ("w " * 50_000, "w w w w w")]
    rows = pairs_frame(spark, pairs).withColumn("digits", fingerprint_text(F.col("fingerprint"))).collect()
    assert [r.near for r in rows[:4]] == [1, 1, 0, 1] and 0.2 < rows[4].near < 0.8 and [r.near for r in rows[5:]] == [1, 1]
    assert [len(r.digits) for r in rows] == [0, 0] + [128] * 5 and rows[0].x == "x"
    assert pairs_frame(spark, pairs).limit(0).count() == 0


def test_no_python_functions_run(spark):
    plan = pairs_frame(spark, [("a", "b")])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
