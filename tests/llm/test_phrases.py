"""Phrase mining against plain counting, on small texts made up for the test."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tokenpulse.llm import phrases

WORDS = "the a of to In é b x's new york city big-data".split()


def mined_by_counting(rows, least, longest, top):
    found, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    common = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in common.items():
        for key in {(lang, p[i:i + k]) for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
            longer[key] = max(longer[key], a)
    by_lang = {}
    for (lang, p), a in common.items():
        if longer[lang, p] * 100 < 80 * a:
            cuts = [(2_000_000 * a // (found[lang, p[:k]] + found[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            by_lang.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -score)
            for lang, rows in by_lang.items() for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("longest,top,block", [(4, 2000, 8 << 20), (4, 7, 300), (2, 2000, 2000)])
def test_phrases_equal_counting(spark, monkeypatch, longest, top, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rng = random.Random(longest)
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "!", "\r\n"]
    texts = ["".join(rng.choice(WORDS) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts] + [("en", None), (None, ""), ("fr", " \t"), ("en", "new york " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    got = phrases.mine_phrases(docs, least=5, longest=longest, top=top).collect()
    assert {tuple(r) for r in got} == mined_by_counting(rows, 5, longest, top) and len({tuple(r) for r in got}) == len(got)


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_memory_holds_few_blocks_and_phrases_at_once(spark, monkeypatch, tmp_path):
    """However many blocks a task writes, a file has a few; phrases travel as lists, in parts that follow the corpus."""
    monkeypatch.setattr(phrases, "work_dir", lambda _, name: f"{tmp_path}/{name}")
    monkeypatch.setattr(phrases, "PART_WORDS", 100)
    rng = random.Random(1)
    rows = [(f"l{i % 30}", " ".join(rng.choice(WORDS) for _ in range(40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = phrases.mine_phrases(docs, least=3).collect()
    assert {tuple(r) for r in got} == mined_by_counting(rows, 3, 4, 2000)
    files = {name: [pq.read_metadata(f).num_rows for f in Path(tmp_path, name).glob("*.parquet")] for name in ("words", "occurrences-2")}
    assert sum(files["words"]) == 30 and max(files["words"] + files["occurrences-2"]) <= 8
    answers = spark.read.parquet(f"{tmp_path}/answers-2").where("block IS NOT NULL")
    assert answers.select("part").distinct().count() > 100 and answers.groupBy("block", "part").count().where("count > 1").isEmpty()
