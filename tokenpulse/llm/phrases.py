"""Phrases whose words keep company, mined level by level from occurrence relations.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
An occurrence relation lists, in text order, which phrase of the current length
starts at each word. It is stored in blocks: a block holds some texts of one
language, so it is bounded whatever the corpus or a language grows to.

Each level deals the distinct phrases of every block, with their counts, to parts
by the phrase alone. A part adds up the counts of its phrases, numbers the frequent
ones and answers each block with their numbers. There, only occurrences of frequent
phrases are merged with their neighbours, one word further on, into the occurrences
of the next length. A block sends a part one packed list, so that what is shuffled
and held is a few bytes a phrase, and the number of parts follows the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.llm.words import LOWER
from tokenpulse.session import work_dir

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
# A block is closed once its texts reach this many bytes; all open blocks of a task together hold at most HELD_BYTES.
BLOCK_BYTES = 8 << 20
HELD_BYTES = 32 << 20
# Blocks are read and written some at a time, since Parquet holds all rows of a small file at once.
FILE_BLOCKS = 8
# Words are dealt to so many parts. Longer phrases get a part for every PART_WORDS words of the corpus, and some at least.
WORD_PARTS = 256
PART_WORDS = 4 << 20
LEAST_PARTS = 32
SCORE_UNIT = 2_000_000
# The best phrases of a language are first picked within so many shares of its phrases.
RANK_SHARES = 64

BLOCKS = "block long, lang string, words long, at binary, keys array<binary>, n array<binary>"
ANSWERS = "block long, part int, numbers binary, phrase_id long, a long"

_GAP = np.zeros(256, dtype=bool)
_GAP[[ord(c) for c in PIECE_ENDS + " \t"]] = True


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from -1 as compressed bytes, all lowest bytes first: most higher ones are zero."""
    size = 4 if values.max(initial=0) < 1 << 31 else 8
    data = values.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T.tobytes()
    return bytes([size]) + len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size, length = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], size * length, "zstd", asbytes=True), np.uint8).reshape(size, length)
    return np.ascontiguousarray(planes.T).view(f"<i{size}").reshape(-1)


def _first_level(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word number at every place (-1 between pieces), the distinct words, and their counts."""
    data = LOWER[np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "replace"), dtype=np.uint8)]
    gap = _GAP[data]
    # The text is a separator, a word, a separator and so on; equal ones get equal numbers.
    edges = np.concatenate(([0], np.flatnonzero(gap[1:] != gap[:-1]) + 1, [len(data)])).astype(np.int32)
    runs = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    numbers = runs.indices.to_numpy()
    words, ends = numbers[1::2], pc.match_substring_regex(runs.dictionary, f"[{PIECE_ENDS}]").to_numpy(zero_copy_only=False)[numbers[2::2]]
    counts = np.bincount(words, minlength=len(runs.dictionary))
    known = np.flatnonzero(counts)
    renumbered = np.cumsum(counts > 0) - 1
    at = np.full(len(words) + int(ends.sum()), -1, dtype=np.int32)
    at[np.arange(len(words)) + np.cumsum(ends) - ends] = renumbered[words]
    return at, runs.dictionary.take(pa.array(known)), counts[known]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to one row per block of one language, with its words dealt to parts."""
    task, number = TaskContext.get().partitionId() << 32, 0
    held: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}

    def close(lang):
        nonlocal number
        at, words, counts = _first_level(held.pop(lang))
        sizes.pop(lang)
        number += 1
        words = words.to_numpy(zero_copy_only=False)
        part = pd.util.hash_array(words, categorize=False) % WORD_PARTS if len(words) else np.zeros(0, dtype=np.uint64)
        order = np.argsort(part, kind="stable")
        # Words are numbered part by part, as the answers come back.
        renumbered = np.full(len(words) + 1, -1, dtype=np.int32)
        renumbered[order] = np.arange(len(words))
        cuts = np.searchsorted(part[order], np.arange(1, WORD_PARTS, dtype=np.uint64))
        # No word holds a line end.
        keys = ["\n".join(w).encode() for w in np.split(words[order], cuts)]
        return pa.RecordBatch.from_arrays(
            [pa.array([task + number]), pa.array([lang]), pa.array([int(counts.sum())]), pa.array([_pack(renumbered[at])], pa.binary()),
             pa.array([keys], pa.list_(pa.binary())), pa.array([[_pack(n) for n in np.split(counts[order], cuts)]], pa.list_(pa.binary()))],
            ["block", "lang", "words", "at", "keys", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= BLOCK_BYTES:
                yield close(lang)
            elif sum(sizes.values()) >= HELD_BYTES:
                yield close(max(sizes, key=sizes.get))
    for lang in list(held):
        yield close(lang)


def _add_up(lists: pa.Table, phrases: np.ndarray, least: int, parts: int) -> tuple[pa.Table, np.ndarray]:
    """A part's answers to its blocks and the ids and counts of its frequent phrases, and which phrases these are.

    ``phrases`` numbers the phrases of all lists, one after the other. An answer
    has, for each phrase of a list, its place among the frequent ones from 1, or 0.
    """
    counts = [_unpack(n) for n in lists.column("n").to_pylist()]
    total = np.bincount(phrases, weights=np.concatenate(counts)).astype(np.int64)
    frequent = np.flatnonzero(total >= least)
    places = np.zeros(len(total), dtype=np.int32)
    places[frequent] = np.arange(1, len(frequent) + 1)
    part = lists.column("part")[0].as_py()
    answers = [_pack(a) for a in np.split(places[phrases], np.cumsum([len(n) for n in counts])[:-1])]
    blank = lambda rows, kind: pa.nulls(rows, kind)
    some, more = len(answers), len(frequent)
    return pa.table({
        "block": pa.chunked_array([lists.column("block").combine_chunks(), blank(more, pa.int64())]),
        "part": pa.array([part] * (some + more), pa.int32()),
        "numbers": pa.chunked_array([pa.array(answers, pa.binary()), blank(more, pa.binary())]),
        "phrase_id": pa.chunked_array([blank(some, pa.int64()), pa.array(np.arange(more) * parts + part, pa.int64())]),
        "a": pa.chunked_array([blank(some, pa.int64()), pa.array(total[frequent])])}), frequent


def _with_names(answers: pa.Table, names: dict[str, pa.Array]) -> pa.Table:
    """``answers`` with columns that only the frequent phrases, its last rows, have."""
    for name, values in names.items():
        answers = answers.append_column(name, pa.chunked_array([pa.nulls(answers.num_rows - len(values), values.type), values]))
    return answers


def _add_up_words(least: int) -> Callable[[pa.Table], pa.Table]:
    def add_up(lists: pa.Table) -> pa.Table:
        langs = lists.column("lang").combine_chunks().dictionary_encode()
        words = [keys.decode().split("\n") for keys in lists.column("keys").to_pylist()]
        lang = np.repeat(langs.indices.to_numpy(), [len(w) for w in words])
        both = pc.binary_join_element_wise(pa.array(lang).cast(pa.string()), pa.array([w for some in words for w in some], pa.string()), " ").dictionary_encode()
        answers, frequent = _add_up(lists, both.indices.to_numpy(), least, WORD_PARTS)
        named = [key.split(" ", 1) for key in both.dictionary.take(pa.array(frequent)).to_pylist()]
        return _with_names(answers, {"lang": langs.dictionary.take(pa.array([int(i) for i, _ in named], pa.int32())), "word": pa.array([w for _, w in named], pa.string())})

    return add_up


def _add_up_pairs(least: int, parts: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def add_up(lists: pa.Table) -> pa.Table:
        pairs, phrases = np.unique(np.concatenate([np.cumsum(_unpack(k), dtype=np.int64) for k in lists.column("keys").to_pylist()]), return_inverse=True)
        answers, frequent = _add_up(lists, phrases, least, parts)
        pairs = pairs[frequent] * parts + lists.column("part")[0].as_py()
        return _with_names(answers, {"head": pa.array(pairs // width), "tail": pa.array(pairs % width)})

    return add_up


def _longer(answered_parts: int, parts: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block's occurrences of one length and the answers about them to its occurrences of the next length.

    Two frequent phrases that start at neighbouring places of a piece overlap in
    all but their ends, and so make up one phrase that is a word longer. It is
    written as one number, ``head * width + tail``; the remainder by ``parts`` is
    its part, and each part gets the ascending quotients as differences.
    """
    schema = pa.schema({"block": pa.int64(), "at": pa.binary(), "keys": pa.list_(pa.binary()), "n": pa.list_(pa.binary())})
    span = width * width // parts + 1

    def longer(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows or not answers.num_rows:
            return schema.empty_table()
        ids = []
        for part, numbers in sorted(zip(answers.column("part").to_pylist(), answers.column("numbers").to_pylist())):
            place = _unpack(numbers).astype(np.int64)
            ids.append(np.where(place > 0, (place - 1) * answered_parts + part, -1))
        # The gap between pieces has the number -1, and so the last id.
        starts = np.concatenate([*ids, [-1]])[_unpack(block.column("at")[0].as_py())]
        both = np.flatnonzero((starts[:-1] >= 0) & (starts[1:] >= 0))
        if not len(both):
            return schema.empty_table()
        pairs = starts[both] * width + starts[both + 1]
        pairs, number, counts = np.unique(pairs % parts * span + pairs // parts, return_inverse=True, return_counts=True)
        at = np.full(len(starts), -1, dtype=np.int32)
        at[both] = number
        cuts = np.searchsorted(pairs, np.arange(1, parts) * span)
        keys = [_pack(np.diff(k % span, prepend=0)) if len(k) else b"" for k in np.split(pairs, cuts)]
        return pa.table([block.column("block").combine_chunks(), pa.array([_pack(at)], pa.binary()), pa.array([keys], pa.list_(pa.binary())),
                         pa.array([[_pack(n) for n in np.split(counts, cuts)]], pa.list_(pa.binary()))], schema=schema)

    return longer


def _stored(rows: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    folder = work_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, n)`` and ``(lang, size, phrase, a)``: word totals, and all phrases of up to ``longest`` words found ``least`` times."""
    blocks = _stored(texts.mapInArrow(_word_blocks, BLOCKS), "words", FILE_BLOCKS)
    totals = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    words = blocks.agg(F.sum("words")).first()[0] or 0
    pair_parts = max(LEAST_PARTS, -(-words // PART_WORDS))
    found, shorter, parts, width = None, None, WORD_PARTS, 0
    for size in range(1, longest + 1):
        named = ["lang"] if size == 1 else []
        lists = blocks.select("block", *named, F.posexplode(F.arrays_zip("keys", "n")).alias("part", "list")) \
            .select("block", *named, "part", "list.*").where("length(keys) > 0")
        add_up, names = (_add_up_words(least), "lang string, word string") if size == 1 else (_add_up_pairs(least, parts, width), "head long, tail long")
        answers = _stored(lists.groupBy("part").applyInArrow(add_up, f"{ANSWERS}, {names}"), f"answers-{size}")
        level = answers.where("phrase_id IS NOT NULL")
        if size > 1:
            head = shorter.select(F.col("phrase_id").alias("head"), "lang", F.col("phrase").alias("start"))
            tail = shorter.select(F.col("phrase_id").alias("tail"), F.substring_index("phrase", " ", -1).alias("end"))
            level = level.join(head, "head").join(tail, "tail").withColumn("phrase", F.concat_ws(" ", "start", "end"))
        else:
            level = level.withColumn("phrase", F.col("word"))
        level = _stored(level.select("phrase_id", "lang", "phrase", "a"), f"phrases-{size}")
        rows = level.select("lang", F.lit(size).alias("size"), "phrase", "a")
        found = rows if found is None else found.union(rows)
        if size < longest:
            width = (level.agg(F.max("phrase_id")).first()[0] or 0) + 1
            returned = answers.where("block IS NOT NULL").select(F.col("block").alias("owner"), "part", "numbers")
            blocks = _stored(blocks.select("block", "at").groupBy("block").cogroup(returned.groupBy("owner"))
                             .applyInArrow(_longer(parts, pair_parts, width), "block long, at binary, keys array<binary>, n array<binary>"),
                             f"occurrences-{size + 1}", FILE_BLOCKS)
            shorter, parts = level, pair_parts
    return totals, found


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                 top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of every language, as ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has 2 to ``longest`` words of one piece and occurs ``a >= least``
    times, overlaps included. It is cut in two where the parts (with ``l`` and
    ``r`` occurrences) hold together least; its score is
    ``floor(2000000 * a / (l + r))`` there. Of cuts with equal scores the first
    counts. A phrase inside a longer one that has at least ``covered`` percent
    of its occurrences is left out. ``n`` is the language's number of words. Ranks
    follow score, occurrences and phrase.

    A-Z count as a-z. Null texts have no words; a null language is ``und``.
    Repeated rows count each time, extra columns are ignored, and an empty table
    gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .where("text IS NOT NULL")
    totals, found = _frequent_phrases(texts, least, longest)
    candidates = found.where("size > 1")
    words = F.split("phrase", " ")
    part = lambda column, count: found.select("lang", F.col("phrase").alias(column), F.col("a").alias(count))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ")) \
        .withColumn("rest", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")) \
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .withColumn("score", F.expr(f"(CAST({SCORE_UNIT} AS DECIMAL(18,0)) * CAST(a AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")) \
        .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    inside = candidates.where("size > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
        )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's best phrases are among the best of each share, so no task sorts a whole language.
    in_share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANK_SHARES))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return scored.join(inside, ["lang", "phrase"], "left") \
        .where(f"longer IS NULL OR CAST(longer AS DECIMAL(19,0)) * 100 < CAST(a AS DECIMAL(19,0)) * {covered}") \
        .withColumn("in_share", in_share).where(F.col("in_share") <= top) \
        .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top) \
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
