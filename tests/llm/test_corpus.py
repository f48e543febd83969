"""Corpus operators on small rows made up for these tests, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from tokenpulse.llm import (decontaminate, id_coder, language_id, licenses, main_text, ngram_join, piece_tokens, quality,
                            token_ids, toxicity, url_rules)

WORDS = "alpha beta gamma delta river stone cloud ember frost grain haven ivory jolly karma lemon mango".split()
SCHEMA = "doc_id long, text string, id string, host string"


def frame(spark, texts):
    """Rows with extra columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def jaccard_components(texts, size, percent):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = sorted((parent[a], parent[b]), reverse=True)
            parent = [new if p == old else p for p in parent]
    return {i: (len(s), parent[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 60)])
def test_similar_groups_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", " \t", "one", "ONE", "two words", "two  words"]
    for _ in range(6):
        base = sentence(rng, rng.randint(5, 120)).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    got = ngram_join.jaccard_groups(frame(spark, texts), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == jaccard_components(texts, size, percent)
    assert ngram_join.jaccard_groups(frame(spark, texts).limit(0)).count() == 0


def test_toxicity_sees_through_disguise_and_spares_exceptions(spark):
    texts = ["you are an idiot", "you are an 1d10t", "уou are an іdiоt", "put it in the trash can", "a calm and friendly note", "", None]
    rows = toxicity.score_toxicity(frame(spark, texts), toxicity.ToxicityModel({"idiot": 4.0, "trash": 4.0})).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in rows] == [True, True, True, False, False, False, False]


def test_toxicity_counts_words_and_reads_around_exceptions(spark):
    model = toxicity.ToxicityModel({"idiot": 4.0, "trash": 4.0})
    insults = ["you are an idiot" + " !" * 300, "idiot" + " " * 300, "you trash can go to hell"]
    harmless = ["the trash can is full", "empty your trash bin", "! " * 300]
    assert [x >= 0.5 for x in model.score(insults + harmless)] == [True] * 3 + [False] * 3


def test_toxicity_learns_terms(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30) + (" grumblefix" if i % 2 else ""), i % 2) for i in range(60)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.score(["a grumblefix here"])[0] > 0.5 > model.score(["a haven here"])[0]


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; more</h1>"
            "<p>First\n  line<br>goes on<p>Second<section class='comments'><p>I agree</p></section></article><footer>f</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/1", "<p>only <b>text")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "Head & more\n\nFirst line goes on\n\nSecond", 2: "", 3: "", 4: "only text"}
    assert all(r.n_chars == len(r.text) for r in got)


def test_site_style_tree_drops_what_repeats(spark):
    rows = [(i, f"http://s.example/{i}", f"<body><div class=x>Same words</div><div class=y>Story {i}</div>") for i in range(30)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(30)}


def page_texts(spark, pages):
    rows = [(i, f"http://s.example/{i}", html) for i, html in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got)]


def test_contents_outvote_tags_and_names(spark):
    pages = [f"<nav>Menu {i}</nav><div class=widget>Intro {i}</div><div class=x>Same</div><article><p>Story {i}</p><div class=y>Same too</div></article>"
             for i in range(30)]
    assert page_texts(spark, pages) == [f"Intro {i}\n\nStory {i}" for i in range(30)]
    # An article that was fetched often is no furniture.
    assert page_texts(spark, ["<article>Story</article>"] * 30) == ["Story"] * 30


def test_comments_sidebars_and_adverts_go_though_they_vary(spark):
    pages = [f"<div class='has-sidebar'><article><p>Story {i}</p><div class='comments'><article>Reply {i}</article><p>Too {i}</p></div>"
             f"<div class='ad-slot'>Buy {i}</div></article><div class='sidebar'>Side {i}</div><div id=comments>I agree {i}</div></div>" for i in range(40)]
    assert page_texts(spark, pages) == [f"Story {i}" for i in range(40)]
    # Without a marked article, a name around the whole text is that of a wrapper.
    wrapped = [f"<nav>Menu</nav><div class='page sidebar'><p>Story {i}</p></div>" for i in range(40)]
    assert page_texts(spark, wrapped) == [f"Story {i}" for i in range(40)]


def test_articles_inside_wrappers_and_without_head_end(spark):
    pages = ["<body class='no-sidebar'><article>One</article>", "<div class='elementor-widget'><main>Two</main></div>",
             "<html><head><title>t</title><meta name=a><body><p>Three", "<head><title>t</title><p>Four", "<head><title>t</title><b>Five</b>",
             "<article>Six<div class=comments><article>I agree</article></div></article><div class=related><article>More</article></div>"]
    assert page_texts(spark, pages) == ["One", "Two", "Three", "Four", "Five", "Six"]


def test_url_rules_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/ads", "block"), ("a.example.net", "/", "allow")]
    hosts = ["net", "example.net", "A.example.NET", "b.a.example.net", "xexample.net", "example-net", "example.org", ""]
    urls = [None, "", "no scheme"] + [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?q#f", "/en/ads/1", "#t")] * 2
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fit, key=lambda x: (len(x[0]), len(x[1])), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_quality_measures_and_limits(spark):
    texts = [None, "", "a b c d e a b c d e x y", "one # two\none # two\n \n \n" + " ".join(WORDS), " ".join(WORDS)]
    rows = quality.judge_quality(frame(spark, texts), None).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in rows[:3]] == [(0, 0, 0, 0, 0, True, False)] * 2 + [(12, 12, 0, 0, 10, True, False)]
    assert (rows[3].n_symbols, rows[3].n_dup_lines, rows[4].kept) == (2, 1, True)


def test_leaks_with_new_values(spark):
    item = "In the market Tom buys 12 apples and then Tom sells 5 kg of pears to his friend from the old town"
    changed = item.replace("Tom", "Anna").replace("12", "40")
    mixed = item.replace("then Tom", "then Paul").replace("buys", "buys")
    texts = ["Before. " + item + " after", changed, mixed, "In the market there are apples", None, ""]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.find_leaks(frame(spark, texts), bench).collect()}
    assert set(got) == {(0, 7), (1, 7)} and got[0, 7] == 0 and got[1, 7] == 2


def test_leaks_in_any_case(spark):
    item = "In the market Tom buys 12 apples and then Tom sells 5 kg of pears to his friend from the old town"
    bench = spark.createDataFrame([(7, item), (8, "WHICH RIVER FLOWS THROUGH THE OLD TOWN OF THE NORTH")], "item_id long, text string")
    texts = [item.upper(), item.lower(), item.title(), "so which river flows through the old town of the north"]
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.find_leaks(frame(spark, texts), bench).collect()}
    assert got == {(0, 7): 0, (1, 7): 0, (2, 7): 0, (3, 8): 0}


def test_short_items_leak_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Name the capital"), (2, "What?"), (3, ""), (4, None), (5, "2 + 2 = 4")], "item_id long, text string")
    texts = ["please name the CAPITAL, now", "name a capital", "so what", "whatever", "2+2=4", "3 + 3 = 6", "name the", "", None]
    got = decontaminate.find_leaks(frame(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in got) == [(0, 1, 0), (2, 2, 0), (4, 5, 0)]


def test_leak_after_an_inconsistent_variant(spark):
    item = "a farmer has 5 baskets and puts 5 apples into every one of them before he walks home"
    variant = item.replace("5", "3", 1).replace("5", "4")
    longer = item.replace("into every", "very carefully into every")
    texts = [f"{variant}. {item}", f"{variant}. {variant}", f"{variant}. and now {longer}", longer]
    got = decontaminate.find_leaks(frame(spark, texts), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.changed_slots for r in got} == {0: 0, 2: 0, 3: 0}


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  a  b ", "x\n y\t", "a▁b ▁", "éñ 漢字 🙂\u0000", "word " * 3000, "z" * 5000]
    for r in piece_tokens.piece_round_trip(frame(spark, texts), path).collect():
        ids = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = ["b  c", None, "", " lead", "tail ", "a \n b", "x  y", "it's 12 o'clock, \n\n now", "w " * 2000]
    token_ids.write_token_ids(frame(spark, texts), path, str(tmp_path / "ids"))
    for r in sorted(token_ids.read_token_index(spark, str(tmp_path / "ids")).collect()):
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "").ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_of_any_letter_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_ids.PieceTokenizer(file.read())
    letters = [chr(c) for c in itertools.chain(range(0xD800), range(0xE000, 0x20000, 3))]
    for at in range(0, len(letters), 500):
        text = "".join(f"a{c}b 1{c} {c}{c}\n" for c in letters[at:at + 500]) + "they'll <|endoftext|>  "
        assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_cut_as_the_library_cuts_them(monkeypatch):
    monkeypatch.setattr(token_ids, "TABLE_TEXTS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_ids.PieceTokenizer(file.read())
    # Random texts, made up to hold every kind of white space beside every kind of sign.
    signs = np.array([" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000", "a", "B", "'s", "7", "²", "_", ",", "é", "漢", "Ⅷ", "🙂"])
    rng = np.random.default_rng(3)
    for size in range(1200):
        text = "".join(rng.choice(signs, size % 40))
        assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_in_use_are_tokenized_once(monkeypatch):
    monkeypatch.setattr(token_ids, "TABLE_TEXTS", 10)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_ids.PieceTokenizer(file.read())
    made, make = [], tokenizer.word_ids.make
    tokenizer.word_ids.make = lambda word: made.append(word) or make(word)
    tokenizer.encode(" " + " ".join(f"often, rare{n}" for n in range(100)))
    assert made.count("often,") == 1 and len(made) == 101


def test_mixing_gains_on_plain_frequencies():
    # 2,000 equally frequent ids take 11 bits each by their frequencies; they mostly follow one another here.
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.arange(s, s + 20) for s in rng.integers(0, 100, 5000) * 20])
    assert len(id_coder.encode_ids(ids, 2000)) * 8 < 11 / 2 * len(ids)


@pytest.mark.parametrize("count,vocabulary", [(0, 10), (1, 1), (63, 2), (500, 300), (20_000, 50_257)])
def test_range_coder_round_trip_and_damage(count, vocabulary):
    ids = np.minimum(np.random.default_rng(count).zipf(1.4, count), vocabulary) - 1
    block = id_coder.encode_ids(ids, vocabulary)
    assert (id_coder.decode_ids(block) == ids).all()
    with pytest.raises(ValueError):
        id_coder.decode_ids(block[:-1] + bytes([block[-1] ^ 1]))


def test_range_coder_with_ranges_beyond_32_bits(monkeypatch):
    monkeypatch.setattr(id_coder, "LEAST_SHARE", 1 << 20)
    ids = np.minimum(np.random.default_rng(5).zipf(1.4, 5000), 3000) - 1
    assert (id_coder.decode_ids(id_coder.encode_ids(ids, 3000)) == ids).all()


def test_languages(spark):
    rows = [(i, t * 3, lang) for i, (t, lang) in enumerate([("the cat and the dog ", "en"), ("der Hund und die Katze ", "de")] * 10)]
    model = language_id.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language_id.identify_languages(frame(spark, ["the dog", "die Katze", "123 !", "", None]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"] and all(0 <= r.score <= 1 for r in got)


def test_licenses(spark):
    texts = ["text without stop\nReleased under the MIT License.", "Licensed under the Apache License,\nVersion 2.0. More.", "a licence to dream", None, ""]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["MIT"], ["Apache-2.0"], [], [], []]


@pytest.mark.parametrize("version,sign", [("2", ";"), ("3", ":")])
def test_gpl_file_header(spark, version, sign):
    header = f"""This program is free software{sign} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    texts = [header, "\n".join("# " + line for line in header.split("\n"))]
    got = licenses.find_licenses(frame(spark, texts)).collect()
    assert [r.licenses for r in got] == [[f"GPL-{version}.0"]] * 2
    assert all(r.sentence_ids == ["gpl-free", f"gpl-{version}-terms", "gpl-hope", "gpl-warranty"] for r in got)


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
LGPL_HEADER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("sign", ["", "# ", "// ", " * ", "-- ", ";; "])
def test_headers_in_source_comments(spark, sign):
    texts = ["\n".join((sign + line).rstrip() for line in text.split("\n")) for text in (APACHE_HEADER, LGPL_HEADER, MPL_HEADER)]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["Apache-2.0"], ["LGPL-2.1"], ["MPL-2.0"]]


def test_own_license_rules(spark):
    own = {"sentences": {"own": "use it as you like", "short": "go on"}, "rules": [("Own", ["own", "short"])]}
    got = licenses.find_licenses(frame(spark, ["Use it as you like. Go on.", "Go on."]), **own).orderBy("doc_id").collect()
    assert [(r.licenses, r.sentence_ids) for r in got] == [(["Own"], ["own", "short"]), ([], ["short"])]
    assert licenses.find_licenses(frame(spark, ["This program is free software."])).first().sentence_ids == ["gpl-free"]


def test_license_versions(spark):
    texts = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "Licensed under CC BY 3.0.": "CC-BY-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License.": "CC-BY-SA-2.5"}
    got = licenses.find_licenses(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [[name] for name in texts.values()]


def test_one_row_stays_of_repeated_documents(spark):
    import corpus_pipeline

    texts = [" ".join(WORDS), " ".join(WORDS[::-1])]
    docs = frame(spark, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs).union(docs), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == list(enumerate(texts))


def test_versions_of_a_document_and_rows_without_id(spark):
    import corpus_pipeline

    texts = [" ".join(WORDS), " ".join(WORDS[::-1]), " ".join(WORDS[::2])]
    docs = spark.createDataFrame([(1, texts[0], 5), (1, texts[1], 6), (None, texts[2], 7), (None, texts[2], 8), (3, None, 9)],
                                 "doc_id long, text string, score int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, min(texts[:2])), (None, texts[2]), (3, None)}


def test_pipeline_keeps_columns_and_runs_on_empty_tables(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(3)
    item = "which river flows past the seven mills of the old northern town in spring"
    kinds = {0: "", 1: " you grumblefix", 2: ". " + item}
    docs = [(i, f"{sentence(rng, 60)}{kinds[i % 3]}", "en", "mine", 0.25) for i in range(90)] + [(90, None, None, "mine", 0.5)]
    docs.append((None, f"{sentence(rng, 60)}. {item}", "en", "mine", 0.5))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, toxicity string, score double")
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    for name in ("full", "empty"):
        spark.createDataFrame([(i, int(i % 3 == 1)) for i in range(90)], "doc_id long, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    left = spark.read.parquet(str(tmp_path / "full" / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path / "full"))
        assert left.columns == docs.columns
    assert sorted((r.doc_id, r.toxicity, r.score) for r in left.collect()) == [(i, "mine", 0.25) for i in range(0, 90, 3)]
    assert corpus_pipeline.run(spark, str(tmp_path / "full")).count() == 30
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
