"""Corpus operators against plain Python on small tables. All texts, numbers and addresses are made up."""

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronofeat.llm import bpe, language, licenses, neardup, neighbours, packing, pii, quality, repeats, sharding

WORDS = "river stone cloud amber lantern harbor meadow winter copper violet engine saddle".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, 12, n), rng.integers(0, 90, n)))


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Short text. 42",
    prose(1, 120),
    prose(1, 120),
    prose(1, 119) + " changed",
    prose(2, 60) + "\n" + prose(3, 50) + "\n" + prose(4, 70),
    prose(5, 40) + " " + prose(3, 50),
    "la la la " * 60,
    "é　ñ  x\r\n" * 30,
    prose(6, 6000),
    "write to ann.lee@mail.example.com or +1 (222) 333-4444, card 4111 1111 1111 1111, host 10.0.0.254 not 300.1.1.1",
    "Released under the MIT License.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    # Repeated rows, and extra columns whose names operators use for their own results.
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, n_words string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_quality_counts(docs, empty):
    got = {r.doc_id: r for r in quality.line_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        counts = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert got[5].kept and got[12].kept and got[5].clean_text == TEXTS[5]
    assert quality.line_quality(empty).count() == 0


def test_bad_lines_go_and_documents_of_bad_lines_too(spark):
    good = prose(7, 80) + "."
    menu = "Home | News | Sport | Contact"
    rows = [(0, f"{menu}\n{good}\nSubscribe to our newsletter"), (1, "\n".join([f"{menu} | {i}" for i in range(40)]))]
    got = {r.doc_id: r for r in quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].kept and got[0].clean_text == good
    assert not got[1].kept


def test_wrapped_prose_may_mention_furniture(spark):
    wrapped = """The second chapter explains how JavaScript came to run in
nearly every browser, and why readers of the weekly newsletter asked to
read more.
Whoever wants to log in from a train needs patience, since the
terms of use ask for a new password each time. Our neighbours subscribe to
three papers and share this habit with their friends, who would rather
click here and there than turn a page.
He wrote JavaScript all night."""
    furniture = ["Read more", "Log in to your account", "Subscribe to our newsletter", "Please enable JavaScript"]
    furniture += ["All rights reserved.", "© 2024 A Very Long Company Name Ltd. All rights reserved.", "log in", "sign up"]
    rows = [(0, wrapped), (1, "\n".join([*furniture, "", wrapped, "", *furniture]))]
    got = quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.kept, r.clean_text.strip()) for r in got] == [(True, wrapped)] * 2


def test_personal_data_spans_and_redaction(docs, empty):
    found = pii.find_pii(docs)
    spans = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.start : s.end]) for s in r.pii] for r in found.collect()}
    assert spans[13] == [
        ("email", "ann.lee@mail.example.com"),
        ("phone", "+1 (222) 333-4444"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.254"),
    ]
    assert spans[0] == spans[1] == spans[5] == []
    masked = pii.redact(found).where("doc_id = 13").first().text
    assert masked == "write to [EMAIL] or [PHONE], card [CARD], host [IP] not 300.1.1.1"
    assert pii.find_pii(empty).count() == 0


def test_account_numbers_need_their_checksum_and_ids_their_context(spark):
    texts = ["pay GB82 WEST 1234 5698 7654 32", "pay GB83 WEST 1234 5698 7654 32", "SSN 123-45-6789", "part 123-45-6789"]
    rows = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[s.kind for s in r.pii] for r in rows] == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_where_their_country_says(spark):
    number = "DE89 3704 0044 0532 0130 00"  # the standard's example, in made-up sentences
    texts = [f"{number} {after}" for after in ("Please pay", "BIC COBADEFF", "12 items", "GB82 WEST 1234 5698 7654 32")]
    texts.append(f"SE24 {number}")  # has the form of a Swedish number at first
    rows = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start : s.end] for s in r.pii if s.kind == "iban"] for r in rows]
    assert found == [[number], [number], [number], [number, "GB82 WEST 1234 5698 7654 32"], [number]]


def test_one_heading_counts_for_a_whole_list_of_ids(spark):
    ids = [f"{i}-45-6789" for i in range(100, 400)]  # made up
    column = "SSN\n" + "\n".join(f"Person {i[:3]}: {i}" for i in ids)
    apart = f"SSN {ids[0]} {'x' * 60} {ids[1]}"
    texts = [f"SSN {ids[0]}, {ids[1]}", "é " * 1500 + "SSN " + ", ".join(ids), column, ", ".join(ids) + " (SSN)", ", ".join(ids), apart]
    rows = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start : s.end] for s in r.pii if s.kind == "national_id"] for r in rows]
    assert found == [ids[:2], ids, ids, ids, [], ids[:1]]


def test_licenses(spark, docs, empty):
    texts = ["Under the MIT-License. MIT license", "GNU Lesser General Public License v2.1", "CC BY-NC 4.0", "nothing", None]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.base_labels, r.labels) for r in got] == [
        (1, 0, "mit", "mit"),
        (0, None, "", "lgpl-2.1"),
        (1, 0, "cc-by-nc", "cc-by-nc,cc-by-nc-4"),
        (0, None, "", ""),
        (0, None, "", ""),
    ]
    assert licenses.scan_licenses(docs).count() == len(TEXTS) + 1
    assert licenses.scan_licenses(empty).count() == 0


def test_exact_phrases_joined_by_underscores(spark):
    texts = ["see photo_cc_by_nc.jpg", "photo_CC0", "“CC BY 4.0”", "accc by nc"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got.collect()] == [
        (1, 2, 2, "cc-by-nc", "cc-by-nc"),
        (0, None, None, "", ""),
        (0, None, None, "", "cc-by-4"),
        (0, None, None, "", ""),
    ]


def test_licenses_as_they_stand_in_files(spark):
    bsd = """Copyright (c) 2020, A. Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
    isc = """/*
 * Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted
 */"""
    gpl = "# under the terms of the GNU General  #\n# Public License, version            #\n# 2. See the file.                     #"
    numbered = "GNU General Public License\n2. Definitions"
    texts = [bsd, isc, gpl, numbered, "A. Nobody. All rights\nreserved.", "Creative\nCommons Attribution\n4.0"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.labels for r in got.collect()] == ["bsd", "isc", "gpl-2", "gpl", "proprietary", "cc-by-4"]


def test_thousands_of_mentions_take_one_sweep(spark):
    text = "GNU General Public License v2, Apache License 2.0 and the GNU GPL. " * 7000
    df = spark.createDataFrame([(0, text)], "doc_id long, text string")
    begin = time.monotonic()
    assert licenses.scan_licenses(df).first().labels == "apache-2,gpl,gpl-2"
    assert time.monotonic() - begin < 30


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = []
    for t in TEXTS:
        w = words((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    low = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    low[b] = min(low[a], low[b])
    got = neardup.near_duplicates(docs, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), low[i]) for i, s in enumerate(sets)}
    kept = neardup.keep_one(docs, percent=85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low)) and kept.columns == docs.columns
    assert neardup.near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_stays_one_component(spark):
    base = prose(8, 200).split()
    texts = [" ".join([*base[:i], "edited", *base[i + 1 :]]) for i in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert neardup.near_duplicates(df).select("component_id").distinct().count() == 1


def test_repeated_passages_equal_all_windows(docs, empty):
    rows = [*enumerate(TEXTS), (5, TEXTS[5])]
    counts = Counter(tuple(w[k : k + 35]) for _, t in rows for w in [words(t)] for k in range(len(w) - 34))
    expected = {}
    for i, t in rows:
        w = words(t)
        gone = {k + j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(gone), [x for k, x in enumerate(w) if k not in gone])
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_removed, words(r.clean_text)) for r in got} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_packing_is_whole_and_gapless(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for i, t in [*enumerate(TEXTS), (5, TEXTS[5])]:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for n, start in enumerate(range(0, len(ids), 2048)):
            piece = np.array(ids[start : start + 2048], "<u4")
            expected.append((i, n, start, len(piece), zlib.crc32(piece.tobytes())))
    rows = packing.pack(docs, VOCABULARY).toPandas()
    assert sorted(map(tuple, rows.iloc[:, :5].values.tolist())) == sorted(expected)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 2048
    assert packing.pack(empty, VOCABULARY).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(0).integers(1, 100, 2000)
    limits = packing.Capacity(tokens=100, pieces=3, attention=6000, rule=rule)
    lengths = np.minimum(lengths, 77)
    sequence, _ = packing.best_fit(lengths, limits)
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths**2).max() <= 6000


def test_pieces_beyond_a_capacity_are_refused():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([5, 100]), packing.Capacity(tokens=100, attention=6000))


def test_long_texts_are_cut_to_every_capacity(spark):
    df = spark.createDataFrame([(0, prose(4, 400))], "doc_id long, text string")
    rows = packing.pack(df, VOCABULARY, capacity=packing.Capacity(tokens=100, attention=6000)).toPandas()
    assert rows.length.max() == 77 and (rows.length**2).groupby(rows.sequence_id).sum().max() <= 6000


def test_shards_are_balanced_and_keep_equal_texts_together(spark, empty):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 700).cast("int")).alias("text"))
    rows = sharding.shard_by_bytes(df).toPandas()
    sums = rows.groupby("shard")["size"].sum()
    assert len(sums) == 16 and sums.max() - sums.min() <= 0.01 * sums.mean()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert sharding.shard_by_bytes(empty).count() == 0


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.encode(docs, path).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.tokens == tokenizer.encode(text, add_special_tokens=False).ids and r.decoded == text
    odd = ["a<|endoftext|> b", "aaaaaaaaa", "it's  we'LL\n\n x ", "  é日本 😀", "x" * 3000]
    with open(path, encoding="utf-8") as f:
        made = bpe.ByteBpe(f.read()).encode(odd)
    assert [np.frombuffer(m, "<i4").tolist() for m in made] == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_language_of_unseen_texts(spark):
    made_up = {"aa": ["tola", "miru", "sane"], "bb": ["krux", "vost", "grim"]}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(made_up[lang], 30)), lang) for i in range(200) for lang in [["aa", "bb"][i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trained = language.train(df.where("doc_id < 100"))
    got = language.identify(df.where("doc_id >= 100"), trained)
    assert got.where("lang = lang_pred").count() == 100
    odd = spark.createDataFrame([(0, None), (1, "12 34"), (2, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(odd, trained).orderBy("doc_id").collect()] == [True, True, False]


def test_tables_without_labels_or_rows(spark, empty):
    unlabelled = spark.createDataFrame([(0, "some words", None), (1, None, None)], "doc_id long, text string, lang string")
    trained = language.train(unlabelled)
    assert [(r.lang_pred, r.score) for r in language.identify(unlabelled, trained).collect()] == [("und", 0.0)] * 2
    assert language.identify(empty, trained).count() == 0


def test_rare_languages_are_learned_in_large_tables(spark):
    made_up = {"aa": ["tola", "miru", "sane"], "cc": ["krux", "vost", "grim"]}
    rows = [(i, " ".join(made_up[lang] * 5), lang) for i in range(5000) for lang in ["cc" if i % 1000 == 7 else "aa"]]
    trained = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert trained.predict(["vost grim krux", "miru sane tola"])[0] == ["cc", "aa"]


def test_nearest_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 16)).astype(np.float32)
    x[100:130] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    graph = neighbours.Graph(degree=12, block=64, projections=3, beam=60)
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0").select("vec_id"), top=10, graph=graph).toPandas()
    found = 0
    for q, near in got.groupby("query_id"):
        score = x.astype(np.float64) @ x[q].astype(np.float64)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        found += len(set(best) & set(near.vec_id))
        assert sorted(near["rank"]) == list(range(1, 11))
    assert got.query_id.nunique() == 30 and found >= 0.9 * 300
