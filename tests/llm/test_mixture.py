"""Packing by mixture: every token once, no holes, and every sequence near its target. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest

from chronofeat.llm import mixture, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "river stone cloud amber lantern harbor meadow winter copper violet engine saddle".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.choice([3, 40, 900]))), rng.choice("aaaaabbc"), 1) for i in range(400)]
    rows += [(400, None, "a", 1), (401, "", None, 1), (402, "Alone.", "tiny", 1), (3, *rows[3][1:])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5).cache()


def ids_of(text, tokenizer):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def check_whole(rows, docs, length):
    """Every document's pieces cover it once, and sequences have no holes; returns their lengths."""
    from tokenizers import Tokenizer

    tokenizer, expected = Tokenizer.from_file(VOCABULARY), {}
    for r in docs.collect():
        expected.setdefault(r.doc_id, []).append(ids_of(r.text, tokenizer))
    for doc, pieces in rows.groupby("doc_id"):
        ids = expected[doc][0]
        assert set(pieces.doc_tokens) == {len(ids)} and pieces.length.sum() == len(ids) * len(expected[doc])
        if len(expected[doc]) == 1:
            pieces = pieces.sort_values("start")
            assert list(pieces.start) == [0, *pieces.length.cumsum()[:-1]]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert set(rows.doc_id) == set(expected)
    rows = rows.sort_values(["sequence_id", "offset"])
    for _, s in rows.groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]]
    sizes = rows.groupby("sequence_id").length.sum()
    assert (sizes[:-1] == length).all() and sizes.iloc[-1] <= length
    return sizes


def test_every_sequence_has_the_corpus_mixture(docs):
    rows = mixture.pack_mixture(docs, VOCABULARY, length=512).toPandas()
    sizes = check_whole(rows, docs, 512)
    total = rows.length.sum()
    shares = rows.groupby("source").length.sum() / total
    for source in "ab":
        held = rows[rows.source == source].groupby("sequence_id").length.sum().reindex(sizes.index, fill_value=0)
        assert (held[:-1] - 512 * shares[source]).abs().max() < 1.001


def test_targets_hold_until_a_source_runs_dry(docs):
    targets = {"c": 3.0, "a": 1.0}
    rows = mixture.pack_mixture(docs, VOCABULARY, length=512, targets=targets).toPandas()
    check_whole(rows, docs, 512)
    rows["place"] = rows.sequence_id * 512 + rows.offset
    dry = rows[rows.source == "c"].sequence_id.max()
    held = rows[(rows.source == "c") & (rows.sequence_id < dry)].groupby("sequence_id").length.sum()
    assert dry > 3 and len(held) == dry and (held - 384).abs().max() <= 1
    assert rows[~rows.source.isin(["a", "c"])].sequence_id.min() >= rows[rows.source == "a"].sequence_id.max()
    with pytest.raises(ValueError):
        mixture.pack_mixture(docs, VOCABULARY, targets={"a": 1.0, "b": 1e-9})


def test_many_small_sources(spark):
    df = spark.createDataFrame([(i, "One word.", f"site{i}") for i in range(900)], "doc_id long, text string, source string")
    rows = mixture.pack_mixture(df, VOCABULARY, length=64).toPandas()
    check_whole(rows, df, 64)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture.pack_mixture(empty, VOCABULARY).count() == 0


def test_schedule_with_random_queues():
    rng = random.Random(9)
    for _ in range(200):
        tokens = [rng.choice([0, rng.randint(1, 40), rng.randint(100, 5000)]) for _ in range(rng.randint(1, 6))]
        targets = None if rng.random() < 0.5 else [*(rng.choice([1, 2, 5.5]) for _ in tokens[1:]), rng.choice([0, 1])]
        if targets is None and any(0 < 64 * n < sum(tokens) for n in tokens):
            continue
        schedule = mixture.Schedule(tokens, targets, 64)
        filled = np.zeros(-(-sum(tokens) // 64) * 64, dtype=int)
        for queue, n in enumerate(tokens):
            cuts = sorted({0, n, *(rng.randint(0, n) for _ in range(4))})
            for a, b in zip(cuts, cuts[1:]):
                for start, end, sequence, offset in schedule.pieces(queue, a, b):
                    filled[sequence * 64 + offset : sequence * 64 + offset + end - start] += 1
        assert filled[: sum(tokens)].all() and filled.sum() == sum(tokens)


def test_all_letters_before_closing_marks():
    """The remembered ids equal the library's for every character, alone and before a mark."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [f"a{chr(c)}{mark}" for c in range(33, 0x30000) if not 0xD800 <= c < 0xE000 for mark in (".", ",")]
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for i in range(0, len(texts), 20_000):
        part = texts[i : i + 20_000]
        library = tokenizer.encode_batch_fast(part, add_special_tokens=False)
        assert [m == np.array(e.ids, "<u4").tobytes() for m, e in zip(encoder.encode(part), library)].count(False) == 0


class WholeWords:
    """Stands for the whole tokenizer, and notes the words that it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.given = tokenizer, []

    def encode_batch_fast(self, words, add_special_tokens):
        self.given += words
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=add_special_tokens)


def test_letters_with_marks_skip_the_normalizer_and_keep_their_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    rng = random.Random(5)
    mixed = ["".join(rng.choices("aabcXéÉßİıΣς中1'.,;<|>$* \n\t\u0301", k=rng.randint(0, 60))) for _ in range(5000)]
    plain = ["Thé cask, ÉTÉ... Ёлка$$$\nthé Cask", "cask, cask"]
    for texts in (plain, mixed, plain):
        encoder.tokenizer = WholeWords(tokenizer)
        library = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in library]
        assert bool(encoder.tokenizer.given) == (texts is mixed)
