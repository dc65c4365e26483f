"""Near duplicates without a common centre: links must equal those of all pairs. All texts are made up."""

import random

import pytest

from chronofeat.llm import neardup


def chains(seed, groups, length, words, edits):
    """Texts that each differ a little from the one before, so that only neighbours are similar."""
    rng, texts = random.Random(seed), []
    for g in range(groups):
        text = [f"g{g}w{i}" for i in range(words)]
        for _ in range(length):
            text = list(text)
            for at in rng.sample(range(words), edits):
                text[at] = f"e{rng.random()}"
            texts.append(" ".join(text))
    rng.shuffle(texts)
    return texts


def smallest_reachable(texts, percent):
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    low = list(range(len(texts)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    links = borderline = 0
    for a, x in enumerate(sets):
        for b in range(a):
            common = len(x & sets[b])
            ratio = 100 * common / (len(x) + len(sets[b]) - common)
            borderline += abs(ratio - percent) < 3
            if ratio >= percent:
                links += 1
                one, two = sorted((root(a), root(b)))
                low[two] = one
    return [root(i) for i in range(len(texts))], links, borderline


@pytest.mark.parametrize("edits", [2, 3])
def test_pairs_around_the_threshold_without_a_hub(spark, edits):
    texts = chains(edits, groups=12, length=30, words=200, edits=edits)
    want, links, borderline = smallest_reachable(texts, 85)
    assert links > 100 and borderline > 100
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(df, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_long_lists_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    texts = chains(7, groups=3, length=90, words=200, edits=3)
    want, _, _ = smallest_reachable(texts, 85)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(df, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == want
