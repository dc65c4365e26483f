"""The corpus pipeline from documents to packed pieces. All texts and addresses are made up."""

import random

import corpus_pipeline

WORDS = "river stone cloud amber lantern harbor meadow winter copper violet engine saddle".split()


def prose(seed, n=90):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    passage = prose(100, 45)
    near = prose(1).split()
    near[5] = "changed"
    texts = {
        0: prose(0), 1: prose(1), 2: prose(1), 3: " ".join(near), 4: "too short", 5: None,
        6: f"{prose(6)} {passage}", 7: f"{prose(7)} {passage}", 8: f"{prose(8)} write to ann.lee@mail.example.com today.",
    }
    rows = [(i, t, "en", "x", len(t or "")) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = df, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == df.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        docs = spark.createDataFrame(docs.collect(), df.schema)
    assert set(kept["quality rules"]) == {0, 1, 2, 3, 6, 7, 8}
    assert set(kept["near duplicates"]) == {0, 1, 6, 7, 8}
    last = kept["personal data"]
    assert passage not in last[6] + last[7] and last[0] == texts[0]
    assert "[EMAIL]" in last[8] and "ann.lee" not in last[8]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 6, 7, 8}
