"""The corpus pipeline over documents made up for this test, with copies and a benchmark passage among them."""

import corpus_pipeline
import numpy as np

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(seed, sentences=12):
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(SYLLABLES, rng.integers(1, 4)))
    return " ".join(" ".join(word() for _ in range(rng.integers(6, 12))).capitalize() + "." for _ in range(sentences))


def test_the_pipeline_keeps_each_clean_document_once(spark, workdir):
    clean = {i: prose(i) for i in range(40)}
    item = prose(900, 3)
    planted = {100: clean[3], 101: "  ".join(clean[4].split(" ")), 102: clean[5][:-1] + "!", 103: prose(901) + " " + item, 104: "@@@@ ### " * 60, 105: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in (clean | planted).items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {r["doc_id"] for r in pieces} == set(clean)
    for doc in clean:
        own = sorted((r["start"], r["length"]) for r in pieces if r["doc_id"] == doc)
        assert sum(n for _, n in own) == next(r["doc_tokens"] for r in pieces if r["doc_id"] == doc)
