"""Decontamination, packing and sharding: offsets, exact round trips and limits."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimkit.llm import decontaminate, packing, sharding


@pytest.mark.parametrize("max_bytes", [10_000, 20])
def test_benchmark_passages_are_found_with_their_offsets(spark, corpus, max_bytes):
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Näive  Frage?"), (3, "..."), (4, None), (None, "x"), (10, "two three")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    text = "So: ONE, two three-four five six seven eight nine ten! é näive (frage)"
    rows = {r.doc_id: r for r in decontaminate.benchmark_matches(corpus(text, None, "", "three two"), benchmark, max_bytes=max_bytes).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0]["items"]) == (14, 12, ["1", "10", "2"])
    assert [text[s.start : s.end] for s in rows[0].spans] == ["ONE, two three-four five six seven eight nine ten", "näive (frage"]
    assert [(rows[i].n_words, rows[i].n_hit) for i in (1, 2, 3)] == [(0, 0), (0, 0), (2, 0)]


def test_packed_pieces_hold_every_token_once(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = corpus(None, "", " a", "a  b \n c", "it's <|endoftext|> ñandú", "a<|endoftext|>b  <|endoftext|>", "long text " * 900, "x" * 5000, "mid words here " * 50)
    pieces = packing.packed_sequences(docs, path, capacity=256, group_tokens=1000).toPandas()
    for r in docs.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert (own.start.to_numpy() == np.cumsum([0, *own.length])[:-1]).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset.to_numpy() == np.cumsum([0, *sequence.length])[:-1]).all() and sequence.length.sum() <= 256


def test_shards_stay_below_their_limit(corpus):
    docs = corpus(*["x" * 10] * 40, "y" * 500, None, *[(7, "z" * 10)] * 60)
    rows = sharding.shards(docs, shard_bytes=100).toPandas()
    sizes = rows.groupby("shard").bytes.agg(["sum", "count"])
    assert len(rows) == 102 and ((sizes["sum"] <= 100) | (sizes["count"] == 1)).all()
    assert sharding.shards(docs.limit(0)).count() == 0


def test_one_key_splits_in_few_rounds(corpus, monkeypatch):
    written = []
    monkeypatch.setattr(sharding, "stored", lambda df, purpose, store=sharding.stored: written.append(purpose) or store(df, purpose))
    rows = sharding.shards(corpus(*[(7, "z" * 10)] * 60), shard_bytes=100).toPandas()
    sizes = rows.groupby("shard").bytes.agg(["sum", "count"])
    assert len(rows) == 60 and rows.row.is_unique and ((sizes["sum"] <= 100) | (sizes["count"] == 1)).all()
    assert len(written) <= 12


def test_shards_are_written_with_all_columns(spark, corpus, tmp_path):
    docs = corpus(*["x" * 10] * 40, None, "", *[(7, f"{i:010}") for i in range(30)]).withColumnRenamed("name", "shard")
    name = sharding.write_shards(docs, f"{tmp_path}/shards", shard_bytes=100)
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert name == "shard_" and sorted(map(str, found.drop(name).collect())) == sorted(map(str, docs.collect()))
    held = found.selectExpr(name, "octet_length(text) AS bytes").groupBy(name).sum("bytes").collect()
    assert all((r[1] or 0) <= 100 for r in held)
