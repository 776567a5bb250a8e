import gc
import os

import pyarrow as pa

from dimkit.llm.packing import _Words, packed_sequences
from dimkit.llm.quality import _Shapes, described


def test_workers_keep_no_words_after_a_task(spark, corpus):
    def remembered(batches):
        """How many words of the documents below this worker still holds."""
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pydict({"n": [sum(w.startswith("number") for o in gc.get_objects() if isinstance(o, (_Shapes, _Words)) for w in o)]})

    docs = corpus(*[f"some words of text number{i}" for i in range(60)])
    assert len(described(docs).collect()) == 60
    # Enough text for a sequence or two; a document that is cut has two pieces.
    pieces = packed_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").collect()
    assert {r.doc_id for r in pieces} == set(range(60))
    found = spark.range(0, 32, 1, 16).mapInArrow(remembered, "n long").collect()
    assert sum(r.n for r in found) == 0
