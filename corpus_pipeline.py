"""Turn a raw ``documents`` table into packed training sequences.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
it kept, and returns a DataFrame. :func:`run` writes each result as Parquet
under the shared checkpoint folder and reads it back for the next stage, so a
stopped run loses one stage at most and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkit.llm.common import stored
from dimkit.llm.decontaminate import drop_contaminated
from dimkit.llm.exact_dedup import drop_exact_duplicates
from dimkit.llm.packing import packed_sequences
from dimkit.llm.quality import drop_low_quality
from dimkit.llm.queries import table, tokenizer_path
from dimkit.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are not good text."""
    return drop_low_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the evaluation benchmarks."""
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark text", benchmark_text),
    ("sequences", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of ``documents`` under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
