"""Corpus jobs over a folder of tables: each reads whole ``documents`` and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import chat, decontaminate, exact_dedup, language, line_dedup, mixing, packing, quality, sharding, simhash, toxicity, whitening
from dimkit.llm.common import fold


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of how many items."""
    found = decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.packed_sequences(table(spark, root, "documents"), tokenizer_path()).drop("ids")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and its component of near copies."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, no shard holding more text than its byte limit."""
    return sharding.shards(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, by a model trained on the votes of heuristics."""
    return quality.score_quality(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a third of them are held out from learning."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language.identify_languages(docs, language.language_samples(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them are held out from learning."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels").filter(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability and bits per byte of each document; a tenth of them are held out from learning."""
    docs = table(spark, root, "documents").withColumn("held_out", fold("doc_id", 10) == 0)
    found = mixing.score_texts(docs, "NOT held_out")
    return found.withColumn("held_out", fold("doc_id", 10) == 0)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's whitened components, with each component's share of the variance and the error of the whole."""
    vectors = table(spark, root, "embeddings")
    model = whitening.fit_whitening(vectors)
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened, len(model.variances))
    shares = F.lit([float(v / model.total_variance) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").cast("long"),
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def formatted_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each conversation as read back from its training tokens: its turns, and the text that counts for the loss."""
    path = tokenizer or tokenizer_path()
    usual, long = chat.formatted_parts(conversations, path)
    # A hash runs over a whole conversation, so the parts of long ones are brought together again.
    long = long.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return chat.conversation_digests(usual, path).unionByName(chat.conversation_digests(long, path))
