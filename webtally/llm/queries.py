"""The corpus operators applied to the tables of a folder: `documents`, `embeddings`, `pages`, `labels`, `benchmark`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm.adaptive_rules import rule_verdicts
from webtally.llm.lexical_search import ranked
from webtally.llm.mixing import mixed
from webtally.llm.near_copies import near_copies
from webtally.llm.packing import packed
from webtally.llm.privacy import KINDS, count_of, personal_data, places
from webtally.llm.quality import quality_scores
from webtally.llm.scratch import shared_folder, written
from webtally.llm.token_counts import token_counts
from webtally.llm.top_products import quantised, top_products
from webtally.llm.toxicity import toxicity_scores
from webtally.llm.warc import archive_rows, read_archives, write_archives
from webtally.llm.whitening import fit_whitening

#: The order in which toxicity is judged.
TOXICITY = ["toxic_english", "toxic_other", "toxic"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and the one of each to keep."""
    return near_copies(table(spark, folder, "documents"), words=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by inner product, of every hundredth embedding."""
    vectors = quantised(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_products(vectors.filter("id % 100 = 0"), vectors).withColumnRenamed("id", "vec_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and training budgets."""
    return token_counts(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packed(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives in the shared folder and lists the records read back from them."""
    archives = write_archives(archive_rows(table(spark, folder, "pages")), f"{shared_folder(spark)}/warc-{uuid.uuid4()}")
    return read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels; the rest is held out to test it."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    labels = table(spark, folder, "labels").filter(~held_out)
    return quality_scores(table(spark, folder, "documents"), labels).select("doc_id", held_out, "score", "predicted")


def toxicity_labels(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """`labels.toxic`, and before it whether the toxic text is in English or in another language."""
    labels = table(spark, folder, "labels").join(docs.select("doc_id", "lang"), "doc_id")
    english = F.coalesce(F.col("lang") == "en", F.lit(False)).cast("int")
    return labels.select("doc_id", (F.col("toxic") * english).alias("toxic_english"), (F.col("toxic") * (1 - english)).alias("toxic_other"), "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How probably every document is toxic, in English, in another language and at all."""
    docs = table(spark, folder, "documents")
    return toxicity_scores(docs, toxicity_labels(spark, folder, docs), TOXICITY).withColumn("rejected", F.col("toxic") >= 0.5)


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, and what discloses it."""
    found = personal_data(table(spark, folder, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def mixed_documents(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns `kept` of documents mixed by source, language and topic. No topic is given, so the kind of text stands for it."""
    text = F.coalesce("text", F.lit(""))
    topic = F.when(text.contains(" | "), "table").when(F.char_length(text) < 500, "note").when(F.char_length(text) < 5000, "article").otherwise("long read")
    parts = docs.withColumn("mix", F.struct("source", "lang", topic.alias("topic")))
    counted = written(token_counts(parts, carried=[*(c for c in kept if c != "doc_id"), "mix"]))
    return mixed(counted, {c: F.col(f"mix.{c}") for c in ("source", "lang", "topic")}, F.col("n_tokens")).select(*kept, "mix")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and probability in a mix in which large sources, languages and topics count for less, and how many times it is drawn."""
    return mixed_documents(table(spark, folder, "documents"), ["doc_id"]).select("doc_id", "mix.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are kept by rules whose thresholds follow the texts of their language and source."""
    found = rule_verdicts(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "failed")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 main directions of all, a row for each, with what the directions explain."""
    vectors = table(spark, folder, "embeddings")
    fit = fit_whitening(vectors, "vec_id", "embedding")
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = fit.apply(vectors, "vec_id", "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item in their words, to see which items the corpus gives away."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
