"""From raw documents to packed training sequences, in stages that each leave a table behind."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm.near_copies import near_copies
from webtally.llm.packing import packed
from webtally.llm.privacy import personal_data, sanitised
from webtally.llm.queries import TOXICITY, mixed_documents, toxicity_labels
from webtally.llm.scratch import shared_folder, written
from webtally.llm.toxicity import toxicity_scores


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))  # whatever the columns are named
    scored = toxicity_scores(rows, toxicity_labels(spark, folder, docs), TOXICITY, carried=["row"])
    return scored.filter("toxic < 0.5").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-copies, once. Rows without an id all stay."""
    repeated = written(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id"))
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    single = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.union(once).join(near_copies(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data generalised to its kind."""
    clean = sanitised(F.col("text"), F.col("spans"))
    return personal_data(docs).withColumn("text", clean).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def to_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn, some of them repeatedly, so that sources, languages and topics have their target shares."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return mixed_documents(rows, ["doc_id", "row"]).select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select("row.*")


def to_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(docs)


#: Each stage works on all that the one before it kept.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near-copies", without_copies),
    ("personal data", without_personal_data),
    ("mix", to_target_mix),
    ("packing", to_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table `documents` of `folder`; each stage's table stays in the session's shared folder."""
    kept, docs = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}", spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{i}")
        docs = spark.read.parquet(f"{kept}/{i}")
    return docs
