"""Rows without ids, unwanted parts, texts full of matches, and columns named like those that stages add. All texts and addresses are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import to_target_mix, without_toxic
from webtally.llm.mixing import mixed
from webtally.llm.packing import packed
from webtally.llm.privacy import personal_data, sanitised
from webtally.llm.top_products import top_products
from webtally.llm.warc import archive_rows, read_archives, write_archives


def test_vectors_without_an_id_take_no_part(spark):
    rows = spark.createDataFrame([(None, [9, 9]), (2**60 + 1, [1, 2]), (2**60 + 2, [3, 4])], "id long, vector array<long>")
    assert sorted((r.query_id, r.id, r.score) for r in top_products(rows, rows).collect()) == [(2**60 + 1, 2**60 + 2, 11), (2**60 + 2, 2**60 + 1, 11)]


def test_pages_without_an_id_are_archived(spark, scratch):
    bodies = {None: "x" * 200, 7: "x" * 200, 8: "x" * 200, 9: "é"}
    pages = spark.createDataFrame([(i, "u", b) for i, b in bodies.items()], "page_id long, url string, html string")
    found = {r.record_id: r for r in read_archives(write_archives(archive_rows(pages), f"{scratch}/warc")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {None: ("response", None), "7": ("response", None), "8": ("revisit", "7"), "9": ("response", None)}
    assert all(found[None if i is None else str(i)].payload_digest == hashlib.sha256(b.encode()).hexdigest() for i, b in bodies.items())


def test_a_part_with_a_target_of_0_is_not_drawn(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'out', 'in') AS source", "IF(id % 2 = 0, 'a', 'b') AS lang")
    shares = {"source": spark.createDataFrame([("out", 0.0), ("in", 1.0)], "source string, share double"), "lang": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "lang string, share double")}
    found = mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(1), shares=shares).select("source", "mix.copies").toPandas()
    assert found[found["source"] == "out"]["copies"].sum() == 0 and found["copies"].sum() > 100


def test_large_ids_stay_whole_beside_null_ones(spark):
    docs = spark.createDataFrame([(None, "a"), (2**60 + 1, "b"), (2**60 + 3, None)], "doc_id long, text string")
    assert {r.doc_id for r in packed(docs).collect()} == {None, 2**60 + 1, 2**60 + 3}


@pytest.mark.parametrize("n", [1, 2, 3, 10, 5000])
def test_many_identifiers_in_one_text(spark, n):
    text = "é " + ", ".join(f"a{i}@mail.example" for i in range(n)) + " end"
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    row = found.select("base", sanitised(F.col("text"), F.col("spans")).alias("clean")).first()
    assert row.clean == "é " + ", ".join(["[EMAIL]"] * n) + " end"
    assert [text[s.start : s.end] for s in row.base] == [s.value for s in row.base] and len(row.base) == n


def test_short_names_that_disclose_an_address_are_found(spark):
    texts = [f"{'李四' if i < 9 else '王五六七'[i % 3:]} w{i} x{i} {'l.s@mail.example' if i < 8 else ''}" for i in range(120)]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean[8].startswith("[TERM]") and clean[9] == texts[9]


def test_stages_take_columns_with_any_name(spark, scratch):
    docs = spark.createDataFrame([(i, f"word{i} text", "en", "s", 5, "kept") for i in range(20)], "doc_id long, text string, lang string, source string, toxic int, mix string")
    spark.createDataFrame([(i, 1, i % 2) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (without_toxic, to_target_mix):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns and {r.mix for r in found.collect()} <= {"kept"}
