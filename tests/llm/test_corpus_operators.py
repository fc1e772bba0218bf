"""The corpus operators on small rows that the tests build, odd rows included. All texts and identifiers are made up."""

from __future__ import annotations

import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_copies
from webtally.llm import top_products as search
from webtally.llm.components import components
from webtally.llm.fingerprints import compared_versions, paragraph_digests, stored_differences
from webtally.llm.mixing import mixed
from webtally.llm.near_copies import _likely, near_copies
from webtally.llm.packing import first_fit_decreasing, packed
from webtally.llm.privacy import personal_data, places, sanitised
from webtally.llm.quality import quality_scores
from webtally.llm.queries import mixed_documents
from webtally.llm.token_counts import Merges, Tokenized, token_counts
from webtally.llm.top_products import meeting_blocks, quantised, top_products
from webtally.llm.toxicity import toxicity_scores
from webtally.llm.warc import archive_rows, read_archives, write_archives

DOCS = "doc_id long, text string, n long, id string"  # the last two clash with names that operators use


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def shingle_set(text: str | None, size: int) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set()


def test_near_copies_equal_brute_force(spark):
    base, pick = words(1, 120), random.Random(2)
    texts = [None, "", " \t\n", "one", "One", "one two", "a  b\tc d e", "A b c d e"]
    for group in range(60):  # more near-copies of one text than a short list holds, changed ever more
        changed = list(base)
        for _ in range(group % 9):
            changed[pick.randrange(len(base))] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(s, 80) + base[:20]) for s in range(3, 60)]  # they share a passage only
    texts += [" ".join(base)] * 5 + [" ".join(words(99, 30_000))]
    sets, lowest = [shingle_set(t, 5) for t in texts], list(range(len(texts)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)}
    assert near_copies(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_keep_rows_without_an_id(spark):
    rows = near_copies(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(3, 3, True)] * 2
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select((F.col("id") * 7 % 200).alias("a"), ((F.col("id") + 1) * 7 % 200).alias("b"))
    rows = components(links).collect()
    assert {r.component for r in rows} == {min(i * 7 % 200 for i in range(1, 201))} and len(rows) == 199


def test_top_products_equal_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(pick.normal(size=(300, 40)))]
    vectors += [(300 + i, vectors[5][1]) for i in range(20)]  # ties
    odd = [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (403, [float("inf")] * 40)]
    ints = quantised(spark.createDataFrame(vectors + odd, "v long, e array<double>"), "v", "e")
    found = top_products(ints.filter("id % 50 = 0"), ints, 10).collect()
    matrix = np.floor(np.array([v for _, v in vectors]) * 1024).astype(int)
    for query in range(0, 320, 50):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(320), -scores)) if i != query][:10]
        assert [(r.id, r.score) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == [(i, scores[i]) for i in best]
    assert top_products(ints.filter("id < 0"), ints).count() == 0


def test_short_vectors_are_left_out_of_the_search(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 8)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 60)
    pick = np.random.default_rng(7)
    matrix = (pick.normal(size=(600, 20)) * np.exp(pick.normal(size=(600, 1)) * 2) * 50).astype(int)
    matrix[:30] = matrix[30]  # ties across blocks
    met = []
    monkeypatch.setattr(search, "meeting_blocks", lambda *sides: met.append(meeting_blocks(*sides)) or met[-1])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<long>")
    found = top_products(rows.filter("id % 20 = 0"), rows, 5).toPandas().sort_values(["query_id", "rank"])
    for query, best in found.groupby("query_id"):
        scores = matrix @ matrix[query]
        expected = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        assert list(zip(best["id"], best["score"])) == [(i, scores[i]) for i in expected]
    assert found["query_id"].nunique() == 30
    (queries, candidates), = met
    every = sum(n for _, _, n, _ in queries) * sum(n for _, _, n, _ in candidates)
    pairs = sum(n * meets for _, _, n, meets in queries)
    assert pairs == sum(n * meets for _, _, n, meets in candidates) and pairs < every / 2


def odd_texts() -> list[str | None]:
    pick = random.Random(4)
    return [None, "", " ", "  a  b ", "a" * 3000, "x<|endoftext|>y", "\n \n\ta\r\n", *("".join(pick.choice("ab  \n'sé日1.,😀\x85") for _ in range(200)) for _ in range(200)), "word soup " * 30_000]


def test_known_words_are_not_merged_again_with_a_comma():
    merges, merged = Merges.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    tokenized = Tokenized(merges, lambda ids, ends: [ids[a:b].tolist() for a, b in pairwise(ends)], lambda parts: sum(parts, []))
    plain = sum(next(tokenized(["a thonblewh , thonblewh"])), [])
    merges.tokens = lambda words, tokens=merges.tokens: merged.extend(words) or tokens(words)
    again = sum(next(tokenized(["a thonblewh, thonblewh"])), [])
    assert merged == [b","] and len(again) == len(plain)


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), odd_texts()
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(spark, texts)).collect()}
    assert counted == {i: (len((t or "").encode()), len(x), len(x) > 1024) for i, (t, x) in enumerate(zip(texts, ids, strict=True))}
    filled: dict[int, int] = {}
    pieces = packed(documents(spark, texts)).orderBy("sequence_id", "offset").collect()
    for p in pieces:
        part = np.array([*ids[p.doc_id], 0], "<u4")[p.start : p.start + p.length]
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[p.doc_id]) + 1) == (p.length, p.ids_crc32, p.doc_tokens)
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024 and sum(filled.values()) == sum(len(x) + 1 for x in ids)


def test_first_fit_takes_the_first_bin_with_room():
    lengths = np.array([6, 5, 4, 3, 2, 10])
    bins, offsets = first_fit_decreasing(lengths, 10)
    assert bins.tolist() == [1, 2, 1, 2, 2, 0] and offsets.tolist() == [0, 0, 6, 5, 8, 0]


def test_fingerprints_tell_the_share_of_paragraphs(spark):
    lines = [f"{w}" for w in words(5, 400)]
    rows = [(1, "\n".join(lines), "\n".join(lines)), (2, "\n".join(lines[:100]), "\n".join(lines[50:150])), (3, None, ""), (4, "a", None), (5, "\n".join(lines), "other")]
    found = {r.doc_id: r for r in compared_versions(spark.createDataFrame(rows, "doc_id long, text string, later string"), "text", ["later"]).collect()}
    assert found[1].fingerprint == found[1].later_fingerprint == found[5].fingerprint
    assert (found[1].later_likeness, found[3].later_likeness, found[4].later_likeness, found[5].later_likeness) == (1, 1, 0, 0)
    assert found[2].later_likeness == pytest.approx(1 / 3, abs=0.03)


def test_differences_equal_brute_force(spark):
    lines = words(6, 300)
    pairs = [(lines[:a], lines[b:c]) for a, b, c in ((9, 0, 9), (9, 3, 12), (40, 10, 40), (60, 50, 80), (300, 0, 150), (0, 0, 5), (200, 199, 300))]
    rows = [(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)] + [(7, None, "a"), (8, "a b\na b\n", "a b\n")]
    versions = spark.createDataFrame(rows, "doc_id long, text string, later string")
    found = compared_versions(versions, "text", ["later"]).collect()
    digests = {i: [set(paragraph_digests([t])[0].view("int64").tolist()) for t in texts] for i, *texts in rows}
    for r in found:
        one, other = digests[r.doc_id]
        assert (set(r.later_gone), set(r.later_new)) == (one - other, other - one) and r.later_likeness == pytest.approx(len(one & other) / len(one | other))
    stored = spark.createDataFrame([(r.doc_id, r.fingerprint, r.later_fingerprint) for r in found] + [(9, None, found[0].fingerprint)], "doc_id long, one string, other string")
    alone = {r.doc_id: r for r in stored_differences(stored, "one", "other").collect()}
    told = {i for i, r in alone.items() if r.likeness is not None}
    assert {0, 1, 2, 5, 7, 8} <= told and not told & {4, 6, 9} and alone[9].gone is None
    assert all((alone[r.doc_id].likeness, alone[r.doc_id].gone, alone[r.doc_id].new) == (r.later_likeness, r.later_gone, r.later_new) for r in found if r.doc_id in told)


def test_archives_come_back_whole_from_small_ranges(spark, scratch):
    bodies = [None, "", "short", "short", "é" * 60, "é" * 60, "z" * 100, "".join(words(6, 20_000))]
    pages = spark.createDataFrame([(i, "http://a.example/\n x", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    files = write_archives(archive_rows(pages).repartition(2), f"{scratch}/warc")
    found = {int(r.record_id): r for r in read_archives(files, split=150).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in found.items()} == {i: (len((b or "").encode()), "revisit" if i == 5 else "response", "4" if i == 5 else None) for i, b in enumerate(bodies)}
    assert all(found[i].payload.decode() == (b or "") for i, b in enumerate(bodies) if i != 5)
    assert found[5].payload_digest == found[4].payload_digest


def test_identifiers_and_terms_that_disclose_them(spark):
    texts = [f"{' '.join(words(i, 12))} gleamhook called +44 20 7946 0123 about {' '.join(words(i + 50, 12))}" for i in range(4)]
    texts += [" ".join([*words(i, 40), "called about"]) for i in range(100, 160)]
    texts += ["é a@b.example.c_d@e.fr 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111 1111 1111 +12", None, "", "1 " * 4000 + "a." * 4000 + "x@" + "a." * 4000]
    found = personal_data(documents(spark, texts)).withColumn("clean", sanitised(F.col("text"), F.col("spans")))
    rows = {r.doc_id: r for r in found.select("*", places(F.col("base")).alias("base_text"), places(F.col("spans")).alias("all_text")).collect()}
    assert rows[64].base_text == "email:2:15,email:15:22,ip:23:30,ip:31:38,card:54:73"
    assert rows[64].clean == "é [EMAIL][EMAIL] [IP].[IP] 999.1.1.1 card [CARD] +12"
    assert all("[TERM] called [PHONE] about" in rows[i].clean for i in range(4))
    assert [rows[i].all_text for i in (10, 65, 66)] == [""] * 3 and rows[65].clean is None


def test_terms_disclose_from_afar_and_without_the_identifier(spark):
    # invented names and addresses
    texts = [f"{'Gleamhook' if i < 9 else 'nobody'} {' '.join(words(i, 60))} {'write to g.h@mail.example' if i < 8 else ''}" for i in range(200)]
    texts += [f"brindlewick {' '.join(words(300, 60))} b.w@mail.example"] * 9
    rows = {r.doc_id: r.found for r in personal_data(documents(spark, texts)).select("doc_id", places(F.col("spans")).alias("found")).collect()}
    assert all("term:0:9" in rows[i] for i in range(9))
    assert not any("term" in rows[i] for i in range(200, 209))  # copies are one text, which proves nothing


def test_models_find_held_out_labels(spark):
    texts = [" ".join(words(i, 60)) + (" nastyword" if i % 4 == 0 else "") for i in range(400)]
    texts = [t.replace(" ", "### ") if i % 5 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(300)] + [(300, None, None)], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.predicted for r in quality_scores(documents(spark, texts), labels).collect()}
    toxic = {r.doc_id: r.toxic > 0.5 for r in toxicity_scores(documents(spark, texts), labels.withColumn("again", F.col("toxic")), ["toxic", "again"]).collect()}
    assert len(good) == len(toxic) == 402
    assert np.mean([good[i] == (i % 5 > 0) for i in range(300, 400)]) > 0.95
    assert np.mean([toxic[i] == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert {r.score for r in quality_scores(documents(spark, texts), labels.limit(0)).collect()} == {0.5}


def test_mix_reaches_its_targets(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'small', 'hot') AS source", "IF(id % 7 = 0, NULL, 'en') AS lang", "1 AS mix")
    shares = {"source": spark.createDataFrame([("small", 0.5), ("hot", 0.5)], "source string, share double"), "lang": spark.createDataFrame([("(none)", 0.2), ("en", 0.8)], "lang string, share double")}
    found = mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(10), shares=shares, keep=0.5).select("doc_id", "mix.*").toPandas()
    total = found["weight"].sum()
    assert found.groupby("source")["weight"].sum()["hot"] / total == pytest.approx(0.5, abs=0.01)
    assert found.groupby("lang")["weight"].sum()["en"] / total == pytest.approx(0.8, abs=0.01)
    assert found["drawn"].mean() == pytest.approx(0.5, abs=0.05)


def test_drawn_documents_have_the_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 20 = 0, 'small', 'hot') AS source", "id % 30 + 1 AS n")
    shares = {"source": spark.createDataFrame([("small", 0.2), ("hot", 0.8)], "source string, share double")}
    found = mixed(docs, {"source": F.col("source")}, F.col("n"), shares=shares).select("doc_id", "mix.*").toPandas()
    drawn = found["tokens"] * found["copies"]
    assert drawn[found["source"] == "small"].sum() / drawn.sum() == pytest.approx(0.2, abs=0.01)
    assert found["tokens"][found["drawn"]].sum() / found["tokens"].sum() == pytest.approx(0.9, abs=0.01)
    assert (found["drawn"] == (found["copies"] > 0)).all()


def test_texts_without_spaces_weigh_their_tokens(spark):
    texts = documents(spark, ["数据" * 300, "value\n" * 300, None]).selectExpr("*", "'a' AS source", "'zh' AS lang")
    counted = {r.doc_id: r.n_tokens for r in token_counts(texts).collect()}
    found = mixed_documents(texts, texts.columns)
    assert found.columns == [*texts.columns, "mix"]
    assert {r.doc_id: r.mix.tokens for r in found.collect()} == {0: counted[0], 1: counted[1], 2: 1} and min(counted[0], counted[1]) > 100


def test_other_versions_of_a_revisit_keep_their_payload(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 200), (2, "u", "x" * 200), (2, "u", "y" * 200)], "page_id long, url string, html string")
    found = sorted((r.record_id, bytes(r.payload[:1]), r.record_type, r.refers_to) for r in archive_rows(pages).collect())
    assert found == [("1", b"x", "response", None), ("2", b"x", "revisit", "1"), ("2", b"y", "response", None)]


def test_repeated_rows_leave_one_document(spark):
    text = " ".join(words(7, 40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "another text"), (None, text), (None, text)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in without_copies(spark, docs, "").collect()) == [0, 0, 1, 3]


def test_pairs_with_two_fifths_of_a_sketch_are_compared(spark):
    sketches = spark.createDataFrame([(1, list(range(48))), (2, [*range(14), *range(100, 134)]), (3, [*range(0, 44, 2), *range(50, 76)])], "id long, sketch array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in _likely(pairs, sketches, 48).collect()] == [(1, 3)]


def test_identical_pieces_are_dealt_to_all_groups(spark):
    docs = spark.range(20_000).selectExpr("CAST(NULL AS long) AS doc_id", "'' AS text")
    sizes = packed(docs).groupBy(F.expr("sequence_id DIV 4294967296")).count().toPandas()["count"]
    assert len(sizes) == 3 and sizes.max() < 8000
