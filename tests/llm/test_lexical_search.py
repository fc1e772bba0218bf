"""Ranked search for words against plain scoring of all documents. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from webtally.llm import lexical_search
from webtally.llm.lexical_search import ranked

DOCS = "doc_id long, text string, id string, digest string"  # the last two clash with names that the search uses
ITEMS = "item_id long, text string, query string"


def terms(text: str | None) -> Counter:
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small))


def plain_ranking(docs, items, k=10):
    rows = [(i, c, sum(c.values())) for i, text in docs if (c := terms(text))]
    n, occurrences = len(rows), sum(size for *_, size in rows)
    held = Counter(t for _, c, _ in rows for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, size in rows:
            long = 100 - 75 + (75 * size * n) // occurrences
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * long)) for t, times in terms(text).items() if t in c)
            scores += [(-score, i)] if score > 0 else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{int(pick.paretovariate(0.6)) % 3000}" for _ in range(n))


def corpus():
    docs = [(i, made_up(i, 5 + i % 90)) for i in range(400)]
    docs += [(1000 + i, made_up(3, 60)) for i in range(50)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,-"), (2003, made_up(9, 60_000)), (2004, "Été ÉTÉ 日本 W1 w1,W1-w1"), (5, made_up(3, 60))]
    return docs


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_TOGETHER", 100)  # several rounds of queries
    docs = corpus()
    items = [(i, made_up(i, 12)) for i in range(20)] + [(50, made_up(3, 60)), (51, "Été été 日本 nowhere"), (52, "w1 W1 w2"), (53, None), (54, ""), (55, "nowhere else")]
    found = ranked(spark.createDataFrame([(*d, "x", "x") for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in [*items, items[0]]], ITEMS))
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


def test_most_documents_are_excluded_by_their_bounds(spark, monkeypatch):
    scored, plain = [], lexical_search._scored
    monkeypatch.setattr(lexical_search, "_scored", lambda pairs, *rest: scored.append(pairs.select("query", "digest").distinct().count()) or plain(pairs, *rest))
    docs = [(i, made_up(i, 60)) for i in range(2000)]
    ranked(spark.createDataFrame([(*d, "x", "x") for d in docs], DOCS), spark.createDataFrame([(1, made_up(7, 30), "x")], ITEMS)).collect()
    assert scored[-1] < 200


def test_fewer_documents_than_asked_for_and_none(spark):
    items = spark.createDataFrame([(1, "a b", "x")], ITEMS)
    docs = [(1, "a c"), (None, "a"), (3, "c d")]
    found = ranked(spark.createDataFrame([(*d, "x", "x") for d in docs], DOCS), items).collect()
    assert sorted((r.rank, r.doc_id) for r in found) == [(1, None), (2, 1)]
    for none in (ranked(spark.createDataFrame([], DOCS), items), ranked(spark.createDataFrame([(1, "a", "x", "x")], DOCS), items.limit(0))):
        assert none.count() == 0
