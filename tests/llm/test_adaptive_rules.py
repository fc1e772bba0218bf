"""Quality rules with thresholds for each language and source. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from webtally.llm.adaptive_rules import COUNTS, merged, quantiles, rule_verdicts, sketched, text_counts

DOCS = "doc_id long, text string, lang string, source string, n_words string, levels string"  # the last two clash with names that rules use


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), len(lines)


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(3, 7))) for _ in range(n))


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a", "a a a b", "x\n\nx\n x\nx", "é ü 日本 语|<>\n日本", "a b c d a b c\r\na b c", prose(1, 500) + "\n" + prose(2, 50) + "\n" + prose(1, 500),
])
def test_counts_equal_their_definition(text):
    assert text_counts(text) == plain_counts(text)


def test_long_text_is_counted_whole():
    text = " ".join(f"w{i % 300_000}" for i in range(600_000))  # longer than the stretch read at a time
    assert text_counts(text) == plain_counts(text)


def test_merged_sketches_tell_quantiles_of_all(spark):
    pick = np.random.default_rng(3)
    values = np.concatenate([np.zeros(50), pick.lognormal(0, 2, 3000)])
    rows = spark.createDataFrame([(i % 7, float(v)) for i, v in enumerate(values)], "part int, v double")
    found = quantiles(merged(sketched(rows, ["part"], {"v": F.col("v")}), []), [], {"low": 0.25, "high": 0.9, "none": 0.01}).first()
    assert found.texts == len(values) and found.none == 0
    for name, share in (("low", 0.25), ("high", 0.9)):
        assert found[name] == pytest.approx(np.quantile(values, share, method="inverted_cdf"), rel=0.011)


def test_thresholds_follow_language_and_source(spark):
    rows = [(i, prose(i, 80), "en", "news", "x", "x") for i in range(250)]
    rows += [(1000 + i, prose(i, 80).replace(" ", " | "), "en", "tables", "x", "x") for i in range(250)]
    rows += [(2000, prose(7, 80).replace(" ", " | "), "en", "news", "x", "x"), (2001, prose(8, 80), "en", "small", "x", "x"), (2002, prose(9, 80).replace(" ", " | "), None, None, "x", "x"),
             (2003, prose(9, 49), "en", "news", "x", "x"), (2004, None, "en", "news", "x", "x"), (2005, prose(4, 20) + "\n" + prose(4, 20) + "\n" + prose(4, 20), "en", "news", "x", "x"), (None, prose(5, 80), "en", None, "x", "x")]
    found = {r.doc_id: r for r in rule_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.kept} == {2000, 2003, 2004, 2005}  # bars are normal among tables, and so where no language tells what is
    assert "symbols_per_word" in found[2000].failed and not found[2000].base_failed
    assert all(found[i].base_failed for i in (2003, 2004, 2005))
    assert [found[2005][c] for c in COUNTS] == list(plain_counts(rows[-2][1]))


def test_no_documents(spark):
    assert rule_verdicts(spark.createDataFrame([], DOCS)).count() == 0
