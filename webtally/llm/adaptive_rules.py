"""Quality rules whose thresholds follow the texts of each language and source.

What is odd in one source is normal in another, so no cutoff is fixed. For each language and source, a
quantile sketch holds how many texts have a measure of about some size: sizes within 2 % of each other
share a bucket. Sketches merge by adding their counts, so a source with few texts is judged by the merged
sketch of its language, or of all texts. A text fails if a measure lies far outside the middle half.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.scratch import written

WORD, SPACE, LINE = re.compile("[^\x20\x09-\x0D]+"), re.compile("[\x20\x09-\x0D]"), re.compile("[^\n]+")
SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: Each measure of a text, and the least width that the middle half of a source's texts counts as.
MEASURES: dict[str, tuple[str, float]] = {
    "word_length": ("word_chars / n_words", 0.25),
    "symbols_per_word": ("n_symbols / n_words", 0.03),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
}
#: Sizes in one bucket of a sketch differ by this factor at most.
_BUCKET = 1.02
_STRETCH = 1_000_000


def _word_numbers(text: str) -> np.ndarray:
    """A number for each word of `text`, the same for equal words. Only distinct words are held at once, and those of a stretch."""
    number: dict[str, int] = defaultdict(count().__next__)
    found, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        space = SPACE.search(text, at + _STRETCH)
        end = space.start() if space else len(text)
        found.append(np.fromiter(map(number.__getitem__, WORD.findall(text, at, end)), np.int64))
        at = end
    return np.concatenate(found)


def _in_repeated_windows(words: np.ndarray, size: int = 3) -> int:
    """How many of `words` lie in a window of `size` words that occurs more than once."""
    distinct = int(words.max(initial=-1)) + 1
    if len(words) <= size or distinct == len(words):
        return 0
    windows = words[: len(words) - size + 1]
    for i in range(1, size):
        _, windows, times = np.unique(windows * distinct + words[i : i + len(windows)], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[windows] > 1)
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[again + i] = True
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text. Words lie between ASCII white space. Only lines with a word count, and repeat an earlier one if equal to it."""
    text = text or ""
    words = _word_numbers(text)
    seen, lines = set(), 0
    for line in (m.group() for m in LINE.finditer(text)):
        if WORD.search(line):
            lines += 1
            seen.add(line)
    return len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), lines - len(seen), _in_repeated_windows(words), lines


def with_counts(docs: DataFrame, text_col: str, kept: Sequence[str]) -> DataFrame:
    """The columns `kept` of `docs`, and COUNTS of each text."""
    schema = docs.select(*kept).schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_counts(t.as_py()) for t in batch.column("_text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.T)], schema.names)

    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(read, schema)


def sketched(rows: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """`keys`, `measure`, `bucket`, `n`: one quantile sketch of each of `values` (0 or more) for each of `keys`."""
    bucket = lambda v: F.when(v > 0, F.ceil(F.log(v) / F.log(F.lit(_BUCKET))))
    measured = F.array(*(F.struct(F.lit(name).alias("measure"), bucket(value).alias("bucket")) for name, value in values.items()))
    return rows.select(*keys, F.inline(measured)).groupBy(*keys, "measure", "bucket").agg(F.count("*").alias("n"))


def merged(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sketches of all that `keys` have in common, merged."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def quantiles(sketches: DataFrame, keys: Sequence[str], shares: dict[str, float]) -> DataFrame:
    """`keys`, `measure`, `texts` (how many a sketch has seen) and a column for each of `shares`, within 1 % of the exact quantile."""
    every = Window.partitionBy(*keys, "measure")
    upto = F.sum("n").over(every.orderBy(F.asc_nulls_first("bucket")))
    size = F.coalesce(F.pow(F.lit(_BUCKET), F.col("bucket") - 0.5), F.lit(0.0))
    rows = sketches.select(*keys, "measure", size.alias("size"), upto.alias("upto"), F.sum("n").over(every).alias("texts"))
    return rows.groupBy(*keys, "measure", "texts").agg(*(F.min(F.when(F.col("upto") >= share * F.col("texts"), F.col("size"))).alias(name) for name, share in shares.items()))


def fences(rows: DataFrame, levels: str, values: dict[str, Column], least_texts: int, reach: float) -> DataFrame:
    """For each value of `levels`, an array that names ever smaller parts of the corpus, `fence`: the `low` and `high` that each measure may have.

    The smallest part with `least_texts` texts decides, else the first.
    """
    sketches = written(sketched(rows, [levels], values))
    parts = merged(sketches.withColumn("part", F.explode(levels)), ["part"])
    found = quantiles(parts, ["part"], {"low": 0.25, "high": 0.75})
    least = F.element_at(F.create_map(*(F.lit(x) for name, (_, width) in MEASURES.items() for x in (name, width))), F.col("measure"))
    width = reach * F.greatest(F.col("high") - F.col("low"), least)
    bounds = F.struct((F.col("low") - width).alias("low"), (F.col("high") + width).alias("high"))
    of_part = found.groupBy("part").agg(F.max("texts").alias("texts"), F.map_from_entries(F.collect_list(F.struct("measure", bounds.alias("bounds")))).alias("fence"))
    asked = sketches.select(levels).distinct().select(levels, F.posexplode(levels).alias("depth", "part"))
    able = asked.join(of_part, "part").filter((F.col("texts") >= least_texts) | (F.col("depth") == 0))
    return able.groupBy(levels).agg(F.max_by("fence", "depth").alias("fence"))


def rule_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: Sequence[str] = ("lang", "source"), least_words: int = 50, most_repeated: int = 50, least_texts: int = 200, reach: float = 4.0) -> DataFrame:
    """One row per row of `docs`: `id_col`, COUNTS, `base_failed`, `failed` (the measures that lie outside their fences) and `kept`.

    base_failed: fewer than `least_words` words, or more than `most_repeated` percent of them in repeated
    windows of three words. Such texts are not kept and shape no threshold. by: columns from the widest part of the
    corpus to the narrowest; null is a value of its own. A measure may lie `reach` widths of the middle half outside it;
    parts with fewer than `least_texts` texts are judged with the wider part. Null and empty texts have no words.
    Repeated rows and null ids are kept as they are; other columns are left out.
    """
    named = [F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in by[: i + 1]))) for i in range(len(by))]
    rows = docs.select(F.col(id_col).alias("id"), F.array(F.lit(""), *named).alias("levels"), F.col(text_col).alias("text"))
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = written(with_counts(rows, "text", ["id", "levels"]).withColumn("base_failed", base))
    values = {name: F.expr(f"try_divide({formula.replace(' / ', ', ')})") for name, (formula, _) in MEASURES.items()}
    found = rows.join(fences(rows.filter("NOT base_failed"), "levels", values, least_texts, reach), "levels", "left")
    outside = [F.when(~value.between(F.col("fence")[name]["low"], F.col("fence")[name]["high"]), F.lit(name)) for name, value in values.items()]
    found = found.withColumn("failed", F.array_compact(F.array(*outside)))
    return found.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))
