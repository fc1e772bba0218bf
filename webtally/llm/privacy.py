"""Personal data in texts: identifiers by their form, and terms that give them away.

Patterns find e-mail and IP addresses, card and phone numbers. A term is as good as the identifier itself
if whoever reads it can tell the identifier. How much it tells is estimated from the texts of the corpus that hold
them: the pointwise mutual information of term and identifier, against the information in the identifier. Terms that
disclose more than an allowed share are found as well wherever they stand, also in texts without that identifier.

Everything here is Spark column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import written

_BEFORE_EMAIL = "[A-Za-z0-9._%+-]"
#: Patterns in the order of their kinds. Where a run can't be part of a match, it isn't tried again from its middle.
KINDS = {
    "email": rf"(?:(?<!{_BEFORE_EMAIL})|\G){_BEFORE_EMAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each has values, none for an empty one.

    What is built up step by step copies what it has so far. In blocks, a hundred thousand steps copy no more than a few hundred values each.
    """
    def cut(v: Column) -> Column:
        wide = F.greatest(F.ceil(F.sqrt(F.size(v).cast("double"))).cast("int"), F.lit(1))
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), wide), lambda i: i <= F.size(v))
        return F.transform(starts, lambda i: F.slice(v, i, wide))

    return _with(values, cut)


def matches(text: Column, pattern: Column) -> Column:
    """Start, end (exclusive, in code points) and text of each match, from left to right."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.char_length(pair["0"])
        end = start + F.char_length(pair["1"])
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("value")))).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block.spans, lambda s: F.struct((s.start + state.at).alias("start"), (s.end + state.at).alias("end"), s.value.alias("value")))
        return F.struct((state.at + block.at).alias("at"), F.concat(state.spans, F.array(moved)).alias("spans"))

    def place(found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("0"), found.alias("1"))
        blocks = F.transform(_in_blocks(pairs), lambda block: F.aggregate(block, none, add))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
        return F.when(F.size(found) > 0, F.aggregate(blocks, start, append, lambda state: F.flatten(state.spans))).otherwise(none.spans)

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    place = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    values = F.transform(F.sequence(F.lit(1), F.char_length(digits)), place)
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _byte(part: Column) -> Column:
    short = F.ltrim(part, F.lit("0"))
    return (F.char_length(short) < 3) | ((F.char_length(short) == 3) & (short <= "255"))


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), _byte),
    "card": lambda value: F.when(F.char_length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.char_length(_digits(value)).between(10, 15),
}


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"), F.lit(kind).alias("kind"), s.value.alias("value")))


def identifiers(text: Column) -> Column:
    """All valid identifiers of a text, by start and then by kind: `start`, `rank` of the kind, `end`, `kind`, `value`."""
    able = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike("[0-9][.][0-9]"), "card": text.rlike("[0-9][ -]?[0-9]")}
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        valid, none = VALID[kind], F.array().cast(_SPANS)
        found.append(_named(F.filter(F.when(able[kind], matches(text, F.lit(pattern))).otherwise(none), lambda s: valid(s.value)), rank, kind))
    return F.array_sort(F.concat(*found))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with `label(span)` in place of each of `spans`. Of spans that overlap, the first counts and the rest is cut off.

    A block of spans is looked up in its own part of the text.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add_block(state: Column, block: Column) -> Column:
        def add_to(part: Column) -> Column:
            def add(inner: Column, s: Column) -> Column:
                between = F.substring(part, inner.at - state.at + 1, F.greatest(s.start - inner.at, F.lit(0)))
                return F.struct(F.concat(inner.done, between, F.when(s.start >= inner.at, label(s)).otherwise("")).alias("done"), F.greatest(inner.at, s.end).alias("at"))

            return F.aggregate(block, F.struct(F.lit("").alias("done"), state.at.alias("at")), add)

        last = F.array_max(F.transform(block, lambda s: s.end))
        added = _with(F.substring(text, state.at + 1, F.greatest(last - state.at, F.lit(0))), add_to)
        return _with(added, lambda a: F.struct(F.concat(state.done, a.done).alias("done"), a.at.alias("at")))

    whole = F.aggregate(_in_blocks(spans), start, add_block, lambda s: F.concat(s.done, F.substring(text, s.at + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _terms(text: Column, spans: Column) -> Column:
    """The different terms of a text, in lower case, without those that are part of an identifier."""
    return F.array_distinct(F.regexp_extract_all(F.lower(replaced(text, spans, lambda s: F.lit(" "))), F.lit(TERM), F.lit(0)))


def disclosing_terms(found: DataFrame, allowed: float) -> DataFrame:
    """`id`, `terms`: for each text with such terms, those that disclose an identifier of any text.

    found: `id`, `text`, `base` of the whole corpus. Texts with the same terms and identifiers are copies and count as one.
    Of the texts in which a term and an identifier meet, one counts as chance alone would have it: a rare word beside
    an identifier proves nothing, and the rarer the identifier, the fewer texts prove enough.
    """
    entities = F.array_distinct(F.transform("base", lambda s: F.xxhash64(s.kind, s.value)))
    parts = written(found.select("id", entities.alias("entities"), _terms(F.col("text"), F.col("base")).alias("terms")).withColumn("copy", F.xxhash64("entities", "terms")))
    copies = written(parts.groupBy("copy").agg(F.count("*").alias("copies")).filter("copies > 1"))
    texts = parts.join(copies, "copy", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1)))
    number = F.round(F.sum("share"))  # of different texts
    total = texts.agg(number.alias("total"))

    often = texts.select("share", F.explode("entities").alias("entity")).groupBy("entity").agg(number.alias("n_entity")).filter("n_entity > 1")
    where = written(parts.select("copy", F.explode("entities").alias("entity")).distinct().join(often, "entity"))
    met = texts.join(where, "copy").select("entity", "n_entity", "share", F.explode("terms").alias("term"))
    joint = written(met.groupBy("entity", "term").agg(number.alias("both"), F.first("n_entity").alias("n_entity")).filter("both > 1"))

    n_term = texts.select("share", F.explode("terms").alias("term")).groupBy("term").agg(number.alias("n_term"))  # before the join, as common terms have many rows
    chance = F.col("n_entity") / F.col("total")
    told = F.log((F.col("both") - 1 + chance) / (F.col("n_term") * chance))
    telling = joint.join(n_term, "term").join(F.broadcast(total)).filter(told >= -allowed * F.log(chance)).filter("total > n_entity")
    telling = written(telling.select("term").distinct())
    return written(parts.select("id", F.explode("terms").alias("term")).join(telling, "term").groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: float = 0.9) -> DataFrame:
    """`docs` with two columns more: `base`, the identifiers of each text, and `spans`, these and the terms that disclose them.

    Spans are ordered by start, then kind; their places are in code points, `end` exclusive. allowed: the share of an
    identifier's information that a term may disclose. Null and empty texts have no spans. Rows with a null id
    have identifiers but no terms. Columns of `docs` named `base` or `spans` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("base", identifiers(text))
    terms = disclosing_terms(docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("base", identifiers(F.col("text"))), allowed)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    placed = F.when(F.col("_terms").isNotNull(), matches(text, pattern)).otherwise(F.array().cast(_SPANS))
    free = F.filter(placed, lambda s: ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end)))
    joined = found.join(terms.select(F.col("id").alias("_id"), F.col("terms").alias("_terms")), F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn("spans", F.when(F.col("_terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", _named(free, len(KINDS), "term"))))).drop("_id", "_terms")


def places(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as [EMAIL]. Of spans that overlap, the first counts and the rest is cut off."""
    return replaced(text, spans, lambda s: F.concat(F.lit("["), F.upper(s.kind), F.lit("]")))
