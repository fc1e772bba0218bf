"""Tokens that a byte-level BPE vocabulary gives for each text.

The distinct pre-tokens of a batch are held as one ragged array of symbols. In each round, every
pre-token joins its pair of lowest rank, all of them at once; symbols left at the end are tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before joining bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No pre-token reaches across the start of a space that a visible character follows.
WORD_START = re.compile(r"(?= \S)")
#: Words whose tokens a worker remembers, and the characters of a text that it takes at a time.
REMEMBERED, STRETCH = 500_000, 1_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


@dataclass
class Merges:
    """A vocabulary's merge rules: `pairs` (left and right symbol in one number) sorted, with their ranks, and what is `joined` by rank."""

    of_byte: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    special: dict[str, int]
    #: The ranks for each two bytes.
    of_bytes: np.ndarray = field(init=False)
    #: What `Tokenized` has learnt; a worker keeps it from task to task, as it keeps broadcast values.
    known: dict[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.of_bytes = self.ranks_of(self.of_byte[:, None], self.of_byte[None, :])

    @classmethod
    def load(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, rules = spec["model"]["vocab"], spec["model"]["merges"]
        rules = [r.split(" ") if isinstance(r, str) else r for r in rules]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in rules], np.int64)
        order = np.argsort(pairs)
        of_byte = np.array([ids[c] for _, c in sorted(byte_symbols().items())], np.int64)
        joined = np.array([ids[a + b] for a, b in rules], np.int64)
        return cls(of_byte, pairs[order], order, joined, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that joins each two symbols; as many as there are rules where none does."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.pairs))

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all `words` (none empty) one after another, and how many each word has."""
        text, owner = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, none = self.of_byte[text], len(self.pairs)
        # the rule for each symbol and the next of its word
        rank = np.append(self.of_bytes[text[:-1], text[1:]], none)[: len(text)]
        rank[:-1][owner[1:] != owner[:-1]] = none
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(rank)))
            going = lowest < none
            chosen = np.flatnonzero((rank == lowest) & going)
            # of a symbol repeated in a row, every other pair from the left is joined
            begins = np.diff(chosen, prepend=-2) != 1
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            left = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[left] = self.joined[rank[left]]
            done.append((owner[~going], symbols[~going]))
            changed = np.zeros(len(symbols), bool)
            changed[left] = True
            going[left + 1] = False
            symbols, owner, rank, changed = symbols[going], owner[going], rank[going], changed[going]
            # only pairs with a joined symbol have another rule than before
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            rank[at] = none
            at = at[at < len(owner) - 1]
            at = at[owner[at] == owner[at + 1]]
            rank[at] = self.ranks_of(symbols[at], symbols[at + 1])
        owner, symbols = (np.concatenate([d[i] for d in done] or [np.empty(0, np.int64)]) for i in (0, 1))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class Tokenized:
    """What `values` makes of the tokens of a text's words, with each word's result remembered in `merges`.

    values: gets the tokens of many words in one array and where each word starts and ends in it, as many places as words and one more.
    join: makes one value of those of consecutive words.

    Words are keyed by their text: one that follows a space without it, any other behind a space.
    """

    def __init__(self, merges: Merges, values: Callable[[np.ndarray, list[int]], list[object]], join: Callable[[Iterable[object]], object]) -> None:
        self.merges, self.values, self.join = merges, values, join
        self.special = regex.compile("(" + ("|".join(map(regex.escape, merges.special)) or "(?!)") + ")")
        self.known = merges.known

    def _learn(self, keys: list[str]) -> None:
        """Remember the values of new words. One that has several pre-tokens, as with a comma, is put together from theirs."""
        self.known.update(dict.fromkeys(keys))
        single, several, pieces = {}, {}, {}
        for k in keys:
            if k.isalpha():
                single[k] = " " + k
            elif k[:1] == " " or not k[:1].isspace() and k:
                parts = PRE_TOKEN.findall(k[1:] if k[0] == " " else " " + k)
                if len(parts) == 1:
                    single[k] = parts[0]
                else:
                    several[k] = parts
        for part in {p for parts in several.values() for p in parts}:
            pieces[part] = self.known.get(part[1:] if part[0] == " " and not part[1:2].isspace() and len(part) > 1 else " " + part)
        new = [p for p, value in pieces.items() if value is None]
        ids, sizes = self.merges.tokens([w.encode() for w in (*single.values(), *new)])
        values = self.values(ids, [0, *np.cumsum(sizes).tolist()])
        self.known.update(zip(single, values, strict=False))
        pieces.update(zip(new, values[len(single) :], strict=True))
        self.known.update((k, self.join(map(pieces.__getitem__, parts))) for k, parts in several.items())

    def _stretches(self, text: str) -> Iterator[str | int]:
        """The text in parts of bounded length, with special tokens' ids between them."""
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                yield self.merges.special[part]
                continue
            while len(part) > STRETCH and (cut := WORD_START.search(part, STRETCH)):
                yield part[: cut.start()]
                part = part[cut.start() :]
            yield part

    def __call__(self, texts: list[str | None]) -> Iterator[list[object]]:
        """For each text, the values of its words and special tokens, in order."""
        for start in range(0, len(texts), 500):
            split = [[x if isinstance(x, int) else _words(x) for x in self._stretches(t or "")] for t in texts[start : start + 500]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._look_up({w for parts in split for words in parts if not isinstance(words, int) for w in words})
            for parts in split:
                values = [self._values(words) for words in parts]
                yield values[0] if len(values) == 1 else [v for part in values for v in part]

    def _look_up(self, words: set[str]) -> None:
        if new := list(words.difference(self.known)):
            self._learn(new)

    def _values(self, words: int | list[str]) -> list[object]:
        if isinstance(words, int):
            return self.values(np.array([words]), [0, 1])
        values = list(map(self.known.__getitem__, words))
        if None in values:  # white space runs longer than one space: cut where words really start
            text = " ".join([words[0][1:], *words[1:]])
            found = [x[1:] if x[0] == " " and not x[1:2].isspace() and len(x) > 1 else " " + x for x in WORD_START.split(text) if x]
            self._look_up(set(found))
            values = [self.known[w] for w in found]
        return values


def _words(text: str) -> list[str]:
    words = text.split(" ")
    words[0] = " " + words[0]
    return words


def token_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024, carried: list[str] | None = None) -> DataFrame:
    """One row per row of `docs`: `id_col`, `n_bytes`, `n_tokens`, `over_limit` (more than `limit` tokens), and the columns `carried`.

    tokenizer: a byte-level BPE vocabulary in the JSON format of the `tokenizers` library, by default
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names. Counts are that library's, with no
    begin or end tokens; a special token's own string inside a text counts as that token. Null and empty
    texts have 0 tokens. Repeated rows and null ids are kept as they are; other columns are left out.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = Tokenized(merges.value, lambda ids, ends: [b - a for a, b in pairwise(ends)], sum)
        for batch in batches:
            counts = [sum(c) for c in tokenized(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), pa.array(counts, pa.int64())], schema.names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(carried or [])))
    schema = rows.drop("text").schema.add("n_tokens", "long")
    found = rows.mapInArrow(count, schema)
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), *(F.col(f"_{i}").alias(c) for i, c in enumerate(carried or [])))
