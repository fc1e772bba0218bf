"""Fingerprints of documents that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table of paragraph digests. Each digest is added to one
cell in each of three rows; a cell holds how many digests it has, and the sums of them and of their
check sums. One version's table less the other's keeps only the digests in which they differ. Cells
with a single digest give it away; taking it out of its other cells frees more, until none is left. If
the table is too small for that, the difference is taken anew from larger ones, made from the texts.
Two stored fingerprints can also be compared without their texts, see `stored_differences`.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.words import mixed, span_hashes

ROWS = 3
#: Cells in a row of a stored fingerprint: enough for about 35 differing paragraphs.
STORED_CELLS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHECK = np.uint64(2**32 - 1)
_SLICE, _TOGETHER = 1 << 20, 500


def paragraph_digests(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all texts' paragraphs, and the position in `texts` of each; repeated paragraphs get digests of their own.

    Paragraphs end with a line, and within lines after about every fourth space, where the letters before
    it decide. So a change moves no ends but those beside it, and texts of a single line can be compared.
    """
    slices = [(i, data[at : at + _SLICE]) for i, t in enumerate(texts) for data in [(t or "").encode("utf-8", "surrogatepass")] for at in range(0, len(data), _SLICE)]
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    while slices:
        n = max(np.searchsorted(np.cumsum([len(d) for _, d in slices[:_TOGETHER]]), _SLICE), 1)
        part, slices = slices[:n], slices[n:]
        codes = np.frombuffer(b"".join(d for _, d in part), np.uint8)
        bounds = np.cumsum([len(d) for _, d in part])
        near = codes.astype(np.uint32)
        before = np.zeros(len(codes), np.uint32)
        before[3:] = near[2:-1] * 31 + near[1:-2] * 17 + near[:-3]
        within = (codes == 32) & (before * np.uint32(2654435761) >> np.uint32(30) == 0)
        for i in range(3):  # letters of the text before it decide nothing
            within[np.minimum(np.concatenate(([0], bounds[:-1])) + i, len(codes) - 1)] = False
        ends = within | (codes == 10)
        ends[bounds - 1] = True
        ends = np.flatnonzero(ends) + 1
        found.append(span_hashes(codes, np.concatenate(([0], ends[:-1])), ends))
        owners.append(np.array([i for i, _ in part])[np.searchsorted(bounds, ends)])
    digests, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    first = np.ones(len(digests), bool)
    first[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    again = np.arange(len(digests)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return mixed(digests + again.astype(np.uint64) * _STEP), owner


def _places(digests: np.ndarray, owner: np.ndarray, cells: np.ndarray) -> Iterator[np.ndarray]:
    """Row by row, the cell of each digest in its owner's table; the tables lie one after another."""
    wide = cells[owner].astype(np.uint64)
    start = (np.cumsum(ROWS * cells) - ROWS * cells)[owner]
    for row in range(ROWS):
        yield start + row * cells[owner] + (mixed(digests ^ np.uint64(row + 1)) % wide).astype(np.int64)


def tables(digests: np.ndarray, owner: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The lookup tables, one after another, of owners with `cells` cells a row: for each cell its count and its sums of digests and of check sums (modulo 2**32)."""
    found = np.zeros((3, int(ROWS * cells.sum())), np.uint64)
    for at in _places(digests, owner, cells):
        np.add.at(found[0], at, np.uint64(1))
        np.add.at(found[1], at, digests)
        np.add.at(found[2], at, mixed(digests ^ _STEP))
    found[2] &= _CHECK
    return found


def written_tables(stored: np.ndarray) -> list[str]:
    """Tables of the stored size as text: 16 bytes a cell, in base 64."""
    parts = [stored[i].reshape(-1, ROWS * STORED_CELLS).astype(kind).view(np.uint8) for i, kind in enumerate(("<u4", "<u8", "<u4"))]
    return [base64.b64encode(row.tobytes()).decode() for row in np.hstack(parts)]


def read_tables(fingerprints: list[str]) -> np.ndarray:
    """The tables that `written_tables` wrote."""
    width = ROWS * STORED_CELLS
    rows = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), np.uint8).reshape(-1, 16 * width)
    parts = ((rows[:, : 4 * width], "<u4"), (rows[:, 4 * width : 12 * width], "<u8"), (rows[:, 12 * width :], "<u4"))
    return np.stack([np.ascontiguousarray(part).view(kind).astype(np.uint64).ravel() for part, kind in parts])


def peeled(rest: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What differs between pairs of tables, `rest` being the first of each less the second.

    Gives each differing digest, its pair and whether the first has it, and for each pair whether it was told in full.
    """
    rest = rest.copy()
    rest[2] &= _CHECK
    pair_of = np.repeat(np.arange(len(cells)), ROWS * cells)
    plus, minus = np.uint64(1), np.uint64(2**64 - 1)
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool))]
    while True:
        single = np.flatnonzero((rest[0] == plus) | (rest[0] == minus))
        digests = rest[1, single] * rest[0, single]
        pure = (mixed(digests ^ _STEP) - rest[2, single] * rest[0, single]) & _CHECK == 0
        digests, pairs, counts = digests[pure], pair_of[single[pure]], rest[0, single[pure]]
        order = np.lexsort((digests, pairs))
        digests, pairs, counts = digests[order], pairs[order], counts[order]
        new = np.ones(len(digests), bool)
        new[1:] = (digests[1:] != digests[:-1]) | (pairs[1:] != pairs[:-1])
        digests, pairs, counts = digests[new], pairs[new], counts[new]
        if not len(digests):
            break
        found.append((digests, pairs, counts == plus))
        for at in _places(digests, pairs, cells):
            np.subtract.at(rest[0], at, counts)
            np.subtract.at(rest[1], at, digests * counts)
            np.subtract.at(rest[2], at, mixed(digests ^ _STEP) * counts)
        rest[2] &= _CHECK
    left = np.bincount(pair_of[rest.any(axis=0)], minlength=len(cells))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), left == 0


def differing(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], stored: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that only one text of each of `n` pairs has, their pair, and whether it is the first text.

    one, other: digests and owners of the first and the second texts. stored: their tables of the stored size, the first less the second.
    """
    cells, rest, open_pairs, found = np.full(n, STORED_CELLS), stored, np.arange(n), []
    while True:
        digests, pairs, first, told = peeled(rest, cells)
        done = told[pairs]
        found.append((digests[done], open_pairs[pairs[done]], first[done]))
        if told.all():
            return tuple(np.concatenate(x) for x in zip(*found, strict=True))
        # the share of untouched cells tells how many digests differ
        same = np.add.reduceat(~rest.any(axis=0), np.cumsum(ROWS * cells) - ROWS * cells, dtype=np.int64) / (ROWS * cells)
        cells = np.maximum(2 * cells, (-0.5 * cells * np.log(np.maximum(same, 0.02))).astype(np.int64) + 4)[~told]
        open_pairs = open_pairs[~told]
        place = np.full(n, -1)
        place[open_pairs] = np.arange(len(open_pairs))
        one, other = ((d[place[o] >= 0], o[place[o] >= 0]) for d, o in (one, other))
        rest = tables(one[0], place[one[1]], cells) - tables(other[0], place[other[1]], cells)


def _likeness(sizes: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The share of paragraphs that both texts of a pair have. sizes: paragraphs of the two together; apart: those that only one has."""
    every = (sizes + apart) / 2
    return np.where(every > 0, (every - apart) / np.maximum(every, 1), 1.0)


def _lists(digests: np.ndarray, pairs: np.ndarray, n: int) -> pa.ListArray:
    """The digests of each of `n` pairs, in order."""
    order = np.lexsort((digests, pairs))
    ends = np.cumsum(np.bincount(pairs, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(digests[order].view(np.int64)))


def fingerprints_and_differences(texts: list[list[str | None]]) -> list[pa.Array]:
    """The fingerprints of the first of the lists (all of one length); then for each other list its fingerprints, their likeness to the first's, and the digests gone and new."""
    n = len(texts[0])
    digests = [paragraph_digests(t) for t in texts]
    stored = [tables(d, o, np.full(n, STORED_CELLS)) for d, o in digests]
    sizes = [np.bincount(o, minlength=n) for _, o in digests]
    found = [pa.array(written_tables(stored[0]))]
    for i in range(1, len(texts)):
        values, pairs, first = differing(digests[0], digests[i], stored[0] - stored[i], n)
        likeness = _likeness(sizes[0] + sizes[i], np.bincount(pairs, minlength=n))
        found += [pa.array(written_tables(stored[i])), pa.array(likeness), _lists(values[first], pairs[first], n), _lists(values[~first], pairs[~first], n)]
    return found


def _with_columns(rows: DataFrame, inputs: list[str], kept: list[str], added: dict[str, str], make: Callable[[list[list[str | None]]], list[pa.Array]]) -> DataFrame:
    """The columns `kept` and those that `make` gives for the values of `inputs`, some hundred rows at a time."""
    schema = rows.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _TOGETHER) for b in batches for i in range(0, b.num_rows, _TOGETHER)):
            columns = batch.columns
            made = make([c.to_pylist() for c in columns[len(kept) :]])
            yield pa.RecordBatch.from_arrays([*columns[: len(kept)], *made], [*kept, *added])

    return rows.select(*kept, *(F.col(c).alias(f"input {i}") for i, c in enumerate(inputs))).mapInArrow(compare, schema)


def compared_versions(versions: DataFrame, text_col: str, other_cols: list[str]) -> DataFrame:
    """`versions` without its texts, with the fingerprint of `text_col` and of each text of `other_cols` and how they differ.

    Adds `fingerprint`, and for each other column x `x_fingerprint`, `x_likeness` (0 to 1, to `text_col`), and the digests
    of the paragraphs that only `text_col` has (`x_gone`) or only x (`x_new`). Equal texts have equal fingerprints. Null texts
    count as empty, and empty texts are alike.
    """
    kinds = {"fingerprint": "string", "likeness": "double", "gone": "array<long>", "new": "array<long>"}
    added = {"fingerprint": "string"} | {f"{c}_{x}": kind for c in other_cols for x, kind in kinds.items()}
    texts = [text_col, *other_cols]
    return _with_columns(versions, texts, [c for c in versions.columns if c not in texts], added, fingerprints_and_differences)


def stored_differences(pairs: DataFrame, one_col: str, other_col: str) -> DataFrame:
    """`pairs` with `likeness`, `gone` and `new`, told by two stored fingerprints alone, without the texts.

    All three are null where more paragraphs differ than the fingerprints can tell (about 35), or where a fingerprint is null.
    """

    def make(columns: list[list[str | None]]) -> list[pa.Array]:
        there = np.array([None not in pair for pair in zip(*columns, strict=True)], bool)
        one, other = (read_tables([f for f, ok in zip(c, there, strict=True) if ok]) for c in columns)
        n, cells = len(there), np.full(int(there.sum()), STORED_CELLS)
        values, pair, first, told = peeled(one - other, cells)
        sizes = (one[0] + other[0]).reshape(-1, ROWS, STORED_CELLS)[:, 0].sum(axis=1).astype(np.int64)
        place = np.flatnonzero(there)
        known = np.zeros(n, bool)
        known[place] = told
        likeness = np.zeros(n)
        likeness[place] = _likeness(sizes, np.bincount(pair, minlength=len(cells)))
        lists = [_lists(values[side], place[pair[side]], n) for side in (first, ~first)]
        return [pc.if_else(pa.array(known), x, pa.scalar(None, x.type)) for x in (pa.array(likeness), *lists)]

    return _with_columns(pairs, [one_col, other_col], pairs.columns, {"likeness": "double", "gone": "array<long>", "new": "array<long>"}, make)
