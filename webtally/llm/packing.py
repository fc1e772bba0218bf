"""Packing of tokenised documents into training sequences of one length, with little padding.

Documents are cut into full sequences and one shorter tail. Pieces are dealt at random into groups of
bounded size, and each group places its tails by first fit, longest first. A tournament tree over
the room left in each sequence finds the first that fits in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import stored
from webtally.llm.token_counts import Merges, Tokenized

#: Pieces in a group, on average.
GROUP = 8192
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each of `lengths` (from 1 to `room`)."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    most = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        at = 1
        while at < leaves:
            at *= 2
            if most[at] < length:
                at += 1
        bins[i], offsets[i] = at - leaves, room - most[at]
        most[at] -= length
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
    return bins, offsets


def as_bytes(ids: np.ndarray, ends: list[int]) -> list[bytes]:
    """The token ids between each two of `ends`, four bytes each."""
    data = ids.astype("<u4").tobytes()
    return [data[4 * a : 4 * b] for a, b in pairwise(ends)]


def token_pieces(docs: DataFrame, tokenizer: str | None, id_col: str, text_col: str, room: int, end_id: int) -> DataFrame:
    """Each document's tokens and `end_id`, cut every `room` tokens: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`."""
    merges = docs.sparkSession.sparkContext.broadcast(Merges.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = Tokenized(merges.value, as_bytes, b"".join)
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch.column("id").to_pylist(), tokenized(batch.column("text").to_pylist()), strict=True):
                ids = b"".join(words) + end
                rows += [(doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4) for at in range(0, len(ids), 4 * room) for part in [ids[at : at + 4 * room]]]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in _PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, _PIECES)


def packed(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", room: int = 1024, end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies: the columns of `token_pieces`, `sequence_id` and `offset`.

    A sequence holds at most `room` tokens from offset 0 without gaps; only its end is padding. Every
    document ends with `end_id`, so null and empty texts are one token long. Repeated rows are packed
    each for itself; a null id stays null. Other columns of `docs` are left out.
    """
    # the stored number deals out identical pieces too
    pieces = stored(token_pieces(docs, tokenizer, id_col, text_col, room, end_id).withColumn("number", F.monotonically_increasing_id()))
    groups = pieces.count() // GROUP + 1

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), room)
        sequences = pa.array(rows["part"].to_numpy() * 2**32 + bins)
        return rows.drop_columns(["part", "number"]).append_column("sequence_id", sequences).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "number"), F.lit(groups)))
    found = dealt.groupBy("part").applyInArrow(pack, f"{_PIECES}, sequence_id long, offset long")
    return found.withColumnRenamed("doc_id", id_col)
