"""WARC archives: written by tasks, and read back by tasks that each take a range of bytes.

Every record is a gzip member of its own, so a reader can start in the middle of a file: it looks for
gzip's magic bytes, decodes what follows and goes on only if that begins a WARC record. A task owns
the records that start inside its range and reads the last of them to its end.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import stored

MAGIC = b"\x1f\x8b\x08"
_WINDOW = 1 << 20
_RECORDS = "record_id string, record_type string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as tasks reach it, and the path there."""
    return fs.FileSystem.from_uri(path.replace("file:///", "/", 1) if path.startswith("file:///") else path)


def record(record_id: str, record_type: str, refers_to: str | None, uri: str | None, payload: bytes) -> bytes:
    """One gzip member. A revisit has the digest and length of its payload, but not the payload."""
    clean = lambda value: " ".join((value or "").split())
    head = {
        "WARC-Type": record_type, "WARC-Record-ID": f"<urn:page:{record_id}>" if record_id is not None else "", "WARC-Target-URI": clean(uri), "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else "",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "X-Payload-Length": str(len(payload)), "Content-Length": str(0 if record_type == "revisit" else len(payload)),
    }
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(text.encode() + (b"" if record_type == "revisit" else payload) + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes `pages` (`record_id`, `record_type`, `refers_to`, `uri`, `payload`), a file per partition; gives `path`, `size`.

    A repeated task writes to a new name, and only files of tasks that ended are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root)
        name, size = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4()}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "record_type", "refers_to", "uri", "payload")), strict=True):
                    size += out.write(record(*(x.as_py() for x in row)))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "size": pa.array([size], pa.int64())})

    return stored(pages.mapInArrow(write, "path string, size long"))


class _Bytes:
    """A file read forward in windows."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.file, self.at, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        got = self.file.read(_WINDOW)
        self.data += got
        return bool(got)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(data: _Bytes) -> tuple[bytes, int] | None:
    """The content of the gzip member at the reader's place and its length; None if no WARC record starts there."""
    unzip, content, used = zlib.decompressobj(31), [], 0
    try:
        while not unzip.eof:
            if used == len(data.data) and not data.more():
                return None
            content.append(unzip.decompress(data.data[used : used + _WINDOW]))
            used = min(used + _WINDOW, len(data.data))
            if not b"".join(content[:2])[:8].startswith(b"WARC/1."[: sum(map(len, content[:2]))]):
                return None
    except zlib.error:
        return None
    return b"".join(content), used - len(unzip.unused_data)


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records that start from byte `start` to before `end`."""
    data = _Bytes(file, start)
    while data.at < end:
        found = data.data.find(MAGIC)
        if found < 0:
            data.skip(max(len(data.data) - len(MAGIC) + 1, 0))
            if not data.more():
                return
            continue
        data.skip(found)
        if data.at >= end:
            return
        if (member := _member(data)) is None:
            data.skip(1)
            continue
        content, used = member
        data.skip(used)
        head, _, body = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = body[: int(fields["Content-Length"])]
        named = lambda key, fields=fields: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_id": named("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": named("WARC-Refers-To"), "uri": fields.get("WARC-Target-URI"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload), "payload": None if revisit else payload,
        }


def read_archives(files: DataFrame, split: int = 8 << 20) -> DataFrame:
    """The records of the archives `files` (`path`, `size`), read in ranges of `split` bytes.

    record_id, record_type, refers_to, uri, payload_digest, payload_bytes and payload. A revisit's digest
    and length are those of the payload that it refers to, its own payload is null.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split).cast("long")))
    ranges = files.select("path", starts.alias("start"))
    spec = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k]) for n, k in (f.split() for f in _RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = opened(row["path"])
            held, size = [], 0
            with system.open_input_file(path) as file:
                for found in records_in(file, row["start"], row["start"] + split):
                    held.append(found)
                    size += found["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, spec)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, spec)

    return ranges.repartition(ranges.count() or 1, "path", "start").mapInArrow(read, _RECORDS)


def archive_rows(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least: int = 100) -> DataFrame:
    """Rows for `write_archives`: pages whose payload of `least` bytes or more an earlier id also has become revisits of it.

    Null bodies are empty payloads. Rows without an id become responses without a record id, which nothing refers to. Rows that repeat an id are archived each, with the payload where only another of them is a copy.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("uri"), F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least, F.unhex(F.sha2("payload", 256))))
    digests = rows.filter("digest IS NOT NULL AND id IS NOT NULL").select("id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(firsts, "digest").filter("id != first").select("id", "digest", "first").distinct()
    kind: Column = F.when(F.col("first").isNull(), "response").otherwise("revisit")
    return rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string").alias("record_id"), kind.alias("record_type"), F.col("first").cast("string").alias("refers_to"), "uri", "payload")
