"""Keyed tables in files: the visit log and the reports.

Every write makes a new version of its table: a folder with the rows it brings, and a commit
file that lists the files of the whole table, part by part, old ones included.

* **Tables by day** (the log, per-day reports) and **by key** replace or extend only the
  parts that a write touches; readers of an appended table merge its rows.
* **Snapshots** have a single part, replaced whole.

Readers take the newest version that has a commit file. It is put in place by a rename once
all rows are written, so whenever a writer stops, all parts stay as they were before. Files
that a store object wrote itself are removed when the last ``KEPT_VERSIONS`` versions before the current one no longer list them.

A store is single-writer; several writers to one table need an external lock.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from webtally.functions.time import day_start
from webtally.operators.log import merge_days, merge_writes, stored_rows
from webtally.schemas import LOG_KEY, VISIT_LOG_COLUMNS, VISIT_LOG_SCHEMA

KEPT_VERSIONS = 3
# Files a part of an appended table may have before it is compacted.
FILES_PER_PART = 200
# Partition columns that readers don't see: the rows keep their own day or key columns.
REPORT_DAY, KEY_BUCKET = "report_day", "key_bucket"
KEY_BUCKETS = 32
# The folder of rows whose partition column is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_STORED_LOG_SCHEMA = T.StructType(list(VISIT_LOG_SCHEMA.fields) + [T.StructField("day", T.LongType(), True)])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir (or pass an explicit store folder)")
    return root.rstrip("/")


@dataclass
class Version:
    """What a commit file says. Paths are relative to the table's folder."""

    number: int
    name: str
    schema: T.StructType
    #: The column that tells parts apart, and each part's folders by its value; a snapshot has one part.
    by: str | None
    parts: dict[str, list[str]]
    #: The content of the log that a report shows, where a stream keeps it current; of a compacted log, its own content.
    reflects: str | None = None


class _Files:
    """Small files and folders in whatever file system holds the store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        self._system = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        return sorted(s.getPath().toString() for s in self._system.globStatus(self._path(pattern)) or [])

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def put(self, path: str, text: str) -> None:
        """Write a file that appears with all of its text or not at all."""
        begun = self._path(f"{path}.begun")
        stream = self._system.create(begun, True)
        stream.write(text.encode())
        stream.close()
        if not self._system.rename(begun, self._path(path)):
            raise OSError(f"can't put {path} in place")

    def remove_own(self, path: str) -> None:
        """Delete a folder that this process created in the same run."""
        self._system.delete(self._path(path), True)


def same_key(a: DataFrame, b: DataFrame, key: Sequence[str]) -> Column:
    """Join condition: equal in every column of ``key``, nulls included."""
    return reduce(and_, [a[k].eqNullSafe(b[k]) for k in key])


def days_frame(spark: SparkSession, days: Sequence[int | None], name: str = "m_date") -> DataFrame:
    """A short list of days as a one-column DataFrame in one partition."""
    values = F.array(*[F.lit(d).cast("bigint") for d in days]) if days else F.array().cast("array<bigint>")
    return spark.range(0, 1, 1, 1).select(F.explode(values).alias(name))


def key_bucket(*key: str) -> Column:
    """The part of a table by key that holds a row."""
    return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")


class TableStore:
    """A folder of keyed tables, in Parquet or another file format that keeps types, with options for its source."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt, self.options = fmt, dict(options or {})
        self._files = _Files(spark, self.root)
        self._made: dict[str, set[str]] = {}
        self._recent: dict[str, list[Version]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ versions

    def current(self, name: str) -> Version | None:
        """The newest version of a table that was committed."""
        commits = self._files.names(f"{self.path(name)}/v=*/_commit")
        if not commits:
            return None
        folder = commits[-1].split("/")[-2]
        told = json.loads(self._files.read(commits[-1]))
        return Version(int(folder[2:].split("-")[0]), folder, T.StructType.fromJson(told["schema"]), told["by"], told["parts"], told["reflects"])

    def content(self, name: str) -> str | None:
        """Names the content of a log table: the version that last changed it, which compaction doesn't."""
        version = self.current(name)
        return version and (version.reflects or version.name)

    def reflects(self, name: str) -> str | None:
        """The content of the log that a report was last kept current with."""
        version = self.current(name)
        return version and version.reflects

    def _commit(self, name: str, rows: DataFrame, by: str | None = None, replaced: Sequence[object] | None = None,
                extend: bool = False, reflects: str | None = None, gathered: bool = False, order: Sequence[str] = (), filled: bool = False) -> Version | None:
        """Write ``rows`` as a new version of a table, those of a part sorted by ``order``.

        They replace the whole table; with ``replaced``, only those parts and the ones they hold; with ``extend``, nothing.
        Rows that are ``gathered`` by part already aren't shuffled again. With ``filled``, no rows give no version.
        """
        current = self.current(name)
        folder = f"v={(current.number if current else 0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        target = f"{self.path(name)}/{folder}"
        if by:
            gathered_rows = rows if gathered else rows.hint("rebalance", by)
            if order:
                gathered_rows = gathered_rows.sortWithinPartitions(by, *order)
            gathered_rows.write.format(self.fmt).options(**self.options).partitionBy(by).save(target)
            brought = {p.split("=")[-1]: [f"{folder}/{p.split('/')[-1]}"] for p in self._files.names(f"{target}/{by}=*")}
            if filled and not brought:
                self._files.remove_own(target)
                return None
        else:
            rows.write.format(self.fmt).options(**self.options).save(target)
            brought = {"": [folder]}
        parts = dict(brought)
        if current and current.by == by and (extend or replaced is not None):
            gone = {str(value) for value in replaced or []}
            for value, folders in current.parts.items():
                if extend and value in brought:
                    parts[value] = folders + brought[value]
                elif value not in gone and value not in brought:
                    parts[value] = folders
        version = Version(int(folder[2:].split("-")[0]), folder, rows.schema, by, parts, reflects)
        self._files.put(f"{target}/_commit", json.dumps({"schema": rows.schema.jsonValue(), "by": by, "parts": parts, "reflects": reflects}))
        self._forget(name, version, {path for folders in brought.values() for path in folders})
        return version

    def _forget(self, name: str, version: Version, paths: set[str]) -> None:
        """Remove what this store wrote and no recent version lists."""
        recent = self._recent[name] = [*self._recent.get(name, []), version][-KEPT_VERSIONS - 1:]
        listed = {path for v in recent for folders in v.parts.values() for path in folders}
        held = {path.split("/")[0] for path in listed} | {v.name for v in recent}
        made = self._made.setdefault(name, set())
        made |= paths | {version.name}
        for path in sorted(made):
            if path not in listed and path not in held:
                self._files.remove_own(f"{self.path(name)}/{path}")
                made.discard(path)

    def _rows(self, name: str, version: Version, values: Sequence[object] | None = None) -> DataFrame:
        """The rows of a version, optionally only of some parts."""
        wanted = version.parts.keys() if values is None else [str(v) for v in values if str(v) in version.parts]
        paths = [f"{self.path(name)}/{folder}" for value in wanted for folder in version.parts[value]]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        rows = self.spark.read.format(self.fmt).options(**self.options).schema(version.schema).option("basePath", self.path(name)).load(paths)
        return rows.select(*version.schema.names)

    # ------------------------------------------------------------ log tables

    def reset_log(self, name: str) -> None:
        """Make a log table empty."""
        self._commit(name, self.spark.createDataFrame([], _STORED_LOG_SCHEMA), "day")

    def read_log(self, name: str, days: Sequence[int] | None = None,
                 merged: bool = False, version: Version | None = None) -> DataFrame:
        """A log table by day (empty when absent), optionally only ``days`` or as of an earlier ``version``.

        ``merged`` keeps only the latest write of each key, for tables filled
        with ``append_log``.
        """
        version = version or self.current(name)
        if version is None:
            return self.spark.createDataFrame([], _STORED_LOG_SCHEMA)
        rows = self._rows(name, version, days)
        return stored_rows(rows) if merged else rows

    def append_log(self, name: str, writes: DataFrame) -> list[int]:
        """Append log writes to their days (merge on read); returns the touched days.

        The write costs only the batch itself. Readers that need one row per
        key use ``read_log(..., merged=True)``, which keeps the latest write
        of each key, so replays and later writes need no rewrite here. Rows are sorted by visitor, so
        that a search for a few of them skips most pages. Days that have gathered many small files are compacted.
        """
        batch = writes.select(*VISIT_LOG_COLUMNS).withColumn("day", day_start("m_date"))
        version = self._commit(name, batch, "day", extend=True, order=["fsa"], filled=True)
        if version is None:
            return []
        # the folders tell the days, so the batch is read only once
        days = sorted(int(day) for day, folders in version.parts.items() if day != NO_VALUE and folders[-1].startswith(f"{version.name}/"))
        full = [day for day in days if len(version.parts[str(day)]) > FILES_PER_PART]
        if full:
            self.compact_log(name, full)
        return days

    def days(self, name: str) -> list[int]:
        """The days that a log table has rows of."""
        version = self.current(name)
        return sorted(int(day) for day in version.parts if day != NO_VALUE) if version else []

    def appended(self, name: str) -> DataFrame:
        """The rows that the last change of a log table brought, read from its own files."""
        schema = self.current(name).schema
        rows = self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(f"{self.path(name)}/{self.content(name)}")
        return rows.select(*schema.names)

    def compact_log(self, name: str, days: Sequence[int]) -> None:
        """Rewrite the given days with one row per key (the latest write)."""
        self._commit(name, self.read_log(name, days, merged=True), "day", replaced=days, reflects=self.content(name))

    def upsert_log(self, name: str, writes: DataFrame, key: Sequence[str] = LOG_KEY) -> list[int]:
        """Upsert log writes by key (highest ``seq`` wins); returns the touched days.

        Only the touched days are read and rewritten. They are a short list
        (one entry per UTC day in the batch).
        """
        batch = writes.select(*VISIT_LOG_COLUMNS).withColumn("day", day_start("m_date"))
        days = sorted(r[0] for r in batch.select("day").distinct().collect())
        if days:
            by_day = "m_date" in key
            merged = (merge_days if by_day else merge_writes)(self.read_log(name, days), batch, key)
            self._commit(name, merged, "day", replaced=days, gathered=by_day)
        return days

    # ------------------------------------------------------------ tables by key

    def append_keyed(self, name: str, rows: DataFrame, key: Sequence[str], reflects: str | None = None, anew: bool = False) -> int:
        """Append rows to a table in ``KEY_BUCKETS`` parts by key, or with ``anew`` replace it; returns the most files that a part has."""
        version = self._commit(name, rows.withColumn(KEY_BUCKET, key_bucket(*key)), KEY_BUCKET, extend=not anew, reflects=reflects)
        return max(map(len, version.parts.values()), default=0)

    def read_keyed(self, name: str, schema: T.StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of a table by key, optionally only those of some ``key_bucket`` values; empty of ``schema`` when absent."""
        version = self.current(name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self._rows(name, version, buckets).drop(KEY_BUCKET)

    # ------------------------------------------------------------ report tables

    def has(self, name: str) -> bool:
        """Whether the table was ever written."""
        return self.current(name) is not None

    def read_report(self, name: str, schema: T.StructType | None = None,
                    days: Sequence[int] | None = None) -> DataFrame | None:
        """A report table, or None (empty of ``schema``) when absent; of a table by day, optionally only ``days``."""
        version = self.current(name)
        if version is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self._rows(name, version, days if version.by == REPORT_DAY else None).drop(REPORT_DAY)

    def write_report(self, name: str, rows: DataFrame, partition_by: str | None = None, reflects: str | None = None) -> None:
        """Write ``rows`` as the whole content of a table."""
        self._commit(name, rows, partition_by, reflects=reflects)

    def replace_days(self, name: str, rows: DataFrame, days: DataFrame | Sequence[int],
                     day_col: str = "m_date", reflects: str | None = None) -> None:
        """Make ``rows`` the whole content of ``days`` (a list or a one-column DataFrame) in a table by day.

        Only those days are written, and one that now has no rows loses its stale
        rows. A table that was a snapshot becomes one by day.
        """
        if isinstance(days, DataFrame):
            days = [r[0] for r in days.distinct().collect()]  # one number a day
        current = self.current(name)
        if current is not None and current.by != REPORT_DAY:
            self._commit(name, self.read_report(name).withColumn(REPORT_DAY, day_start(day_col)), REPORT_DAY)
        self._commit(name, rows.withColumn(REPORT_DAY, day_start(day_col)), REPORT_DAY, replaced=days, reflects=reflects)

    def upsert_report(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert new keys into a snapshot and overwrite existing ones; keys compare null-safely."""
        current = self.read_report(name)
        if current is None:
            self.write_report(name, rows)
            return
        incoming = rows.select(*current.columns)
        kept = current.join(incoming, same_key(current, incoming, key), "left_anti")
        self.write_report(name, kept.unionByName(incoming))
