"""Headerless CSV exports read as numbered lines.

The loaders work on lines rather than on Spark's CSV reader so that the rules
of the export (exact text, empty fields, short lines, last line wins) are
stated once, in ``webtally.functions.csv_fields``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``line_id, file_name, line_no, line``.

    ``line_id`` orders lines by file name, then by place in the file, however
    Spark packs files into tasks. ``line_no`` is not known for raw text files
    and is left null.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("_at"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line"))
    # One row per file split: where it starts, and its file's place among the names.
    splits = (lines.groupBy("_path", "_start").agg(F.min("_at").alias("_first"), F.min("file_name").alias("_name"))
              .withColumn("_file", F.dense_rank().over(Window.orderBy("_name", "_path")).cast("bigint")))
    # A split has no more lines than bytes, so ids of later splits of a file are higher.
    line_id = F.shiftleft(F.col("_file"), 42) + F.col("_start") + F.col("_at") - F.col("_first")
    return (lines.join(splits, ["_path", "_start"])
            .select(line_id.alias("line_id"), "file_name", F.lit(None).cast("bigint").alias("line_no"), "line"))
