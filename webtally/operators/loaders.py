"""Positional CSV exports to keyed tables: the last line per key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from webtally.functions.csv_fields import split_csv_line
from webtally.schemas import ACCOUNT_FIELDS, SITE_FIELDS, VISIT_CSV_FIELDS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Data lines split into ``fields``: empty or short lines are skipped.

    Fields past the last named one are ignored. Output ``line_id`` and the fields.
    """
    parts = (lines.where(F.col("line").isNotNull() & (F.col("line") != F.lit("")))
             .select("line_id", split_csv_line("line").alias("_f")))
    return (parts.where(F.size("_f") >= F.lit(len(fields)))
            .select("line_id", *[F.get(F.col("_f"), i).alias(name)
                                 for i, name in enumerate(fields)]))


def last_line_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the row from the line with the highest ``line_id``."""
    w = Window.partitionBy(*key).orderBy(F.col("line_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn", "line_id"))


def parse_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or null when the text is not one."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def load_accounts(lines: DataFrame) -> DataFrame:
    """Account export to ``login, password, alias, email, date_registered``.

    Lines with an empty login are skipped; a bad date becomes null.
    """
    rows = split_lines(lines, ACCOUNT_FIELDS).where(F.col("login") != F.lit(""))
    return last_line_per_key(rows, ["login"]).select(
        "login", "password", "alias", "email",
        parse_date("date_registered").alias("date_registered"))


def load_sites(lines: DataFrame) -> DataFrame:
    """Site export to ``idsite, url, name, login``; lines with an empty id are skipped."""
    rows = split_lines(lines, SITE_FIELDS).where(F.col("idsite") != F.lit(""))
    return last_line_per_key(rows, ["idsite"]).select(*SITE_FIELDS)


def load_visits(lines: DataFrame, m_date: int) -> DataFrame:
    """Visit export to visit-log columns under one caller-given load time ``m_date``.

    The export has no time column, so every row gets ``m_date``; the key is
    then ``(userid, fsa, fsid)``.
    """
    rows = split_lines(lines, VISIT_CSV_FIELDS)
    return last_line_per_key(rows, ["userid", "fsa", "fsid"]).select(
        F.lit(m_date).cast("bigint").alias("m_date"), *VISIT_CSV_FIELDS)
