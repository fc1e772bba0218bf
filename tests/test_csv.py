"""CSV line splitting against Python's csv module, and the export loaders.

Lines here are made up for the test; passwords are dummies.
"""

from __future__ import annotations

import csv

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from webtally.functions.csv_fields import split_csv_line
from webtally.operators import loaders
from webtally.schemas import LINES_SCHEMA


def _python_split(line: str) -> list[str]:
    return next(csv.reader([line]))


def _spark_split(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.select("i", split_csv_line("line").alias("f")).collect()
    return [r["f"] for r in sorted(got)]


def test_split_cases(spark):
    lines = ['a,b,c', 'a,,c', ',b', 'a,', '"x,y",z', '"say ""hi""",2', ' a , b ',
             '"",x', 'a"b,c', '"a"b,c', 'Nhà Phúc,"Cửa hàng ""mới"" 10",x']
    assert _spark_split(spark, lines) == [_python_split(line) for line in lines]


_field = st.one_of(
    st.text(alphabet="ab ,é", max_size=4).filter(lambda s: '"' not in s and "," not in s),
    st.text(alphabet='ab ,"é', max_size=5).map(lambda s: '"' + s.replace('"', '""') + '"'),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_field, min_size=1, max_size=5).map(",".join), min_size=1, max_size=8))
def test_split_equals_python_csv(spark, lines):
    lines = [line for line in lines if line]
    if lines:
        assert _spark_split(spark, lines) == [_python_split(line) for line in lines]


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, "export.csv", i + 1, line) for i, line in enumerate(lines)],
                                 LINES_SCHEMA)


def test_accounts_last_line_wins_and_bad_dates_are_null(spark):
    lines = ["login,password,alias,email,date_registered",
             "amy,pw-dummy-1,Amy,amy@mail.example,2020-01-31",
             "bob,pw-dummy-2,Bob,bob@mail.example,2020-02-30",
             "",
             "short,line",
             ",pw-dummy-3,Nobody,none@mail.example,2020-01-01",
             "Amy,pw-dummy-4,Amy Upper,AMY@mail.example,2021-05-05",
             'amy,pw-dummy-5,"Amy, again",amy@mail.example,2022-03-04,extra']
    got = {r["login"]: r for r in loaders.load_accounts(_lines(spark, lines)).collect()}
    assert set(got) == {"login", "amy", "bob", "Amy"}
    assert got["amy"]["alias"] == "Amy, again" and str(got["amy"]["date_registered"]) == "2022-03-04"
    assert got["bob"]["date_registered"] is None
    assert got["login"]["date_registered"] is None


def test_sites_and_visits(spark):
    sites = loaders.load_sites(_lines(spark, ["1,https://a.example,A,amy", "1,https://b.example,B,bob",
                                              "2,https://c.example", "3,,,"])).collect()
    assert sorted((r["idsite"], r["url"], r["login"]) for r in sites) == [
        ("1", "https://b.example", "bob"), ("3", "", "")]
    fields = ["-1", "c1", "s1", "2", "10.0.0.1", "", "vi-VN", "VN", "Viet Nam", "UTF-8", "Linux",
              "Chrome", "121", "1920x1080", "24", "800x600", "0", '"https://x.example/?q=a,b"']
    visits = loaders.load_visits(_lines(spark, [",".join(fields), ",".join(fields[:10])]), 1740787200)
    row = visits.collect()
    assert len(row) == 1 and row[0]["m_date"] == 1740787200
    assert row[0]["referal_xxx"] == "https://x.example/?q=a,b" and row[0]["location_ipv6"] == ""
    assert visits.where(F.col("userid") == "-1").count() == 1


def test_accounts_from_raw_csv_files(spark, tmp_path):
    from webtally.sources.csv_exports import read_csv_lines

    export = tmp_path / "accounts"
    export.mkdir()
    (export / "part-1.csv").write_text(
        "amy,pw-dummy-1,Amy,amy@mail.example,2020-01-31\n"
        'bob,pw-dummy-2,"Bob, B.",bob@mail.example,2021-02-03\n'
        "amy,pw-dummy-3,Amy Two,amy2@mail.example,2022-03-04\n", encoding="utf-8")
    lines = read_csv_lines(spark, str(export))
    got = {r["login"]: r for r in loaders.load_accounts(lines).collect()}
    assert got["bob"]["alias"] == "Bob, B." and got["amy"]["alias"] == "Amy Two"
    assert lines.select("file_name").distinct().collect()[0][0] == "part-1.csv"


def test_raw_files_are_read_in_the_order_of_their_names(spark, tmp_path):
    """A small old export beside a large new one: the new one wins, whichever Spark reads first."""
    from webtally.sources.csv_exports import read_csv_lines

    filler = "".join(f"user{i},pw-dummy,U,u@mail.example,2020-01-01\n" for i in range(2000))
    (tmp_path / "2024.csv").write_text(filler + "amy,pw-dummy-1,Old,a@mail.example,2020-01-31\n")
    (tmp_path / "2025.csv").write_text("amy,pw-dummy-2,New,a@mail.example,2020-01-31\n")
    got = loaders.load_accounts(read_csv_lines(spark, str(tmp_path)))
    assert got.where("login = 'amy'").first()["alias"] == "New" and got.count() == 2001


def test_field_with_very_many_quotes(spark):
    from webtally.functions.csv_fields import split_csv_line

    quotes = '""' * 20_000
    row = spark.createDataFrame([(f'a,"{quotes}",b',)], "line string").select(split_csv_line("line").alias("f")).first()
    assert row["f"] == ["a", '"' * 20_000, "b"]
