"""Term parsing, bucketing, distances, spines and text rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.plans import terms as TJ


def test_parse_terms_cases(spark):
    df = spark.createDataFrame(
        [(1, "Fall 2025"), (2, "fall 2025"), (3, "xFall 20255"), (4, None), (5, "Autumn 2020"), (6, "Fall  2020")],
        "row_id bigint, term string",
    )
    got = {r["row_id"]: (r["valid"], r["year"], r["season"], r["term_ord"]) for r in TJ.parse_terms(df).collect()}
    assert got[1] == (True, 2025, "Fall", 6077)
    assert got[2] == (False, 2025, None, None)
    assert got[3] == (True, 2025, "Fall", 6077)
    assert got[4] == (None, None, None, None)
    assert got[5] == (False, 2020, None, None)
    assert got[6][0] is False


def test_assign_terms_month_edges(spark):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, m, d)) for i, (m, d) in enumerate([(4, 30), (5, 1), (7, 31), (8, 1)])] + [(9, None)],
        "row_id bigint, created timestamp_ntz",
    )
    got = {r["row_id"]: (r["created_term"], r["created_term_no_summer"]) for r in TJ.assign_terms(df).collect()}
    assert [got[i][0] for i in range(4)] == ["Spring 2025", "Summer 2025", "Summer 2025", "Fall 2025"]
    assert got[1][1] == "Fall 2025" and got[9] == (None, None)


def test_compare_terms_counts_summers(spark):
    df = spark.createDataFrame([(1, "Spring 2025"), (2, "Spring 2026"), (3, "bad")], "row_id bigint, term string")
    got = {r["row_id"]: (r["distance"], r["is_after"], r["is_before"]) for r in TJ.compare_terms(df, "Fall 2025").collect()}
    assert got == {1: (2, False, True), 2: (-1, True, False), 3: (None, None, None)}


def test_term_spine_ranges(spark):
    five = [r["term"] for r in TJ.term_spine("Summer 2025", dt.date(2025, 10, 1), 1, spark=spark).orderBy("seq").collect()]
    assert five == ["Summer 2025", "Fall 2025", "Spring 2026", "Summer 2026", "Fall 2026"]
    assert TJ.term_spine("Spring 2040", dt.date(2025, 10, 1), 1, spark=spark).count() == 0
    with pytest.raises(T.TermError):
        TJ.term_spine("Autumn 2020", spark=spark)


def test_filter_terms_strict_mode(spark):
    df = spark.createDataFrame([(1, "Spring 2024"), (2, "Fall 2025"), (3, "Spring 2026"), (4, "fall 2025")],
                               "row_id bigint, term string")
    kept = {r["row_id"] for r in TJ.filter_terms(df, "Spring 2024", "Fall 2025").collect()}
    assert kept == {1, 2}
    assert {r["row_id"] for r in TJ.filter_terms(df, "Spring 2024", "Fall 2025", inclusive=False).collect()} == set()
    with pytest.raises(TJ.TermRangeError):
        TJ.filter_terms(df, "Spring 2024", "Fall 2025", strict=True)


def test_stamp_local_time_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15, 12, 0, 0, 123456),), (dt.datetime(2025, 7, 15, 12, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(TJ.stamp_local_time(F.col("ts"))).collect()]
    assert got == [dt.datetime(2025, 1, 15, 5, 0, 0, 123456), dt.datetime(2025, 7, 15, 6, 0)]


def test_default_terms_and_shifts():
    assert T.default_terms(dt.date(2025, 10, 1)) == ["Fall 2025", "Spring 2026", "Fall 2026", "Spring 2027", "Fall 2027"]
    assert T.current_term(dt.date(2025, 6, 1)) == "Summer 2025"
    assert T.current_term(dt.date(2025, 6, 1), include_summer=False) == "Fall 2025"
    assert T.shift_term("Summer 2025", 2, "Fall") == "Fall 2027"


def test_section_text_switches(spark):
    row = [("001", "MWF", "9:05a", "9:55a", "BESC", "180", 90, 100, True, False)]
    df = spark.createDataFrame(
        row, "section string, days string, start_time string, end_time string, building string, room string, "
             "enrollment int, enrollment_cap int, confirmed boolean, canceled boolean",
    )
    full = df.select(X.section_text()).first()[0]
    assert full == "#001: MWF 9:05a-9:55a in BESC180, 90 / 100 students"
    no_time = df.select(X.section_text(include_day_time=False)).first()[0]
    assert no_time == "#001: in BESC180, 90 / 100 students"
    only_enrollment = df.select(X.section_text(include_section=False, include_day_time=False, include_location=False)).first()[0]
    assert only_enrollment == "90 / 100 students"
    assert df.select(X.cell_status(include_day_time=False, include_location=False, include_enrollment=False)).first()[0] == "yes"


def test_blank_and_key_rules(spark):
    df = spark.createDataFrame([(" ERTH 1100\n",), ("\u00a0 \t",), ("180.0",), ("2.5a",)], "s string")
    got = [tuple(r) for r in df.select(X.strip_key("s"), X.is_blank("s"), X.strip_room_tail("s")).collect()]
    assert got[0][0] == "ERTH1100"
    assert got[1][1] is True and got[1][0] == "\u00a0\t"
    assert got[2][2] == "180" and got[3][2] == "2.5a"


def test_escape_markup_keeps_tags(spark):
    df = spark.createDataFrame([("<i><u>a & b</u></i>\n<b>x</b>",)], "s string")
    assert df.select(X.escape_markup("s")).first()[0] == "<i><u>a &amp; b</u></i><br>&lt;b&gt;x&lt;/b&gt;"
