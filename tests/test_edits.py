"""Request validation, appends, tombstones, the edit log and change sets.

All requests and edit-log rows here are made up for the tests and run
against the invented golden tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from termgrid.plans import edits as E

from conftest import ts

REMOVALS_DDL = "request_id bigint, kind string, instructor_id string, term string, class string, requested_at timestamp_ntz"
EDITS_DDL = "row_id bigint, column_name string, new_value string, edited_at timestamp_ntz, editor string"
CLASS_REQUESTS_DDL = (
    "request_id bigint, instructor_id string, co_instructors array<string>, term string, class string, "
    "subtitle string, section string, max_students string, room_id string, timeslot string, notes string, "
    "requested_at timestamp_ntz"
)


def test_normalize_requests_splits_labels(spark):
    reqs = spark.createDataFrame(
        [
            (1, "amy", ["zoe", None], "Fall 2026", "ERTH4700", "Ice", "", "about 25", "BESC 180", "MWF: 9:05a-9:55a",
             None, ts("2025-11-01 12:00:00")),
            (2, "zoe", None, "Fall 2026", "ERTH1010", "ignored", "002", "room max", "Other (see notes)", "", None,
             ts("2025-11-01 12:00:00")),
        ],
        CLASS_REQUESTS_DDL,
    )
    got = {r["request_id"]: r for r in E.normalize_requests(reqs).collect()}
    one, two = got[1], got[2]
    assert (one["instructor_id"], one["subtitle"], one["section"], one["enrollment_cap"]) == ("amy, zoe", "Ice", None, 25)
    assert (one["building"], one["room"], one["days"], one["start_time"], one["end_time"]) == (
        "BESC", "180", "MWF", "9:05a", "9:55a")
    assert (two["subtitle"], two["section"], two["enrollment_cap"], two["building"], two["room"]) == (
        None, "002", None, "Other", "(see notes)")
    assert two["days"] is None and two["start_time"] is None


def test_validate_requests_lists_every_error(spark):
    reqs = spark.createDataFrame(
        [
            (1, "", None, "Fall 2026", "ERTH4700", None, None, None, None, None, None, ts("2025-11-01 00:00:00")),
            (2, "amy", None, "Fall 2025", "ERTH1010", None, None, None, None, None, None, ts("2025-11-01 00:00:00")),
            (3, "amy", None, "Spring 2026", "ERTH1010", None, None, None, None, None, None, ts("2025-11-01 00:00:00")),
        ],
        CLASS_REQUESTS_DDL,
    )
    got = {r["request_id"]: (list(r["errors"]), r["valid"]) for r in E.validate_class_requests(reqs).collect()}
    assert got[1] == (["missing_instructor", "missing_subtitle"], False)
    assert got[2] == (["term_not_future"], False)
    assert got[3] == ([], True)


def test_remove_absence_does_not_revive_older_rows(spark, golden):
    reqs = spark.createDataFrame(
        [(1, "absence", "amy", "Spring 2026", None, ts("2025-11-01 18:00:00")),
         (2, "absence", "amy", "Spring 2026", None, ts("2025-11-02 18:00:00")),
         (3, "absence", "nobody", "Fall 2026", None, ts("2025-11-02 18:00:00"))],
        REMOVALS_DDL,
    )
    result = E.remove_absences(golden["not_teaching"], reqs)
    assert [(r["row_id"], r["request_id"], r["deleted"]) for r in result.stamped.collect()] == [
        (2, 1, dt.datetime(2025, 11, 1, 12, 0))  # daylight time until Nov 2
    ]
    assert sorted(r["request_id"] for r in result.rejected.collect()) == [2, 3]
    from termgrid.plans.schedule import latest_absences

    after = E.apply_stamps(golden["not_teaching"], result.stamped)
    live = {(r["instructor_id"], r["term"]) for r in latest_absences(after).collect()}
    assert ("amy", "Spring 2026") not in live


def test_unschedule_tombstones_whole_rows_first_request_wins(spark, golden):
    reqs = spark.createDataFrame(
        [(5, "section", "amy", "Fall 2025", "ERTH1010", ts("2025-11-01 18:00:00")),
         (6, "section", "zoe", "Fall 2025", "ERTH1010", ts("2025-11-03 18:00:00")),
         (7, "section", "amy", "Fall 2025", "ERTH 1010", ts("2025-11-03 18:00:00"))],
        REMOVALS_DDL,
    )
    result = E.unschedule_sections(golden["sections"], reqs)
    assert sorted((r["row_id"], r["request_id"]) for r in result.stamped.collect()) == [(3, 5), (4, 5)]
    assert sorted(r["request_id"] for r in result.rejected.collect()) == [6, 7]
    flags = sorted((r["row_id"], r["first_request_id"]) for r in E.stage_deletes(golden["sections"], reqs).collect())
    assert flags == [(3, 5), (4, 5)]


def test_edit_log_latest_wins_and_empty_equals_null(spark, golden):
    edits = spark.createDataFrame(
        [
            (2, "notes", "", ts("2025-11-01 00:00:00"), "a"),
            (3, "enrollment", "95", ts("2025-11-01 00:00:00"), "a"),
            (3, "enrollment", "96.7", ts("2025-11-02 00:00:00"), "a"),
            (3, "enrollment", "96.7", ts("2025-11-02 00:00:00"), "a"),
            (3, "confirmed", "FALSE", ts("2025-11-02 00:00:00"), "a"),
            (4, "days", "MW", ts("2025-11-02 00:00:00"), "a"),
            (4, "days", "TR", ts("2025-11-02 00:00:00"), "a"),
            (4, "enrollment", "many", ts("2025-11-02 00:00:00"), "a"),
            (99, "days", "MW", ts("2025-11-02 00:00:00"), "a"),
            (4, "row_id", "7", ts("2025-11-02 00:00:00"), "a"),
        ],
        EDITS_DDL,
    )
    edited, rejected = E.apply_section_edits(golden["sections"], edits)
    rows = {r["row_id"]: r for r in edited.collect()}
    assert rows[3]["enrollment"] == 96 and rows[3]["confirmed"] is False
    assert rows[4]["days"] == "TR" and rows[2]["notes"] == ""
    assert len(rows) == 10
    assert sorted((r["row_id"], r["reason"]) for r in rejected.collect()) == [
        (4, "bad_value"), (4, "unknown_column"), (99, "unknown_row")]
    updates = {r["row_id"]: (list(r["changed_columns"]), r["_update"]) for r in E.stage_updates(golden["sections"], edits).collect()}
    assert updates[2] == ([], False)
    assert updates[3] == (["confirmed", "enrollment"], True)
    diffs = {(r["row_id"], r["column_name"]): (r["old_value"], r["new_value"])
             for r in E.diff_cells(golden["sections"], edited).collect()}
    assert diffs == {(3, "enrollment"): ("90", "96"), (3, "confirmed"): ("true", "false"), (4, "days"): ("TTh", "TR")}


def test_change_set_commit_and_summary(spark, golden):
    sections = golden["sections"]
    edits = spark.createDataFrame([(3, "days", "TR", ts("2025-11-02 00:00:00"), "a")], EDITS_DDL)
    reqs = spark.createDataFrame(
        [(1, "zoe", None, "Fall 2026", "ERTH1010", None, "003", "40", "BESC 180", "TTH: 2:00p-3:15p", None,
          ts("2025-11-01 12:00:00"))],
        CLASS_REQUESTS_DDL,
    )
    removals = spark.createDataFrame([(5, "section", "zoe", "Fall 2025", "ERTH1010", ts("2025-11-01 18:00:00"))],
                                     REMOVALS_DDL)
    changes = E.section_change_set(sections, edits, reqs, removals)
    summary = E.change_summary(changes).first()
    assert tuple(summary) == (1, 1, 1, 2)
    result = {r["row_id"]: r for r in E.apply_changes(sections, changes).collect()}
    assert 3 not in result and 11 in result
    assert result[11]["confirmed"] is False and result[11]["instructor_id"] == "zoe"
    assert result[11]["created"] == dt.datetime(2025, 11, 1, 6, 0)
    empty = E.ChangeSet(sections.limit(0), sections.limit(0), sections.select("row_id").limit(0))
    assert sorted(E.apply_changes(sections, empty).collect()) == sorted(sections.collect())
    assert tuple(E.change_summary(empty).first()) == (0, 0, 0, 0)


def test_appends_number_after_last_row(spark, golden):
    reqs = spark.createDataFrame(
        [(20, "amy", "Fall 2026", "leave", ts("2025-11-01 12:00:00")),
         (10, "zoe", "Spring 2027", "chair", ts("2025-07-01 12:00:00")),
         (15, "zoe", "Fall 2024", "chair", ts("2025-07-01 12:00:00"))],
        "request_id bigint, instructor_id string, term string, reason string, requested_at timestamp_ntz",
    )
    result = E.add_absences(golden["not_teaching"], reqs)
    got = [(r["row_id"], r["instructor_id"], r["created"]) for r in result.appended.orderBy("row_id").collect()]
    assert got == [(7, "zoe", dt.datetime(2025, 7, 1, 6, 0)), (8, "amy", dt.datetime(2025, 11, 1, 6, 0))]
    assert [r["request_id"] for r in result.rejected.collect()] == [15]
    empty = golden["not_teaching"].where(F.lit(False))
    assert E.add_absences(empty, reqs).appended.agg(F.min("row_id")).first()[0] == 1
