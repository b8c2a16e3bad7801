"""Schedule reports on the hand-traced golden tables."""

from __future__ import annotations

from termgrid.plans import schedule as S

from conftest import GOLDEN_TERMS

TWO_SECTIONS = "MWF 9:05a-9:55a in BESC180, 90 / 100 students\nTTh ? in ??, max 40 students"
ONE_SECTION = "MWF 9:05a-9:55a in BESC180, 90 / 100 students"
OPTS = S.MatrixOptions(terms=GOLDEN_TERMS)


def _rows(df):
    return [tuple(r) for r in df.orderBy("row").collect()]


def test_schedule_matrix_golden(golden):
    g = golden
    out = S.schedule_matrix(g["sections"], g["not_teaching"], g["instructors"], g["classes"], OPTS)
    assert out.columns == [
        "row", "class", "full_title", "instructor_id", "instructor",
        "spring_2025", "fall_2025", "spring_2026", "fall_2026",
    ]
    assert _rows(out.drop("class")) == [
        (1, "ERTH3010 (4) - Minerals (LAB)", "zoe", "Zoe Stone", "no", "no", "<i><u>yes</u></i>", "?"),
        (2, "ERTH1010 (3) - Intro", "amy", "Amy Reed", "no", TWO_SECTIONS, "sabbatical", "?"),
        (3, "ERTH1010 (3) - Intro", "zoe", "Zoe Stone", "no", ONE_SECTION, "no", "?"),
        (4, "ERTH1010 (3) - Intro", "ghost", None, "yes", "no", "?", "?"),
        (5, "ERTH4700/5700 (2) - Topics: Ice", "none", "None Assigned", "no", "no", "?", "yes"),
        (6, "ERTH3200 (3) - Maps (inactive)", "max", "Max Flint (inactive)",
         "TTH 2:00p-3:15p in BESC265, 12 students", "no", "no", "no"),
    ]


def test_instructor_matrix_golden(golden):
    g = golden
    opts = S.MatrixOptions(terms=GOLDEN_TERMS, focus_instructor="amy")
    out = S.schedule_matrix(g["sections"], g["not_teaching"], g["instructors"], g["classes"], opts)
    assert _rows(out.drop("class")) == [
        (1, "ERTH1010 (3) - Intro", "amy", "Amy Reed", "no", TWO_SECTIONS, "sabbatical", "?"),
        (2, "ERTH1010 (3) - Intro", "zoe", "Zoe Stone", "no", ONE_SECTION, "no", "?"),
        (3, "ERTH1010 (3) - Intro", "ghost", None, "yes", "no", "?", "?"),
        (4, "ERTH3200 (3) - Maps (inactive)", "amy", "Amy Reed", "no", "no", "sabbatical", "?"),
        (5, "ERTH3200 (3) - Maps (inactive)", "max", "Max Flint (inactive)",
         "TTH 2:00p-3:15p in BESC265, 12 students", "no", "no", "no"),
    ]


def test_cells_never_null_and_sources(golden):
    g = golden
    cells = S.schedule_cells(g["sections"], g["not_teaching"], g["instructors"], g["classes"], OPTS)
    assert cells.where("value is null").count() == 0
    assert cells.count() == 6 * len(GOLDEN_TERMS)
    sources = {(r["instructor_id"], r["term"]): r["source"] for r in cells.where("class = 'ERTH1010'").collect()}
    assert sources[("amy", "Fall 2025")] == "section"
    assert sources[("amy", "Spring 2026")] == "fill"


def test_instructor_term_status_golden(golden):
    g = golden
    status = S.instructor_term_status(g["sections"], g["not_teaching"], g["instructors"], g["classes"], OPTS)
    got = {(r["instructor_id"], r["term"]): (r["teaching"], r["fill"]) for r in status.collect()}
    assert got[("max", "Fall 2025")] == (False, "no")  # inactive beats absent
    assert got[("zoe", "Fall 2026")] == (False, "?")  # deleted absence, deleted section, unknown class
    assert got[("amy", "Spring 2026")] == (False, "sabbatical")
    assert got[("amy", "Fall 2025")] == (True, "no")


def test_latest_absences_tombstone_hides_older(golden):
    rows = S.latest_absences(golden["not_teaching"]).collect()
    assert sorted(r["row_id"] for r in rows) == [2, 5, 6]
    reasons = S.absence_reasons(golden["not_teaching"]).collect()
    assert sorted(r["reason"] for r in reasons) == ["sabbatical"]


def test_matrix_with_section_numbers_and_canceled(golden):
    g = golden
    opts = S.MatrixOptions(terms=GOLDEN_TERMS, include_section=True, include_canceled=True)
    out = S.schedule_matrix(g["sections"], g["not_teaching"], g["instructors"], g["classes"], opts)
    rows = {(r["class"], r["instructor_id"]): r for r in out.collect()}
    amy = rows[("ERTH1010", "amy")]
    assert amy["fall_2025"] == (
        "#001: MWF 9:05a-9:55a in BESC180, 90 / 100 students\n#002: TTh ? in ??, max 40 students"
    )
    # The canceled Fall 2026 section is shown, and counts as teaching.
    assert amy["fall_2026"] == "canceled"
    # Section number, day/time and location all blank: placeholders only.
    assert rows[("ERTH4700/5700", "none")]["fall_2026"] == "yes"
    status = S.instructor_term_status(g["sections"], g["not_teaching"], g["instructors"], g["classes"], opts)
    teaching = {(r["instructor_id"], r["term"]): r["teaching"] for r in status.collect()}
    assert teaching[("amy", "Fall 2026")] is True
