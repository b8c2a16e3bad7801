"""Path reports and the audit on the hand-traced golden tables."""

from __future__ import annotations
from termgrid.plans import paths as P

TERMS = ("Fall 2025", "Spring 2026", "Fall 2026")


def _rows(df):
    return [tuple(r) for r in df.orderBy("row").collect()]


def test_paths_overview_golden(golden):
    g = golden
    out = P.paths_overview(g["paths"], g["classes"], g["sections"], TERMS)
    assert out.columns == ["row", "Category", "Class", "Title", "GC", "GP", "fall_2025", "spring_2026", "fall_2026"]
    assert _rows(out) == [
        (1, "Required classes", "ERTH1010(3)", "Intro", "take", None, "yes", "no", "no"),
        (2, "Required classes", "ERTH3010(4)", "Minerals", "take", "2/2", "no", "yes", "no"),
        (3, "Strongly recommended in some paths", "CHEM3100(3)", "Kinetics", "1/2", "2/2", "?", "?", "?"),
        (4, "Recommended in some paths", "ERTH4700/5700(2)", "Topics", "1/2", None, "no", "no", "yes"),
        (5, "Other upper division classes", "MATH4100(NA)", "Models", None, None, "?", "?", "?"),
        (6, "Other ERTH upper division classes", "ERTH3200(3)", "Maps", None, None, "no", "no", "no"),
    ]


def test_path_detail_golden(golden):
    g = golden
    out = P.path_detail(g["paths"], g["classes"], g["sections"], "GC", TERMS)
    core = "Required core (take all)<br/><i>Start &amp; finish</i>"
    electives = "Electives (at least 1 recommended)"
    assert _rows(out) == [
        (1, core, "ERTH1010(3)", "Intro", "basics", "yes", "no", "no"),
        (2, core, "ERTH3010(4)", "Minerals", None, "no", "yes", "no"),
        (3, electives, "ERTH4700/5700(2)", "Topics", "depth", "no", "no", "yes"),
        (4, electives, "CHEM3100(3)", "Kinetics", None, "?", "?", "?"),
        (5, "Other ERTH upper division classes", "ERTH3200(3)", "Maps", None, "no", "no", "no"),
        (6, "Other ERTH upper division classes", "ERTH3900(1)", "Field", None, "no", "no", "no"),
        (7, "Other upper division classes", "MATH4100(NA)", "Models", None, "?", "?", "?"),
    ]


def test_path_list_and_first_path(golden):
    out = P.path_list(golden["paths"]).orderBy("rank").collect()
    assert [(r["rank"], r["path_w_id"], r["first_row_id"]) for r in out] == [
        (1, "ALL", None), (2, "Geochem (GC)", 1), (3, "Geophys (GP)", 5)
    ]
    assert P.first_path_id(golden["paths"]) == "GC"


def test_outline_fill_and_spread(golden):
    recs = {r["row_id"]: r for r in P.path_recommendations(golden["paths"]).collect()}
    assert recs[2]["path_id"] == "GC" and recs[2]["category"] == "Required core"
    assert recs[2]["category_description"] == "Start & finish" and recs[2]["n"] == "a"
    assert recs[4]["category_info"] == "Electives (at least 1 recommended)"
    assert recs[8]["path"] == "Geophys" and recs[8]["category"] == "Extras" and recs[8]["rec_min"] is None


def test_path_catalog_aliases(golden):
    keys = {r["path_class"]: r for r in P.path_catalog(golden["classes"]).collect()}
    assert keys["ERTH4700"]["class"] == "ERTH4700/5700" and keys["ERTH4700"]["is_alias"]
    assert not keys["ERTH4700/5700"]["is_alias"]
    assert keys["ERTH3010"]["upper_division"] and not keys["ERTH1010"]["upper_division"]
