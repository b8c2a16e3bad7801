"""Path matrix and paths overview against a plain-Python version.

The Python version walks the collected rows in row order and applies the
rules directly (fill-down, first-row spreading, alias keys, quotas, tiers,
availability); the jobs must produce the same tables.  A fingerprint
round trip through a rewritten, repartitioned copy checks the fingerprint.
"""

from __future__ import annotations

import os
import re

import pytest

from termgrid import jobs
from termgrid.functions.terms import column_name

HOME = "ERTH"
TERMS = ("Fall 2025", "Spring 2026", "Fall 2026", "Spring 2027", "Fall 2027")
TIERS = {1: "Required classes", 2: "Strongly recommended in some paths", 3: "Recommended in some paths",
         4: "Other upper division classes", 5: "Other ERTH upper division classes"}


def _clean(s):
    return None if s is None else re.sub(r"[ \r\n]", "", s)


def _credits(text):
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return int(float(t))


def _catalog(classes):
    rows = []
    for r in sorted(classes, key=lambda r: r["row_id"]):
        cls = _clean(r["class"])
        base = dict(row_id=r["row_id"], cls=cls, title=r["title"], credits=_credits(r["credits"]))
        rows.append(dict(base, key=cls, alias=False))
        if cls is not None and re.search(r"4[0-9]{3}/5[0-9]{3}", cls):
            rows.append(dict(base, key=re.sub(r"/5[0-9]{3}", "", cls, count=1), alias=True))
    keyed = {}
    for r in sorted(rows, key=lambda r: (r["alias"], r["row_id"])):
        keyed.setdefault(r["key"], r)
    for r in keyed.values():
        m = re.match(r"[^0-9]+", r["cls"]) if r["cls"] else None
        r["program"] = m.group(0) if m else None
    return keyed


def _flatten(paths):
    out, last_pid, last_cat, first_path, first_cat = [], None, None, {}, {}
    for r in sorted(paths, key=lambda r: r["row_id"]):
        pid = r["path_id"] if r["path_id"] is not None else last_pid
        cat = r["category"] if r["category"] is not None else last_cat
        last_pid, last_cat = pid, cat
        first_path.setdefault(pid, r)
        first_cat.setdefault((pid, cat), r)
        out.append(dict(row_id=r["row_id"], pid=pid, cat=cat, cls=r["class"]))
    for o in out:
        rec_min = first_cat[(o["pid"], o["cat"])]["rec_min"]
        n = rec_min[0] if rec_min else None
        if n is None:
            info = o["cat"]
        elif n.isdigit() and len(n) == 1 and "0" <= n <= "9":
            info = f"{o['cat'] if o['cat'] is not None else 'NA'} (at least {n} recommended)"
        else:
            info = f"{o['cat'] if o['cat'] is not None else 'NA'} (take {rec_min})"
        o.update(n=n, info=info)
    return out


def _model(spark, folder):
    def rows(t):
        return [r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]

    keyed = _catalog(rows("classes"))
    recs = _flatten(rows("paths"))
    totals = {}
    for o in recs:
        totals[(o["pid"], o["cat"])] = totals.get((o["pid"], o["cat"]), 0) + 1
    for o in recs:
        hit = keyed.get(o["cls"])
        o["canon"] = hit["cls"] if hit else None
        o["hit"] = hit
        n = o["n"]
        o["rec"] = "take" if n == "a" else None if n is None else f"{n}/{totals[(o['pid'], o['cat'])]}"
    pids = []
    for o in recs:
        if o["pid"] is not None and o["pid"] not in pids:
            pids.append(o["pid"])
    offered = set()
    for s in rows("sections"):
        if s["deleted"] is None and not s["canceled"]:
            offered.add((_clean(s["class"]), s["term"]))
    by_class = {}
    for o in recs:
        by_class.setdefault(o["canon"], []).append(o)
    matrix, overview = {}, []
    for cls, items in by_class.items():
        cells = {}
        for pid in pids:
            vals = [o["rec"] for o in items if o["pid"] == pid and o["rec"] is not None]
            cells[pid] = ", ".join(vals) if vals else None
        matrix[cls] = cells
        cats = [o["cat"] or "" for o in items]
        infos = [o["info"] or "" for o in items]
        first = min(items, key=lambda o: o["row_id"])
        program = first["hit"]["program"] if first["hit"] else None
        if any("Required" in c or "required" in c for c in cats):
            rank = 1
        elif any("Strongly" in c or "strongly" in c for c in cats):
            rank = 2
        elif any("Recommended" in i or "recommended" in i for i in infos):
            rank = 3
        else:
            rank = 5 if program == HOME else 4
        hit = first["hit"] or {}
        avail = []
        for t in TERMS:
            if (cls, t) in offered:
                avail.append("yes")
            elif program is not None and program != HOME:
                avail.append("?")
            else:
                avail.append("no")
        label = f"{cls if cls is not None else 'NA'}({hit.get('credits') if hit.get('credits') is not None else 'NA'})"
        title = hit.get("title")
        key = (rank, program != HOME, program is None, program or "", cls is None, cls or "")
        overview.append((key, (TIERS[rank], label, title, *[cells[p] for p in pids], *avail)))
    overview.sort(key=lambda x: x[0])
    return pids, matrix, [(i + 1, *row) for i, (_, row) in enumerate(overview)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_path_matrix_equals_python(spark, folder):
    pids, want, _ = _model(spark, folder)
    got_df = jobs.run_path_matrix(spark, folder)
    assert got_df.columns == ["class", *pids]
    got = {r["class"]: {p: r[p] for p in pids} for r in got_df.collect()}
    assert got == want


def test_paths_overview_equals_python(spark, folder):
    pids, _, want = _model(spark, folder)
    got_df = jobs.run_paths_overview(spark, folder)
    assert got_df.columns == ["row", "Category", "Class", "Title", *pids, *[column_name(t) for t in TERMS]]
    assert [tuple(r) for r in got_df.orderBy("row").collect()] == want


def test_fingerprint_survives_rewrite(spark, folder, tmp_path):
    original = jobs.run_table_fingerprint(spark, folder)
    copy = tmp_path / "copy"
    for table in ("classes", "instructors", "sections", "not_teaching", "paths"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df.select(*reversed(df.columns)).repartition(7).write.parquet(str(copy / f"{table}.parquet"))
    rewritten = jobs.run_table_fingerprint(spark, str(copy))
    assert sorted(tuple(r) for r in original.collect()) == sorted(tuple(r) for r in rewritten.collect())
