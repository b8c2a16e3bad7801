"""Bookings, workload, drafts, forecasts, changes and request replay against
plain Python.

Each job runs over a whole folder of tables with nulls and repeated rows, or over
small tables made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from conftest import INSTRUCTORS_DDL, NOT_TEACHING_DDL, PATHS_DDL, SECTIONS_DDL, CLASSES_DDL
from pyspark.sql import functions as F

from termgrid import jobs
from termgrid.functions import terms as T
from termgrid.plans import (
    bookings, changes, clashes, edits, forecast, paths, repairs, replay, schedule, staffing, workload,
)
from termgrid.sources import tables as TB

SEASONS = ("Spring", "Summer", "Fall")
NOBODY = {"none", "other", "postdoc", "grad"}


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    names = ("sections", "classes", "instructors", "not_teaching", "paths")
    return {n: TB.load_table(spark, os.path.join(data_dir, "odd"), n) for n in names}


def key(text):
    return None if text is None else re.sub("[ \r\n]", "", text)


def people(text):
    return [key(p) or "none" for p in (text or "").split(",")]


def live(rows):
    return [r for r in rows if r.deleted is None and not r.canceled]


def term(label):
    """(year, season) of a valid term, else None."""
    if label is None or not re.search(r"(Spring|Summer|Fall) \d{4}", label):
        return None
    return int(re.search(r"\d{4}", label)[0]), SEASONS.index(re.search("Spring|Summer|Fall", label)[0])


def catalog(classes):
    """Class, credits and inactive flag by the code or alias that names them."""
    found = {}
    rows = sorted(classes, key=lambda r: r.row_id)
    for r in rows:
        found.setdefault(key(r["class"]), (key(r["class"]), r.credits, bool(r.inactive)))
    for r in rows:
        code = key(r["class"])
        if code and re.search(r"4\d{3}/5\d{3}", code):
            found.setdefault(re.sub(r"/5\d{3}", "", code, count=1), (code, r.credits, bool(r.inactive)))
    return found


def room_number(room):
    return None if room is None else re.sub(r"\.[0-9]+\Z", "", room)


# ---------------------------------------------------------------- bookings

def minutes(text):
    m = re.match(r"(1[0-2]|0?[1-9]):([0-5]\d)([aApP])", text or "")
    return None if m is None else int(m[1]) % 12 * 60 + int(m[2]) + (720 if m[3] in "pP" else 0)


def expected_bookings(rows):
    slots = defaultdict(list)
    for r in live(rows):
        start, end = minutes(r.start_time), minutes(r.end_time)
        if r.term is None or start is None or end is None or start >= end:
            continue
        letters = re.findall("TH|[MTWRF]", (r.days or "").upper())
        days = {"MTWRF".index("R" if x == "TH" else x) + 1 for x in letters}
        room = room_number(r.room)
        found = {("instructor", p) for p in people(r.instructor_id)} - {("instructor", p) for p in NOBODY}
        if (r.building or "").strip() and (room or "").strip() and r.building != "Other":
            found.add(("room", f"{r.building} {room}"))
        for day in days:
            for kind, name in found:
                slots[kind, name, r.term, day].append((start, end))
    out = []
    for slot, spans in slots.items():
        clashing = sum(
            any(i != j and a[0] < b[1] and b[0] < a[1] for j, b in enumerate(spans)) for i, a in enumerate(spans)
        )
        if clashing:
            busy = Counter(m for a, b in spans for m in range(a, b))
            out.append((*slot, clashing, max(busy.values()), sum(n > 1 for n in busy.values())))
    return sorted(out)


def test_double_bookings_equal_all_pairs(odd):
    got = sorted(tuple(r) for r in bookings.double_bookings(odd["sections"]).collect())
    assert got == expected_bookings(odd["sections"].collect())
    assert len(got) > 100


def section(row_id, term="Fall 2025", cls="ERTH1000", who="amy", days="M", start="9:00a", end="10:00a", **rest):
    row = dict.fromkeys(["section", "subtitle", "preenrollment", "enrollment", "enrollment_cap", "building", "room",
                         "created", "updated", "deleted", "canceled", "confirmed", "notes"])
    row |= {"row_id": row_id, "term": term, "class": cls, "instructor_id": who, "days": days, "start_time": start,
            "end_time": end} | rest
    return tuple(row[c.split()[0]] for c in SECTIONS_DDL.split(", "))


def test_touching_ends_and_midnight(spark):
    rows = [
        section(1), section(2, start="10:00a", end="11:00AM"), section(3, start="12:00a", end="9:01a"),
        section(4, who="bo, bo"), section(5, who="bo", canceled=True), section(6, who="cy"), section(7, who="cy"),
        section(8, who="grad"), section(9, who="grad"), section(10, who="cy", start="13:00p"),
    ]
    got = bookings.double_bookings(spark.createDataFrame(rows, SECTIONS_DDL)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("instructor", "amy", "Fall 2025", 1, 2, 2, 1), ("instructor", "cy", "Fall 2025", 1, 2, 2, 60),
    ]


def test_double_bookings_read_sections_and_their_times_once(spark, tmp_path):
    spark.createDataFrame([section(1), section(2)], SECTIONS_DDL).write.parquet(f"{tmp_path}/sections")
    found = bookings.double_bookings(spark.read.parquet(f"{tmp_path}/sections"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Hour, minute and half of the day, for the start and the end.
    assert (plan.count("FileScan parquet"), plan.count("regexp_extract(")) == (1, 6)


def test_double_bookings_of_nested_equal_and_lone_sections(spark):
    rows = [
        section(1, start="8:00a", end="12:00p"), section(2), section(3, days="MW"), section(4, start="11:00a", end="11:30a"),
        section(5, start="12:00p", end="1:00p"), section(6, days="W", start="9:59a", end="10:30a"),
    ]
    got = bookings.double_bookings(spark.createDataFrame(rows, SECTIONS_DDL)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("instructor", "amy", "Fall 2025", 1, 4, 3, 90), ("instructor", "amy", "Fall 2025", 3, 2, 2, 1),
    ]


# ---------------------------------------------------------------- workload

def test_teaching_load_equals_plain_python(odd):
    known = catalog(odd["classes"].collect())
    load = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for r in live(odd["sections"].collect()):
        if term(r.term) is None:
            continue
        who = set(people(r.instructor_id)) - NOBODY
        code = key(r["class"])
        name, credits, _ = known.get(code, (code, 0, None)) if code is not None else (None, 0, None)
        for p in who:
            entry = load[term(r.term)[0], p]
            entry[0] += 1
            entry[1] |= {name} - {None}
            entry[2] += (r.enrollment or 0) / len(who)
            entry[3] += (r.enrollment or 0) / len(who) * (credits or 0)
    got = workload.teaching_load(odd["sections"], odd["instructors"], odd["classes"]).collect()
    assert {(r.year, r.instructor_id) for r in got} == set(load) and len(got) == len(load)
    shares = defaultdict(float)
    for r in got:
        n, names, students, hours = load[r.year, r.instructor_id]
        assert (r.sections, r.classes) == (n, len(names))
        assert (r.students, r.credit_hours) == pytest.approx((students, hours))
        shares[r.year, r.department] += r.department_share or 0
    assert all(s == pytest.approx(1) or s == 0 for s in shares.values())


# ------------------------------------------------------------------ drafts

def expected_drafts(t):
    known = catalog(t["classes"].collect())
    first = {}
    for r in sorted(t["classes"].collect(), key=lambda r: r.row_id):
        first.setdefault(key(r["class"]), r.row_id)
    rows = live(t["sections"].collect())

    def resolved(r):
        code = key(r["class"])
        return known.get(code, (None, 0, True)) if code is not None else (None, 0, True)

    planned = {(r.term, resolved(r)[0]) for r in rows}
    inactive = {key(r.instructor_id) for r in t["instructors"].collect() if r.inactive}
    last = {}
    for r in sorted(t["not_teaching"].collect(), key=lambda r: r.row_id):
        last[r.instructor_id, r.term] = r.deleted is None
    out = []
    for r in rows:
        name, _, gone = resolved(r)
        if r.term not in {f"{s} 2025" for s in SEASONS} or name is None or gone:
            continue
        target = r.term.replace("2025", "2026")
        if (target, name) in planned:
            continue
        who = [p for p in people(r.instructor_id) if p != "none" and p not in inactive and not last.get((p, target))]
        out.append((SEASONS.index(target.split()[0]), first[name], r.row_id, target, name, r.section, r.subtitle,
                    ", ".join(who) or "none", r.enrollment_cap, r.building, room_number(r.room), r.days,
                    r.start_time, r.end_time, False))
    top = max(r.row_id for r in t["sections"].collect())
    return [(top + i, *d[2:]) for i, d in enumerate(sorted(out, key=lambda d: d[:3]), 1)]


def test_drafts_equal_plain_python_and_are_appended(spark, data_dir, odd, tmp_path):
    out = str(tmp_path / "out")
    got = jobs.run_draft_next_year(spark, os.path.join(data_dir, "odd"), output_dir=out)
    assert sorted(tuple(r) for r in got.collect()) == expected_drafts(odd)
    table = spark.read.parquet(f"{out}/sections")
    assert table.count() == odd["sections"].count() + got.count()
    assert table.exceptAll(odd["sections"]).count() == got.count()


def test_appended_ids_are_kept_continued_or_refused(spark):
    table = spark.createDataFrame([(7, "x")], "row_id long, name string")
    rows = spark.createDataFrame([(None, "b"), (None, "a")], "row_id long, name string")
    assert sorted(tuple(r) for r in edits.assign_append_ids(table, rows, ["name"]).select("row_id", "name").collect()) == [
        (8, "a"), (9, "b"),
    ]
    kept = spark.createDataFrame([(30, "a"), (20, "b")], "row_id long, name string")
    assert sorted(r.row_id for r in edits.assign_append_ids(table, kept, ["name"]).collect()) == [20, 30]
    with pytest.raises(edits.AppendError):
        edits.assign_append_ids(table, rows.unionByName(kept), ["name"])


# ---------------------------------------------------------------- forecast

def test_forecast_error_and_independence_of_later_enrollment(odd):
    sections = odd["sections"]
    got = forecast.enrollment_forecast(sections, "Fall 2025")
    error = forecast.forecast_error(sections, got, "Fall 2025").first()
    assert error.sections >= 200 and error.error <= 0.6 * error.mean_error
    expected = {r.row_id: r.expected for r in got.collect()}
    wanted = [r.row_id for r in live(sections.collect()) if (term(r.term) or (0, 0)) >= (2025, 2)]
    assert sorted(expected) == sorted(wanted)
    assert all(0 <= e < 1e6 for e in expected.values())
    later = T.term_ord("term") >= T.parse_term("Fall 2025")
    moved = sections.withColumn("enrollment", F.when(later, 9999).otherwise(F.col("enrollment")))
    again = {r.row_id: r.expected for r in forecast.enrollment_forecast(moved, "Fall 2025").collect()}
    assert again == pytest.approx(expected)


def test_forecast_without_a_past_or_with_unknown_fields(spark):
    planned = [section(1), section(2, cls=None, enrollment_cap=50, preenrollment=2**31 - 1)]
    none = forecast.enrollment_forecast(spark.createDataFrame(planned, SECTIONS_DDL), "Fall 2025").collect()
    assert sorted(r.expected for r in none) == [0, 0]
    past = [section(i, term="Fall 2024", enrollment=20) for i in range(3, 9)]
    some = forecast.enrollment_forecast(spark.createDataFrame(planned + past, SECTIONS_DDL), "Fall 2025").collect()
    assert [r.expected for r in some] == pytest.approx([20, 20], rel=0.01)


# ----------------------------------------------------------------- changes

def test_schedule_changes_laws(odd):
    four = [odd[n] for n in ("sections", "not_teaching", "instructors", "classes")]
    since, until = dt.datetime(2025, 1, 15), dt.datetime(2025, 4, 1)
    opts = schedule.MatrixOptions(terms=tuple(T.default_terms(until)), as_of=until)
    assert opts.terms == ("Spring 2025", "Fall 2025", "Spring 2026", "Fall 2026", "Spring 2027")
    assert changes.schedule_changes(*four, until, until, opts).count() == 0

    def cells(date):
        known = [changes.as_known(t, date) for t in four[:2]]
        rows = schedule.schedule_cells(*known, *four[2:], opts).collect()
        return {tuple(r[:6]): (r.value, r.source) for r in rows}

    old, new = cells(since), cells(until)
    want = {}
    for k in old.keys() | new.keys():
        a, b = old.get(k), new.get(k)
        kind = "changed" if a and b else "added" if b else "dropped"
        if (a and a[0]) != (b and b[0]) and (kind == "changed" or (a or b)[1] == "section"):
            want[k] = (kind, a and a[0], b and b[0])
    got = {tuple(r[:6]): tuple(r[6:]) for r in changes.schedule_changes(*four, since, until, opts).collect()}
    assert got == want and len({v[0] for v in got.values()}) > 1
    turned = {tuple(r[:6]): tuple(r[6:]) for r in changes.schedule_changes(*four, until, since, opts).collect()}
    assert {k: (b, a) for k, (_, a, b) in turned.items()} == {k: (a, b) for k, (_, a, b) in want.items()}


# ------------------------------------------------------------------- paths

def test_path_feasibility_counts_classes_by_term(spark):
    classes = spark.createDataFrame(
        [(1, "A 1", "a", 3, None, None), (2, "B2", "b", 3, None, None), (3, "C4700/5700", "c", 3, None, None)],
        CLASSES_DDL,
    )
    outline = [
        ("P", "core", "all", "A1"), (None, None, None, "C4700"), (None, None, None, "C4700/5700"),
        (None, "extra", "2", "A1"), (None, None, None, "B2"), (None, None, None, "Zz"),
        (None, "open", None, "Zz"), (None, None, None, None), ("Q", "never", "10", "Zz"), ("R", "later", "1", "B2"),
    ]
    rows = [(i, p, p, None, c, None, n, cls, None) for i, (p, c, n, cls) in enumerate(outline, 1)]
    offers = [
        section(1, term="Fall 2025", cls="A1"), section(2, term="Spring 2026", cls="C4700/5700"),
        section(3, term="Fall 2026", cls="B2"), section(4, term="Fall 2025", cls="B2", canceled=True),
        section(5, term="Fall 2025", cls="Zz"),
    ]
    got = paths.path_feasibility(
        spark.createDataFrame(rows, PATHS_DDL), classes, spark.createDataFrame(offers, SECTIONS_DDL),
        ["Fall 2025", "Spring 2026", "Fall 2026"],
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("P", "core", 2, 2, 2, [], "Spring 2026", "Fall 2026"),
        ("P", "extra", 3, 2, 2, ["Zz"], "Fall 2026", "Fall 2026"),
        ("P", "open", 1, 0, 0, ["Zz"], "Fall 2025", "Fall 2026"),
        ("Q", "never", 1, 1, 0, ["Zz"], None, None),
        ("R", "later", 1, 1, 1, [], "Fall 2026", "Fall 2026"),
    ]


def test_long_overview_spreads_to_the_wide_one(odd):
    three = [odd[n] for n in ("paths", "classes", "sections")]
    wide = paths.paths_overview(*three)
    ids = [c for c in wide.columns if c not in ("row", "Category", "Class", "Title") and "_20" not in c]
    want = {(r.row, p): r[p] for r in wide.collect() for p in ids if r[p] is not None}
    rows = paths.paths_overview_long(*three).collect()
    assert {(r.row, r.path_id): r.recommendation for r in rows if r.recommendation and r.path_id} == want
    assert len({(r.row, r.path_rank) for r in rows}) == len(rows)


def test_class_without_code_meets_offerings_without_code(spark):
    classes = spark.createDataFrame([(1, None, "x", None, None, None), (2, "ERTH1", None, 3, None, None)], CLASSES_DDL)
    offers = spark.createDataFrame([section(1, cls=None)], SECTIONS_DDL)
    outline = [(1, "P", "p", None, "core", None, "all", "ERTH1", None), (2, None, None, None, None, None, None, "Zz", None)]
    outline = spark.createDataFrame(outline, PATHS_DDL)
    got = paths.class_availability(classes, offers, ["Fall 2025"]).collect()
    assert {r.class_row_id: r.fall_2025 for r in got} == {1: "yes", 2: "no"}
    for report in (paths.paths_overview, paths.path_detail):
        rows = {r.Class: r for r in report(outline, classes, offers, terms=["Fall 2025"]).collect()}
        assert (rows["ERTH1(3)"].Title, rows["ERTH1(3)"].fall_2025) == (None, "no")
        assert rows["NA(NA)"].fall_2025 == "yes"


def meeting(r):
    """(weekdays, start, end) of a section, or None."""
    start, end = minutes(r.start_time), minutes(r.end_time)
    days = {"R" if x == "TH" else x for x in re.findall("TH|[MTWRF]", (r.days or "").upper())}
    return None if start is None or end is None or start >= end or not days else (days, start, end)


def meet(a, b):
    return bool(a and b and a[0] & b[0] and a[1] < b[2] and b[1] < a[2])


def test_path_clashes_equal_all_pairs_of_sections(odd):
    terms = ["Fall 2025", "Spring 2026"]
    offers, listed = defaultdict(list), defaultdict(set)
    for r in live(odd["sections"].collect()):
        offers[r.term, key(r["class"])].append(meeting(r))
    for r in paths.resolve_path_classes(odd["paths"], odd["classes"]).collect():
        listed[r.path_id] |= {r["class"]} - {None}
    want = {}
    for path, names in listed.items():
        for t in terms:
            for a in names:
                for b in names:
                    if a < b and offers.get((t, a)) and offers.get((t, b)):
                        met = [meet(x, y) for x in offers[t, a] for y in offers[t, b]]
                        want[path, t, a, b] = (len(met), met.count(False))
    got = clashes.path_clashes(odd["paths"], odd["classes"], odd["sections"], terms).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)
    assert any(possible < choices for choices, possible in want.values())


# ---------------------------------------------------------------- staffing

def test_staffing_equals_plain_python(odd):
    known = {code: name for code, (name, *_) in catalog(odd["classes"].collect()).items()}
    rows = [r for r in live(odd["sections"].collect()) if term(r.term)]
    now, taught, busy = (2025, 2), defaultdict(list), defaultdict(list)
    for r in rows:
        name = known.get(key(r["class"]), key(r["class"]))
        for p in set(people(r.instructor_id)) - NOBODY:
            if term(r.term) <= now:
                taught[name, p].append(term(r.term))
            busy[r.term, p].append(meeting(r))
    inactive, last = {}, {}
    for r in odd["instructors"].collect():
        inactive[key(r.instructor_id)] = inactive.get(key(r.instructor_id)) or bool(r.inactive)
    for r in sorted(odd["not_teaching"].collect(), key=lambda r: r.row_id):
        last[r.instructor_id, r.term] = r.deleted is None
    by_class = defaultdict(list)
    for (name, p), terms in taught.items():
        if inactive.get(p) is False:
            by_class[name].append((-len(terms), [-x for x in max(terms)], p))
    want = set()
    for r in rows:
        if term(r.term) <= now or set(people(r.instructor_id)) != {"none"} or r["class"] is None:
            continue
        name, rank = known.get(key(r["class"]), key(r["class"])), 0
        for times, latest, p in sorted(by_class[name]):
            if rank < 3 and not last.get((p, r.term)) and not any(meet(meeting(r), m) for m in busy[r.term, p]):
                rank += 1
                want.add((r.row_id, rank, r.term, name, p, -times, f"{SEASONS[-latest[1]]} {-latest[0]}"))
    got = staffing.staff_open_sections(
        odd["sections"], odd["classes"], odd["instructors"], odd["not_teaching"], "Fall 2025"
    ).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


# ----------------------------------------------------------------- repairs

def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repairs_never_send_all_shortened_values_to_every_executor(odd):
    found = repairs.suggest_repairs(*[odd[n] for n in ("not_teaching", "sections", "instructors", "classes")])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[check#\d+, part#\d+\]", plan)


# ------------------------------------------------------------------ replay

ABSENCES = "request_id long, requested_at timestamp, instructor_id string, term string, reason string"
CLASSES = (
    "request_id long, requested_at timestamp, instructor_id string, co_instructors array<string>, term string, "
    "class string, subtitle string, section string, max_students string, room_id string, timeslot string, notes string"
)
REMOVALS = "request_id long, requested_at timestamp, kind string, class string, instructor_id string, term string"


def replayed(not_teaching, sections, absences, classes, removals):
    """The same replay, one request at a time."""
    absent = [[r[0], r[2], r[1], r[5]] for r in not_teaching]
    taught = [[r[0], r[2], r[5], r[1], r[16], r[17]] for r in sections]
    requests = [(r[1], 0, r[0], r) for r in absences] + [(r[1], 1, r[0], r) for r in classes]
    requests += [(r[1], 2, r[0], r) for r in removals]
    out = {}
    for at, turn, rid, r in sorted(requests, key=lambda x: x[:3]):
        local = at.replace(tzinfo=dt.UTC).astimezone(ZoneInfo("America/Denver"))
        now = (local.year, 0 if local.month < 5 else 1 if local.month < 8 else 2)
        label = r[3] if turn == 0 else r[4]
        if turn < 2:
            needed = {"missing_instructor": r[2], "missing_term": label}
            needed |= {"missing_reason": r[4]} if turn == 0 else {"missing_class": r[5]}
            errors = [k for k, v in needed.items() if not v]
            if label and (term(label) is None or term(label) <= now):
                errors.append("term_not_future")
            out["absence" if turn == 0 else "class", rid] = ("rejected" if errors else "applied", errors, int(not errors))
            if not errors and turn == 0:
                absent.append([max([a[0] for a in absent] + [0]) + 1, r[2], label, None])
            if not errors and turn == 1:
                who = ", ".join([r[2], *[c for c in r[3] or [] if c is not None]])
                taught.append([max([t[0] for t in taught] + [0]) + 1, r[5], who, label, None, None])
            continue
        hits = []
        if r[2] == "absence":
            same = [a for a in absent if None not in (r[4], r[5]) and (a[1], a[2]) == (r[4], r[5])]
            hits = [a for a in [max(same, default=None)] if a and a[3] is None]
            for a in hits:
                a[3] = local.replace(tzinfo=None)
        if r[2] == "section" and None not in r[3:]:
            hits = [t for t in taught if t[4] is None and not t[5] and (key(t[1]), t[3]) == (r[3], r[5]) and r[4] in people(t[2])]
            for t in hits:
                t[4] = local.replace(tzinfo=None)
        out[f"remove_{r[2]}", rid] = ("applied" if hits else "no_target", [], len(hits))
    return out, {a[0]: a[3] for a in absent}, {t[0]: t[4] for t in taught}


def at(day, hour=12):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def test_replay_equals_one_request_at_a_time(spark):
    import random

    rng = random.Random(8)
    who, when = ["amy", "bo", "cy", None], ["Fall 2025", "Summer 2025", "Fall 2026", "Autumn", None]
    deleted = dt.datetime(2024, 5, 5)
    not_teaching = [(i, rng.choice(when), rng.choice(who), "leave", None, rng.choice([None, None, deleted])) for i in range(1, 12)]
    names = ["amy", "amy, bo", " bo,cy", "cy", None]
    sections = [
        section(i, term=rng.choice(when), cls=rng.choice(["A1", "A 1", "B2", None]), who=rng.choice(names),
                canceled=rng.choice([None, None, True]), deleted=rng.choice([None, None, deleted]))
        for i in range(1, 40)
    ]
    absences = [(i, at(rng.randrange(0, 250, 10)), rng.choice([*who, ""]), rng.choice(when), rng.choice(["leave", None]))
                for i in range(1, 60)]
    classes = [
        (i, at(rng.randrange(0, 250, 10)), rng.choice(["amy", "bo", None]), rng.choice([None, [], ["cy", None]]),
         rng.choice(when), rng.choice(["A1", "B2", "B2", None]), None, None, None, None, None, None)
        for i in range(1, 60)
    ]
    removals = [
        (i, at(rng.randrange(0, 250, 10)), rng.choice(["absence", "section", "section", "room"]),
         rng.choice(["A1", "B2"]), rng.choice(who), rng.choice(when[:3]))
        for i in range(1, 120)
    ]
    got = replay.replay_requests(
        spark.createDataFrame(not_teaching, NOT_TEACHING_DDL), spark.createDataFrame(sections, SECTIONS_DDL),
        spark.createDataFrame(absences, ABSENCES), spark.createDataFrame(classes, CLASSES),
        spark.createDataFrame(removals, REMOVALS),
    )
    outcomes, absent, taught = replayed(not_teaching, sections, absences, classes, removals)
    assert {(r.kind, r.request_id): (r.outcome, r.errors, r.rows) for r in got.outcomes.collect()} == outcomes
    assert {r.row_id: r.deleted for r in got.not_teaching.collect()} == absent
    assert {r.row_id: r.deleted for r in got.sections.collect()} == taught
    added = {r[0] for r in sections} ^ taught.keys()
    assert any(taught[i] for i in added) and Counter(o[0] for o in outcomes.values())["applied"] > 40
