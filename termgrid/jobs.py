"""Runnable jobs: each reads a source folder of Parquet tables and returns a
DataFrame.

Every function takes ``(spark, source_dir)`` plus optional parameters whose
defaults are the department's standard report settings (current date
2025-10-01, home program and department ERTH, home building BESC, local zone
America/Denver).  The date decides which terms a report shows, from the current
one to two years later without summers, unless ``terms`` names them, and which
requests come too late.  Jobs that
produce a table of record (reports, new versions of a source table,
quarantined requests) write it to ``output_dir``, by default a new folder
under the session's checkpoint directory, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions import terms as TM
from termgrid.functions import text as X
from termgrid.plans import audit as A
from termgrid.plans import bookings as B
from termgrid.plans import changes as C
from termgrid.plans import clashes as CL
from termgrid.plans import drafts as D
from termgrid.plans import edits as E
from termgrid.plans import forecast as FC
from termgrid.plans import paths as P
from termgrid.plans import repairs as RE
from termgrid.plans import replay as RP
from termgrid.plans import schedule as S
from termgrid.plans import sections as SEC
from termgrid.plans import staffing as ST
from termgrid.plans import terms as TJ
from termgrid.plans import workload as W
from termgrid.session import new_output_dir
from termgrid.sources import fingerprint as FP
from termgrid.sources import sinks
from termgrid.sources import tables as TB

AS_OF = dt.date(2025, 10, 1)
# The two dates whose reports are compared by default.
CHANGES_SINCE, CHANGES_UNTIL = dt.datetime(2025, 1, 15), dt.datetime(2025, 4, 1)


def _load(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [TB.load_table(spark, source_dir, n) for n in names]


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir or new_output_dir(spark, job)


def _opts(terms: Sequence[str] | None, as_of: dt.date, **kw) -> S.MatrixOptions:
    """Report options; without ``terms``, those that the date calls for."""
    return S.MatrixOptions(terms=tuple(terms or TM.default_terms(as_of)), as_of=as_of, **kw)


# ---------------------------------------------------------- schedule jobs

def run_schedule_matrix(
    spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None, as_of: dt.date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """The schedule report; also writes the integrity audit beside it."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    out = _out(spark, "schedule_matrix", output_dir)
    sinks.write_table(A.integrity_audit(not_teaching, sections, instructors, classes), f"{out}/audit")
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, _opts(terms, as_of))
    return sinks.publish(spark, matrix, f"{out}/report")


def run_instructor_matrix(
    spark: SparkSession, source_dir: str, instructor_id: str | None = None, terms: Sequence[str] | None = None,
    as_of: dt.date = AS_OF, output_dir: str | None = None,
) -> DataFrame:
    """The schedule report focused on one instructor (default: the first
    active home-department instructor)."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    focus = instructor_id if instructor_id is not None else S.first_active_instructor(instructors)
    opts = _opts(terms, as_of, focus_instructor=focus)
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, opts)
    return sinks.publish(spark, matrix, f"{_out(spark, 'instructor_matrix', output_dir)}/report")


def run_schedule_matrix_with_sections(
    spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None, as_of: dt.date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """The schedule report with section numbers shown and canceled sections
    included: a canceled section shows as 'canceled' and counts as teaching."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    opts = _opts(terms, as_of, include_section=True, include_canceled=True)
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, opts)
    return sinks.publish(spark, matrix, f"{_out(spark, 'schedule_matrix_with_sections', output_dir)}/report")


def run_schedule_matrix_all_terms(
    spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, years_ahead: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """The schedule report over the whole term spine, summers included."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    labels = S.term_spine_labels(sections, as_of, years_ahead)
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, _opts(labels, as_of))
    return sinks.publish(spark, matrix, f"{_out(spark, 'schedule_matrix_all_terms', output_dir)}/report")


def run_schedule_cells(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Long form of the schedule report: one filled cell per group, catalog row, instructor row and
    term, with its source."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    return S.schedule_cells(sections, not_teaching, instructors, classes, _opts(terms, as_of))


def run_instructor_term_status(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                               as_of: dt.date = AS_OF) -> DataFrame:
    """Per report instructor and selected term: whether they teach, and the value that fills their empty cells."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    return S.instructor_term_status(sections, not_teaching, instructors, classes, _opts(terms, as_of))


def run_escape_markup(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """The schedule report made safe for markup (escaped text, kept italic/underline tags, <br> line breaks)."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, _opts(terms, as_of))
    return S.escape_matrix(matrix)


def run_classify_cells(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Each report cell classed as offered, not offered, absent or unknown."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    cells = S.schedule_cells(sections, not_teaching, instructors, classes, _opts(terms, as_of))
    return S.classify_cells(cells, S.absence_reasons(not_teaching))


def run_editable_cells(spark: SparkSession, source_dir: str, actor: str | None = None,
                       terms: Sequence[str] | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The edits an acting instructor (default: the first active home-department instructor) may make on each cell."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    who = actor if actor is not None else S.first_active_instructor(instructors)
    opts = _opts(terms, as_of)
    cells = S.schedule_cells(sections, not_teaching, instructors, classes, opts)
    return S.editable_cells(cells, S.absence_reasons(not_teaching), who, opts)


def run_class_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean catalog with typed credits, resolved flags, catalog rank and the two placeholder classes."""
    (classes,) = _load(spark, source_dir, "classes")
    return S.class_catalog(classes)


def run_instructor_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instructors with cleaned ids, resolved inactive flag and display name."""
    (instructors,) = _load(spark, source_dir, "instructors")
    return S.instructor_roster(instructors)


def run_instructor_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display order of instructor labels, placeholder people last."""
    (instructors,) = _load(spark, source_dir, "instructors")
    return S.instructor_order(instructors)


def run_active_roster(spark: SparkSession, source_dir: str, department: str = S.HOME_DEPARTMENT) -> DataFrame:
    """Active instructors of one department, ranked by name, for choosing an instructor."""
    (instructors,) = _load(spark, source_dir, "instructors")
    return S.active_roster(instructors, department)


def run_section_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sections split into one row per assigned instructor, keys cleaned, flags resolved."""
    (sections,) = _load(spark, source_dir, "sections")
    return S.section_assignments(sections)


def run_latest_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current absence per instructor and term; a tombstoned last row hides older ones."""
    (not_teaching,) = _load(spark, source_dir, "not_teaching")
    return S.latest_absences(not_teaching)


def run_absence_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct current absence reasons in first-seen order (the reasons reports recognize)."""
    (not_teaching,) = _load(spark, source_dir, "not_teaching")
    return S.absence_reasons(not_teaching)


def run_attach_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned sections with instructor labels and class details; unknown keys kept."""
    sections, instructors, classes = _load(spark, source_dir, "sections", "instructors", "classes")
    return S.attach_dimensions(sections, instructors, classes)


def run_inactive_grid(
    spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Every inactive instructor paired with every selected term."""
    (instructors,) = _load(spark, source_dir, "instructors")
    return S.inactive_grid(instructors, terms or TM.default_terms(as_of))


def run_cell_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each assigned section contributes to a report cell ('canceled' or its section text)."""
    (sections,) = _load(spark, source_dir, "sections")
    assigned = S.section_assignments(sections)
    return X.with_section_text(assigned, "status", include_section=False, canceled_status=True).select(
        "row_id", "member", "instructor_id", "status"
    )


def run_describe_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display text of every live section with all four parts shown."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.describe_sections(sections)


# ----------------------------------------------------------- section jobs

def run_clean_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and instructor codes without spaces and line breaks; rooms without a decimal tail."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.clean_keys(sections)


def run_fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Section rows with defaults: false flags, 'none' instructors, '?' for blank display fields."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.fill_defaults(sections)


def run_live_rows(spark: SparkSession, source_dir: str, include_canceled: bool = False) -> DataFrame:
    """Ids and terms of sections that are not tombstoned (and not canceled unless asked)."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.live_rows(sections, include_canceled).select("row_id", "term")


def run_live_offerings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live, uncanceled sections for path reports, one row per section."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.live_offerings(sections)


def run_classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Program, course number and upper-division flag of each catalog code."""
    (classes,) = _load(spark, source_dir, "classes")
    return SEC.classify_codes(classes)


def run_search_rows(spark: SparkSession, source_dir: str, text: str = "hybrid 2024",
                    column_filters: dict[str, str] | None = None) -> DataFrame:
    """Ids of sections matching a free-text search and column filters, case-blind."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.search_sections(sections, text, column_filters)


def run_page_rows(spark: SparkSession, source_dir: str, start: int = 1000, length: int = 50) -> DataFrame:
    """One ordered page of live sections for browsing."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.page_schedule(sections, start, length)


def run_with_row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sections numbered 1..n by class, term order and row id, over the whole table."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.number_rows(sections)


def run_room_catalog(spark: SparkSession, source_dir: str, building: str = SEC.HOME_BUILDING) -> DataFrame:
    """Sorted rooms of one building as '<BUILDING> <room>' labels."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.room_catalog(sections, building)


def run_timeslot_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teaching time slots seen in the schedule, ordered by day pattern and start time."""
    (sections,) = _load(spark, source_dir, "sections")
    return SEC.timeslot_catalog(sections)


# -------------------------------------------------------------- term jobs

def run_parse_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, year, season and ordinal of each section's term label."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.parse_terms(sections)


def run_assign_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The term each section's creation time falls in, with and without summers."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.assign_terms(sections, "created")


def run_shift_terms(spark: SparkSession, source_dir: str, years: int = 2, season: str = "Fall") -> DataFrame:
    """Each distinct section term moved by whole years, keeping or replacing the season."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.shift_terms(sections, years, season)


def run_compare_terms(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Signed distance from each section's term to the current term, with before/after flags."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.compare_terms(sections, TM.current_term(as_of))


def run_term_spine(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, years_ahead: int = 5) -> DataFrame:
    """Every term from the first sheet row's term to the current season some years ahead."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.term_spine(TJ.first_row_term(sections), as_of, years_ahead, spark=spark)


def run_classify_terms(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each distinct valid section term labelled Past, Current or Future."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.classify_terms(sections, as_of)


def run_filter_terms(spark: SparkSession, source_dir: str, start: str | None = "Spring 2024",
                     end: str | None = "Fall 2025", inclusive: bool = True, strict: bool = False) -> DataFrame:
    """Live sections whose term lies in a range (strict mode fails on malformed terms)."""
    (sections,) = _load(spark, source_dir, "sections")
    live = sections.where(F.col("deleted").isNull())
    return TJ.filter_terms(live, start, end, inclusive, strict).select("row_id", "term", "term_ord")


def run_drop_summers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sections outside summer terms."""
    (sections,) = _load(spark, source_dir, "sections")
    return TJ.drop_summers(sections.where(F.col("deleted").isNull())).select("row_id", "term")


def run_stamp_local_time(spark: SparkSession, source_dir: str, zone: str = TJ.LOCAL_ZONE) -> DataFrame:
    """Each absence request's time as wall-clock time of a named zone."""
    (requests,) = _load(spark, source_dir, "absence_requests")
    return requests.select(
        "request_id", "requested_at", TJ.stamp_local_time(F.col("requested_at"), zone).alias("local_time")
    )


# -------------------------------------------------------------- path jobs

def run_path_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog keyed for path lookups, with cross-listed alias keys and course levels."""
    (classes,) = _load(spark, source_dir, "classes")
    return P.path_catalog(classes)


def run_path_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The degree-path outline flattened to one complete row per recommended class."""
    (paths,) = _load(spark, source_dir, "paths")
    return P.path_recommendations(paths).select(
        "row_id", "path_id", "path", "url", "path_w_id", "category", "category_info", "category_description",
        "rec_min", "n", "class", "reason",
    )


def run_label_requirements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each path category's minimum text as a digit or code and a readable label."""
    (paths,) = _load(spark, source_dir, "paths")
    return P.label_requirements(paths)


def run_resolve_path_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each path recommendation matched to its canonical catalog class through alias keys."""
    paths, classes = _load(spark, source_dir, "paths", "classes")
    return P.resolve_path_classes(paths, classes).select(
        "row_id", "path_id", "category", "path_class", "class", "title", "credits", "program", "upper_division"
    )


def run_group_quota(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per path row, the recommendation shown: 'take' or n out of the category's row count."""
    paths, classes = _load(spark, source_dir, "paths", "classes")
    return P.group_quota(paths, classes)


def run_group_tier(spark: SparkSession, source_dir: str, home: str = P.HOME_PROGRAM) -> DataFrame:
    """The highest tier each class on any path reaches."""
    paths, classes = _load(spark, source_dir, "paths", "classes")
    return P.group_tier(paths, classes, home)


def run_remaining_electives(spark: SparkSession, source_dir: str, path_id: str | None = None,
                            home: str = P.HOME_PROGRAM) -> DataFrame:
    """Upper-division classes a path (default: the first) does not list, home program first."""
    paths, classes = _load(spark, source_dir, "paths", "classes")
    return P.remaining_electives(paths, classes, path_id, home)


def run_path_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-by-path matrix of recommendations, one column per path in first-appearance order."""
    paths, classes = _load(spark, source_dir, "paths", "classes")
    return P.path_matrix(paths, classes)


def run_path_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path labels in first-seen order, with 'ALL' first, for choosing a path."""
    (paths,) = _load(spark, source_dir, "paths")
    return P.path_list(paths)


def run_class_availability(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                           home: str = P.HOME_PROGRAM, as_of: dt.date = AS_OF) -> DataFrame:
    """For each catalog class, whether it is offered in each selected term."""
    classes, sections = _load(spark, source_dir, "classes", "sections")
    return P.class_availability(classes, sections, terms or TM.default_terms(as_of), home)


def run_offering_history(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                         years_ahead: int = 5) -> DataFrame:
    """Class-by-term offering grid over the whole term spine."""
    classes, sections = _load(spark, source_dir, "classes", "sections")
    labels = S.term_spine_labels(sections, as_of, years_ahead)
    return P.offering_history(classes, sections, labels)


def run_paths_overview(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                       home: str = P.HOME_PROGRAM, output_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Every class on any path with tier, per-path recommendation and availability; writes the report."""
    paths, classes, sections = _load(spark, source_dir, "paths", "classes", "sections")
    report = P.paths_overview(paths, classes, sections, terms or TM.default_terms(as_of), home)
    return sinks.publish(spark, report, f"{_out(spark, 'paths_overview', output_dir)}/report")


def run_path_detail(spark: SparkSession, source_dir: str, path_id: str | None = None,
                    terms: Sequence[str] | None = None, home: str = P.HOME_PROGRAM,
                    output_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """One path's classes by category, then the remaining electives, with availability; writes the report."""
    paths, classes, sections = _load(spark, source_dir, "paths", "classes", "sections")
    report = P.path_detail(paths, classes, sections, path_id, terms or TM.default_terms(as_of), home)
    return sinks.publish(spark, report, f"{_out(spark, 'path_detail', output_dir)}/report")


def run_paths_overview_long(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                            home: str = P.HOME_PROGRAM, output_dir: str | None = None,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """The paths overview with one row per class and path that lists it; writes the report."""
    paths, classes, sections = _load(spark, source_dir, "paths", "classes", "sections")
    report = P.paths_overview_long(paths, classes, sections, terms or TM.default_terms(as_of), home)
    return sinks.publish(spark, report, f"{_out(spark, 'paths_overview_long', output_dir)}/report")


def run_path_feasibility(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each path category's quota can be met from the classes offered, and by which term."""
    paths, classes, sections = _load(spark, source_dir, "paths", "classes", "sections")
    return P.path_feasibility(paths, classes, sections, terms or TM.default_terms(as_of))


def run_path_clashes(spark: SparkSession, source_dir: str, terms: Sequence[str] | None = None,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """In how many ways two classes of a path can be taken in the same term without a time clash."""
    paths, classes, sections = _load(spark, source_dir, "paths", "classes", "sections")
    return CL.path_clashes(paths, classes, sections, terms or TM.default_terms(as_of))


# ---------------------------------------------------------- planning jobs

def run_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms and instructors with two or more sections at the same time, per term and weekday."""
    (sections,) = _load(spark, source_dir, "sections")
    return B.double_bookings(sections)


def run_teaching_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sections, students and credit hours per year and instructor, with the share in the department's total."""
    sections, instructors, classes = _load(spark, source_dir, "sections", "instructors", "classes")
    return W.teaching_load(sections, instructors, classes)


def run_draft_next_year(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """This year's sections carried forward for every class with nothing planned
    yet; writes the new sections table (old rows plus drafts)."""
    sections, classes, instructors, not_teaching = _load(
        spark, source_dir, "sections", "classes", "instructors", "not_teaching"
    )
    out = _out(spark, "draft_next_year", output_dir)
    carried = D.draft_next_year(sections, classes, instructors, not_teaching, as_of.year)
    carried = sinks.publish(spark, carried, f"{out}/carried")
    numbered = E.assign_append_ids(sections, carried, D.DRAFT_ORDER)
    drafts = sinks.publish(spark, numbered.select(*carried.columns).drop("_term_ord", "_class_first"), f"{out}/drafts")
    sinks.write_table(sections.unionByName(E.as_table_rows(drafts, "sections")), f"{out}/sections")
    return drafts


def run_enrollment_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Expected enrollment of each section from the current term on; writes its
    error in the current term beside it."""
    (sections,) = _load(spark, source_dir, "sections")
    current = TM.current_term(as_of)
    out = _out(spark, "enrollment_forecast", output_dir)
    forecast = sinks.publish(spark, FC.enrollment_forecast(sections, current), f"{out}/forecast")
    sinks.write_table(FC.forecast_error(sections, forecast, current), f"{out}/error")
    return forecast


def run_staff_open_sections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Up to three instructors for each planned section without one; writes the
    proposals, and the sections for which nobody was found."""
    sections, classes, instructors, not_teaching = _load(
        spark, source_dir, "sections", "classes", "instructors", "not_teaching"
    )
    current, out = TM.current_term(as_of), _out(spark, "staff_open_sections", output_dir)
    proposals = ST.staff_open_sections(sections, classes, instructors, not_teaching, current)
    proposals = sinks.publish(spark, proposals, f"{out}/proposals")
    unstaffed = ST.open_sections(sections, classes, current).join(proposals, "row_id", "left_anti")
    sinks.write_table(unstaffed.select("row_id", "term", "class"), f"{out}/without_candidate")
    return proposals


def run_schedule_changes(
    spark: SparkSession, source_dir: str, since: dt.datetime = CHANGES_SINCE, until: dt.datetime = CHANGES_UNTIL,
    output_dir: str | None = None,
) -> DataFrame:
    """Cells of the schedule report that differ between two dates, over the terms
    that the later date calls for; writes the list."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    changes = C.schedule_changes(sections, not_teaching, instructors, classes, since, until, _opts(None, until))
    return sinks.publish(spark, changes, f"{_out(spark, 'schedule_changes', output_dir)}/changes")


# ------------------------------------------------------------- audit jobs

def run_integrity_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Orphaned keys and malformed terms among live absences and sections; writes the audit."""
    not_teaching, sections, instructors, classes = _load(
        spark, source_dir, "not_teaching", "sections", "instructors", "classes"
    )
    audit = A.integrity_audit(not_teaching, sections, instructors, classes)
    return sinks.publish(spark, audit, f"{_out(spark, 'integrity_audit', output_dir)}/audit")


def run_suggest_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid values nearest to each unknown key and malformed term of the audit."""
    return RE.suggest_repairs(*_load(spark, source_dir, "not_teaching", "sections", "instructors", "classes"))


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog and instructor keys that occur on more than one row."""
    classes, instructors = _load(spark, source_dir, "classes", "instructors")
    return A.duplicate_keys(classes, instructors)


# ------------------------------------------------------------ source jobs

def run_typed_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed catalog; loads all nine tables (failing on a missing table or
    column) and writes the load report beside it."""
    names = TB.SHEET_TABLES + TB.REQUEST_TABLES
    loaded = {n: TB.load_table(spark, source_dir, n) for n in names}
    out = _out(spark, "typed_load", output_dir)
    sinks.write_table(_load_report(spark, source_dir, names), f"{out}/load_report")
    return loaded["classes"]


def _load_report(spark: SparkSession, source_dir: str, names: Sequence[str]) -> DataFrame:
    report = None
    for n in names:
        # A missing table is reported, not raised.
        raw = TB.read_if_there(spark, TB.table_path(source_dir, n))
        one = TB.load_report_for(spark, raw, n)
        report = one if report is None else report.unionByName(one)
    return report


def run_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared column of every table: present, declared type and conversion failures."""
    return _load_report(spark, source_dir, TB.SHEET_TABLES + TB.REQUEST_TABLES)


def run_table_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-sensitive content fingerprint per sheet table, to tell whether a reload changed anything.

    Covers every stored column as it is stored, before any conversion."""
    return FP.fingerprints({n: TB.read_raw(spark, TB.table_path(source_dir, n)) for n in TB.SHEET_TABLES})


# ------------------------------------------------------------- edit jobs

def run_validate_requests(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every error of every absence and class request, and whether it is valid."""
    absence_requests, class_requests = _load(spark, source_dir, "absence_requests", "class_requests")
    return E.validate_requests(absence_requests, class_requests, TM.current_term(as_of))


def run_normalize_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class requests turned into schedule field values."""
    (class_requests,) = _load(spark, source_dir, "class_requests")
    return E.normalize_requests(class_requests)


def run_add_absences(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Appended absence rows; writes the new not_teaching table (old rows
    plus appended rows) and the quarantined requests."""
    not_teaching, requests = _load(spark, source_dir, "not_teaching", "absence_requests")
    result = E.add_absences(not_teaching, requests, TM.current_term(as_of))
    out = _out(spark, "add_absences", output_dir)
    appended = sinks.publish(spark, result.appended, f"{out}/appended")
    sinks.write_table(result.rejected, f"{out}/quarantine")
    sinks.write_table(not_teaching.unionByName(appended), f"{out}/not_teaching")
    return appended


def run_add_sections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Appended section rows; writes the new sections table and the
    quarantined requests."""
    sections, requests = _load(spark, source_dir, "sections", "class_requests")
    result = E.add_sections(sections, requests, TM.current_term(as_of))
    out = _out(spark, "add_sections", output_dir)
    appended = sinks.publish(spark, result.appended, f"{out}/appended")
    sinks.write_table(result.rejected, f"{out}/quarantine")
    sinks.write_table(sections.unionByName(E.as_table_rows(appended, "sections")), f"{out}/sections")
    return appended


def run_remove_absences(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tombstone the current absence named by each request; writes the new table and the quarantine."""
    not_teaching, requests = _load(spark, source_dir, "not_teaching", "removal_requests")
    result = E.remove_absences(not_teaching, requests)
    out = _out(spark, "remove_absences", output_dir)
    stamped = sinks.publish(spark, result.stamped, f"{out}/stamped")
    sinks.write_table(result.rejected, f"{out}/quarantine")
    sinks.write_table(E.apply_stamps(not_teaching, stamped), f"{out}/not_teaching")
    return stamped


def run_unschedule_sections(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tombstone the sections named by each request; writes the new table and the quarantine."""
    sections, requests = _load(spark, source_dir, "sections", "removal_requests")
    result = E.unschedule_sections(sections, requests)
    out = _out(spark, "unschedule_sections", output_dir)
    stamped = sinks.publish(spark, result.stamped, f"{out}/stamped")
    sinks.write_table(result.rejected, f"{out}/quarantine")
    sinks.write_table(E.apply_stamps(sections, stamped), f"{out}/sections")
    return stamped


def run_replay_requests(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Outcome of every request, taken in the order they were made; writes both
    new tables and the requests that were rejected or found nothing."""
    loaded = _load(
        spark, source_dir, "not_teaching", "sections", "absence_requests", "class_requests", "removal_requests"
    )
    replay = RP.replay_requests(*loaded)
    out = _out(spark, "replay_requests", output_dir)
    outcomes = sinks.publish(spark, replay.outcomes, f"{out}/outcomes")
    sinks.write_table(outcomes.where("outcome != 'applied'").drop("rows"), f"{out}/quarantine")
    sinks.write_table(replay.not_teaching, f"{out}/not_teaching")
    sinks.write_table(replay.sections, f"{out}/sections")
    return outcomes


def run_apply_section_edits(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replay the cell edit log into a new sections table; writes it and the rejected edits."""
    sections, edits = _load(spark, source_dir, "sections", "section_edits")
    edited, rejected = E.apply_section_edits(sections, edits)
    out = _out(spark, "apply_section_edits", output_dir)
    sinks.write_table(rejected, f"{out}/quarantine")
    return sinks.publish(spark, edited, f"{out}/sections")


def run_stage_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per edited row, the columns the edit log really changes."""
    sections, edits = _load(spark, source_dir, "sections", "section_edits")
    return E.stage_updates(sections, edits)


def run_diff_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell the edit log changes, with old and new values as text."""
    sections, edits = _load(spark, source_dir, "sections", "section_edits")
    touched = E.edited_rows_only(sections, edits)
    edited, _ = E.apply_section_edits(touched, edits)
    return E.diff_cells(touched, edited)


def run_stage_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows flagged for hard removal by section removal requests."""
    sections, requests = _load(spark, source_dir, "sections", "removal_requests")
    return E.stage_deletes(sections, requests)


def _change_set(spark: SparkSession, source_dir: str, as_of: dt.date):
    sections, edits, class_requests, removal_requests = _load(
        spark, source_dir, "sections", "section_edits", "class_requests", "removal_requests"
    )
    return sections, E.section_change_set(
        sections, edits, class_requests, removal_requests, TM.current_term(as_of)
    )


def run_apply_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Commit the change set to a new sections table; an empty change set
    writes nothing and returns the table as it is."""
    sections, changes = _change_set(spark, source_dir, as_of)
    changes = E.hold(changes)
    try:
        summary = E.change_summary(changes).collect()[0]
        if summary["n_pending"] == 0:
            return sections
        out = _out(spark, "apply_changes", output_dir)
        return sinks.publish(spark, E.apply_changes(sections, changes), f"{out}/sections")
    finally:
        E.release(changes)


def run_change_summary(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Counts of pending adds, updates, deletes and flagged rows in the change set."""
    _, changes = _change_set(spark, source_dir, as_of)
    return E.change_summary(changes)


def run_cells_by_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per edited row: its edited columns and the number of log rows."""
    (edits,) = _load(spark, source_dir, "section_edits")
    return E.cells_by_row(edits)


def run_lookup_rows(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The sections rows named by the edit log (unknown ids dropped unless strict)."""
    sections, edits = _load(spark, source_dir, "sections", "section_edits")
    return E.lookup_edited_rows(sections, edits, strict)


# ------------------------------------------------------------ browse jobs

def run_fall_term_view(spark: SparkSession, source_dir: str, pattern: str = "^fall_",
                       terms: Sequence[str] | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The markup-safe schedule report showing only the term columns whose
    name matches ``pattern`` (by default the Fall terms)."""
    sections, not_teaching, instructors, classes = _load(
        spark, source_dir, "sections", "not_teaching", "instructors", "classes"
    )
    matrix = S.schedule_matrix(sections, not_teaching, instructors, classes, _opts(terms, as_of))
    return S.term_column_view(S.escape_matrix(matrix), pattern)


def run_selected_sections(spark: SparkSession, source_dir: str, text: str = "hybrid 2024") -> DataFrame:
    """Rows named in the edit log or found by a search, each once, numbered in table order."""
    sections, edits = _load(spark, source_dir, "sections", "section_edits")
    return SEC.selected_sections(sections, edits, text)
