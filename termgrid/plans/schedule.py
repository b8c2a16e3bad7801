"""Schedule reports: who teaches what in each term, and why other cells are empty.

Inputs are the typed ``sections``, ``not_teaching``, ``instructors`` and
``classes`` tables.  The report is built in long-then-wide form:

1. live, uncanceled section rows in the selected terms are split into one
   row per assigned instructor and kept only for catalog classes;
2. one aggregation per (class, subtitle, instructor) group computes the cell
   text of every selected term at once (texts joined in row order);
3. a per-instructor status table says what fills that instructor's empty
   cells in each term (inactive, an absence reason, '?' or 'no');
4. groups are joined to catalog rows and instructor rows, labelled, sorted
   and numbered.

Every step is a built-in aggregation, join or projection, so Catalyst prunes
columns and pushes the term filter into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R

AS_OF = dt.date(2025, 10, 1)
DEFAULT_TERMS = ("Fall 2025", "Spring 2026", "Fall 2026", "Spring 2027", "Fall 2027")
HOME_DEPARTMENT = "ERTH"
# Placeholder catalog classes: the not-teaching marker and the future-classes marker.
PLACEHOLDER_CLASSES = (("XXXX0000", "not teaching placeholder"), ("XXXX9999", "future classes placeholder"))
# Placeholder people listed after everyone else, in this order.
PINNED_LAST_INSTRUCTORS = ("Other Instructor", "Postdoctoral Scholar", "Graduate Student", "None Assigned")
# Placeholder instructor id for unassigned sections, and the id whose empty
# future cells are never unknown.
NO_INSTRUCTOR = "none"
OTHER_INSTRUCTOR = "other"
# Placeholder ids that stand for no particular person.
NOBODY = (NO_INSTRUCTOR, OTHER_INSTRUCTOR, "postdoc", "grad")


# ------------------------------------------------------------ dimensions

def class_catalog(classes: DataFrame, with_placeholders: bool = True) -> DataFrame:
    """Clean catalog with a rank by first appearance of each class code.

    Repeated codes share a rank; the two placeholder classes follow all real
    classes with the next two ranks; a null class has a null rank.
    """
    clean = classes.select(
        "row_id",
        X.strip_key("class").alias("class"),
        "title",
        F.col("credits").cast("int").alias("credits"),
        X.is_true("inactive").alias("inactive"),
        "type",
    )
    spark = classes.sparkSession
    placeholders = spark.createDataFrame(
        [(None, code, title, None, False, None) for code, title in PLACEHOLDER_CLASSES],
        "row_id bigint, class string, title string, credits int, inactive boolean, type string",
    )
    firsts = (
        clean.where(F.col("class").isNotNull())
        .groupBy("class")
        .agg(F.min("row_id").alias("_first"))
        .withColumn("_tail", F.lit(0))
    )
    if with_placeholders:
        pins = spark.createDataFrame(
            [(code, i, 1) for i, (code, _) in enumerate(PLACEHOLDER_CLASSES)],
            "class string, _first bigint, _tail int",
        )
        firsts = firsts.unionByName(pins)
    ranks = R.with_row_id(firsts, ["_tail", "_first", "class"], "class_rank").select(
        "class", "_tail", F.col("class_rank").cast("int")
    )
    real = clean.join(ranks.where("_tail = 0").drop("_tail"), "class", "left")
    out = real
    if with_placeholders:
        out = real.unionByName(placeholders.join(ranks.where("_tail = 1").drop("_tail"), "class"))
    return out.select("row_id", "class", "title", "credits", "inactive", "type", "class_rank")


def instructor_roster(instructors: DataFrame) -> DataFrame:
    """Instructors with cleaned ids, resolved inactive flag and full name."""
    return instructors.select(
        "row_id",
        X.strip_key("instructor_id").alias("instructor_id"),
        "last_name",
        "first_name",
        "department",
        "position",
        X.is_true("inactive").alias("inactive"),
        X.person_name("first_name", "last_name").alias("full_name"),
    )


def instructor_order_keys(
    instructors: DataFrame, pinned_last: Sequence[str] = PINNED_LAST_INSTRUCTORS
) -> DataFrame:
    """(label, _pin, _first): sort keys of each instructor label.

    A label sorts by its first position when rows are ordered by first name
    (nulls last), then row_id; pinned placeholder people go last in order.
    """
    roster = instructor_roster(instructors).withColumn(
        "label", F.concat(F.col("full_name"), X.inactive_suffix("inactive"))
    )
    firsts = roster.groupBy("label").agg(
        F.min(F.struct(F.col("first_name").isNull().alias("n"), F.col("first_name").alias("f"),
                       F.col("row_id").alias("r"))).alias("_first")
    )
    return firsts.withColumn("_pin", R.pinned_order_key("label", last=pinned_last))


INSTRUCTOR_SORT = ("_pin", "_first.n", "_first.f", "_first.r")


def instructor_order(instructors: DataFrame, pinned_last: Sequence[str] = PINNED_LAST_INSTRUCTORS) -> DataFrame:
    """(label, instructor_rank): display order of instructor labels."""
    keys = instructor_order_keys(instructors, pinned_last)
    ordered = R.with_row_id(keys, [*INSTRUCTOR_SORT, "label"], "instructor_rank")
    return ordered.select("label", F.col("instructor_rank").cast("int"))


def catalog_rows(classes: DataFrame) -> DataFrame:
    """Catalog rows keyed for reports, with ``class_first_row``: the first
    row_id of the cleaned code, which orders classes as the catalog does."""
    clean = classes.select(
        F.col("row_id").alias("class_row_id"),
        X.strip_key("class").alias("class"),
        "title",
        F.col("credits").cast("int").alias("credits"),
        X.is_true("inactive").alias("class_inactive"),
        "type",
    ).where(F.col("class").isNotNull())
    firsts = clean.groupBy("class").agg(F.min("class_row_id").alias("class_first_row"))
    return clean.join(firsts, "class")


def instructor_labels(instructors: DataFrame) -> DataFrame:
    """Roster rows with the display label used in reports."""
    return instructor_roster(instructors).select(
        F.col("row_id").alias("instructor_row_id"),
        "instructor_id",
        F.concat(F.col("full_name"), X.inactive_suffix("inactive")).alias("instructor"),
        "inactive",
        "department",
    )


# ----------------------------------------------------------------- facts

def member_ids(instructors: str) -> Column:
    """The ids of an instructor list in order, as ``section_assignments`` gives
    them, in one array."""
    pieces = F.coalesce(F.split(instructors, ",", -1), F.array(F.lit("")))
    return F.transform(pieces, lambda p: F.when(X.strip_key(p) == "", NO_INSTRUCTOR).otherwise(X.strip_key(p)))


def known_people(instructors: str) -> Column:
    """The ids of an instructor list without placeholders, each once."""
    return F.array_except(member_ids(instructors), F.array(*[F.lit(x) for x in NOBODY]))


def section_assignments(sections: DataFrame) -> DataFrame:
    """Live sections split into one row per assigned instructor.

    The instructor list is split at every comma (``member`` counts from 0);
    keys lose spaces, CR and LF; an empty or null member becomes 'none'.
    Canceled rows are kept.
    """
    live = sections.where(F.col("deleted").isNull())
    exploded = live.select(
        "*", F.posexplode_outer(F.split(F.col("instructor_id"), ",", -1)).alias("_member", "_piece")
    )
    piece = X.strip_key("_piece")
    return exploded.select(
        "row_id",
        F.coalesce(F.col("_member"), F.lit(0)).cast("int").alias("member"),
        "term",
        X.strip_key("class").alias("class"),
        "section",
        "subtitle",
        F.when(piece.isNull() | (piece == ""), F.lit(NO_INSTRUCTOR)).otherwise(piece).alias("instructor_id"),
        "preenrollment",
        "enrollment",
        "enrollment_cap",
        "building",
        X.strip_room_tail("room").alias("room"),
        "days",
        "start_time",
        "end_time",
        "created",
        "updated",
        X.is_true("canceled").alias("canceled"),
        X.is_true("confirmed").alias("confirmed"),
        "notes",
    )


def latest_absences(not_teaching: DataFrame) -> DataFrame:
    """Current absence per (instructor_id, term) as stored: the highest
    row_id wins, then a tombstoned winner hides the whole group."""
    latest = R.latest_per_key(not_teaching, ["instructor_id", "term"], ["row_id"])
    return latest.where(F.col("deleted").isNull())


def absence_reasons(not_teaching: DataFrame) -> DataFrame:
    """Distinct live reasons with the lowest row_id carrying each."""
    live = latest_absences(not_teaching).where(F.col("reason").isNotNull())
    return R.distinct_in_order(live, "reason", "row_id", "first_row_id")


def inactive_grid(instructors: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Every inactive instructor row paired with every selected term."""
    return instructors.where(X.is_true("inactive")).select(
        "row_id",
        X.strip_key("instructor_id").alias("instructor_id"),
        F.explode(F.array(*[F.lit(t) for t in terms])).alias("term"),
    )


# ---------------------------------------------------------------- engine

@dataclass(frozen=True)
class MatrixOptions:
    """Parameters of a schedule report."""

    terms: Sequence[str] = DEFAULT_TERMS
    as_of: dt.date = AS_OF
    include_canceled: bool = False
    include_section: bool = False
    include_day_time: bool = True
    include_location: bool = True
    include_enrollment: bool = True
    separator: str = "\n"
    focus_instructor: str | None = None
    term_names: Sequence[str] | None = field(default=None)

    @property
    def current_ord(self) -> int:
        return T.parse_term(T.current_term(self.as_of))

    @property
    def names(self) -> list[str]:
        return list(self.term_names) if self.term_names else [T.column_name(t) for t in self.terms]


def _usual_fill(term: str, opts: MatrixOptions) -> str:
    """What fills an empty cell of a term unless the instructor's status says more."""
    term_ord = T.parse_term(term)
    return "?" if term_ord is not None and term_ord > opts.current_ord else "no"


def _cell(term: str) -> Column:
    return F.element_at("_cells", F.lit(term))


def _filled(term: str, opts: MatrixOptions) -> Column:
    """A group's cell in one term, or what fills it."""
    return F.coalesce(_cell(term), F.element_at("_fills", F.lit(term)), F.lit(_usual_fill(term, opts)))


def assigned_texts(sections: DataFrame, classes: DataFrame, opts: MatrixOptions) -> DataFrame:
    """Assignment rows that feed the report, with each row's cell text."""
    assignments = section_assignments(sections)
    if not opts.include_canceled:
        assignments = assignments.where(~F.col("canceled"))
    selected = F.col("term").isin(list(opts.terms))
    if opts.focus_instructor is not None:
        selected = selected | (F.col("instructor_id") == F.lit(opts.focus_instructor))
    assignments = assignments.where(selected)
    catalog_codes = X.strip_key("class")
    known = classes.select(catalog_codes.alias("class")).where(F.col("class").isNotNull())
    assignments = assignments.join(known.distinct(), "class", "left_semi")
    with_text = X.with_section_text(
        assignments,
        "text",
        include_section=opts.include_section,
        include_day_time=opts.include_day_time,
        include_location=opts.include_location,
        include_enrollment=opts.include_enrollment,
        canceled_status=True,
    )
    # Selected terms are looked up; only other terms (the focus instructor's
    # rows) are parsed.
    known = F.create_map(*[x for t in opts.terms for x in (F.lit(t), F.lit(T.parse_term(t)))])
    term_ord = F.coalesce(F.element_at(known, F.col("term")), T.term_ord("term"))
    return with_text.select(
        "row_id", "member", "term", "class", "subtitle", "instructor_id", "text", term_ord.alias("term_ord"),
    )


def group_cells(texts: DataFrame, opts: MatrixOptions) -> DataFrame:
    """One row per (class, subtitle, instructor_id) with ``_cells``, a map from
    each selected term in which the group has a section to its cell text, and the
    keys used to break sort ties (earliest term, its lowest row_id).

    Texts are first joined per (group, term), then the few rows per group are
    collected.  Most groups have a section in few terms, so the map stays small
    however many terms a report shows.
    """
    # Earliest term of the group (unparseable terms last), then its lowest row_id.
    first = F.min(
        F.struct(F.col("term_ord").isNull().alias("n"), F.col("term_ord").alias("o"), F.col("row_id").alias("r"))
    ).alias("_first")
    per_term = R.ordered_concat(
        texts, ["class", "subtitle", "instructor_id", "term"], "text", ["row_id", "member"], opts.separator,
        "value", [first],
    )
    selected = F.col("term").isin(list(opts.terms))
    groups = per_term.groupBy("class", "subtitle", "instructor_id").agg(
        F.min("_first").alias("_first"),
        F.map_from_entries(
            F.collect_list(F.when(selected, F.struct(F.col("term"), F.col("value"))))
        ).alias("_cells"),
    )
    return groups.select(
        "class", "subtitle", "instructor_id",
        F.col("_first.o").alias("first_term_ord"), F.col("_first.r").alias("first_row_id"), "_cells",
    )


def instructor_status_long(
    groups: DataFrame, not_teaching: DataFrame, instructors: DataFrame, opts: MatrixOptions
) -> DataFrame:
    """(instructor_id, term, term_ord, teaching, fill) per instructor in
    ``groups`` and selected term.

    Fill rules, first that holds: an inactive instructor row with that id ->
    'no'; the current absence for exactly (id, term) has a reason -> the
    reason; it has none -> 'no'; a term after the current one with no cell and
    no absence -> '?' (never for 'other'); otherwise 'no'.
    """
    terms = F.array(*[F.struct(F.lit(t).alias("term"), F.lit(T.parse_term(t)).alias("term_ord")) for t in opts.terms])
    people = groups.select("instructor_id").distinct()
    pairs = people.select("instructor_id", F.inline(terms))
    taught = groups.select("instructor_id", F.explode("_cells").alias("term", "_text")).where("_text is not null")
    teaching = taught.select("instructor_id", "term").distinct().withColumn("_teach", F.lit(True))
    inactive_ids = (
        instructors.where(X.is_true("inactive"))
        .select(X.strip_key("instructor_id").alias("instructor_id"))
        .distinct()
        .withColumn("_inactive", F.lit(True))
    )
    absences = latest_absences(not_teaching).where(F.col("term").isin(list(opts.terms))).select(
        "instructor_id", "term", F.lit(True).alias("_absent"), F.col("reason").alias("_reason")
    )
    joined = (
        pairs.join(teaching, ["instructor_id", "term"], "left")
        .join(absences, ["instructor_id", "term"], "left")
        .join(inactive_ids, "instructor_id", "left")
    )
    teach = F.coalesce(F.col("_teach"), F.lit(False))
    absent = F.coalesce(F.col("_absent"), F.lit(False))
    unknown = (
        (F.col("term_ord") > F.lit(opts.current_ord)) & ~teach & ~absent
        & (F.col("instructor_id") != F.lit(OTHER_INSTRUCTOR))
    )
    fill = (
        F.when(F.coalesce(F.col("_inactive"), F.lit(False)), F.lit("no"))
        .when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(absent, F.lit("no"))
        .when(unknown, F.lit("?"))
        .otherwise(F.lit("no"))
    )
    return joined.select("instructor_id", "term", "term_ord", teach.alias("teaching"), fill.alias("fill"))


def instructor_status(
    groups: DataFrame, not_teaching: DataFrame, instructors: DataFrame, opts: MatrixOptions
) -> DataFrame:
    """Per instructor: ``_fills``, a map from term to fill value for the selected
    terms whose fill is not the usual one (``instructor_status_long`` has all)."""
    long = instructor_status_long(groups, not_teaching, instructors, opts)
    usual = F.when(F.col("term_ord") > F.lit(opts.current_ord), "?").otherwise("no")
    special = F.when(F.col("fill") != usual, F.struct("term", "fill"))
    return long.groupBy("instructor_id").agg(F.map_from_entries(F.collect_list(special)).alias("_fills"))


@dataclass
class ScheduleParts:
    """Intermediate tables of one report build."""

    groups: DataFrame
    status: DataFrame
    rows: DataFrame
    opts: MatrixOptions


def build_schedule(
    sections: DataFrame, not_teaching: DataFrame, instructors: DataFrame, classes: DataFrame,
    opts: MatrixOptions = MatrixOptions(), hold_groups: bool = False,
) -> ScheduleParts:
    """Groups, instructor statuses and labelled report rows (unsorted).

    With ``hold_groups`` the groups are kept after first use; the caller
    releases them (``parts.groups.unpersist()``) once the report is built.
    """
    texts = assigned_texts(sections, classes, opts)
    groups = group_cells(texts, opts)
    if hold_groups:
        # Groups feed both the statuses and the report rows.
        groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    status = instructor_status(groups, not_teaching, instructors, opts)
    catalog = catalog_rows(classes)
    people = instructor_labels(instructors).select("instructor_row_id", "instructor_id", "instructor")
    rows = (
        groups.join(status, "instructor_id", "left")
        .join(catalog, "class", "inner")
        .join(people, "instructor_id", "left")
    )
    rows = rows.withColumn(
        "full_title",
        X.full_title("class", "credits", "title", "subtitle", "type", "class_inactive"),
    )
    return ScheduleParts(groups, status, rows, opts)


def _term_values(opts: MatrixOptions) -> list[Column]:
    return [_filled(t, opts).alias(name) for t, name in zip(opts.terms, opts.names)]


def schedule_matrix(
    sections: DataFrame, not_teaching: DataFrame, instructors: DataFrame, classes: DataFrame,
    opts: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """The schedule report: one row per (catalog row, subtitle, instructor
    row) with every selected term filled, numbered in display order.

    Rows are joined, sorted and numbered with their few cells in maps, and get a
    column per term only at the end."""
    parts = build_schedule(sections, not_teaching, instructors, classes, opts, hold_groups=True)
    rows = parts.rows
    if opts.focus_instructor is not None:
        focus = rows.where(F.col("instructor_id") == F.lit(opts.focus_instructor)).select(
            "class", "full_title"
        ).distinct()
        rows = rows.join(focus, ["class", "full_title"], "left_semi")
    order = instructor_order_keys(instructors).withColumnRenamed("label", "instructor")
    rows = rows.join(order, "instructor", "left")
    narrow = rows.select(
        "class", "full_title", "instructor_id", "instructor", "_cells", "_fills",
        "class_first_row", *[F.col(k).alias(f"_i{i}") for i, k in enumerate(INSTRUCTOR_SORT)],
        "first_term_ord", "first_row_id", "class_row_id", "instructor_row_id",
    )
    numbered = R.with_row_id(
        narrow,
        [
            F.col("class_first_row").asc_nulls_last(),
            F.col("full_title").asc_nulls_last(),
            *[F.col(f"_i{i}").asc_nulls_last() for i in range(len(INSTRUCTOR_SORT))],
            F.col("first_term_ord").asc_nulls_last(),
            F.col("first_row_id").asc_nulls_last(),
            F.col("class_row_id").asc_nulls_last(),
            F.col("instructor_row_id").asc_nulls_last(),
            F.col("instructor_id").asc_nulls_last(),
        ],
        "row",
        hold_input=True,
    )
    parts.groups.unpersist()
    return numbered.select("row", "class", "full_title", "instructor_id", "instructor", *_term_values(opts))


def schedule_cells(
    sections: DataFrame, not_teaching: DataFrame, instructors: DataFrame, classes: DataFrame,
    opts: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Long form of the report: one filled cell per (catalog row, subtitle,
    instructor row, term) with its source, 'section' or 'fill'."""
    parts = build_schedule(sections, not_teaching, instructors, classes, opts)
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("term"),
                _filled(t, opts).alias("value"),
                F.when(_cell(t).isNotNull(), F.lit("section")).otherwise(F.lit("fill")).alias("source"),
            )
            for t in opts.terms
        ]
    )
    return parts.rows.select(
        "class_row_id", "class", "subtitle", "instructor_id", "instructor_row_id",
        F.inline(cells),
    ).select("class_row_id", "class", "subtitle", "instructor_id", "instructor_row_id", "term", "value", "source")


def instructor_term_status(
    sections: DataFrame, not_teaching: DataFrame, instructors: DataFrame, classes: DataFrame,
    opts: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Per report instructor and selected term: teaching flag and fill value."""
    texts = assigned_texts(sections, classes, opts)
    groups = group_cells(texts, opts)
    status = instructor_status_long(groups, not_teaching, instructors, opts)
    return status.select("instructor_id", "term", "teaching", "fill")


def escape_matrix(matrix: DataFrame) -> DataFrame:
    """Markup-safe report: string columns escaped, kept tags restored,
    newlines as <br>, ``instructor`` shown as ``Instructor``."""
    cols = []
    for f in matrix.schema.fields:
        c = X.escape_markup(F.col(f"`{f.name}`")) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
        cols.append(c.alias("Instructor" if f.name == "instructor" else f.name))
    terms = [c for c in matrix.columns if c not in ("row", "class", "full_title", "instructor_id", "instructor")]
    return matrix.select(*cols).select("row", "instructor_id", "class", "full_title", "Instructor", *terms)


def classify_cells(cells: DataFrame, reasons: DataFrame) -> DataFrame:
    """Kind of each filled cell: unknown, not_offered, absent or offered."""
    known = reasons.select(F.col("reason").alias("_reason")).distinct()
    joined = cells.join(known, (cells["source"] == F.lit("fill")) & (cells["value"] == known["_reason"]), "left")
    kind = (
        F.when(F.col("value") == "?", F.lit("unknown"))
        .when(F.col("value").isin("no", "canceled"), F.lit("not_offered"))
        .when(F.col("_reason").isNotNull(), F.lit("absent"))
        .otherwise(F.lit("offered"))
    )
    return joined.select(
        "class_row_id", "subtitle", "instructor_id", "instructor_row_id", "term", "value", kind.alias("kind")
    )


def editable_cells(
    cells: DataFrame, reasons: DataFrame, actor: str | None, opts: MatrixOptions = MatrixOptions()
) -> DataFrame:
    """Edits an acting instructor may make on each cell of the report."""
    known = reasons.select(F.col("reason").alias("_reason")).distinct()
    joined = cells.join(known, cells["value"] == known["_reason"], "left")
    cur = opts.current_ord
    after = T.term_ord("term") > F.lit(cur)
    editable = F.coalesce(after & (F.col("instructor_id") == F.lit(actor)), F.lit(False))
    delete_absence = editable & F.col("_reason").isNotNull()
    unschedule = editable & ~delete_absence & F.coalesce(F.col("value").startswith("<i>"), F.lit(False))
    return joined.select(
        "class_row_id", "subtitle", "instructor_id", "instructor_row_id", "term",
        editable.alias("can_add"), delete_absence.alias("can_delete_absence"), unschedule.alias("can_unschedule"),
    )


def attach_dimensions(sections: DataFrame, instructors: DataFrame, classes: DataFrame) -> DataFrame:
    """Assigned sections with instructor labels and class details; unknown
    keys keep the row with nulls, repeated dimension keys give one row each."""
    assignments = section_assignments(sections).select("row_id", "member", "class", "instructor_id")
    catalog = catalog_rows(classes).drop("class_first_row")
    people = instructor_labels(instructors).select("instructor_row_id", "instructor_id", "instructor").where(
        F.col("instructor_id").isNotNull()
    )
    return (
        assignments.join(people, "instructor_id", "left")
        .join(catalog, "class", "left")
        .select(
            "row_id", "member", "class", "instructor_id", "class_row_id", "instructor_row_id", "instructor",
            "title", "credits", "class_inactive", "type",
        )
    )


def active_roster(instructors: DataFrame, department: str = HOME_DEPARTMENT) -> DataFrame:
    """Active instructors of one department as (rank, full_name, id)."""
    roster = instructor_roster(instructors).where(
        ~F.col("inactive") & (F.col("department") == F.lit(department))
    )
    ranked = R.with_row_id(roster, ["full_name", "row_id"], "rank")
    return ranked.select(F.col("rank").cast("int"), "full_name", "instructor_id")


def first_active_instructor(instructors: DataFrame, department: str = HOME_DEPARTMENT) -> str | None:
    """Instructor id of the first active roster row (a scalar parameter)."""
    roster = instructor_roster(instructors).where(
        ~F.col("inactive") & (F.col("department") == F.lit(department))
    )
    first = roster.orderBy("full_name", "row_id").select("instructor_id").limit(1).collect()
    return first[0][0] if first else None


def term_spine_labels(sections: DataFrame, as_of: dt.date = AS_OF, years_ahead: int = 5) -> list[str]:
    """Term labels from the first sheet row's term through the current
    season ``years_ahead`` later (summers included); a malformed first term
    is an error."""
    first = sections.agg(F.min_by("term", "row_id").alias("term"), F.count(F.lit(1)).alias("n")).collect()[0]
    if first["n"] == 0:
        return []
    first_term = first["term"]
    start = T.parse_term(first_term)
    end = T.parse_term(T.shift_term(T.current_term(as_of), years_ahead))
    return [T.term_label(o) for o in range(start, end + 1)]



def term_column_view(matrix: DataFrame, pattern: str = "^fall_") -> DataFrame:
    """A report with only the term columns whose name matches ``pattern``,
    plus ``offered_cells``: how many of them hold an offering (not 'no',
    '?' or 'canceled')."""
    fixed = {"row", "class", "full_title", "instructor_id", "instructor", "Instructor"}
    shown = [c for c in matrix.columns if c not in fixed and re.search(pattern, c)]
    offered = sum((F.when(~F.col(c).isin("no", "?", "canceled"), 1).otherwise(0) for c in shown), F.lit(0))
    return R.project_columns(
        matrix, names=("row", "full_title", "Instructor", "offered_cells"), pattern=pattern,
        computed={"offered_cells": offered.cast("int")},
    )

# Reference SQL (DuckDB) over the raw tables registered as views under
# their names; tests compare each job with its statement.  Terms are the
# default five; the current term is Fall 2025 (ordinal 3 * 2025 + 2).

_BLANK = r"'^[\s\x{0B}\x{85}\p{Z}]*$'"
_CREDITS = (
    r"""CASE WHEN regexp_matches(regexp_replace(credits, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),"""
    r"""'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(trunc(CAST(regexp_replace(credits,"""
    r"""'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END"""
)

CLASS_CATALOG_SQL = rf"""
WITH c AS (
  SELECT row_id, regexp_replace(class, '[ \r\n]', '', 'g') AS class, title, {_CREDITS} AS credits,
         coalesce(inactive, false) AS inactive, type
  FROM classes),
f AS (SELECT class, min(row_id) AS first_row FROM c WHERE class IS NOT NULL GROUP BY class),
r AS (SELECT class, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS class_rank FROM f),
m AS (SELECT CAST(count(*) AS INTEGER) AS n FROM r)
SELECT c.row_id, c.class, c.title, c.credits, c.inactive, c.type, r.class_rank FROM c LEFT JOIN r USING (class)
UNION ALL SELECT NULL, 'XXXX0000', 'not teaching placeholder', NULL, false, NULL, n + 1 FROM m
UNION ALL SELECT NULL, 'XXXX9999', 'future classes placeholder', NULL, false, NULL, n + 2 FROM m
"""

INSTRUCTOR_ROSTER_SQL = r"""
SELECT row_id, regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id, last_name, first_name,
       department, position, coalesce(inactive, false) AS inactive,
       coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA') AS full_name
FROM instructors
"""

INSTRUCTOR_ORDER_SQL = r"""
WITH r AS (
  SELECT coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA')
           || CASE WHEN inactive THEN ' (inactive)' ELSE '' END AS label,
         row_number() OVER (ORDER BY first_name ASC NULLS LAST, row_id) AS pos
  FROM instructors),
f AS (SELECT label, min(pos) AS pos FROM r GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY
         CASE label WHEN 'Other Instructor' THEN 1 WHEN 'Postdoctoral Scholar' THEN 2
                    WHEN 'Graduate Student' THEN 3 WHEN 'None Assigned' THEN 4 ELSE 0 END, pos) AS INTEGER)
         AS instructor_rank
FROM f
"""

ACTIVE_ROSTER_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY full_name, row_id) AS INTEGER) AS rank, full_name, instructor_id FROM (
  SELECT row_id, coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA') AS full_name,
         regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id
  FROM instructors WHERE NOT coalesce(inactive, false) AND department = 'ERTH')
"""

SECTION_ASSIGNMENTS_SQL = r"""
WITH live AS (
  SELECT *, CASE WHEN instructor_id IS NULL THEN [NULL::VARCHAR] ELSE string_split(instructor_id, ',') END AS pieces
  FROM sections WHERE deleted IS NULL),
x AS (SELECT live.*, unnest(pieces) AS piece, unnest(generate_series(0, len(pieces) - 1)) AS member FROM live)
SELECT row_id, CAST(member AS INTEGER) AS member, term, regexp_replace(class, '[ \r\n]', '', 'g') AS class,
       section, subtitle,
       CASE WHEN piece IS NULL OR regexp_replace(piece, '[ \r\n]', '', 'g') = '' THEN 'none'
            ELSE regexp_replace(piece, '[ \r\n]', '', 'g') END AS instructor_id,
       preenrollment, enrollment, enrollment_cap, building, regexp_replace(room, '\.[0-9]+$', '') AS room,
       days, start_time, end_time, created, updated, coalesce(canceled, false) AS canceled,
       coalesce(confirmed, false) AS confirmed, notes
FROM x
"""

# Cell text of one assigned section: day/time, location and enrollment on.
def _status_sql(include_section: bool = False) -> str:
    """Cell text of one assigned section: day/time, location and enrollment
    on, the section number when asked."""
    section = (
        rf"'#' || CASE WHEN section IS NULL OR regexp_matches(section, {_BLANK}) THEN '?' ELSE section END || ': ' || "
        if include_section else ""
    )
    return rf"""
CASE WHEN canceled THEN 'canceled' ELSE (
  SELECT CASE WHEN confirmed THEN y ELSE '<i><u>' || y || '</u></i>' END FROM (
    SELECT CASE WHEN regexp_full_match(t, '([?#:, ]|in|room max)*') THEN 'yes' ELSE t END AS y FROM (
      SELECT {section}
        CASE WHEN (days IS NULL OR regexp_matches(days, {_BLANK})) AND (start_time IS NULL OR regexp_matches(start_time, {_BLANK}))
                  AND (end_time IS NULL OR regexp_matches(end_time, {_BLANK})) THEN '?'
             WHEN NOT (days IS NULL OR regexp_matches(days, {_BLANK})) AND (start_time IS NULL OR regexp_matches(start_time, {_BLANK}))
                  AND (end_time IS NULL OR regexp_matches(end_time, {_BLANK})) THEN days || ' ?'
             ELSE CASE WHEN days IS NULL OR regexp_matches(days, {_BLANK}) THEN '?' ELSE days END || ' '
                  || CASE WHEN start_time IS NULL OR regexp_matches(start_time, {_BLANK}) THEN '?' ELSE start_time END || '-'
                  || CASE WHEN end_time IS NULL OR regexp_matches(end_time, {_BLANK}) THEN '?' ELSE end_time END END
        || ' in ' || CASE WHEN building IS NULL OR regexp_matches(building, {_BLANK}) THEN '?' ELSE building END
        || CASE WHEN room IS NULL OR regexp_matches(room, {_BLANK}) THEN '?' ELSE room END
        || ', ' || CASE WHEN enrollment IS NOT NULL AND enrollment_cap IS NOT NULL
                        THEN CAST(enrollment AS VARCHAR) || ' / ' || CAST(enrollment_cap AS VARCHAR) || ' students'
                        WHEN enrollment IS NOT NULL THEN CAST(enrollment AS VARCHAR) || ' students'
                        WHEN enrollment_cap IS NOT NULL THEN 'max ' || CAST(enrollment_cap AS VARCHAR) || ' students'
                        ELSE 'room max' END AS t))) END
"""


_STATUS = _status_sql()

CELL_STATUS_SQL = rf"""
WITH a AS ({SECTION_ASSIGNMENTS_SQL})
SELECT row_id, member, instructor_id, {_STATUS} AS status FROM a
"""

LATEST_ABSENCES_SQL = r"""
SELECT row_id, term, instructor_id, reason, created, deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY instructor_id, term ORDER BY row_id DESC) AS rn FROM not_teaching)
WHERE rn = 1 AND deleted IS NULL
"""

ABSENCE_REASONS_SQL = rf"""
SELECT reason, min(row_id) AS first_row_id FROM ({LATEST_ABSENCES_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""

INACTIVE_GRID_SQL = r"""
SELECT row_id, regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id, t.term
FROM instructors, (VALUES ('Fall 2025'), ('Spring 2026'), ('Fall 2026'), ('Spring 2027'), ('Fall 2027')) t(term)
WHERE inactive
"""

_TERM_ORD_SQL = (
    "3 * try_cast(nullif(regexp_extract({t}, '[0-9]{{4}}'), '') AS INTEGER) + CASE nullif(regexp_extract({t}, "
    "'Spring|Summer|Fall'), '') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END"
)


def _cell_parts_sql(
    terms_sql: str, focus_sql: str | None = None, include_canceled: bool = False, include_section: bool = False
) -> str:
    """CTEs of the schedule report: selected assignment rows, cells,
    per-instructor statuses and the long form.  ``terms_sql`` yields
    (term, term_ord); ``focus_sql`` is a scalar subquery naming the focus
    instructor, whose rows in any term also form groups."""
    in_terms = "term IN (SELECT term FROM terms)"
    picked = f"({in_terms} OR instructor_id = {focus_sql})" if focus_sql else in_terms
    return rf"""
a AS ({SECTION_ASSIGNMENTS_SQL}),
cat AS (SELECT row_id AS class_row_id, regexp_replace(class, '[ \r\n]', '', 'g') AS class, title, {_CREDITS} AS credits,
               coalesce(inactive, false) AS class_inactive, type FROM classes),
terms AS ({terms_sql}),
sel AS (SELECT *, {_status_sql(include_section)} AS text FROM a
        WHERE {"true" if include_canceled else "NOT canceled"} AND {picked}
          AND class IN (SELECT class FROM cat WHERE class IS NOT NULL)),
cells AS (SELECT class, subtitle, instructor_id, term, string_agg(text, chr(10) ORDER BY row_id, member) AS value
          FROM sel WHERE {in_terms} GROUP BY class, subtitle, instructor_id, term),
groups AS (SELECT DISTINCT class, subtitle, instructor_id FROM sel),
latest AS ({LATEST_ABSENCES_SQL}),
inactive_ids AS (SELECT DISTINCT regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id FROM instructors WHERE inactive),
teach AS (SELECT DISTINCT instructor_id, term FROM cells),
status AS (
  SELECT i.instructor_id, t.term, tc.term IS NOT NULL AS teaching,
         CASE WHEN i.instructor_id IN (SELECT instructor_id FROM inactive_ids) THEN 'no'
              WHEN l.reason IS NOT NULL THEN l.reason
              WHEN l.row_id IS NOT NULL THEN 'no'
              WHEN t.term_ord > 6077 AND tc.term IS NULL AND i.instructor_id <> 'other' THEN '?'
              ELSE 'no' END AS fill
  FROM (SELECT DISTINCT instructor_id FROM groups) i CROSS JOIN terms t
  LEFT JOIN latest l ON l.instructor_id = i.instructor_id AND l.term = t.term
  LEFT JOIN teach tc ON tc.instructor_id = i.instructor_id AND tc.term = t.term),
inst AS (SELECT row_id AS instructor_row_id, regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id,
                coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA')
                  || CASE WHEN inactive THEN ' (inactive)' ELSE '' END AS instructor
         FROM instructors),
long AS (
  SELECT cat.class_row_id, g.class, g.subtitle, g.instructor_id, inst.instructor_row_id, t.term, t.term_ord,
         coalesce(c.value, s.fill) AS value, CASE WHEN c.value IS NOT NULL THEN 'section' ELSE 'fill' END AS source
  FROM groups g JOIN cat ON cat.class = g.class
  LEFT JOIN inst ON inst.instructor_id = g.instructor_id
  CROSS JOIN terms t
  LEFT JOIN cells c ON c.class = g.class AND c.subtitle IS NOT DISTINCT FROM g.subtitle
                   AND c.instructor_id = g.instructor_id AND c.term = t.term
  LEFT JOIN status s ON s.instructor_id = g.instructor_id AND s.term = t.term)
"""


def _matrix_sql(terms_sql: str, labels, focus_sql: str | None = None, **switches) -> str:
    """The wide, labelled, numbered report over ``labels`` (in order)."""
    names = [T.column_name(t) for t in labels]
    pivots = ",\n         ".join(
        f"max(CASE WHEN term = '{t}' THEN value END) AS {n}" for t, n in zip(labels, names)
    )
    focus = (
        f"WHERE (x.class, x.full_title) IN (SELECT class, full_title FROM labelled WHERE instructor_id = {focus_sql})"
        if focus_sql else ""
    )
    return rf"""
WITH {_cell_parts_sql(terms_sql, focus_sql, **switches)},
ranks AS (SELECT class, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS class_rank
          FROM (SELECT class, min(class_row_id) AS first_row FROM cat WHERE class IS NOT NULL GROUP BY class)),
iorder AS ({INSTRUCTOR_ORDER_SQL}),
firsts AS (SELECT class, subtitle, instructor_id, term_ord AS first_term_ord, row_id AS first_row_id FROM (
             SELECT class, subtitle, instructor_id, {_TERM_ORD_SQL.format(t="term")} AS term_ord, row_id,
                    row_number() OVER (PARTITION BY class, subtitle, instructor_id
                                       ORDER BY {_TERM_ORD_SQL.format(t="term")} NULLS LAST, row_id) AS rn
             FROM sel) WHERE rn = 1),
wide AS (
  SELECT l.class_row_id, l.class, l.subtitle, l.instructor_id, l.instructor_row_id,
         {pivots}
  FROM long l GROUP BY l.class_row_id, l.class, l.subtitle, l.instructor_id, l.instructor_row_id),
labelled AS (
  SELECT w.*, inst.instructor,
         w.class || ' (' || coalesce(CAST(cat.credits AS VARCHAR), 'NA') || ') - ' || coalesce(cat.title, 'NA')
           || CASE WHEN w.subtitle IS NOT NULL THEN ': ' || w.subtitle ELSE '' END
           || CASE WHEN cat.type IS NULL OR regexp_matches(cat.type, {_BLANK}) THEN '' ELSE ' (' || upper(cat.type) || ')' END
           || CASE WHEN cat.class_inactive THEN ' (inactive)' ELSE '' END AS full_title
  FROM wide w
  JOIN cat ON cat.class_row_id = w.class_row_id
  LEFT JOIN inst ON inst.instructor_row_id = w.instructor_row_id)
SELECT row_number() OVER (ORDER BY r.class_rank, x.full_title, o.instructor_rank NULLS LAST, f.first_term_ord NULLS LAST,
                                   f.first_row_id, x.class_row_id, x.instructor_row_id NULLS LAST, x.instructor_id) AS row,
       x.class, x.full_title, x.instructor_id, x.instructor, {", ".join(f"x.{n}" for n in names)}
FROM labelled x
JOIN ranks r ON r.class = x.class
LEFT JOIN iorder o ON o.label = x.instructor
JOIN firsts f ON f.class = x.class AND f.subtitle IS NOT DISTINCT FROM x.subtitle AND f.instructor_id = x.instructor_id
{focus}
"""


_DEFAULT_TERMS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', {T.parse_term(t)})" for t in DEFAULT_TERMS
) + ") v(term, term_ord)"

# Focus of the instructor report: the first active home-department instructor.
_FIRST_ACTIVE_SQL = r"""(SELECT instructor_id FROM (
  SELECT regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id,
         row_number() OVER (ORDER BY coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA'), row_id) AS rn
  FROM instructors WHERE NOT coalesce(inactive, false) AND department = 'ERTH') WHERE rn = 1)"""

SCHEDULE_CELLS_SQL = rf"""
WITH {_cell_parts_sql(_DEFAULT_TERMS_SQL)}
SELECT class_row_id, class, subtitle, instructor_id, instructor_row_id, term, value, source FROM long
"""

INSTRUCTOR_TERM_STATUS_SQL = rf"""
WITH {_cell_parts_sql(_DEFAULT_TERMS_SQL)}
SELECT instructor_id, term, teaching, fill FROM status
"""

SCHEDULE_MATRIX_SQL = _matrix_sql(_DEFAULT_TERMS_SQL, DEFAULT_TERMS)

INSTRUCTOR_MATRIX_SQL = _matrix_sql(_DEFAULT_TERMS_SQL, DEFAULT_TERMS, _FIRST_ACTIVE_SQL)

SCHEDULE_MATRIX_WITH_SECTIONS_SQL = _matrix_sql(
    _DEFAULT_TERMS_SQL, DEFAULT_TERMS, include_canceled=True, include_section=True
)

# The full-history report over the spine from the first sheet row's term to
# Fall 2030; its columns are spelled for a first term of Spring 2016.
_SPINE_LABELS = tuple(T.term_label(o) for o in range(T.parse_term("Spring 2016"), T.parse_term("Fall 2030") + 1))
_SPINE_SQL = rf"""
SELECT CASE o % 3 WHEN 0 THEN 'Spring' WHEN 1 THEN 'Summer' ELSE 'Fall' END || ' ' || CAST(o // 3 AS VARCHAR) AS term,
       o AS term_ord
FROM (SELECT unnest(generate_series(lo, 3 * 2030 + 2)) AS o
      FROM (SELECT {_TERM_ORD_SQL.format(t="arg_min(term, row_id)")} AS lo FROM sections))
"""
SCHEDULE_MATRIX_ALL_TERMS_SQL = _matrix_sql(_SPINE_SQL, _SPINE_LABELS)

ATTACH_DIMENSIONS_SQL = rf"""
WITH a AS ({SECTION_ASSIGNMENTS_SQL}),
cat AS (SELECT row_id AS class_row_id, regexp_replace(class, '[ \r\n]', '', 'g') AS class, title, {_CREDITS} AS credits,
               coalesce(inactive, false) AS class_inactive, type FROM classes),
inst AS (SELECT row_id AS instructor_row_id, regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id,
                coalesce(first_name, 'NA') || ' ' || coalesce(last_name, 'NA')
                  || CASE WHEN inactive THEN ' (inactive)' ELSE '' END AS instructor
         FROM instructors)
SELECT a.row_id, a.member, a.class, a.instructor_id, cat.class_row_id, inst.instructor_row_id, inst.instructor,
       cat.title, cat.credits, cat.class_inactive, cat.type
FROM a LEFT JOIN inst ON inst.instructor_id = a.instructor_id LEFT JOIN cat ON cat.class = a.class
"""

# Markup escaping as ordered replacements: ampersand first, then the kept tags restored.
_ESCAPES = (
    ("'&'", "'&amp;'"), ("'<'", "'&lt;'"), ("'>'", "'&gt;'"), ("chr(10)", "'<br>'"),
    ("'&lt;i&gt;'", "'<i>'"), ("'&lt;/i&gt;'", "'</i>'"), ("'&lt;u&gt;'", "'<u>'"), ("'&lt;/u&gt;'", "'</u>'"),
)
_ESCAPE_SQL = "{c}"
for _old, _new in _ESCAPES:
    _ESCAPE_SQL = f"replace({_ESCAPE_SQL}, {_old}, {_new})"

ESCAPE_MARKUP_SQL = (
    f"SELECT row, {_ESCAPE_SQL.format(c='instructor_id')} AS instructor_id, {_ESCAPE_SQL.format(c='class')} AS class, "
    f"{_ESCAPE_SQL.format(c='full_title')} AS full_title, {_ESCAPE_SQL.format(c='instructor')} AS Instructor, "
    + ", ".join(
        f"{_ESCAPE_SQL.format(c=t)} AS {t}" for t in ("fall_2025", "spring_2026", "fall_2026", "spring_2027", "fall_2027")
    )
    + f" FROM ({SCHEDULE_MATRIX_SQL})"
)

CLASSIFY_CELLS_SQL = rf"""
WITH c AS ({SCHEDULE_CELLS_SQL}),
r AS ({ABSENCE_REASONS_SQL})
SELECT class_row_id, subtitle, instructor_id, instructor_row_id, term, value,
       CASE WHEN value = '?' THEN 'unknown' WHEN value IN ('no', 'canceled') THEN 'not_offered'
            WHEN source = 'fill' AND value IN (SELECT reason FROM r) THEN 'absent' ELSE 'offered' END AS kind
FROM c
"""

EDITABLE_CELLS_SQL = rf"""
WITH c AS ({SCHEDULE_CELLS_SQL}),
r AS ({ABSENCE_REASONS_SQL}),
actor AS (SELECT instructor_id FROM ({ACTIVE_ROSTER_SQL}) WHERE rank = 1),
e AS (SELECT *, coalesce(3 * CAST(regexp_extract(term, '[0-9]{{4}}') AS INTEGER)
                   + CASE regexp_extract(term, 'Spring|Summer|Fall') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END
                   > 6077 AND instructor_id = (SELECT instructor_id FROM actor), false) AS editable,
             value IN (SELECT reason FROM r) AS is_reason
      FROM c)
SELECT class_row_id, subtitle, instructor_id, instructor_row_id, term, editable AS can_add,
       editable AND is_reason AS can_delete_absence,
       editable AND NOT is_reason AND starts_with(value, '<i>') AS can_unschedule
FROM e
"""

FALL_TERM_VIEW_SQL = rf"""
SELECT row, full_title, Instructor, fall_2025, fall_2026, fall_2027,
       CAST((fall_2025 NOT IN ('no', '?', 'canceled'))::INT + (fall_2026 NOT IN ('no', '?', 'canceled'))::INT
            + (fall_2027 NOT IN ('no', '?', 'canceled'))::INT AS INTEGER) AS offered_cells
FROM ({ESCAPE_MARKUP_SQL})
"""
