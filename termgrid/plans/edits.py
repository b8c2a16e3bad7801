"""Bulk edits driven by request tables and an edit log.

Single-record form edits are expressed as table transforms:

- requests are validated, normalized and appended as new rows numbered
  after the table's last ``row_id``;
- removal requests tombstone rows (stamp ``deleted``) or flag them for hard
  removal;
- the cell edit log is replayed (latest edit per cell wins) into a new
  table, and the change set (updates, adds, deletes) is committed to a new
  location, never over the table being read.

Request order matters only for who reaches a row first; that is the lowest
request id targeting it, so no request is replayed one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termgrid.functions import terms as TM
from termgrid.functions import text as X
from termgrid.operators import rows as R
from termgrid.plans import schedule as S
from termgrid.plans.terms import LOCAL_ZONE, stamp_local_time
from termgrid.sources.tables import DECLARED, truncated

CURRENT_TERM = "Fall 2025"
SECTION_COLUMNS = tuple(f.name for f in DECLARED["sections"].fields)
_TS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# ------------------------------------------------------------ validation

def _errors(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _not_future(term: Column, current: str | Column) -> Column:
    """True for a term that is malformed or not after ``current``, a label or a
    column with an ordinal."""
    now = F.lit(TM.parse_term(current)) if isinstance(current, str) else current
    ok = TM.term_valid(term) & (TM.term_ord(term) > now)
    return ~X.is_missing(term) & ~F.coalesce(ok, F.lit(False))


def validate_absence_requests(requests: DataFrame, current: str | Column = CURRENT_TERM) -> DataFrame:
    errors = _errors(
        ("missing_instructor", X.is_missing("instructor_id")),
        ("missing_term", X.is_missing("term")),
        ("missing_reason", X.is_missing("reason")),
        ("term_not_future", _not_future(F.col("term"), current)),
    )
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def needs_subtitle(cls: Column) -> Column:
    return F.coalesce(cls.rlike(X.SPECIAL_TOPICS), F.lit(False))


def validate_class_requests(requests: DataFrame, current: str | Column = CURRENT_TERM) -> DataFrame:
    errors = _errors(
        ("missing_instructor", X.is_missing("instructor_id")),
        ("missing_term", X.is_missing("term")),
        ("missing_class", X.is_missing("class")),
        ("missing_subtitle", needs_subtitle(F.col("class")) & X.is_missing("subtitle")),
        ("term_not_future", _not_future(F.col("term"), current)),
    )
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_requests(absence_requests: DataFrame, class_requests: DataFrame, current: str = CURRENT_TERM) -> DataFrame:
    """Every error of every request, in a fixed order, and a valid flag."""
    a = validate_absence_requests(absence_requests, current).select(
        F.lit("absence").alias("kind"), "request_id", "errors", "valid"
    )
    c = validate_class_requests(class_requests, current).select(
        F.lit("class").alias("kind"), "request_id", "errors", "valid"
    )
    return a.unionByName(c)


# --------------------------------------------------------- normalization

def _present(c: Column) -> Column:
    return F.when(~X.is_missing(c), c)


def normalize_requests(class_requests: DataFrame) -> DataFrame:
    """Class requests as schedule field values."""
    members = F.concat(F.array(F.col("instructor_id")), F.coalesce(F.col("co_instructors"), F.array().cast("array<string>")))
    joined = F.array_join(members, ", ")
    room_id, slot, cls = F.col("room_id"), F.col("timeslot"), F.col("class")
    return class_requests.select(
        "request_id", "term", "class",
        F.when(joined != "", joined).alias("instructor_id"),
        F.when(needs_subtitle(cls) & ~X.is_missing("subtitle"), F.col("subtitle")).alias("subtitle"),
        _present(F.col("section")).alias("section"),
        F.regexp_substr(F.col("max_students"), F.lit("[0-9]+")).try_cast("int").alias("enrollment_cap"),
        F.regexp_substr(room_id, F.lit("^[^ ]+")).alias("building"),
        F.regexp_substr(room_id, F.lit("(?s)(?<= ).+")).alias("room"),
        F.regexp_substr(slot, F.lit("^[^:]+")).alias("days"),
        F.regexp_substr(slot, F.lit("(?<=: )[^-]+")).alias("start_time"),
        F.regexp_substr(slot, F.lit("(?s)(?<=-).+")).alias("end_time"),
        "notes",
    )


# --------------------------------------------------------------- appends

class AppendError(ValueError):
    """Appended rows mix set and missing ids."""


def next_row_ids(table: DataFrame, new_rows: DataFrame, order: list[str], name: str = "row_id") -> DataFrame:
    """Number ``new_rows`` in ``order`` after the table's highest row_id,
    without gaps (an empty table starts at 1)."""
    last = table.agg(F.max("row_id")).collect()[0][0] or 0
    numbered = R.with_row_id(new_rows, order, "_seq")
    return numbered.withColumn(name, (F.col("_seq") + F.lit(last)).cast("long")).drop("_seq")


def assign_append_ids(table: DataFrame, new_rows: DataFrame, order: list[str], key: str = "row_id") -> DataFrame:
    """Ids for rows to append: all missing ids continue after the table's
    last id (in ``order``), all set ids are kept, and a mix is an error."""
    counts = new_rows.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("set")).collect()[0]
    if counts["set"] == counts["n"]:
        return new_rows
    if counts["set"] > 0:
        raise AppendError(f"{counts['set']} of {counts['n']} appended rows already have an id")
    return next_row_ids(table, new_rows.drop(key), order, key)


@dataclass
class AppendResult:
    appended: DataFrame
    rejected: DataFrame


def absence_rows(not_teaching: DataFrame, valid: DataFrame, order: list[str], zone: str = LOCAL_ZONE) -> DataFrame:
    """Absence requests as new not_teaching rows, numbered in ``order``, beside
    the requests' own columns."""
    return next_row_ids(not_teaching, valid, order).withColumns(
        {
            "created": stamp_local_time(F.col("requested_at"), zone),
            "deleted": F.lit(None).cast("timestamp_ntz"),
        }
    )


def section_rows(sections: DataFrame, valid: DataFrame, order: list[str], zone: str = LOCAL_ZONE) -> DataFrame:
    """Class requests as new unconfirmed section rows, numbered in ``order``,
    beside the columns of ``order``."""
    own = valid.select(*dict.fromkeys(["request_id", "requested_at", *order]))
    return next_row_ids(sections, normalize_requests(valid).join(own, "request_id"), order).withColumns(
        {"created": stamp_local_time(F.col("requested_at"), zone), "confirmed": F.lit(False)}
    )


def add_absences(
    not_teaching: DataFrame, absence_requests: DataFrame, current: str = CURRENT_TERM, zone: str = LOCAL_ZONE
) -> AppendResult:
    """Valid absence requests as new not_teaching rows, in request order."""
    checked = validate_absence_requests(absence_requests, current)
    rows = absence_rows(not_teaching, checked.where("valid"), ["request_id"], zone)
    return AppendResult(
        rows.select("row_id", "term", "instructor_id", "reason", "created", "deleted"),
        checked.where(~F.col("valid")).select("request_id", "errors"),
    )


def add_sections(
    sections: DataFrame, class_requests: DataFrame, current: str = CURRENT_TERM, zone: str = LOCAL_ZONE
) -> AppendResult:
    """Valid class requests as new unconfirmed section rows, in request order."""
    checked = validate_class_requests(class_requests, current)
    rows = section_rows(sections, checked.where("valid"), ["request_id"], zone).select(
        "row_id", "term", "class", "section", "subtitle", "instructor_id", "enrollment_cap", "building", "room",
        "days", "start_time", "end_time", "created", "confirmed", "notes",
    )
    return AppendResult(rows, checked.where(~F.col("valid")).select("request_id", "errors"))


def as_table_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows with every declared column of ``table`` (missing ones null)."""
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in DECLARED[table].fields
        ]
    )


# ------------------------------------------------------------- removals

@dataclass
class StampResult:
    stamped: DataFrame
    rejected: DataFrame


def _first_request_per_target(targets: DataFrame, requests: DataFrame, zone: str) -> StampResult:
    """Each target row goes to the lowest request id reaching it; a request
    that is first for none of its targets (or has none) is rejected."""
    winners = targets.groupBy("row_id").agg(F.min("request_id").alias("request_id"))
    stamped = winners.join(requests.select("request_id", "requested_at"), "request_id").select(
        "row_id", "request_id", stamp_local_time(F.col("requested_at"), zone).alias("deleted")
    )
    rejected = requests.join(winners.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", F.lit("no live target").alias("error")
    )
    return StampResult(stamped, rejected)


def remove_absences(not_teaching: DataFrame, removal_requests: DataFrame, zone: str = LOCAL_ZONE) -> StampResult:
    """Tombstone the current absence named by each absence removal request."""
    requests = removal_requests.where(F.col("kind") == "absence")
    current = S.latest_absences(not_teaching).select("row_id", "instructor_id", "term")
    targets = requests.join(current, ["instructor_id", "term"]).select("row_id", "request_id")
    return _first_request_per_target(targets, requests, zone)


def section_targets(sections: DataFrame, removal_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, targets): section removal requests and the live,
    uncanceled source rows each reaches by cleaned class, instructor and term."""
    requests = removal_requests.where(F.col("kind") == "section")
    assigned = S.section_assignments(sections).where(~F.col("canceled")).select(
        "row_id", "class", "instructor_id", "term"
    )
    targets = requests.join(assigned, ["class", "instructor_id", "term"]).select("row_id", "request_id").distinct()
    return requests, targets


def unschedule_sections(sections: DataFrame, removal_requests: DataFrame, zone: str = LOCAL_ZONE) -> StampResult:
    """Tombstone whole source rows of the named class, instructor and term;
    co-instructors on those rows lose them too."""
    requests, targets = section_targets(sections, removal_requests)
    return _first_request_per_target(targets, requests, zone)


def stage_deletes(sections: DataFrame, removal_requests: DataFrame) -> DataFrame:
    """Rows flagged for hard removal, with the lowest request reaching each."""
    _, targets = section_targets(sections, removal_requests)
    return targets.groupBy("row_id").agg(F.min("request_id").alias("first_request_id")).select(
        "row_id", F.lit(True).alias("_delete"), "first_request_id"
    )


def apply_stamps(table: DataFrame, stamped: DataFrame) -> DataFrame:
    """The table with ``deleted`` set on stamped rows."""
    stamps = stamped.select("row_id", F.col("deleted").alias("_stamp"))
    out = table.join(stamps, "row_id", "left")
    return out.withColumn("deleted", F.coalesce(F.col("_stamp"), F.col("deleted"))).select(*table.columns)


# -------------------------------------------------------------- edit log

def _typed_value(value: Column, dtype: T.DataType) -> Column:
    """Edit text converted to a column type (null when it does not convert)."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return truncated(value, dtype)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(
            value.rlike(_TS_TEXT), F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
        )
    return value


@dataclass
class EditResult:
    winners: DataFrame
    rejected: DataFrame


def winning_edits(sections: DataFrame, section_edits: DataFrame) -> EditResult:
    """Accepted edits, latest per (row_id, column_name); ties go to the
    larger value, null lowest.  Rejected edits carry a reason."""
    types = {f.name: f.dataType for f in sections.schema.fields}
    editable = [c for c in SECTION_COLUMNS if c != "row_id"]
    log = section_edits.select("row_id", "column_name", "new_value", "edited_at", "editor").distinct()
    # Which logged ids exist: a semi-join of the table's ids against the
    # (usually much smaller) set of logged ids, so the log side can be
    # broadcast and the table's ids are never shuffled.
    logged = log.select("row_id").distinct()
    known = sections.select("row_id").join(logged, "row_id", "left_semi").withColumn("_known", F.lit(True))
    log = log.join(known, "row_id", "left")
    converts = F.lit(False)
    for c in editable:
        ok = F.col("new_value").isNull() | _typed_value(F.col("new_value"), types[c]).isNotNull()
        converts = F.when(F.col("column_name") == F.lit(c), ok).otherwise(converts)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_row"))
        .when(~F.col("column_name").isin(editable), F.lit("unknown_column"))
        .when(~converts, F.lit("bad_value"))
    )
    checked = log.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull())
    winners = accepted.groupBy("row_id", "column_name").agg(
        F.max(F.struct("edited_at", "new_value")).getField("new_value").alias("new_value")
    )
    rejected = checked.where(F.col("reason").isNotNull()).drop("_known")
    return EditResult(winners, rejected)


def _edits_wide(winners: DataFrame, sections: DataFrame) -> DataFrame:
    """One row per edited row_id with a (set, value) struct per column."""
    types = {f.name: f.dataType for f in sections.schema.fields}
    editable = [c for c in SECTION_COLUMNS if c != "row_id"]
    aggs = [
        F.max(
            F.when(
                F.col("column_name") == F.lit(c),
                F.struct(F.lit(True).alias("set"), _typed_value(F.col("new_value"), types[c]).alias("v")),
            )
        ).alias(f"_e_{c}")
        for c in editable
    ]
    return winners.groupBy("row_id").agg(*aggs)


def _edited_rows(sections: DataFrame, wide: DataFrame, how: str) -> DataFrame:
    """Sections rows with winning values applied and ``_changed``: the
    columns whose value really changes (null equals ''), sorted.  ``how`` is
    'left' for every row or 'inner' for edited rows only."""
    types = {f.name: f.dataType for f in sections.schema.fields}
    joined = sections.join(wide, "row_id", how)
    cols, changed = [F.col("row_id")], []
    for c in SECTION_COLUMNS[1:]:
        e = F.col(f"_e_{c}")
        is_set = F.coalesce(e.getField("set"), F.lit(False))
        cols.append(F.when(is_set, e.getField("v")).otherwise(F.col(c)).alias(c))
        changed.append(F.when(is_set & ~_same(F.col(c), e.getField("v"), types[c]), F.lit(c)))
    names = F.array_sort(F.array_compact(F.array(*changed)))
    return joined.select(*cols, names.alias("_changed"))


def apply_section_edits(sections: DataFrame, section_edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new sections, rejected edits): every row with winning values applied."""
    edits = winning_edits(sections, section_edits)
    wide = _edits_wide(edits.winners, sections)
    return _edited_rows(sections, wide, "left").drop("_changed"), edits.rejected


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _same(old: Column, new: Column, dtype: T.DataType) -> Column:
    """Null equals the empty string; other values compare exactly."""
    if isinstance(dtype, T.StringType):
        return F.nullif(old, F.lit("")).eqNullSafe(F.nullif(new, F.lit("")))
    return old.eqNullSafe(new)


def stage_updates(sections: DataFrame, section_edits: DataFrame) -> DataFrame:
    """Per edited row: the columns whose value really changes, and a flag."""
    wide = _edits_wide(winning_edits(sections, section_edits).winners, sections)
    edited = _edited_rows(sections, wide, "inner")
    return edited.select("row_id", F.col("_changed").alias("changed_columns"), (F.size("_changed") > 0).alias("_update"))


def diff_cells(sections: DataFrame, edited: DataFrame) -> DataFrame:
    """(row_id, column_name, old_value, new_value) for every changed cell."""
    types = {f.name: f.dataType for f in sections.schema.fields}
    old = sections.select("row_id", F.struct(*[F.col(c) for c in SECTION_COLUMNS[1:]]).alias("_old"))
    new = edited.select("row_id", F.struct(*[F.col(c) for c in SECTION_COLUMNS[1:]]).alias("_new"))
    joined = old.join(new, "row_id")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(F.col(f"_old.{c}"), types[c]).alias("old_value"),
                _as_text(F.col(f"_new.{c}"), types[c]).alias("new_value"),
                (~_same(F.col(f"_old.{c}"), F.col(f"_new.{c}"), types[c])).alias("_diff"),
            )
            for c in SECTION_COLUMNS[1:]
        ]
    )
    exploded = joined.select("row_id", F.inline(F.filter(cells, lambda x: x["_diff"])))
    return exploded.select("row_id", "column_name", "old_value", "new_value")


def edited_rows_only(sections: DataFrame, section_edits: DataFrame) -> DataFrame:
    """Sections rows that have at least one accepted edit (old values)."""
    winners = winning_edits(sections, section_edits).winners.select("row_id").distinct()
    return sections.join(winners, "row_id", "left_semi")


def cells_by_row(section_edits: DataFrame) -> DataFrame:
    """Per edited row: its distinct edited columns, sorted, and the number of
    log rows (repeats included)."""
    return section_edits.groupBy("row_id").agg(
        F.array_sort(F.collect_set("column_name")).alias("columns"), F.count(F.lit(1)).alias("edits")
    )


def lookup_edited_rows(sections: DataFrame, section_edits: DataFrame, strict: bool = False) -> DataFrame:
    """The sections rows named by the edit log (unknown ids dropped)."""
    found = R.lookup_rows(sections, section_edits.select("row_id"), "row_id", strict)
    return found.select("row_id", "term", "class", "instructor_id")


# ------------------------------------------------------------ change set

@dataclass
class ChangeSet:
    """Updated rows (new values), added rows and deleted row ids."""

    updates: DataFrame
    adds: DataFrame
    deletes: DataFrame


def section_change_set(
    sections: DataFrame, section_edits: DataFrame, class_requests: DataFrame, removal_requests: DataFrame,
    current: str = CURRENT_TERM,
) -> ChangeSet:
    wide = _edits_wide(winning_edits(sections, section_edits).winners, sections)
    updates = _edited_rows(sections, wide, "inner").where(F.size("_changed") > 0).drop("_changed")
    adds = as_table_rows(add_sections(sections, class_requests, current).appended, "sections")
    deletes = stage_deletes(sections, removal_requests).select("row_id")
    return ChangeSet(updates, adds, deletes)


def hold(changes: ChangeSet) -> ChangeSet:
    """Keep the (small) change-set parts after first use, so counting and
    committing them computes the edits once; call ``release`` after."""
    return ChangeSet(changes.updates.persist(), changes.adds.persist(), changes.deletes.persist())


def release(changes: ChangeSet) -> None:
    for part in (changes.updates, changes.adds, changes.deletes):
        part.unpersist()


def apply_changes(sections: DataFrame, changes: ChangeSet) -> DataFrame:
    """Replace updated rows, append added rows, drop deleted rows."""
    touched = changes.updates.select("row_id").unionByName(changes.deletes.select("row_id"))
    kept = sections.join(touched, "row_id", "left_anti")
    updated = changes.updates.join(changes.deletes, "row_id", "left_anti")
    return kept.unionByName(updated.select(*sections.columns)).unionByName(changes.adds.select(*sections.columns))


def change_summary(changes: ChangeSet) -> DataFrame:
    """One row of counts over the change set; a row both updated and
    deleted is pending once."""
    tagged = (
        changes.adds.select(F.lit("add").alias("_k"), "row_id")
        .unionByName(changes.updates.select(F.lit("update").alias("_k"), "row_id"))
        .unionByName(changes.deletes.select(F.lit("delete").alias("_k"), "row_id"))
    )
    kind = F.col("_k")
    return tagged.agg(
        F.count_if(kind == "add").alias("n_add"),
        F.count_if(kind == "update").alias("n_update"),
        F.count_if(kind == "delete").alias("n_delete"),
        (F.count_if(kind == "add") + F.count_distinct(F.when(kind != "add", F.col("row_id")))).alias("n_pending"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views under
# their names; tests compare each job with its statement.  The current term
# is Fall 2025 (ordinal 3 * 2025 + 2); local times are America/Denver.

_TERM_ORD_SQL = (
    "3 * try_cast(nullif(regexp_extract({t}, '[0-9]{{4}}'), '') AS INTEGER) + CASE nullif(regexp_extract({t}, "
    "'Spring|Summer|Fall'), '') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END"
)
_NOT_FUTURE_SQL = (
    "(term IS NOT NULL AND term <> '' AND NOT coalesce(regexp_matches(term, '(Spring|Summer|Fall) [0-9]{4}') AND "
    + _TERM_ORD_SQL.format(t="term")
    + " > 6077, false))"
)

VALIDATE_REQUESTS_SQL = rf"""
WITH a AS (
  SELECT 'absence' AS kind, request_id, list_filter([
      CASE WHEN instructor_id IS NULL OR instructor_id = '' THEN 'missing_instructor' END,
      CASE WHEN term IS NULL OR term = '' THEN 'missing_term' END,
      CASE WHEN reason IS NULL OR reason = '' THEN 'missing_reason' END,
      CASE WHEN {_NOT_FUTURE_SQL} THEN 'term_not_future' END], lambda x: x IS NOT NULL) AS errors
  FROM absence_requests),
c AS (
  SELECT 'class' AS kind, request_id, list_filter([
      CASE WHEN instructor_id IS NULL OR instructor_id = '' THEN 'missing_instructor' END,
      CASE WHEN term IS NULL OR term = '' THEN 'missing_term' END,
      CASE WHEN class IS NULL OR class = '' THEN 'missing_class' END,
      CASE WHEN coalesce(regexp_matches(class, 'new|4700|5700'), false) AND (subtitle IS NULL OR subtitle = '')
           THEN 'missing_subtitle' END,
      CASE WHEN {_NOT_FUTURE_SQL} THEN 'term_not_future' END], lambda x: x IS NOT NULL) AS errors
  FROM class_requests)
SELECT kind, request_id, errors, len(errors) = 0 AS valid FROM a
UNION ALL
SELECT kind, request_id, errors, len(errors) = 0 FROM c
"""

NORMALIZE_REQUESTS_SQL = r"""
WITH j AS (
  SELECT *, array_to_string(list_filter(list_concat([instructor_id], coalesce(co_instructors, [])), lambda x: x IS NOT NULL),
                            ', ') AS joined
  FROM class_requests)
SELECT request_id, term, class, nullif(joined, '') AS instructor_id,
       CASE WHEN coalesce(regexp_matches(class, 'new|4700|5700'), false) AND subtitle IS NOT NULL AND subtitle <> ''
            THEN subtitle END AS subtitle,
       CASE WHEN section IS NOT NULL AND section <> '' THEN section END AS section,
       try_cast(nullif(regexp_extract(max_students, '[0-9]+'), '') AS INTEGER) AS enrollment_cap,
       nullif(regexp_extract(room_id, '^[^ ]+'), '') AS building,
       nullif(regexp_extract(room_id, '(?s) (.+)', 1), '') AS room,
       nullif(regexp_extract(timeslot, '^[^:]+'), '') AS days,
       nullif(regexp_extract(timeslot, ': ([^-]+)', 1), '') AS start_time,
       nullif(regexp_extract(timeslot, '(?s)-(.+)', 1), '') AS end_time,
       notes
FROM j
"""

ADD_ABSENCES_SQL = rf"""
WITH v AS (
  SELECT *, row_number() OVER (ORDER BY request_id) AS seq FROM absence_requests
  WHERE instructor_id IS NOT NULL AND instructor_id <> '' AND term IS NOT NULL AND term <> ''
    AND reason IS NOT NULL AND reason <> '' AND NOT {_NOT_FUTURE_SQL})
SELECT (SELECT coalesce(max(row_id), 0) FROM not_teaching) + seq AS row_id, term, instructor_id, reason,
       CAST(timezone('America/Denver', timezone('UTC', requested_at)) AS TIMESTAMP) AS created,
       CAST(NULL AS TIMESTAMP) AS deleted
FROM v
"""

ADD_SECTIONS_SQL = rf"""
WITH v AS (
  SELECT request_id, requested_at, row_number() OVER (ORDER BY request_id) AS seq FROM class_requests
  WHERE instructor_id IS NOT NULL AND instructor_id <> '' AND term IS NOT NULL AND term <> ''
    AND class IS NOT NULL AND class <> ''
    AND NOT (coalesce(regexp_matches(class, 'new|4700|5700'), false) AND (subtitle IS NULL OR subtitle = ''))
    AND NOT {_NOT_FUTURE_SQL}),
n AS ({NORMALIZE_REQUESTS_SQL})
SELECT (SELECT coalesce(max(row_id), 0) FROM sections) + v.seq AS row_id, n.term, n.class, n.section, n.subtitle,
       n.instructor_id, n.enrollment_cap, n.building, n.room, n.days, n.start_time, n.end_time,
       CAST(timezone('America/Denver', timezone('UTC', v.requested_at)) AS TIMESTAMP) AS created,
       false AS confirmed, n.notes
FROM v JOIN n USING (request_id)
"""

REMOVE_ABSENCES_SQL = rf"""
WITH r AS (SELECT * FROM removal_requests WHERE kind = 'absence'),
latest AS ({S.LATEST_ABSENCES_SQL}),
t AS (SELECT l.row_id, min(r.request_id) AS request_id FROM r JOIN latest l
        ON l.instructor_id = r.instructor_id AND l.term = r.term GROUP BY l.row_id)
SELECT t.row_id, t.request_id,
       CAST(timezone('America/Denver', timezone('UTC', r.requested_at)) AS TIMESTAMP) AS deleted
FROM t JOIN r USING (request_id)
"""

_SECTION_TARGETS_SQL = rf"""
r AS (SELECT * FROM removal_requests WHERE kind = 'section'),
a AS ({S.SECTION_ASSIGNMENTS_SQL}),
t AS (SELECT a.row_id, min(r.request_id) AS request_id FROM r JOIN a
        ON a.class = r.class AND a.instructor_id = r.instructor_id AND a.term = r.term
      WHERE NOT a.canceled GROUP BY a.row_id)
"""

UNSCHEDULE_SECTIONS_SQL = rf"""
WITH {_SECTION_TARGETS_SQL}
SELECT t.row_id, t.request_id,
       CAST(timezone('America/Denver', timezone('UTC', r.requested_at)) AS TIMESTAMP) AS deleted
FROM t JOIN r USING (request_id)
"""

STAGE_DELETES_SQL = rf"""
WITH {_SECTION_TARGETS_SQL}
SELECT row_id, true AS _delete, request_id AS first_request_id FROM t
"""

CELLS_BY_ROW_SQL = r"""
SELECT row_id, list_sort(list(DISTINCT column_name)) AS columns, count(*) AS edits FROM section_edits GROUP BY row_id
"""

LOOKUP_ROWS_SQL = r"""
SELECT row_id, term, class, instructor_id FROM sections
WHERE row_id IN (SELECT row_id FROM section_edits)
"""


def _edit_value_sql(column: str) -> str:
    kind = {f.name: f.dataType for f in DECLARED["sections"].fields}[column]
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return (
            "CASE WHEN regexp_full_match(new_value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            "THEN try_cast(trunc(CAST(new_value AS DOUBLE)) AS INTEGER) END"
        )
    if isinstance(kind, T.BooleanType):
        return "CASE lower(new_value) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(kind, T.TimestampNTZType):
        return (
            "CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(new_value, '%Y-%m-%d %H:%M:%S') END"
        )
    return "new_value"


_EDITABLE = [c for c in SECTION_COLUMNS if c != "row_id"]
_CONVERTS = " ".join(f"WHEN '{c}' THEN ({_edit_value_sql(c)}) IS NOT NULL" for c in _EDITABLE)

_WINNERS_SQL = f"""
log AS (SELECT DISTINCT row_id, column_name, new_value, edited_at, editor FROM section_edits),
ok AS (SELECT * FROM log
       WHERE row_id IN (SELECT row_id FROM sections)
         AND column_name IN ({", ".join(f"'{c}'" for c in _EDITABLE)})
         AND (new_value IS NULL OR CASE column_name {_CONVERTS} END)),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id, column_name
                                                 ORDER BY edited_at DESC, new_value DESC NULLS LAST) AS rn FROM ok)
        WHERE rn = 1),
wide AS (SELECT row_id, {", ".join(
    f"bool_or(column_name = '{c}') AS s_{c}, max(CASE WHEN column_name = '{c}' THEN {_edit_value_sql(c)} END) AS v_{c}"
    for c in _EDITABLE)}
         FROM win GROUP BY row_id)
"""

APPLY_SECTION_EDITS_SQL = f"""
WITH {_WINNERS_SQL}
SELECT s.row_id, {", ".join(f"CASE WHEN coalesce(w.s_{c}, false) THEN w.v_{c} ELSE s.{c} END AS {c}" for c in _EDITABLE)}
FROM sections s LEFT JOIN wide w USING (row_id)
"""


def _same_sql(column: str, old: str, new: str) -> str:
    kind = {f.name: f.dataType for f in DECLARED["sections"].fields}[column]
    if isinstance(kind, T.StringType):
        return f"(nullif({old}, '') IS NOT DISTINCT FROM nullif({new}, ''))"
    return f"({old} IS NOT DISTINCT FROM {new})"


STAGE_UPDATES_SQL = f"""
WITH {_WINNERS_SQL},
c AS (SELECT w.row_id, list_sort(list_filter([{", ".join(
    f"CASE WHEN coalesce(w.s_{c}, false) AND NOT {_same_sql(c, 's.' + c, 'w.v_' + c)} THEN '{c}' END"
    for c in _EDITABLE)}], lambda x: x IS NOT NULL)) AS changed_columns
      FROM wide w JOIN sections s USING (row_id))
SELECT row_id, changed_columns, len(changed_columns) > 0 AS _update FROM c
"""



_DIFF_ROWS_SQL = f"""
WITH {_WINNERS_SQL},
n AS ({APPLY_SECTION_EDITS_SQL}),
j AS (SELECT s.row_id, {", ".join(f"s.{c} AS o_{c}, n.{c} AS n_{c}" for c in _EDITABLE)}
      FROM sections s JOIN n USING (row_id) WHERE s.row_id IN (SELECT row_id FROM wide))
"""

DIFF_CELLS_SQL = _DIFF_ROWS_SQL + "\nUNION ALL\n".join(
    f"SELECT row_id, '{c}' AS column_name, CAST(o_{c} AS VARCHAR) AS old_value, CAST(n_{c} AS VARCHAR) AS new_value "
    f"FROM j WHERE NOT {_same_sql(c, 'o_' + c, 'n_' + c)}"
    for c in _EDITABLE
)

_ADDED_ROWS_SQL = f"""
SELECT row_id, term, class, section, subtitle, instructor_id, CAST(NULL AS INTEGER) AS preenrollment,
       CAST(NULL AS INTEGER) AS enrollment, enrollment_cap, building, room, days, start_time, end_time, created,
       CAST(NULL AS TIMESTAMP) AS updated, CAST(NULL AS TIMESTAMP) AS deleted, CAST(NULL AS BOOLEAN) AS canceled,
       confirmed, notes
FROM ({ADD_SECTIONS_SQL})
"""

APPLY_CHANGES_SQL = f"""
WITH upd AS (SELECT row_id FROM ({STAGE_UPDATES_SQL}) WHERE _update),
del AS (SELECT row_id FROM ({STAGE_DELETES_SQL})),
edited AS ({APPLY_SECTION_EDITS_SQL})
SELECT * FROM sections WHERE row_id NOT IN (SELECT row_id FROM upd) AND row_id NOT IN (SELECT row_id FROM del)
UNION ALL
SELECT * FROM edited WHERE row_id IN (SELECT row_id FROM upd) AND row_id NOT IN (SELECT row_id FROM del)
UNION ALL
{_ADDED_ROWS_SQL}
"""

CHANGE_SUMMARY_SQL = f"""
WITH upd AS (SELECT row_id FROM ({STAGE_UPDATES_SQL}) WHERE _update),
del AS (SELECT row_id FROM ({STAGE_DELETES_SQL})),
added AS ({ADD_SECTIONS_SQL})
SELECT (SELECT count(*) FROM added) AS n_add, (SELECT count(*) FROM upd) AS n_update,
       (SELECT count(*) FROM del) AS n_delete,
       (SELECT count(*) FROM added) + (SELECT count(*) FROM (SELECT row_id FROM upd UNION SELECT row_id FROM del)) AS n_pending
"""
