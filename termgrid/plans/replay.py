"""All requests in the order they were made, each judged by its own date.

No request is processed one at a time.  What a removal finds depends only on the
rows that exist before it and on earlier removals of the same rows.  So each
table row looks for the first removal after its own appearance that names it;
that is a fill-down over one ordered list of rows and removals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.operators import rows as R
from termgrid.plans import edits as E
from termgrid.plans import schedule as S
from termgrid.plans.terms import LOCAL_ZONE, stamp_local_time

# Requests made at the same moment are taken in this order.
ABSENCE, CLASS, REMOVAL = range(3)
ABSENCE_KEY = ["instructor_id", "term"]
SECTION_KEY = ["class", "instructor_id", "term"]


@dataclass
class Replay:
    """Outcome of every request, and both tables afterwards."""

    outcomes: DataFrame
    not_teaching: DataFrame
    sections: DataFrame


def _with_moment(requests: DataFrame, kind: int) -> DataFrame:
    """Requests with ``moment``, their place among all requests."""
    return requests.withColumn("moment", F.struct("requested_at", F.lit(kind).alias("turn"), "request_id"))


def _own_term(zone: str) -> Column:
    """Ordinal of the term in which a request was made."""
    return T.term_ord(T.date_to_term(stamp_local_time(F.col("requested_at"), zone)))


def first_removals(rows: DataFrame, removals: DataFrame, keys: list[str]) -> DataFrame:
    """(row_id, removed_at) for each row (keys, row_id, moment) that a removal
    (keys, moment) follows: the moment of the first one with equal keys.

    Rows without a moment were there from the start.  A null key equals nothing.
    Rows and removals are numbered by key and from late to early, and each row
    takes the last removal before it in that list.  The list is cut by place, not
    by key, so one key may hold any share of it.
    """
    named = removals.dropna(subset=keys).select(*keys, "moment")
    rows = rows.join(named.select(*keys).distinct(), keys, "left_semi").select(*keys, "moment", "row_id")
    removal = F.struct(*keys, "moment").alias("removal")
    events = named.select("*", F.lit(None).cast("long").alias("row_id"), removal)
    listed = events.unionByName(rows, allowMissingColumns=True)
    numbered = R.with_row_id(listed, [*keys, F.col("moment").desc_nulls_last(), "row_id"], "place")
    filled = R.fill_down(numbered, ["removal"], "place").where(F.col("row_id").isNotNull())
    same = [F.col(f"removal.{k}") == F.col(k) for k in keys]
    for condition in same:
        filled = filled.where(condition)
    return filled.select("row_id", F.col("removal.moment").alias("removed_at"))


def _stamps(removed: DataFrame, zone: str) -> DataFrame:
    return removed.select("row_id", stamp_local_time(F.col("removed_at.requested_at"), zone).alias("deleted"))


def replay_requests(
    not_teaching: DataFrame, sections: DataFrame, absence_requests: DataFrame, class_requests: DataFrame,
    removal_requests: DataFrame, zone: str = LOCAL_ZONE,
) -> Replay:
    """Apply all requests by the time they were made.

    An absence or class request is valid if its term is later than the one it was
    made in, and becomes a new row.  A removal deletes the current absence, or all
    live sections, that it names at its moment, rows appended earlier included.
    """
    absences = E.validate_absence_requests(_with_moment(absence_requests, ABSENCE), _own_term(zone))
    classes = E.validate_class_requests(_with_moment(class_requests, CLASS), _own_term(zone))
    removals = _with_moment(removal_requests, REMOVAL)

    new_absences = E.absence_rows(not_teaching, absences.where("valid"), ["moment"], zone)
    new_sections = E.section_rows(sections, classes.where("valid"), ["moment"], zone)
    all_absences = not_teaching.unionByName(E.as_table_rows(new_absences, "not_teaching"))
    all_sections = sections.unionByName(E.as_table_rows(new_sections, "sections"))

    present = F.lit(None).cast(removals.schema["moment"].dataType).alias("moment")
    current = S.latest_absences(not_teaching).select(*ABSENCE_KEY, "row_id", present)
    current = current.unionByName(new_absences.select(*ABSENCE_KEY, "row_id", "moment"))
    hidden_too = first_removals(current, removals.where("kind = 'absence'"), ABSENCE_KEY)
    # Of the absences that wait for one removal, the last one hides the others.
    gone_absences = hidden_too.groupBy("removed_at").agg(F.max("row_id").alias("row_id"))

    moments = new_sections.select("row_id", "moment")
    assigned = S.section_assignments(sections).where("not canceled").select(*SECTION_KEY, "row_id", present)
    added = S.section_assignments(E.as_table_rows(new_sections, "sections")).select(*SECTION_KEY, "row_id")
    assigned = assigned.unionByName(added.join(moments, "row_id"))
    # A section goes with the first removal that names any of its people.
    gone_sections = first_removals(assigned, removals.where("kind = 'section'"), SECTION_KEY)
    gone_sections = gone_sections.groupBy("row_id").agg(F.min("removed_at").alias("removed_at"))

    def judged(checked: DataFrame, kind: str) -> DataFrame:
        return checked.select(
            F.lit(kind).alias("kind"), "request_id", F.when(F.col("valid"), "applied").otherwise("rejected").alias("outcome"),
            "errors", F.col("valid").cast("long").alias("rows"),
        )

    removed = gone_absences.select("removed_at").unionByName(gone_sections.select("removed_at"))
    counts = removed.groupBy(F.col("removed_at.request_id").alias("request_id")).agg(F.count("*").alias("n"))
    done = removals.join(counts, "request_id", "left").select(
        F.concat(F.lit("remove_"), "kind").alias("kind"),
        "request_id",
        F.when(F.col("n") > 0, "applied").otherwise("no_target").alias("outcome"),
        F.array().cast("array<string>").alias("errors"),
        F.coalesce("n", F.lit(0)).alias("rows"),
    )
    return Replay(
        judged(absences, "absence").unionByName(judged(classes, "class")).unionByName(done),
        E.apply_stamps(all_absences, _stamps(gone_absences, zone)),
        E.apply_stamps(all_sections, _stamps(gone_sections, zone)),
    )
