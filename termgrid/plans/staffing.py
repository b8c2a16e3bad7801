"""Instructors for planned sections that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R
from termgrid.plans import bookings as B
from termgrid.plans import schedule as S
from termgrid.plans import sections as SEC
from termgrid.plans import workload as W

SLOT = ["class", "term", "meeting"]


def _planned(sections: DataFrame, classes: DataFrame) -> DataFrame:
    """Live sections of valid terms with their catalog class and meeting."""
    rows = SEC.live_rows(sections).where(T.term_valid("term")).select(
        "row_id", "term", T.term_ord("term").alias("term_ord"), X.strip_key("class").alias("code"), "instructor_id",
        B.meeting().alias("meeting"),
    )
    return rows.join(W.catalog_classes(classes), "code", "left").withColumn("class", F.coalesce("known_class", "code"))


def open_sections(sections: DataFrame, classes: DataFrame, current: str) -> DataFrame:
    """(row_id, class, term, meeting) of sections after ``current`` that nobody
    is assigned to."""
    unassigned = F.forall(S.member_ids("instructor_id"), lambda p: p == S.NO_INSTRUCTOR)
    later = F.col("term_ord") > T.parse_term(current)
    return _planned(sections, classes).where(later & unassigned).select("row_id", *SLOT)


def staff_open_sections(
    sections: DataFrame, classes: DataFrame, instructors: DataFrame, not_teaching: DataFrame, current: str, most: int = 3
) -> DataFrame:
    """Up to ``most`` people for each open section: active ones who taught the
    class before and are neither absent nor teaching at its times.

    Those who taught it most often come first, then those who did so last.
    Candidates are found once for all sections of a class that meet at the same
    times, so a class with very many open sections is no larger task.
    """
    rows = _planned(sections, classes)
    taught = rows.where(F.col("term_ord") <= T.parse_term(current)).select(
        "class", "term_ord", F.explode(S.known_people("instructor_id")).alias("instructor_id")
    )
    history = taught.groupBy("class", "instructor_id").agg(
        F.count("*").alias("times_taught"), F.max("term_ord").alias("last")
    )
    roster = instructors.groupBy(X.strip_key("instructor_id").alias("instructor_id")).agg(
        F.bool_or(X.is_true("inactive")).alias("inactive")
    )
    history = history.join(roster.where("not inactive"), "instructor_id", "left_semi")

    wanted = open_sections(sections, classes, current)
    slots = wanted.select(*SLOT).distinct()
    busy = rows.where(F.col("term_ord") > T.parse_term(current)).select(
        "term", F.explode(S.known_people("instructor_id")).alias("instructor_id"), F.col("meeting").alias("taken")
    )
    busy = busy.where(F.col("taken").isNotNull()).distinct()
    absent = S.latest_absences(not_teaching).select("instructor_id", "term")
    free = slots.join(history, "class").join(absent, ["instructor_id", "term"], "left_anti").alias("slot")
    same = (F.col("slot.term") == F.col("busy.term")) & (F.col("slot.instructor_id") == F.col("busy.instructor_id"))
    free = free.join(busy.alias("busy"), same & B.overlap("slot.meeting", "busy.taken"), "left_anti")

    order = Window.partitionBy(*SLOT).orderBy(F.desc("times_taught"), F.desc("last"), "instructor_id")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    best = best.select(*SLOT, "rank", "instructor_id", "times_taught", T.ord_to_label("last").alias("last_taught"))
    return R.null_safe_join(wanted, best, SLOT).select(
        "row_id", "rank", "term", "class", "instructor_id", "times_taught", "last_taught"
    )
