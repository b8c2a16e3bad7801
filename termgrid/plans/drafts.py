"""Draft of the next year's schedule from this year's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R
from termgrid.plans import paths as P
from termgrid.plans import schedule as S
from termgrid.plans import sections as SEC

# Order in which drafts are numbered.
DRAFT_ORDER = ["_term_ord", "_class_first", "source_row_id"]


def _available(drafts: DataFrame, instructors: DataFrame, not_teaching: DataFrame) -> DataFrame:
    """(source_row_id, instructor_id): the people of each draft who are active
    and have no absence in its term."""
    members = drafts.select("source_row_id", "term", F.posexplode(S.member_ids("instructor_id")).alias("member", "instructor_id"))
    members = members.where(F.col("instructor_id") != S.NO_INSTRUCTOR)
    inactive = instructors.where(X.is_true("inactive")).select(X.strip_key("instructor_id").alias("instructor_id"))
    absent = S.latest_absences(not_teaching).select("instructor_id", "term")
    free = members.join(inactive, "instructor_id", "left_anti").join(absent, ["instructor_id", "term"], "left_anti")
    return R.ordered_concat(free, ["source_row_id"], "instructor_id", ["member"], ", ")


def draft_next_year(
    sections: DataFrame, classes: DataFrame, instructors: DataFrame, not_teaching: DataFrame, year: int
) -> DataFrame:
    """One draft section for each live section of ``year`` whose class is active
    and has nothing planned in the same season of the next year.

    Both sides find their class through the catalog's aliases.  Inactive and
    absent people are left out of a draft.  ``row_id`` is null: number the drafts
    in ``DRAFT_ORDER`` as they are appended.
    """
    following = {f"{s} {year}": f"{s} {year + 1}" for s in T.SEASONS}
    pairs = F.create_map(*[F.lit(x) for pair in following.items() for x in pair])
    catalog = P.path_catalog(classes).select(
        F.col("path_class").alias("_code"), F.col("class").alias("_class"), F.col("inactive").alias("_inactive")
    )
    live = SEC.live_rows(sections).where(F.col("term").isin([*following, *following.values()]))
    known = live.join(catalog, X.strip_key("class") == F.col("_code"))
    planned = known.where(F.col("term").isin(list(following.values()))).select("term", F.col("_class").alias("class"))
    sources = known.where(F.col("term").isin(list(following)) & ~F.col("_inactive")).select(
        F.col("row_id").alias("source_row_id"),
        F.element_at(pairs, F.col("term")).alias("term"),
        F.col("_class").alias("class"),
        "section", "subtitle", "instructor_id", "enrollment_cap", "building",
        X.strip_room_tail("room").alias("room"),
        "days", "start_time", "end_time",
    )
    drafts = sources.join(planned.distinct(), ["term", "class"], "left_anti")
    people = _available(drafts, instructors, not_teaching)
    firsts = classes.groupBy(X.strip_key("class").alias("class")).agg(F.min("row_id").alias("_class_first"))
    return (
        drafts.drop("instructor_id")
        .join(people, "source_row_id", "left")
        .join(firsts, "class")
        .select(
            F.lit(None).cast("long").alias("row_id"), "source_row_id", "term", "class", "section", "subtitle",
            F.coalesce("instructor_id", F.lit(S.NO_INSTRUCTOR)).alias("instructor_id"),
            "enrollment_cap", "building", "room", "days", "start_time", "end_time",
            F.lit(False).alias("confirmed"), T.term_ord("term").alias("_term_ord"), "_class_first",
        )
    )
