"""What changed in the schedule report between two dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.plans import schedule as S

CELL = ["class_row_id", "class", "subtitle", "instructor_id", "instructor_row_id", "term"]


def as_known(table: DataFrame, date: dt.datetime) -> DataFrame:
    """The rows that a table held at ``date``: those created later are missing,
    and those deleted later are not deleted yet.  Edited values are not undone."""
    moment = F.lit(date).cast("timestamp_ntz")
    known = table.where(F.col("created").isNull() | (F.col("created") <= moment))
    return known.withColumn("deleted", F.when(F.col("deleted") <= moment, F.col("deleted")))


def schedule_changes(
    sections: DataFrame, not_teaching: DataFrame, instructors: DataFrame, classes: DataFrame,
    since: dt.datetime, until: dt.datetime, opts: S.MatrixOptions,
) -> DataFrame:
    """Report cells whose value differs between ``since`` and ``until``.

    A group of the report that exists at one date only is 'added' or 'dropped',
    with the cells that its sections fill.  Both reports have the terms of
    ``opts``.  Cells meet in one aggregation, where a null is equal to a null.
    """

    def cells(date: dt.datetime, side: str) -> DataFrame:
        report = S.schedule_cells(as_known(sections, date), as_known(not_teaching, date), instructors, classes, opts)
        return report.select(*CELL, F.lit(side).alias("side"), F.struct("value", "source").alias("cell"))

    both = cells(since, "old").unionByName(cells(until, "new"))
    old, new = (F.max(F.when(F.col("side") == s, F.col("cell"))).alias(s) for s in ("old", "new"))
    found = both.groupBy(*CELL).agg(old, new)
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    )
    filled = F.coalesce("old.source", "new.source") == "fill"
    return (
        found.withColumn("change", change)
        .where(~F.col("old.value").eqNullSafe(F.col("new.value")) & ((F.col("change") == "changed") | ~filled))
        .select(*CELL, "change", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))
    )
