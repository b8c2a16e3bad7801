"""When sections meet, and what is booked twice at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import text as X
from termgrid.plans import schedule as S
from termgrid.plans import sections as SEC

# Letters of Monday to Friday, once TH is written as R.
DAY_LETTERS = "MTWRF"
CLOCK = r"^(1[0-2]|0?[1-9]):([0-5][0-9])([AaPp])"
# A building that stands for any place off the list.
OTHER_BUILDING = "Other"
SLOT = ["kind", "resource", "term", "weekday"]


def clock_minutes(text: str) -> Column:
    """Minutes after midnight of a text that starts like '2:05p', else null."""
    hour, minute = (F.regexp_extract(text, CLOCK, i).try_cast("int") for i in (1, 2))
    noon = F.when(F.lower(F.regexp_extract(text, CLOCK, 3)) == "p", 12 * 60).otherwise(0)
    return hour % 12 * 60 + minute + noon


def weekdays(days: str) -> Column:
    """Days of a pattern such as 'TTh' as numbers, 1 for Monday to 5 for Friday."""
    letters = F.replace(F.upper(days), F.lit("TH"), F.lit("R"))
    return F.array_compact(F.array(*[F.when(F.instr(letters, x) > 0, i) for i, x in enumerate(DAY_LETTERS, 1)]))


def _times() -> Column:
    """What a section's texts say about its days and times, as (weekdays, start, end)."""
    return F.struct(
        weekdays("days").alias("weekdays"), clock_minutes("start_time").alias("start"), clock_minutes("end_time").alias("end")
    )


def meeting() -> Column:
    """When a section meets, as (weekdays, start, end); null if that can't be read."""
    times = _times()
    return F.when((times.start < times.end) & (F.size(times.weekdays) > 0), times)


def overlap(a: str, b: str) -> Column:
    """Whether two meetings share a moment; touching ends and nulls do not."""
    a, b = F.col(a), F.col(b)
    return F.arrays_overlap(a.weekdays, b.weekdays) & (a.start < b.end) & (b.start < a.end)


def _resources() -> Column:
    """The room and the people that a section needs, as (kind, resource)."""
    room = X.strip_room_tail("room")
    has_room = ~X.is_blank("building") & ~X.is_blank(room) & (F.col("building") != OTHER_BUILDING)
    label = F.when(has_room, F.concat("building", F.lit(" "), room))
    rooms = F.array_compact(F.array(F.when(label.isNotNull(), F.struct(F.lit("room").alias("kind"), label.alias("resource")))))
    people = F.transform(
        S.known_people("instructor_id"), lambda p: F.struct(F.lit("instructor").alias("kind"), p.alias("resource"))
    )
    return F.concat(rooms, people)


def double_bookings(sections: DataFrame) -> DataFrame:
    """Rooms and instructors with overlapping sections, per term and weekday:
    how many sections overlap another, the most at one moment, and the minutes
    with two or more.

    Sections are counted per days, start and end first, so a resource that many
    sections share costs no more than any other.  In order of their starts, a
    section overlaps another if an earlier one ends after its start or the next
    one starts before its end.  Only the sections that do are then followed
    through the day.  Touching ends do not overlap.
    """
    # Texts are read inside of ``inline``: as plain columns, Spark would read them
    # again in every filter that uses them.
    timed = SEC.live_rows(sections).where(F.col("term").isNotNull()).select(
        "term", "instructor_id", "building", "room", F.inline(F.array(_times()))
    ).where("start < end")
    booked = timed.select("term", "weekdays", "start", "end", F.inline(_resources()))
    counted = booked.groupBy("kind", "resource", "term", "weekdays", "start", "end").agg(F.count("*").alias("n"))

    day = Window.partitionBy(*SLOT)
    by_start = day.orderBy("start")
    spans = counted.select("kind", "resource", "term", F.explode("weekdays").alias("weekday"), "start", "end", "n").select(
        "*",
        F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)).alias("busy_until"),
        F.lead("start").over(by_start).alias("next_start"),
    )
    overlapping = spans.where("n > 1 or busy_until > start or next_start < end")

    ends = F.array(
        F.struct(F.col("start").alias("minute"), F.col("n").alias("change"), F.col("n").alias("begun")),
        F.struct(F.col("end").alias("minute"), (-F.col("n")).alias("change"), F.lit(0).cast("long").alias("begun")),
    )
    changes = overlapping.select(*SLOT, F.inline(ends)).groupBy(*SLOT, "minute").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun")
    )
    by_minute = day.orderBy("minute")
    levels = changes.select(
        *SLOT, "begun", F.sum("change").over(by_minute).alias("level"),
        (F.lead("minute").over(by_minute) - F.col("minute")).alias("minutes"),
    )
    return levels.groupBy(*SLOT).agg(
        F.sum("begun").alias("sections"),
        F.max("level").alias("peak"),
        F.sum(F.when(F.col("level") > 1, F.col("minutes")).otherwise(0)).alias("clash_minutes"),
    )
