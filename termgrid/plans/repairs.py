"""Likely corrections for the values that the integrity audit finds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import text as X
from termgrid.plans import audit as A
from termgrid.plans import paths as P

MOST_EDITS = 2
# A term label that is nothing but a season and a year.
CLEAN_TERM = r"\A(Spring|Summer|Fall) [0-9]{4}\z"


def _plain(value: Column) -> Column:
    """Text as it is compared: without white space, in lower case."""
    return F.lower(F.regexp_replace(value, r"(?U)\s", ""))


def _one_shorter(text: Column) -> Column:
    """All texts with one character less."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(text: Column) -> Column:
    """The text without any ``MOST_EDITS`` characters or fewer.  Two texts that are
    so many edits apart have one of these in common."""
    found = level = F.array(text)
    for _ in range(MOST_EDITS):
        level = F.array_distinct(F.flatten(F.transform(level, _one_shorter)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def _valid_values(sections: DataFrame, instructors: DataFrame, classes: DataFrame) -> DataFrame:
    """(check, plain, valid): what each check accepts, as compared and as written."""
    keys = P.path_catalog(classes).select(F.lit(A.UNKNOWN_CLASS).alias("check"), F.col("path_class").alias("key"), F.col("class").alias("valid"))
    person = X.strip_key("instructor_id")
    people = instructors.select(F.lit(A.UNKNOWN_INSTRUCTOR).alias("check"), person.alias("key"), person.alias("valid"))
    terms = sections.where(F.col("term").rlike(CLEAN_TERM)).select(
        F.lit(A.MALFORMED_TERM).alias("check"), F.col("term").alias("key"), F.col("term").alias("valid")
    )
    found = keys.unionByName(people).unionByName(terms.distinct())
    return found.where("key != '' and valid != ''").select("check", _plain(F.col("key")).alias("plain"), "valid").distinct()


def suggest_repairs(
    not_teaching: DataFrame, sections: DataFrame, instructors: DataFrame, classes: DataFrame
) -> DataFrame:
    """For each value that the audit finds, all valid values that are nearest to
    it, if at most two characters differ.

    Values and valid values meet where they agree after leaving out up to two
    characters, so no value is compared with all others.  A value has dozens of
    such parts: far more than its table's size tells, so both sides are shuffled
    and neither is ever sent whole to every executor.
    """
    wrong = A.integrity_audit(not_teaching, sections, instructors, classes)
    valid = _valid_values(sections, instructors, classes)
    # No value that is much longer than all valid ones can be near to one.
    longest = F.broadcast(valid.agg(F.max(F.length("plain")).alias("longest")))
    compared = wrong.select("table", "check", "value", _plain(F.col("value")).alias("wrong")).crossJoin(longest)
    parts = F.when(F.length("wrong") <= F.col("longest") + MOST_EDITS, _shortened(F.col("wrong")))
    left = compared.select("table", "check", "value", "wrong", F.explode_outer(parts).alias("part"))
    right = valid.select("check", "plain", "valid", F.explode(_shortened(F.col("plain"))).alias("part"))
    met = left.join(right.hint("merge"), ["check", "part"], "left")
    # Values without a near one stay, with a distance that is out of reach.
    distance = F.coalesce(F.levenshtein("wrong", "plain"), F.lit(MOST_EDITS + 1))
    near = F.col("distance") <= MOST_EDITS
    met = met.select("table", "check", "value", F.least(distance, F.lit(MOST_EDITS + 1)).alias("distance"), "valid")
    best = met.groupBy("table", "check", "value", "distance").agg(F.collect_set(F.when(near, F.col("valid"))).alias("found"))
    best = best.groupBy("table", "check", "value").agg(F.min_by("found", "distance").alias("found"), F.min("distance").alias("distance"))
    return best.select(
        "table", "check", "value", F.when(near, F.col("distance")).alias("distance"), F.array_sort("found").alias("suggestions")
    )
