"""Yearly teaching load of each instructor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R
from termgrid.plans import paths as P
from termgrid.plans import schedule as S
from termgrid.plans import sections as SEC


def catalog_classes(classes: DataFrame) -> DataFrame:
    """(code, known_class, credits) for every code or alias that names a class."""
    return P.path_catalog(classes).where(F.col("path_class").isNotNull()).select(
        F.col("path_class").alias("code"), F.col("class").alias("known_class"), "credits"
    )


def teaching_load(sections: DataFrame, instructors: DataFrame, classes: DataFrame) -> DataFrame:
    """Sections, classes, students and student credit hours per year and
    instructor, with the share in the department's credit hours.

    The people who teach a section together share its students evenly.  Classes
    are counted by their catalog code, also where a section names an alias.
    """
    taught = SEC.live_rows(sections).where(T.term_valid("term")).select(
        "row_id",
        T.term_year("term").alias("year"),
        X.strip_key("class").alias("code"),
        "enrollment",
        S.known_people("instructor_id").alias("people"),
    )
    shares = taught.select(
        "row_id", "year", "code",
        (F.coalesce("enrollment", F.lit(0)) / F.size("people")).alias("students"),
        F.explode("people").alias("instructor_id"),
    )
    load = (
        shares.join(catalog_classes(classes), "code", "left")
        .groupBy("year", "instructor_id")
        .agg(
            F.count("*").alias("sections"),
            F.count_distinct(F.coalesce("known_class", "code")).alias("classes"),
            F.sum("students").alias("students"),
            F.sum(F.col("students") * F.coalesce("credits", F.lit(0))).alias("credit_hours"),
        )
    )
    homes = instructors.groupBy(X.strip_key("instructor_id").alias("instructor_id")).agg(
        F.min_by("department", "row_id").alias("department")
    )
    load = load.join(homes, "instructor_id", "left")
    totals = load.groupBy("year", "department").agg(F.sum("credit_hours").alias("total"))
    share = F.when(F.col("total") != 0, F.col("credit_hours") / F.col("total"))
    return R.null_safe_join(load, totals, ["year", "department"]).select(
        "year", "instructor_id", "department", "sections", "classes", "students", "credit_hours",
        share.alias("department_share"),
    )
