"""Enrollment forecast for current and planned sections."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.plans import sections as SEC

# A class with few past sections is pulled towards the mean of all, as if it had
# this many more sections of that mean.
PRIOR_SECTIONS = 3
# Keeps the fit defined where a field was never known in the past.
REGULARIZATION = 1e-6


def _log(c: str) -> Column:
    return F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double"))


def _levels(rows: DataFrame, past: DataFrame, mean: float, own: Column) -> DataFrame:
    """Rows with ``level``, the typical log enrollment of their class.  ``own`` is
    the row's own part of the class total, which a row to learn from leaves out."""
    totals = past.groupBy("class").agg(F.sum("size").alias("_sum"), F.count("*").alias("_n"))
    total = F.coalesce("_sum", F.lit(0)) - F.coalesce(own, F.lit(0)) + PRIOR_SECTIONS * mean
    n = F.coalesce("_n", F.lit(0)) - own.isNotNull().cast("int") + PRIOR_SECTIONS
    return rows.join(totals, "class", "left").withColumn("level", total / n).drop("_sum", "_n")


def _features() -> dict[str, Column]:
    """For each combination of known fields: a constant, the class level, and how
    far the known fields lie from that level."""
    out = {}
    for asked in (True, False):
        for capped in (True, False):
            case = (F.col("preenrollment").isNotNull() == asked) & (F.col("enrollment_cap").isNotNull() == capped)
            parts = {"one": F.lit(1.0), "level": F.col("level")}
            if asked:
                parts["asked"] = _log("preenrollment") - F.col("level")
            if capped:
                parts["cap"] = _log("enrollment_cap") - F.col("level")
            out |= {f"x{asked:d}{capped:d}_{k}": F.when(case, v).otherwise(0.0) for k, v in parts.items()}
    return out


def enrollment_forecast(sections: DataFrame, first_term: str) -> DataFrame:
    """(row_id, term, class, expected) for live sections from ``first_term`` on.

    A linear model of the log enrollment is fitted on earlier terms.  It starts
    from the class's past sections and corrects them by the room cap and the
    preenrollment, where these are known.  ``expected`` is at least zero and at
    most the largest enrollment of the past; without a past it is zero.  If all
    past sections had the same enrollment, so have all later ones.
    """
    live = SEC.live_rows(sections).where(T.term_valid("term")).select(
        "row_id", "term", F.coalesce(X.strip_key("class"), F.lit("")).alias("class"),
        X.strip_key("class").alias("shown_class"), "enrollment", "enrollment_cap", "preenrollment",
    )
    later = T.term_ord("term") >= T.parse_term(first_term)
    past = live.where(~later & F.col("enrollment").isNotNull()).withColumn("size", _log("enrollment"))
    planned = live.where(later).drop("enrollment")
    mean, smallest, largest = past.agg(F.mean("size"), F.min("size"), F.max("size")).first()
    shown = ["row_id", "term", F.col("shown_class").alias("class")]
    if smallest == largest:
        return planned.select(*shown, F.expm1(F.lit(largest or 0.0)).alias("expected"))
    features = _features()
    vector = VectorAssembler(inputCols=list(features), outputCol="features")
    known = _levels(past, past, mean, F.col("size")).withColumns(features)
    known = known.withColumn("above", F.col("size") - F.col("level"))
    model = LinearRegression(
        labelCol="above", fitIntercept=False, standardization=False, regParam=REGULARIZATION, solver="normal"
    ).fit(vector.transform(known).select("features", "above"))
    judged = model.transform(vector.transform(_levels(planned, past, mean, F.lit(None)).withColumns(features)))
    size = F.least(F.greatest(F.col("prediction") + F.col("level"), F.lit(0.0)), F.lit(largest))
    return judged.select(*shown, F.expm1(size).alias("expected"))


def forecast_error(sections: DataFrame, forecast: DataFrame, term: str) -> DataFrame:
    """(term, sections, error, mean_error): the mean absolute error in ``term``,
    and that of expecting the mean of all earlier sections everywhere."""
    live = SEC.live_rows(sections).where(F.col("enrollment").isNotNull() & T.term_valid("term"))
    past = live.where(T.term_ord("term") < T.parse_term(term)).agg(F.mean("enrollment").alias("mean"))
    known = live.where(F.col("term") == term).select("row_id", "enrollment").join(forecast, "row_id")
    return known.join(F.broadcast(past)).agg(
        F.lit(term).alias("term"),
        F.count("*").alias("sections"),
        F.mean(F.abs(F.col("enrollment") - F.col("expected"))).alias("error"),
        F.mean(F.abs(F.col("enrollment") - F.col("mean"))).alias("mean_error"),
    )
