"""Term jobs over whole tables: parsing, bucketing, shifting, comparing,
ranges and time-zone stamping."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T

AS_OF = dt.date(2025, 10, 1)
LOCAL_ZONE = "America/Denver"


class TermRangeError(ValueError):
    """Strict term filtering met a malformed or missing term."""


def parse_terms(df: DataFrame, term: str = "term") -> DataFrame:
    """Validity, year, season, season index and ordinal of each term label."""
    season = T.term_season(term)
    return df.select(
        "row_id",
        F.col(term).alias("term"),
        T.term_valid(term).alias("valid"),
        T.term_year(term).alias("year"),
        season.alias("season"),
        T.season_index(season).alias("season_index"),
        T.term_ord(term).alias("term_ord"),
    )


def assign_terms(df: DataFrame, ts: str = "created") -> DataFrame:
    """The term each timestamp falls in, with and without summers."""
    return df.select(
        "row_id",
        F.col(ts).alias(ts),
        T.date_to_term(ts, include_summer=True).alias(f"{ts}_term"),
        T.date_to_term(ts, include_summer=False).alias(f"{ts}_term_no_summer"),
    )


def shift_terms(df: DataFrame, years: int = 2, season: str = "Fall", term: str = "term") -> DataFrame:
    """Each distinct non-null term moved by ``years``, keeping its season or
    moving to ``season``."""
    distinct = df.select(term).where(F.col(term).isNotNull()).distinct()
    year, s = T.term_year(term), T.term_season(term)
    ok = year.isNotNull() & s.isNotNull()
    shifted = (year + years).cast("string")
    return distinct.select(
        F.col(term).alias("term"),
        F.when(ok, F.concat(s, F.lit(" "), shifted)).alias("same_season"),
        F.when(ok, F.concat(F.lit(season + " "), shifted)).alias(season.lower()),
    )


def compare_terms(df: DataFrame, current: str, term: str = "term") -> DataFrame:
    """Signed distance from each term to ``current`` (summers count) and
    before / after flags."""
    distance = (F.lit(T.parse_term(current)) - T.term_ord(term)).cast("int")
    return df.select(
        "row_id", F.col(term).alias("term"), distance.alias("distance"),
        (distance < 0).alias("is_after"), (distance > 0).alias("is_before"),
    )


def term_spine(first_term: str | None, as_of: dt.date = AS_OF, years_ahead: int = 5,
               include_summer: bool = True, spark=None) -> DataFrame:
    """Every term from ``first_term`` to the current season ``years_ahead``
    later; empty when the first term is later.  A malformed first term is an
    error.  The range is generated by Spark from its two end points."""
    lo = T.parse_term(first_term)
    hi = T.parse_term(T.shift_term(T.current_term(as_of), years_ahead))
    ords = spark.range(1).select(
        F.explode(F.when(F.lit(lo) <= F.lit(hi), F.sequence(F.lit(lo), F.lit(hi)))).alias("term_ord")
    )
    if not include_summer:
        ords = ords.where(F.pmod("term_ord", F.lit(3)) != 1)
    return ords.select(
        (F.col("term_ord") - F.lit(lo) + 1).cast("int").alias("seq"),
        T.ord_to_label("term_ord").alias("term"),
        F.col("term_ord").cast("int"),
    )


def first_row_term(df: DataFrame, term: str = "term", order: str = "row_id") -> str | None:
    """Term of the row with the lowest position (a scalar)."""
    return df.agg(F.min_by(term, order)).collect()[0][0]


def classify_terms(df: DataFrame, as_of: dt.date = AS_OF, term: str = "term") -> DataFrame:
    """Each distinct valid term as Past, Current or Future relative to as_of."""
    cur = T.parse_term(T.current_term(as_of))
    distinct = df.select(term).where(T.term_valid(term)).distinct()
    o = T.term_ord(term)
    return distinct.select(
        F.col(term).alias("term"),
        o.alias("term_ord"),
        F.when(o < cur, F.lit("Past")).when(o == cur, F.lit("Current")).otherwise(F.lit("Future")).alias("status"),
    )


def filter_terms(
    df: DataFrame, start: str | None, end: str | None, inclusive: bool = True, strict: bool = False,
    term: str = "term",
) -> DataFrame:
    """Rows whose term lies in the range; both bounds optional, one
    ``inclusive`` flag.  Strict mode fails on an invalid or missing term."""
    if strict:
        bad = df.where(~F.coalesce(T.term_valid(term), F.lit(False))).select(term).limit(1).collect()
        if bad:
            raise TermRangeError(f"malformed term: {bad[0][0]!r}")
    o = T.term_ord(term)
    cond = o.isNotNull()
    if start is not None:
        lo = T.parse_term(start)
        cond = cond & ((o >= lo) if inclusive else (o > lo))
    if end is not None:
        hi = T.parse_term(end)
        cond = cond & ((o <= hi) if inclusive else (o < hi))
    return df.where(cond).withColumn("term_ord", o)


def drop_summers(df: DataFrame, term: str = "term") -> DataFrame:
    """Rows whose season is known and not Summer."""
    season = T.term_season(term)
    return df.where(season.isNotNull() & (season != F.lit("Summer")))


def stamp_local_time(ts, zone: str = LOCAL_ZONE):
    """Wall-clock time in ``zone`` of a UTC instant, stored without a zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz")).cast("timestamp_ntz")



# Reference SQL (DuckDB) over the raw tables registered as views under
# their names; tests compare each job with its statement.

PARSE_TERMS_SQL = r"""
WITH p AS (
  SELECT row_id, term, regexp_matches(term, '(Spring|Summer|Fall) [0-9]{4}') AS valid,
         try_cast(nullif(regexp_extract(term, '[0-9]{4}'), '') AS INTEGER) AS year,
         nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') AS season
  FROM sections)
SELECT row_id, term, valid, year, season,
       CAST(CASE season WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END AS INTEGER) AS season_index,
       CAST(3 * year + CASE season WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END AS INTEGER) AS term_ord
FROM p
"""

ASSIGN_TERMS_SQL = r"""
SELECT row_id, created,
       CASE WHEN month(created) < 5 THEN 'Spring' WHEN month(created) < 8 THEN 'Summer' ELSE 'Fall' END
         || ' ' || CAST(year(created) AS VARCHAR) AS created_term,
       CASE WHEN month(created) < 5 THEN 'Spring' ELSE 'Fall' END
         || ' ' || CAST(year(created) AS VARCHAR) AS created_term_no_summer
FROM sections
"""

SHIFT_TERMS_SQL = r"""
WITH d AS (SELECT DISTINCT term FROM sections WHERE term IS NOT NULL),
p AS (SELECT term, try_cast(nullif(regexp_extract(term, '[0-9]{4}'), '') AS INTEGER) AS year,
             nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') AS season FROM d)
SELECT term, season || ' ' || CAST(year + 2 AS VARCHAR) AS same_season,
       CASE WHEN season IS NOT NULL THEN 'Fall ' || CAST(year + 2 AS VARCHAR) END AS fall
FROM p
"""

COMPARE_TERMS_SQL = r"""
WITH p AS (
  SELECT row_id, term,
         CAST(3 * 2025 + 2 - (3 * try_cast(nullif(regexp_extract(term, '[0-9]{4}'), '') AS INTEGER)
           + CASE nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1
                 WHEN 'Fall' THEN 2 END) AS INTEGER) AS distance
  FROM sections)
SELECT row_id, term, distance, distance < 0 AS is_after, distance > 0 AS is_before FROM p
"""

TERM_SPINE_SQL = r"""
WITH f AS (SELECT arg_min(term, row_id) AS term FROM sections),
o AS (SELECT 3 * CAST(regexp_extract(term, '[0-9]{4}') AS INTEGER)
             + CASE regexp_extract(term, 'Spring|Summer|Fall') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS lo
      FROM f),
s AS (SELECT lo, unnest(generate_series(lo, 3 * 2030 + 2)) AS term_ord FROM o)
SELECT CAST(term_ord - lo + 1 AS INTEGER) AS seq,
       CASE term_ord % 3 WHEN 0 THEN 'Spring' WHEN 1 THEN 'Summer' ELSE 'Fall' END || ' '
         || CAST(term_ord // 3 AS VARCHAR) AS term,
       CAST(term_ord AS INTEGER) AS term_ord
FROM s
"""

CLASSIFY_TERMS_SQL = r"""
WITH d AS (SELECT DISTINCT term FROM sections WHERE regexp_matches(term, '(Spring|Summer|Fall) [0-9]{4}')),
p AS (SELECT term, CAST(3 * CAST(regexp_extract(term, '[0-9]{4}') AS INTEGER)
             + CASE regexp_extract(term, 'Spring|Summer|Fall') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END
             AS INTEGER) AS term_ord FROM d)
SELECT term, term_ord,
       CASE WHEN term_ord < 3 * 2025 + 2 THEN 'Past' WHEN term_ord = 3 * 2025 + 2 THEN 'Current' ELSE 'Future' END AS status
FROM p
"""

FILTER_TERMS_SQL = r"""
WITH p AS (
  SELECT row_id, term,
         CAST(3 * try_cast(nullif(regexp_extract(term, '[0-9]{4}'), '') AS INTEGER)
           + CASE nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1
                 WHEN 'Fall' THEN 2 END AS INTEGER) AS term_ord
  FROM sections WHERE deleted IS NULL)
SELECT row_id, term, term_ord FROM p WHERE term_ord BETWEEN 3 * 2024 AND 3 * 2025 + 2
"""

DROP_SUMMERS_SQL = r"""
SELECT row_id, term FROM sections
WHERE deleted IS NULL AND nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') <> 'Summer'
"""

STAMP_LOCAL_TIME_SQL = r"""
SELECT request_id, requested_at,
       CAST(timezone('America/Denver', timezone('UTC', requested_at)) AS TIMESTAMP) AS local_time
FROM absence_requests
"""
