"""Section-level jobs: cleaning, defaults, live rows, texts, browsing and
catalog lists built from the schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R

HOME_BUILDING = "BESC"
HOME_PROGRAM = "ERTH"
# Day patterns listed first, in this order; others follow alphabetically.
DAY_ORDER = ("MWF", "TTH", "MW", "WF")
# Text columns searched by free-text search.
SEARCH_COLUMNS = (
    "term", "class", "section", "subtitle", "instructor_id", "building", "room", "days", "start_time",
    "end_time", "notes",
)


def clean_keys(sections: DataFrame) -> DataFrame:
    """Class and instructor codes without spaces, CR and LF; rooms without
    a decimal tail."""
    return sections.select(
        "row_id", X.strip_key("class").alias("class"), X.strip_key("instructor_id").alias("instructor_id"),
        X.strip_room_tail("room").alias("room"),
    )


def fill_defaults(sections: DataFrame) -> DataFrame:
    """False for missing flags, 'none' for a blank instructor, '?' for blank
    display fields."""
    return sections.select(
        "row_id",
        X.is_true("canceled").alias("canceled"),
        X.is_true("confirmed").alias("confirmed"),
        X.blank_or("instructor_id", "none").alias("instructor_id"),
        *[X.blank_or(c).alias(c) for c in ("section", "days", "start_time", "end_time", "building", "room")],
    )


def live_rows(sections: DataFrame, include_canceled: bool = False) -> DataFrame:
    """Rows that are not tombstoned and, unless asked, not canceled."""
    cond = F.col("deleted").isNull()
    if not include_canceled:
        cond = cond & ~X.is_true("canceled")
    return sections.where(cond)


def live_offerings(sections: DataFrame) -> DataFrame:
    """Live, uncanceled sections, one row per section, with cleaned class
    and room; instructors are not split."""
    return live_rows(sections).select(
        "row_id", "term", X.strip_key("class").alias("class"), "section", "subtitle", "instructor_id",
        "enrollment", "enrollment_cap", "building", X.strip_room_tail("room").alias("room"), "days",
        "start_time", "end_time", X.is_true("confirmed").alias("confirmed"),
    )


def describe_sections(sections: DataFrame) -> DataFrame:
    """Display text of every live section with all four parts on."""
    live = sections.where(F.col("deleted").isNull()).withColumn("room", X.strip_room_tail("room"))
    return X.with_section_text(live, "text").select("row_id", "text")


def classify_codes(classes: DataFrame) -> DataFrame:
    """Program (leading non-digits), course number (first digit run) and an
    upper-division flag (3000 to 4999) for each catalog code."""
    cls = X.strip_key("class")
    number = F.regexp_substr(cls, F.lit(r"[0-9]+")).try_cast("int")
    return classes.select(
        "row_id",
        cls.alias("class"),
        F.regexp_substr(cls, F.lit(r"^[^0-9]+")).alias("program"),
        number.alias("number"),
        F.coalesce(number.between(3000, 4999), F.lit(False)).alias("upper_division"),
    )


def number_rows(sections: DataFrame) -> DataFrame:
    """Live rows numbered 1..n by class (nulls last), term order (nulls
    last), then row_id."""
    live = sections.where(F.col("deleted").isNull()).select(
        "row_id", "class", T.term_ord("term").alias("term_ord")
    )
    numbered = R.with_row_id(
        live,
        [F.col("class").asc_nulls_last(), F.col("term_ord").asc_nulls_last(), F.col("row_id")],
        "seq",
    )
    return numbered.select("seq", "row_id")


def page_schedule(sections: DataFrame, start: int = 1000, length: int = 50) -> DataFrame:
    """One page of live rows ordered by class (nulls last), then row_id."""
    live = sections.where(F.col("deleted").isNull()).select("row_id", "class")
    page = R.page_rows(live, [F.col("class").asc_nulls_last(), F.col("row_id")], start, length)
    return page.select("position", "row_id", "class")


def search_sections(
    sections: DataFrame, text: str = "hybrid 2024", column_filters: dict[str, str] | None = None,
    cols: Sequence[str] = SEARCH_COLUMNS,
) -> DataFrame:
    """Row ids of rows matching a free-text search and column filters."""
    filters = {"days": "mw"} if column_filters is None else column_filters
    return R.search_rows(sections, text, cols, filters).select("row_id")


def room_catalog(sections: DataFrame, building: str = HOME_BUILDING) -> DataFrame:
    """Distinct '<building> <room>' labels of one building, sorted, from
    every row (deleted and canceled included)."""
    room = X.strip_room_tail("room")
    labels = (
        sections.where((F.col("building") == F.lit(building)) & F.col("room").isNotNull())
        .select(F.concat(F.lit(building + " "), room).alias("label"))
        .distinct()
    )
    return R.with_row_id(labels, ["label"], "rank").select(F.col("rank").cast("int"), "label")


def _clock_minutes(c) -> F.Column:
    """Minutes after midnight of a leading 'h:mm' plus 'a' or 'p'."""
    prefix = F.regexp_substr(c, F.lit(r"^[0-9]{1,2}:[0-9]{2}[ap]"))
    parsed = F.try_to_timestamp(F.concat(prefix, F.lit("m")), F.lit("h:mma"))
    return F.hour(parsed) * 60 + F.minute(parsed)


def timeslot_catalog(sections: DataFrame, day_order: Sequence[str] = DAY_ORDER) -> DataFrame:
    """Distinct 'DAYS: start-end' slots from every row, ordered by day
    pattern, then clock time of the start, then first appearance."""
    triples = (
        sections.where(F.col("days").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        .groupBy("days", "start_time", "end_time")
        .agg(F.min("row_id").alias("_first"))
    )
    upper = F.upper("days")
    staged = triples.select(
        F.concat(upper, F.lit(": "), F.col("start_time"), F.lit("-"), F.col("end_time")).alias("label"),
        upper.alias("days"),
        "start_time",
        "end_time",
        R.pinned_order_key(upper, first=day_order).alias("_pin"),
        _clock_minutes(F.col("start_time")).alias("_minutes"),
        "_first",
    )
    ranked = R.with_row_id(
        staged,
        ["_pin", F.col("days"), F.col("_minutes").asc_nulls_last(), "_first"],
        "rank",
    )
    return ranked.select(F.col("rank").cast("int"), "label", "days", "start_time", "end_time")



def selected_sections(sections: DataFrame, section_edits: DataFrame, text: str = "hybrid 2024") -> DataFrame:
    """Rows picked by two selections at once, the rows named in the edit
    log and the rows a free-text search finds, each once and only if they
    exist, numbered in table order."""
    hits = search_sections(sections, text, {})
    picked = R.union_ids(sections.select("row_id", "term", "class"), section_edits.select("row_id"), hits)
    return R.with_row_id(picked, ["row_id"], "position").select("position", "row_id", "term", "class")

# Reference SQL (DuckDB) over the raw tables registered as views under
# their names; tests compare each job with its statement.

CLEAN_KEYS_SQL = r"""
SELECT row_id,
       regexp_replace(class, '[ \r\n]', '', 'g') AS class,
       regexp_replace(instructor_id, '[ \r\n]', '', 'g') AS instructor_id,
       regexp_replace(room, '\.[0-9]+$', '') AS room
FROM sections
"""

FILL_DEFAULTS_SQL = r"""
SELECT row_id,
       coalesce(canceled, false) AS canceled,
       coalesce(confirmed, false) AS confirmed,
       CASE WHEN instructor_id IS NULL OR regexp_matches(instructor_id, '^[\s\x{0B}\x{85}\p{Z}]*$')
            THEN 'none' ELSE instructor_id END AS instructor_id,
       CASE WHEN section IS NULL OR regexp_matches(section, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE section END AS section,
       CASE WHEN days IS NULL OR regexp_matches(days, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE days END AS days,
       CASE WHEN start_time IS NULL OR regexp_matches(start_time, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE start_time END AS start_time,
       CASE WHEN end_time IS NULL OR regexp_matches(end_time, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE end_time END AS end_time,
       CASE WHEN building IS NULL OR regexp_matches(building, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE building END AS building,
       CASE WHEN room IS NULL OR regexp_matches(room, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE room END AS room
FROM sections
"""

LIVE_ROWS_SQL = r"""
SELECT row_id, term FROM sections WHERE deleted IS NULL AND NOT coalesce(canceled, false)
"""

LIVE_OFFERINGS_SQL = r"""
SELECT row_id, term, regexp_replace(class, '[ \r\n]', '', 'g') AS class, section, subtitle, instructor_id,
       enrollment, enrollment_cap, building, regexp_replace(room, '\.[0-9]+$', '') AS room, days,
       start_time, end_time, coalesce(confirmed, false) AS confirmed
FROM sections WHERE deleted IS NULL AND NOT coalesce(canceled, false)
"""

CLASSIFY_CODES_SQL = r"""
WITH c AS (SELECT row_id, regexp_replace(class, '[ \r\n]', '', 'g') AS class FROM classes),
n AS (SELECT row_id, class, nullif(regexp_extract(class, '^[^0-9]+'), '') AS program,
             try_cast(nullif(regexp_extract(class, '[0-9]+'), '') AS INTEGER) AS number FROM c)
SELECT row_id, class, program, number, coalesce(number BETWEEN 3000 AND 4999, false) AS upper_division FROM n
"""

DESCRIBE_SECTIONS_SQL = r"""
WITH s AS (
  SELECT row_id, confirmed, enrollment, enrollment_cap,
         section IS NULL OR regexp_matches(section, '^[\s\x{0B}\x{85}\p{Z}]*$') AS b_sec,
         days IS NULL OR regexp_matches(days, '^[\s\x{0B}\x{85}\p{Z}]*$') AS b_days,
         start_time IS NULL OR regexp_matches(start_time, '^[\s\x{0B}\x{85}\p{Z}]*$') AS b_start,
         end_time IS NULL OR regexp_matches(end_time, '^[\s\x{0B}\x{85}\p{Z}]*$') AS b_end,
         building IS NULL OR regexp_matches(building, '^[\s\x{0B}\x{85}\p{Z}]*$') AS b_bld,
         regexp_replace(room, '\.[0-9]+$', '') AS room2,
         section, days, start_time, end_time, building
  FROM sections WHERE deleted IS NULL),
t AS (
  SELECT row_id, confirmed,
    '#' || CASE WHEN b_sec THEN '?' ELSE section END || ': ' ||
    CASE WHEN b_days AND b_start AND b_end THEN '?'
         WHEN NOT b_days AND b_start AND b_end THEN days || ' ?'
         ELSE CASE WHEN b_days THEN '?' ELSE days END || ' ' || CASE WHEN b_start THEN '?' ELSE start_time END
              || '-' || CASE WHEN b_end THEN '?' ELSE end_time END END ||
    ' in ' || CASE WHEN b_bld THEN '?' ELSE building END ||
    CASE WHEN room2 IS NULL OR regexp_matches(room2, '^[\s\x{0B}\x{85}\p{Z}]*$') THEN '?' ELSE room2 END ||
    ', ' || CASE WHEN enrollment IS NOT NULL AND enrollment_cap IS NOT NULL
                 THEN CAST(enrollment AS VARCHAR) || ' / ' || CAST(enrollment_cap AS VARCHAR) || ' students'
                 WHEN enrollment IS NOT NULL THEN CAST(enrollment AS VARCHAR) || ' students'
                 WHEN enrollment_cap IS NOT NULL THEN 'max ' || CAST(enrollment_cap AS VARCHAR) || ' students'
                 ELSE 'room max' END AS text
  FROM s),
y AS (SELECT row_id, confirmed,
             CASE WHEN regexp_full_match(text, '([?#:, ]|in|room max)*') THEN 'yes' ELSE text END AS text FROM t)
SELECT row_id, CASE WHEN coalesce(confirmed, false) THEN text ELSE '<i><u>' || text || '</u></i>' END AS text FROM y
"""

WITH_ROW_ID_SQL = r"""
SELECT row_number() OVER (ORDER BY class ASC NULLS LAST,
         3 * try_cast(nullif(regexp_extract(term, '[0-9]{4}'), '') AS INTEGER)
           + CASE nullif(regexp_extract(term, 'Spring|Summer|Fall'), '') WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1
                 WHEN 'Fall' THEN 2 END ASC NULLS LAST,
         row_id) AS seq,
       row_id
FROM sections WHERE deleted IS NULL
"""

PAGE_ROWS_SQL = r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY class ASC NULLS LAST, row_id) - 1 AS position, row_id, class
  FROM sections WHERE deleted IS NULL)
WHERE position >= 1000 AND position < 1050
"""

# Every search word in some text column, case-blind ("hybrid 2024").
_SEARCH_WORDS_SQL = (
    "(" + " OR ".join(f"coalesce(contains(lower({c}), 'hybrid'), false)" for c in SEARCH_COLUMNS) + ") AND ("
    + " OR ".join(f"coalesce(contains(lower({c}), '2024'), false)" for c in SEARCH_COLUMNS) + ")"
)

SEARCH_ROWS_SQL = f"""
SELECT row_id FROM sections WHERE {_SEARCH_WORDS_SQL} AND coalesce(contains(lower(days), 'mw'), false)
"""

SELECTED_SECTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) AS position, row_id, term, class FROM sections
WHERE row_id IN (SELECT row_id FROM section_edits UNION SELECT row_id FROM sections WHERE {_SEARCH_WORDS_SQL})
"""

ROOM_CATALOG_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS rank, label FROM (
  SELECT DISTINCT 'BESC ' || regexp_replace(room, '\.[0-9]+$', '') AS label
  FROM sections WHERE building = 'BESC' AND room IS NOT NULL)
"""

TIMESLOT_CATALOG_SQL = r"""
WITH t AS (
  SELECT days, start_time, end_time, min(row_id) AS first_row
  FROM sections WHERE days IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  GROUP BY days, start_time, end_time),
p AS (
  SELECT *, upper(days) AS udays,
         nullif(regexp_extract(start_time, '^([0-9]{1,2}):([0-9]{2})([ap])', 1), '') AS h,
         nullif(regexp_extract(start_time, '^([0-9]{1,2}):([0-9]{2})([ap])', 2), '') AS m,
         nullif(regexp_extract(start_time, '^([0-9]{1,2}):([0-9]{2})([ap])', 3), '') AS ap
  FROM t),
k AS (
  SELECT *,
    CASE udays WHEN 'MWF' THEN -4 WHEN 'TTH' THEN -3 WHEN 'MW' THEN -2 WHEN 'WF' THEN -1 ELSE 0 END AS pin,
    CASE WHEN CAST(h AS INTEGER) BETWEEN 1 AND 12 AND CAST(m AS INTEGER) <= 59
         THEN (CAST(h AS INTEGER) % 12 + CASE WHEN ap = 'p' THEN 12 ELSE 0 END) * 60 + CAST(m AS INTEGER) END AS minutes
  FROM p)
SELECT CAST(row_number() OVER (ORDER BY pin, udays, minutes ASC NULLS LAST, first_row) AS INTEGER) AS rank,
       udays || ': ' || start_time || '-' || end_time AS label, udays AS days, start_time, end_time
FROM k
"""
