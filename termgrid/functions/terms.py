"""Term labels and term arithmetic.

A term is a label such as 'Fall 2025'.  Each year has three seasons in the
order Spring, Summer, Fall, so a term maps to the ordinal
``term_ord = 3 * year + season_index`` and distances, ranges and shifts are
integer arithmetic on that ordinal.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions.text import col_of

# Seasons of a year, in calendar order.
SEASONS = ("Spring", "Summer", "Fall")
# A valid term label contains this pattern anywhere (case-sensitive).
TERM_PATTERN = r"(Spring|Summer|Fall) \d{4}"
_SEASON_PATTERN = "Spring|Summer|Fall"
# Months 1-4 are Spring, 5-7 Summer and 8-12 Fall.
SUMMER_FIRST_MONTH = 5
FALL_FIRST_MONTH = 8


class TermError(ValueError):
    """A term label is malformed."""


# ---------------------------------------------------------------- columns

def term_valid(term: Column | str) -> Column:
    """True when the label contains a valid term anywhere; null stays null."""
    return col_of(term).rlike(TERM_PATTERN)


def term_year(term: Column | str) -> Column:
    """First run of four digits anywhere, as an integer."""
    return F.regexp_substr(col_of(term), F.lit(r"\d{4}")).try_cast("int")


def term_season(term: Column | str) -> Column:
    """First of Spring, Summer, Fall found anywhere, else null."""
    return F.regexp_substr(col_of(term), F.lit(_SEASON_PATTERN))


def season_index(season: Column | str) -> Column:
    """0, 1, 2 for Spring, Summer, Fall."""
    position = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), col_of(season))
    return F.when(position > 0, (position - 1).cast("int"))


def term_ord(term: Column | str) -> Column:
    """3 * year + season index, null if either part is missing."""
    return (term_year(term) * 3 + season_index(term_season(term))).cast("int")


def ord_to_label(ordinal: Column | str) -> Column:
    """Inverse of ``term_ord`` for valid ordinals."""
    o = col_of(ordinal)
    season = F.element_at(F.array(*[F.lit(s) for s in SEASONS]), (F.pmod(o, F.lit(3)) + 1).cast("int"))
    return F.concat(season, F.lit(" "), F.floor(o / 3).cast("int").cast("string"))


def date_to_term(ts: Column | str, include_summer: bool = True) -> Column:
    """The term a date or timestamp falls in ('<season> <year>')."""
    ts = col_of(ts)
    month, year = F.month(ts), F.year(ts).cast("string")
    summer = F.lit("Summer") if include_summer else F.lit("Fall")
    season = (
        F.when(month < SUMMER_FIRST_MONTH, F.lit("Spring"))
        .when(month < FALL_FIRST_MONTH, summer)
        .otherwise(F.lit("Fall"))
    )
    return F.when(ts.isNotNull(), F.concat(season, F.lit(" "), year))


# ----------------------------------------------------- parameter helpers

def parse_term(label: str) -> int:
    """Ordinal of a term parameter such as 'Fall 2025'; malformed is an error."""
    if label is None or not re.search(TERM_PATTERN, label):
        raise TermError(f"malformed term: {label!r}")
    year = int(re.search(r"\d{4}", label).group(0))
    season = re.search(_SEASON_PATTERN, label).group(0)
    return 3 * year + SEASONS.index(season)


def term_label(ordinal: int) -> str:
    return f"{SEASONS[ordinal % 3]} {ordinal // 3}"


def column_name(label: str) -> str:
    return label.lower().replace(" ", "_")


def current_term(as_of: dt.date | dt.datetime, include_summer: bool = True) -> str:
    """The term containing ``as_of``."""
    month = as_of.month
    if month < SUMMER_FIRST_MONTH:
        season = "Spring"
    elif month < FALL_FIRST_MONTH:
        season = "Summer" if include_summer else "Fall"
    else:
        season = "Fall"
    return f"{season} {as_of.year}"


def shift_term(label: str, years: int, season: str | None = None) -> str:
    o = parse_term(label)
    target = SEASONS[o % 3] if season is None else season
    return f"{target} {o // 3 + years}"


def term_range(first: str, last: str, include_summer: bool = True) -> list[str]:
    """Labels from ``first`` to ``last`` inclusive, oldest first."""
    lo, hi = parse_term(first), parse_term(last)
    return [term_label(o) for o in range(lo, hi + 1) if include_summer or o % 3 != 1]


def default_terms(as_of: dt.date, years: int = 2, include_summer: bool = False) -> list[str]:
    """The schedule report's default range: the current non-summer term to
    the same season ``years`` later."""
    start = current_term(as_of, include_summer=False)
    return term_range(start, shift_term(start, years), include_summer)
