"""Column expressions for keys, blanks, labels, section texts and markup.

All functions take and return ``Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from key codes: space, carriage return and line feed
# (tabs and other white space are kept).
KEY_NOISE = " \r\n"
# A room number's decimal tail, as in '180.0'.
ROOM_TAIL = r"\.[0-9]+\z"
# Null-or-blank test: empty or only (Unicode) white space.
BLANK = r"(?U)\A\s*\z"
# Section text made only of placeholders.
PLACEHOLDERS_ONLY = r"\A([?#:, ]|in|room max)*\z"
# Class codes that are special topics and need a subtitle.
SPECIAL_TOPICS = r"new|4700|5700"

UNCONFIRMED_OPEN = "<i><u>"
UNCONFIRMED_CLOSE = "</u></i>"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key(c: Column | str) -> Column:
    """Remove every space, CR and LF (a character translation, no pattern)."""
    return F.translate(col_of(c), KEY_NOISE, "")


def strip_room_tail(c: Column | str) -> Column:
    """'180.0' to '180'; '2.5a' stays.  Values without a dot skip the pattern."""
    c = col_of(c)
    return F.when(F.instr(c, ".") > 0, F.regexp_replace(c, ROOM_TAIL, "")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True for null or text made only of white space.

    Text whose first character is printable ASCII is never blank, which
    settles almost every value without running the Unicode pattern.
    """
    c = col_of(c)
    first = F.ascii(c)
    return c.isNull() | (~first.between(33, 126) & c.rlike(BLANK))


def is_missing(c: Column | str) -> Column:
    """True for null or the empty string (a single space is present)."""
    c = col_of(c)
    return c.isNull() | (c == "")


def blank_or(c: Column | str, default: str = "?") -> Column:
    """The value, or ``default`` when it is blank."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def is_true(c: Column | str) -> Column:
    """Three-valued flag to two values: only a stored true is true."""
    return F.coalesce(col_of(c), F.lit(False))


def na(c: Column | str) -> Column:
    """Text of a value with null printed as NA."""
    return F.coalesce(col_of(c).cast("string"), F.lit("NA"))


def person_name(first: Column | str, last: Column | str) -> Column:
    """'<first> <last>' with NA for a null part."""
    return F.concat(na(first), F.lit(" "), na(last))


def inactive_suffix(inactive: Column | str) -> Column:
    return F.when(is_true(inactive), F.lit(" (inactive)")).otherwise(F.lit(""))


def full_title(
    cls: Column | str,
    credits: Column | str,
    title: Column | str,
    subtitle: Column | str,
    type_: Column | str,
    inactive: Column | str,
) -> Column:
    """'<class> (<credits>) - <title>[: <subtitle>][ (<TYPE>)][ (inactive)]'."""
    subtitle, type_ = col_of(subtitle), col_of(type_)
    return F.concat(
        na(cls), F.lit(" ("), na(credits), F.lit(") - "), na(title),
        F.when(subtitle.isNotNull(), F.concat(F.lit(": "), subtitle)).otherwise(F.lit("")),
        F.when(~is_blank(type_), F.concat(F.lit(" ("), F.upper(type_), F.lit(")"))).otherwise(F.lit("")),
        inactive_suffix(inactive),
    )


def class_label(cls: Column | str, credits: Column | str) -> Column:
    """'<class>(<credits>)' with NA for nulls."""
    return F.concat(na(cls), F.lit("("), na(credits), F.lit(")"))


def section_text(
    section: Column | str = "section",
    days: Column | str = "days",
    start_time: Column | str = "start_time",
    end_time: Column | str = "end_time",
    building: Column | str = "building",
    room: Column | str = "room",
    enrollment: Column | str = "enrollment",
    enrollment_cap: Column | str = "enrollment_cap",
    confirmed: Column | str = "confirmed",
    include_section: bool = True,
    include_day_time: bool = True,
    include_location: bool = True,
    include_enrollment: bool = True,
) -> Column:
    """Display text of one section under the four display switches.

    Parts, in order: '#<section>' (then ': ' if a later part is on),
    day/time, location ('in <building><room>', after a space when day/time is
    on) and enrollment (after ', ' when day/time or location is on).  Blank
    fields print as '?'.  Text made only of placeholders becomes 'yes'; an
    unconfirmed section is wrapped in '<i><u>' and '</u></i>'.  The switches
    are plain Python values, so disabled parts never reach the plan.
    """
    days, start_time, end_time = col_of(days), col_of(start_time), col_of(end_time)
    enrollment, enrollment_cap = col_of(enrollment), col_of(enrollment_cap)
    parts: list[Column] = []
    if include_section:
        parts.append(F.concat(F.lit("#"), blank_or(section)))
        if include_day_time or include_location or include_enrollment:
            parts.append(F.lit(": "))
    if include_day_time:
        all_blank = is_blank(days) & is_blank(start_time) & is_blank(end_time)
        only_days = ~is_blank(days) & is_blank(start_time) & is_blank(end_time)
        parts.append(
            F.when(all_blank, F.lit("?"))
            .when(only_days, F.concat(days, F.lit(" ?")))
            .otherwise(
                F.concat(blank_or(days), F.lit(" "), blank_or(start_time), F.lit("-"), blank_or(end_time))
            )
        )
    if include_location:
        if include_day_time:
            parts.append(F.lit(" "))
        parts.append(F.concat(F.lit("in "), blank_or(building), blank_or(room)))
    if include_enrollment:
        if include_day_time or include_location:
            parts.append(F.lit(", "))
        e, cap = enrollment.cast("string"), enrollment_cap.cast("string")
        parts.append(
            F.when(e.isNotNull() & cap.isNotNull(), F.concat(e, F.lit(" / "), cap, F.lit(" students")))
            .when(e.isNotNull(), F.concat(e, F.lit(" students")))
            .when(cap.isNotNull(), F.concat(F.lit("max "), cap, F.lit(" students")))
            .otherwise(F.lit("room max"))
        )
    if not parts:
        return F.lit("yes")
    text = F.concat(*parts)
    text = F.when(text.rlike(PLACEHOLDERS_ONLY), F.lit("yes")).otherwise(text)
    return F.when(
        is_true(confirmed), text
    ).otherwise(F.concat(F.lit(UNCONFIRMED_OPEN), text, F.lit(UNCONFIRMED_CLOSE)))


def with_section_text(
    df: DataFrame,
    name: str = "text",
    include_section: bool = True,
    include_day_time: bool = True,
    include_location: bool = True,
    include_enrollment: bool = True,
    canceled_status: bool = False,
) -> DataFrame:
    """Add ``name`` with each row's section text (as ``section_text``),
    computing every blank test and the text once per row.

    With ``canceled_status`` a canceled row gets 'canceled' instead (the
    schedule cell contribution).  Expects the section columns by their
    usual names.
    """
    blanks = {f"_b_{c}": is_blank(c) for c in ("section", "days", "start_time", "end_time", "building", "room")}
    staged = df.withColumns(blanks)

    def shown(c: str) -> Column:
        return F.when(F.col(f"_b_{c}"), F.lit("?")).otherwise(F.col(c))

    parts: list[Column] = []
    if include_section:
        parts.append(F.concat(F.lit("#"), shown("section")))
        if include_day_time or include_location or include_enrollment:
            parts.append(F.lit(": "))
    if include_day_time:
        b_start, b_end = F.col("_b_start_time"), F.col("_b_end_time")
        parts.append(
            F.when(F.col("_b_days") & b_start & b_end, F.lit("?"))
            .when(b_start & b_end, F.concat(F.col("days"), F.lit(" ?")))
            .otherwise(F.concat(shown("days"), F.lit(" "), shown("start_time"), F.lit("-"), shown("end_time")))
        )
    if include_location:
        if include_day_time:
            parts.append(F.lit(" "))
        parts.append(F.concat(F.lit("in "), shown("building"), shown("room")))
    if include_enrollment:
        if include_day_time or include_location:
            parts.append(F.lit(", "))
        e, cap = F.col("enrollment").cast("string"), F.col("enrollment_cap").cast("string")
        parts.append(
            F.when(e.isNotNull() & cap.isNotNull(), F.concat(e, F.lit(" / "), cap, F.lit(" students")))
            .when(e.isNotNull(), F.concat(e, F.lit(" students")))
            .when(cap.isNotNull(), F.concat(F.lit("max "), cap, F.lit(" students")))
            .otherwise(F.lit("room max"))
        )
    if parts:
        staged = staged.withColumn("_text", F.concat(*parts))
        staged = staged.withColumn(
            "_text", F.when(F.col("_text").rlike(PLACEHOLDERS_ONLY), F.lit("yes")).otherwise(F.col("_text"))
        )
        text = F.when(is_true("confirmed"), F.col("_text")).otherwise(
            F.concat(F.lit(UNCONFIRMED_OPEN), F.col("_text"), F.lit(UNCONFIRMED_CLOSE))
        )
    else:
        text = F.lit("yes")
    if canceled_status:
        text = F.when(is_true("canceled"), F.lit("canceled")).otherwise(text)
    out = staged.withColumn(name, text)
    return out.drop(*blanks, "_text")


def cell_status(
    canceled: Column | str = "canceled",
    include_section: bool = False,
    include_day_time: bool = True,
    include_location: bool = True,
    include_enrollment: bool = True,
    **section_cols,
) -> Column:
    """What one assigned section contributes to a schedule cell: 'canceled',
    plain 'yes' when every switch is off, else its section text."""
    switches = (include_section, include_day_time, include_location, include_enrollment)
    body = (
        section_text(
            include_section=include_section, include_day_time=include_day_time,
            include_location=include_location, include_enrollment=include_enrollment, **section_cols,
        )
        if any(switches)
        else F.lit("yes")
    )
    return F.when(is_true(canceled), F.lit("canceled")).otherwise(body)


# Markup tags that survive escaping.
KEPT_TAGS = ("i", "u")


def escape_markup(c: Column | str, kept_tags=KEPT_TAGS, newline: str = "<br>") -> Column:
    """Escape &, < and > (ampersand first), turn newlines into ``newline``
    and restore the kept tags."""
    out = F.replace(col_of(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit("\n"), F.lit(newline))
    for tag in kept_tags:
        out = F.replace(out, F.lit(f"&lt;{tag}&gt;"), F.lit(f"<{tag}>"))
        out = F.replace(out, F.lit(f"&lt;/{tag}&gt;"), F.lit(f"</{tag}>"))
    return out


def escape_text(c: Column | str) -> Column:
    """Escape &, < and > only."""
    out = F.replace(col_of(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))
