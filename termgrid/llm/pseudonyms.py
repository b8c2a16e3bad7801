"""Pseudonyms for personal numbers and dates that keep their format.

A keyed Feistel network permutes each kind of value within its own range: a
card number becomes another card number, a date another date of its century.
The same value gets the same pseudonym in every document, so records stay
linked, and different values stay different.  Whoever has the key can undo it.
Everything is a column expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.shared import table

ROUNDS = 8

# What each kind of value looks like in running text, in the order of trial.
EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+"
# Four numbers after a word such as "version" are no address.
ADDRESS = r"(?<![\w.])(?<!(?i:version|release|v)[ .]{0,2})(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"
ISO_DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
DATE = r"(?<![\w./])\d\d?([./])\d\d?\1(?:19|20)\d\d(?!\w|[./]\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
# A phone number has a country code, brackets, groups of 3, 3 and 4 digits, or a
# word before it that says so.
PHONE = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
    r"|(?<![\w+.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\w-]|\.\d)"
    r"|(?<=(?i:tel|phone|fax|mobile|call)[.:]{0,2} )\d{2,5}(?:[ .-]\d{2,5}){1,4}(?!\w)"
)
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
ANY = "|".join([EMAIL, ADDRESS, ISO_DATE, DATE, SOCIAL, PHONE, CARD])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def permute(high: Column, low: Column, high_range: Column | int, low_range: Column | int, key: str) -> Column:
    """Map the pair (high, low) to another pair of the same ranges, one to one.

    An alternating Feistel network: each round adds a keyed hash of one half to
    the other, within that half's range.
    """

    def step(s: Column, turn: Column) -> Column:
        mask = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), turn, s.b_range, s.b), 256), 1, 15), 16, 10)
        return F.struct(
            s.b.alias("a"),
            s.b_range.alias("a_range"),
            ((s.a + mask.cast("long") % s.a_range) % s.a_range).alias("b"),
            s.a_range.alias("b_range"),
        )

    def whole(x: Column | int) -> Column:
        return (x if isinstance(x, Column) else F.lit(x)).cast("long")

    start = F.struct(
        whole(high).alias("a"), whole(high_range).alias("a_range"), whole(low).alias("b"), whole(low_range).alias("b_range")
    )
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _filled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""

    def at(i: Column) -> Column:
        sign = F.substring(template, i, F.lit(1))
        return F.when(
            sign.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(template, F.lit(1), i))), F.lit(1))
        ).otherwise(sign)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), at), "")


def _power(n: Column) -> Column:
    return F.pow(F.lit(10), n).cast("long")


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (two to twenty)."""

    def swap(d: Column) -> Column:
        half = (F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        moved = permute(
            F.substring(d, F.lit(1), half), F.substring(d, half + 1, rest), _power(half), _power(rest), key
        )
        return let(moved, lambda m: F.concat(F.lpad(m.a.cast("string"), half, "0"), F.lpad(m.b.cast("string"), rest, "0")))

    return let(digits, swap)


def luhn(digits: Column) -> Column:
    """The check digit that makes ``digits`` a valid card number."""

    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, (2 * d / 10).cast("int") + 2 * d % 10).otherwise(d)

    places = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)
    return (10 - F.reduce(places, F.lit(0), lambda a, b: a + b) % 10) % 10


def card_pseudonym(text: Column, key: str) -> Column:
    """Another valid card number; null if the check digit is wrong.

    Numbers of 13 digits must start with a 4, as others count milliseconds or
    name books.
    """

    def swap(d: Column) -> Column:
        body = F.substring(d, F.lit(1), F.length(d) - 1)
        valid = (F.substring(d, -1, 1).cast("int") == luhn(body)) & ((F.length(d) > 13) | d.startswith("4"))
        return F.when(valid, let(permute_digits(body, key), lambda b: F.concat(b, luhn(b).cast("string"))))

    return let(let(_digits(text), swap), lambda d: F.when(d.isNotNull(), _filled(text, d)))


def date_pseudonym(text: Column, key: str) -> Column:
    """Another date of the same century in the same notation.

    ``2001-12-31`` has the year first, ``31.12.2001`` the day, and
    ``12/31/2001`` the month, unless only the day can come first.  Impossible
    dates stay.
    """
    iso = text.rlike(r"^\d{4}-")
    part = [F.regexp_extract(text, r"^(\d+)\D(\d+)\D(\d+)$", i) for i in (1, 2, 3)]
    month_first = text.contains("/") & (part[0].cast("int") <= 12)
    year = F.when(iso, part[0]).otherwise(part[2])
    month = F.when(iso, part[1]).when(month_first, part[0]).otherwise(part[1])
    day = F.when(iso, part[2]).when(month_first, part[1]).otherwise(part[0])
    date = F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")
    old = year < "2000"
    first = F.when(old, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
    # The centuries have 92 * 397 and 75 * 487 days.
    high, low = F.when(old, 92).otherwise(75), F.when(old, 397).otherwise(487)

    def moved(days: Column) -> Column:
        pair = permute((days / low).cast("long"), days % low, high, low, key)
        return let(pair, lambda p: F.date_add(first, (p.a * low + p.b).cast("int")))

    def written(d: Column) -> Column:
        sign = F.regexp_extract(text, r"\D", 0)
        dd, mm, yyyy = (F.date_format(d, x) for x in ("dd", "MM", "yyyy"))
        return (
            F.when(iso, F.concat(yyyy, sign, mm, sign, dd))
            .when(month_first, F.concat(mm, sign, dd, sign, yyyy))
            .otherwise(F.concat(dd, sign, mm, sign, yyyy))
        )

    return F.coalesce(let(let(F.date_diff(date, first), moved), written), text)


def address_pseudonym(text: Column, key: str) -> Column:
    """Another IPv4 address."""
    part = [F.split(text, r"\.")[i].cast("long") for i in range(4)]
    pair = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key)
    return let(
        pair,
        lambda p: F.concat_ws(".", (p.a / 256).cast("int"), p.a % 256, (p.b / 256).cast("int"), p.b % 256),
    )


def social_pseudonym(text: Column, key: str) -> Column:
    """Another valid social security number; an invalid one becomes any digits."""
    area, group, serial = (F.regexp_extract(text, r"(\d+)-(\d+)-(\d+)", i).cast("long") for i in (1, 2, 3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = permute(
        area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key
    )

    def written(p: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d", p.a + F.when(p.a >= 665, 2).otherwise(1), (p.b / 9999).cast("long") + 1, p.b % 9999 + 1
        )

    return F.when(valid, let(pair, written)).otherwise(_filled(text, permute_digits(_digits(text), key)))


def phone_pseudonym(text: Column, key: str) -> Column:
    """Another number in the same notation; only the last ten digits change, so
    a country code stays."""

    def swap(d: Column) -> Column:
        size = F.least(F.length(d), F.lit(10))
        kept = F.substring(d, F.lit(1), F.length(d) - size)
        return F.concat(kept, permute_digits(F.substring(d, F.length(d) - size + 1, size), key))

    return _filled(text, let(_digits(text), swap))


def email_pseudonym(text: Column, key: str) -> Column:
    """A keyed hash as the name, at the same domain."""
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(text)), 256), 1, 16)
    return F.concat(name, F.regexp_extract(text, r"@.*", 0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if it is no valid one."""

    def own(kind: str) -> str:
        return hashlib.sha256(f"{kind}|{key}".encode()).hexdigest()

    return (
        F.when(value.contains("@"), email_pseudonym(value, own("email")))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), address_pseudonym(value, own("address")))
        .when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})$"), date_pseudonym(value, own("date")))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), social_pseudonym(value, own("social")))
        .when(value.rlike(f"^(?:{CARD})$"), card_pseudonym(value, own("card")))
        .otherwise(phone_pseudonym(value, own("phone")))
    )


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced.

    Finds e-mail and IPv4 addresses, dates from 1900 to 2099, social security and
    phone numbers, and card numbers with a right check digit.  ``count_col`` names
    a column for the number of values replaced.  Other text is left as it is; a null text stays null.
    ``key`` is a secret: a run with the same key gives the same pseudonyms.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    nothing = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))

    def joined(values: Column) -> Column:
        def with_new(new: Column) -> Column:
            shown = F.zip_with(new, values, lambda n, v: F.coalesce(n, v))

            def with_rest(rest: Column) -> Column:
                after = F.slice(rest, F.lit(2), F.size(values))
                return F.concat(rest[0], F.array_join(F.zip_with(shown, after, lambda n, r: F.concat(n, r)), ""))

            changed = let(F.split(text, ANY, -1), with_rest)
            return F.struct(changed.alias("text"), F.size(F.array_compact(new)).cast("long").alias("n"))

        replaced = let(F.transform(values, lambda v: pseudonym(v, key)), with_new)
        return F.when(F.size(values) > 0, replaced).otherwise(nothing)

    both = F.when(text.rlike("[0-9@]"), let(found, joined)).otherwise(nothing)
    held = "_pseudonyms"
    while held in docs.columns:
        held += "_"
    out = docs.withColumn(held, both).withColumn(text_col, F.col(held).getField("text"))
    if count_col:
        out = out.withColumn(count_col, F.col(held).getField("n"))
    return out.drop(held)


def run_pseudonyms(spark: SparkSession, source_dir: str, key: str = "example key") -> DataFrame:
    """Documents with pseudonyms; pass a secret ``key`` of your own."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key, count_col="n_pseudonyms")
