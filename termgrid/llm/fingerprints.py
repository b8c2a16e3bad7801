"""Document fingerprints that follow edit distance: Order MinHash.

A document is the list of its word triples, numbered when they recur.  Their
hashes deal them to a fixed number of cells; in each cell the two smallest are
chosen and hashed together in the order in which they stand in the text
(Marcais et al., "Locality-sensitive hashing for the edit distance", 2019).  Two
fingerprints agree in a cell if both texts have the same two triples there, in
the same order.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.llm.pseudonyms import let

CELLS = 64
CELL_BITS = 6
HEX_DIGITS = 8
EMPTY = "-" * HEX_DIGITS
# A hash and a place share one number: 40 bits and 24 bits.
PLACE_BITS = 24
LAST_PLACE = (1 << PLACE_BITS) - 1


def _held(hashed: Column, place: Column) -> Column:
    """Number that sorts by hash and carries the place (the last one for all
    that follow it)."""
    return hashed.bitwiseAND(F.lit(~LAST_PLACE)).bitwiseOR(F.least(place, F.lit(LAST_PLACE)).cast("long"))


def _triple(number: Column) -> Column:
    return F.shiftright(number, PLACE_BITS)


def _cell(number: Column) -> Column:
    return F.shiftright(number, 64 - CELL_BITS)


def _numbered(numbers: Column) -> Column:
    """Sorted triples; those that recur are hashed again with their occurrence
    number, so that each occurrence counts."""

    def again(repeats: Column) -> Column:
        def run(starts: Column) -> Column:
            def one(first: Column, i: Column) -> Column:
                return F.transform(
                    F.slice(repeats, first + 1, F.get(starts, i + 1) - first),
                    lambda v, turn: _held(F.xxhash64(_triple(v), turn), v.bitwiseAND(F.lit(LAST_PLACE))),
                )

            return F.flatten(F.transform(F.slice(starts, F.lit(1), F.size(starts) - 1), one))

        marks = F.transform(
            repeats, lambda v, i: F.when((i == 0) | (_triple(F.get(repeats, i - 1)) != _triple(v)), i)
        )
        return let(F.concat(F.array_compact(marks), F.array(F.size(repeats))), run)

    first = F.filter(numbers, lambda v, i: (i == 0) | (_triple(F.get(numbers, i - 1)) != _triple(v)))
    repeats = F.filter(numbers, lambda v, i: (i > 0) & (_triple(F.get(numbers, i - 1)) == _triple(v)))
    return let(
        first,
        lambda f: F.when(F.size(f) == F.size(numbers), f).otherwise(F.sort_array(F.concat(f, let(repeats, again)))),
    )


def _signed(numbers: Column) -> Column:
    """Fingerprint from the sorted numbered triples."""

    def cells(low: Column) -> Column:
        def one(a: Column, i: Column) -> Column:
            b = F.when(_cell(F.get(low, i + 1)) == _cell(a), F.get(low, i + 1))
            in_order = a.bitwiseAND(F.lit(LAST_PLACE)) <= b.bitwiseAND(F.lit(LAST_PLACE))
            pair = (
                F.when(b.isNull(), F.xxhash64(_triple(a)))
                .when(in_order, F.xxhash64(_triple(a), _triple(b)))
                .otherwise(F.xxhash64(_triple(b), _triple(a)))
            )
            sign = F.lower(F.substring(F.lpad(F.hex(pair), 16, "0"), 1, HEX_DIGITS))
            leads = (i == 0) | (_cell(F.get(low, i - 1)) != _cell(a))
            return F.when(leads, F.struct((_cell(a) + CELLS // 2).cast("int").alias("cell"), sign.alias("sign")))

        return F.map_from_entries(F.array_compact(F.transform(low, one)))

    def spelt(known: Column) -> Column:
        every = F.sequence(F.lit(0), F.lit(CELLS - 1))
        return F.array_join(F.transform(every, lambda c: F.coalesce(F.try_element_at(known, c), F.lit(EMPTY))), "")

    # A number is among the two smallest of its cell if the one two places
    # before it is in another cell.
    smallest = F.filter(numbers, lambda v, i: (i < 2) | (_cell(F.get(numbers, i - 2)) != _cell(v)))
    return let(let(smallest, cells), spelt)


def fingerprint(text: Column) -> Column:
    """Order MinHash fingerprint of a whole text, 64 groups of 8 characters.

    Equal texts have equal fingerprints.  Words are runs of anything but ASCII
    white space.  A text of fewer than three words has its shorter endings in
    place of triples; a null text and one without words have empty cells only.
    """
    plain = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(plain, " "), "")

    def triples(w: Column) -> Column:
        return F.transform(w, lambda x, i: _held(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), i))

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), triples)
    return let(F.sort_array(hashed), lambda v: let(_numbered(v), _signed))


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    The square root of the share of agreeing cells among those that either text
    fills, since a cell takes two triples: an estimate of the share of triples
    in common.  Two empty fingerprints are alike.
    """

    def part(text: Column, i: Column) -> Column:
        return F.substring(text, i * HEX_DIGITS + 1, F.lit(HEX_DIGITS))

    def total(count) -> Column:
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(CELLS - 1)), count))

    filled = total(lambda i: (part(one, i) != EMPTY) | (part(two, i) != EMPTY))
    equal = total(lambda i: (part(one, i) == part(two, i)) & (part(one, i) != EMPTY))
    return F.when(one == two, 1.0).otherwise(F.sqrt(equal / filled))
