"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn.  Each turn may be kept, given another role or
deleted, and empty turns may be inserted.  The cheapest edits are found by
interval parsing (weighted CYK): a cell of the chart covers a span of turns and a
nonterminal, here "leads from one state of the dialogue to another", and holds
its cheapest edits.  Rules have two nonterminals on the right, and spans are
combined bottom-up by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# States of a dialogue: nothing said yet, or who spoke last.
START = "-"
# Who may speak after whom.
FOLLOWERS = {START: "su", "s": "u", "u": "a", "a": "u"}
LEGAL_PAIRS = {"su", "ua", "au"}
SOUND_ENDS = (START, "a")
NAMES = {"u": "user", "a": "assistant"}
SHORT_SPAN = 8
BATCH_ROWS = 1000

Cells = dict[tuple[str, str], tuple[int, str]]


def _put(cells: Cells, key: tuple[str, str], cost: int, audit: str) -> None:
    if key not in cells or (cost, audit) < cells[key]:
        cells[key] = (cost, audit)


def _combine(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts.

    Every derivation passes exactly one state at the border of the parts, so one
    split of a span gives the same cells as all splits together.
    """
    out: Cells = {}
    for (before, middle), (cost, audit) in left.items():
        for (start, after), (more, rest) in right.items():
            if start == middle:
                _put(out, (before, after), cost + more, audit + rest)
    return out


def _insertions() -> Cells:
    """Cells of an empty span: what inserted turns alone can do."""
    cells: Cells = {(s, s): (0, "") for s in FOLLOWERS}
    one: Cells = {(s, x): (COSTS[INSERT], INSERT) for s in FOLLOWERS for x in FOLLOWERS[s] if x in NAMES}
    for _ in FOLLOWERS:
        for key, (cost, audit) in _combine(cells, one).items():
            _put(cells, key, cost, audit)
    return cells


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def _turn(code: str) -> Cells:
    """Cells of one turn and of turns inserted after it.

    The code is the first letter of the role, in upper case for a truncated
    text, or ``x`` for a turn that has to go.
    """
    cells: Cells = {(s, s): (COSTS[DELETE], DELETE) for s in FOLLOWERS}
    extra = TRUNCATED_COST if code.isupper() else 0
    if code != "x":
        for before, allowed in FOLLOWERS.items():
            for role in allowed:
                if role == code.lower():
                    _put(cells, (before, role), COSTS[KEEP] + extra, KEEP)
                if role in NAMES:
                    _put(cells, (before, role), COSTS[REROLE] + extra, REROLE)
    return _combine(cells, INSERTIONS)


def _parse(spans: list[Cells]) -> Cells:
    """Combine neighbouring spans until one is left."""
    while len(spans) > 1:
        pairs = [_combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


@lru_cache(maxsize=1 << 14)
def _short_span(codes: str) -> Cells:
    return _parse([_turn(c) for c in codes])


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for one code a turn; of equally
    cheap ones, those that come first in ASCII order."""
    spans = [_short_span(codes[i : i + SHORT_SPAN]) for i in range(0, len(codes), SHORT_SPAN)]
    cells = _parse([INSERTIONS, *spans])
    return min(cells[START, end] for end in SOUND_ENDS if (START, end) in cells)


def _code(role: str, text: str, seen: set) -> tuple[str, str | None]:
    """Code and first fault of a turn; ``seen`` holds the turns before it."""
    shown = text.rstrip(" \t\n\v\f\r")
    repeated = (role, text) in seen
    seen.add((role, text))
    if not shown:
        return "x", "blank"
    if repeated:
        return "x", "duplicate"
    letter = role[:1] if role[:1] in tuple("sua") else "o"
    return (letter, None) if shown[-1] in ".!?" else (letter.upper(), "truncated")


def _rebuild(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits; the place of a turn decides its new role."""
    out, state, rest = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        state = role[0] if edit == KEEP else "a" if state == "u" else "u"
        out.append({"role": role if edit == KEEP else NAMES[state], "text": text})
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, as (turn, role, text)."""
    numbers = {t for t, _, _ in rows if t is not None}
    turns, seen = [(role, text) for _, role, text in rows], set()
    coded = [_code(role, text, seen) for role, text in turns]
    faults = [fault for _, fault in coded]
    cost, audit = cheapest_edits("".join(code for code, _ in coded))
    pairs = (a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:]))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(p not in LEGAL_PAIRS for p in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": _rebuild(turns, audit),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation (conv_id, turn, role,
    text), with the repaired turns in order.

    Turns are taken by number, those without one first, then by role and text.
    A null role or text counts as one space.  The first fault of each turn
    counts: ``blank`` (no visible character), ``duplicate`` (role and text as
    said before), ``truncated`` (does not end in a full stop, exclamation or
    question mark).  ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours that may not follow each other.  Blank and duplicate turns are
    deleted; truncated ones cost extra if they stay.  ``audit`` has one letter
    for each edit: K(eep), R (new role), D(elete), I(nsert).

    Turns without a conversation count as one.  An empty table gives no rows.  A
    task holds one conversation at a time.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    key = said.schema["conv_id"].dataType.simpleString()
    result = (
        f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired array<struct<role:string,text:string>>"
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def pack(found: list[dict]) -> pa.RecordBatch:
            ids = pa.array([f.pop("conv_id") for f in found], key_type)
            rest = pa.RecordBatch.from_pylist(found, schema)
            return pa.RecordBatch.from_arrays([ids, *rest.columns], ["conv_id", *schema.names])

        key_type, found = None, []
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        counts = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        schema = pa.schema([*counts, ("audit", pa.string()), ("repaired", pa.list_(turn))])
        for conv_id, group in groupby(rows(), key=lambda r: r[0]):
            found.append({"conv_id": conv_id, **repair([r[1:] for r in group])})
            if len(found) == BATCH_ROWS:
                yield pack(found)
                found = []
        if found:
            yield pack(found)

    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(each, result)
