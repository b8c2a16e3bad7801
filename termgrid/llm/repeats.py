"""Windows that occur more than once, found over whole tables.

A window is a fixed number of consecutive units (bytes or words) of one text.
Its minimiser is the smallest hash among the short grams inside it, so equal
windows have equal minimisers wherever they stand.  Consecutive windows with
one minimiser form a run, which travels as one row:

1. Runs are reduced to hashes.  A minimiser with a single run holds no repeat.
2. If all runs of a minimiser have the same content, all their windows repeat.
3. Otherwise one copy of each distinct run travels as packed text to the bucket
   of its minimiser, where its windows are compared exactly.

Buckets have a bounded size: the windows of a minimiser with more distinct runs
than that are counted one by one, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.shared import as_bytes, blocks, hold, mix, word_hashes

RUNS = "key long, id long, at int, n int, anchor long, content long, loop boolean"
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
VERDICTS = "anchor long, content long, low int, high int, times long, first long"


@dataclass(frozen=True)
class Windows:
    """``size`` units a window, minimisers of ``gram`` units (a power of two)."""

    words: bool
    size: int
    gram: int
    bucket_runs: int = 4000


@dataclass
class Units:
    """The units of several texts, one after the other: ``buffer[start:end]``;
    ``counts`` has the number of units in each text."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def units(texts: list[bytes], words: bool) -> Units:
    """Bytes, or words (runs of anything but ASCII white space) joined by one space."""
    if words:
        split = [t.split() for t in texts]
        flat = [w for ws in split for w in ws]
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        end = np.cumsum(sizes + 1) - 1
        return Units(b" ".join(flat), end - sizes, end, np.array([len(x) for x in split]), word_hashes(flat))
    buffer = b"".join(texts)
    at = np.arange(len(buffer))
    return Units(buffer, at, at + 1, np.array([len(t) for t in texts]), BYTE_HASHES[np.frombuffer(buffer, np.uint8)])


def _minimisers(hashes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(gram hashes, smallest gram hash of the window that starts at each unit)."""
    grams, width, factor = hashes, 1, np.uint64(0x9E3779B97F4A7C15)
    while width < windows.gram:
        grams = grams[:-width] * factor + grams[width:]
        factor, width = factor * factor, 2 * width
    grams = mix(grams)
    low, width, inside = grams, 1, windows.size - windows.gram + 1
    while 2 * width <= inside:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = inside - width
    return grams, np.minimum(low[: len(low) - rest], low[rest:])


def runs(texts: list[bytes], windows: Windows) -> tuple[Units, dict[str, np.ndarray]]:
    """Runs of windows with one minimiser: text number, first unit in the text
    (at) and in the block (unit), windows (n), minimiser, hash of the run's
    content, and whether the minimiser occurs twice in the text (loop)."""
    parts = units(texts, windows.words)
    none = {k: np.empty(0, np.int64) for k in ("text", "at", "unit", "n", "anchor", "content", "loop")}
    if len(parts.hashes) < windows.size:
        return parts, none
    with np.errstate(over="ignore"):
        grams, low = _minimisers(parts.hashes, windows)
    ends = np.cumsum(parts.counts)
    text = np.repeat(np.arange(len(texts)), parts.counts)
    valid = np.flatnonzero(np.arange(len(low)) + windows.size <= ends[text[: len(low)]])
    if not len(valid):
        return parts, none
    value, home = low[valid], text[valid]
    cut = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (home[1:] != home[:-1])])
    unit, n = valid[cut], np.diff(np.r_[cut, len(valid)])
    anchor, home = value[cut], home[cut]
    # Only small gram hashes can be minimisers, so few need to be counted.
    small = np.sort(grams[grams <= anchor.max()])
    twice = np.searchsorted(small, anchor, side="right") - np.searchsorted(small, anchor, side="left") > 1
    view = memoryview(parts.buffer)
    first, last = parts.start[unit].tolist(), parts.end[unit + n + windows.size - 2].tolist()
    content = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first, last, strict=True)), np.uint64, len(first)
    )
    return parts, {
        "text": home,
        "at": unit - (ends - parts.counts)[home],
        "unit": unit,
        "n": n,
        "anchor": anchor.view(np.int64),
        "content": content.view(np.int64),
        "loop": twice,
    }


def _scan(windows: Windows) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, found = runs(as_bytes(block), windows)
            take = pa.array(found["text"], pa.int64())
            yield pa.record_batch(
                {
                    "key": block.column(2).take(take),
                    "id": block.column(0).take(take),
                    "at": pa.array(found["at"], pa.int32()),
                    "n": pa.array(found["n"], pa.int32()),
                    "anchor": pa.array(found["anchor"], pa.int64()),
                    "content": pa.array(found["content"], pa.int64()),
                    "loop": pa.array(found["loop"].astype(bool)),
                }
            )

    return scan


def _pack(windows: Windows) -> Callable:
    """Cut the wanted runs out of their texts; ``runs`` lists them for a text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text=0):
            for text, wanted in zip(as_bytes(block, 0), block.column(1).to_pylist(), strict=True):
                parts, out = units([text], windows.words), []
                for run in wanted:
                    a, b = parts.start[run["at"]], parts.end[run["at"] + run["n"] + windows.size - 2]
                    out.append((run["anchor"], run["content"], run["times"], run["first"], parts.buffer[a:b]))
                names = ("anchor", "content", "times", "first", "packed")
                yield pa.record_batch(dict(zip(names, map(pa.array, zip(*out, strict=True)), strict=True)))

    return pack


def _single(windows: Windows) -> Callable:
    """Hash every window of packed runs by itself."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, times, first, packed in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                parts = units([packed], windows.words)
                n = len(parts.start) - windows.size + 1
                ends = parts.end[windows.size - 1 :].tolist()
                hashes = [xxhash.xxh3_64_intdigest(packed[a:b]) for a, b in zip(parts.start[:n].tolist(), ends, strict=True)]
                yield pa.record_batch(
                    {
                        "anchor": pa.array([anchor] * n, pa.int64()),
                        "content": pa.array([content] * n, pa.int64()),
                        "times": pa.array([times] * n, pa.int64()),
                        "first": pa.array([first] * n, pa.int64()),
                        "low": pa.array(range(n), pa.int32()),
                        "window": pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    }
                )

    return single


def repeated_spans(docs: DataFrame, windows: Windows, judge: Callable, earlier: bool) -> DataFrame:
    """(key, spans): the repeated parts of each text, in units.

    ``docs`` has (id, text, key).  ``judge`` compares the packed runs of whole
    buckets (a mapInArrow function from anchor, content, times, first, packed
    to VERDICTS).  With ``earlier`` a window counts as repeated if it also
    starts in a text with a smaller id, otherwise if it starts anywhere else.
    """
    found = hold(docs.select("id", "text", "key").mapInArrow(_scan(windows), RUNS), "window_runs")
    totals = found.groupBy("anchor").agg(
        F.min("content").alias("c1"),
        F.max("content").alias("c2"),
        F.count("*").alias("times"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.max("loop").alias("loop"),
    )
    if earlier:
        totals = totals.where("first < last").withColumn("open", F.expr("c1 != c2"))
    else:
        totals = totals.where("times > 1 or loop").withColumn("open", F.expr("c1 != c2 or times = 1"))
    totals = totals.select("anchor", "first", "open")
    again = hold(found.drop("loop").join(totals, "anchor"), "shared_runs")
    copies = again.where("not open")
    if earlier:
        copies = copies.where("first < id")
    copies = copies.select("key", "at", (F.col("at") + F.col("n") - 1 + windows.size).alias("to"))

    # One copy of each distinct run stands for all of them.
    mixed = again.where("open")
    distinct = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min("id").alias("first"), F.min(F.struct("key", "at", "n")).alias("source")
    )
    wanted = distinct.groupBy(F.col("source.key").alias("key")).agg(
        F.collect_list(F.struct("source.at", "source.n", "anchor", "content", "times", "first")).alias("runs")
    )
    texts = docs.select("key", "text").join(wanted, "key").select("text", "runs")
    packed = hold(
        texts.mapInArrow(_pack(windows), "anchor long, content long, times long, first long, packed binary"),
        "packed_runs",
    ).dropDuplicates(["anchor", "content"])
    sizes = packed.groupBy("anchor").agg(F.count("*").alias("runs"))
    large = sizes.where(F.col("runs") > windows.bucket_runs).select("anchor")
    few = packed.join(large, "anchor", "left_anti")
    many = packed.join(large, "anchor", "left_semi")
    judged = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(judge, VERDICTS)
    single = many.mapInArrow(
        _single(windows), "anchor long, content long, times long, first long, low int, window long"
    )
    counted = single.groupBy("anchor", "window").agg(F.sum("times").alias("times"), F.min("first").alias("first"))
    judged = judged.unionByName(
        single.drop("times", "first")
        .join(counted, ["anchor", "window"])
        .select("anchor", "content", "low", (F.col("low") + 1).alias("high"), "times", "first")
    )
    verdicts = mixed.select("anchor", "content", "key", "id", "at").join(judged, ["anchor", "content"])
    verdicts = verdicts.where("first < id" if earlier else "times > 1").select(
        "key", (F.col("at") + F.col("low")).alias("at"), (F.col("at") + F.col("high") - 1 + windows.size).alias("to")
    )
    return (
        copies.unionByName(verdicts)
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "to")).alias("spans"))
    )


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, key): rows with equal id and text share a key and a result;
    rows without an id come last."""
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return docs.select(
        F.col(id_col), number.alias("id"), F.col(text_col).alias("text"), F.xxhash64(number, F.col(text_col)).alias("key")
    )


def merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of the given spans, in order."""
    out: list[tuple[int, int]] = []
    for at, to in sorted((s["at"], s["to"]) for s in spans or ()):
        if out and at <= out[-1][1]:
            out[-1] = (out[-1][0], max(to, out[-1][1]))
        else:
            out.append((at, to))
    return out


def buckets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Rows sorted by their first column, in lists of whole groups that hold
    about ``size`` bytes of the last column."""
    held: list[tuple] = []
    amount = 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if amount >= size and row[0] != held[-1][0]:
                yield held
                held, amount = [], 0
            held.append(row)
            amount += len(row[-1])
    if held:
        yield held


def with_bucket(windows: Windows, runs: int) -> Windows:
    """The same windows with another bucket size."""
    return replace(windows, bucket_runs=runs)
