"""Strings of 200 bytes that occur more than once, by suffix arrays.

Runs of text that may hold repeats meet in shards (see ``repeats``).  Each
shard gets a suffix array by Larsson-Sadakane refinement: suffixes are sorted
by a short prefix, then only groups that are still tied are sorted again, by
the rank of what follows, over twice the length each time.  The common prefixes
of neighbours in the array show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termgrid.llm.repeats import Windows, buckets, keyed, merge, repeated_spans
from termgrid.llm.shared import as_bytes, blocks, table

WINDOWS = Windows(words=False, size=200, gram=32)
SHARD_BYTES = 1 << 20
STEP = 8


def _prefixes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the text."""
    out = np.concatenate([text, np.zeros(STEP, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out[: len(text)]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of the suffixes of ``text`` in order of their first ``depth`` bytes."""
    prefix = _prefixes(text)
    order = np.argsort(prefix)
    place = np.arange(len(text))
    lined = prefix[order]
    new = np.r_[True, lined[1:] != lined[:-1]]
    group = np.maximum.accumulate(np.where(new, place, 0))
    rank = np.zeros(len(text), np.int64)
    rank[order] = group
    length = STEP
    while length < depth:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        who = order[tied]
        follow = np.where(who + length < len(text), rank[np.minimum(who + length, len(text) - 1)] + 1, 0)
        by = (group[tied] << 32) | follow
        sort = np.argsort(by)
        by, order[tied] = by[sort], who[sort]
        new[tied[1:]] |= by[1:] != by[:-1]
        group = np.maximum.accumulate(np.where(new, place, 0))
        rank[order[tied]] = group[tied]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length that each suffix shares with the one before it in ``order``, up to
    ``depth``, in steps of eight bytes."""
    prefix = np.concatenate([_prefixes(text), np.zeros(depth, np.uint64)])
    shared = np.zeros(len(order), np.int64)
    alike = np.arange(1, len(order))
    for at in range(0, depth, STEP):
        alike = alike[prefix[order[alike - 1] + at] == prefix[order[alike] + at]]
        shared[alike] = at + STEP
    return shared


def find_repeats(batches: Iterator[pa.RecordBatch], size: int = WINDOWS.size) -> Iterator[pa.RecordBatch]:
    """How often each window of the packed runs of whole buckets occurs: once,
    or more than once."""
    for rows in buckets(batches, SHARD_BYTES):
        sizes = np.array([len(r[-1]) for r in rows])
        text = np.frombuffer(b"".join(r[-1] for r in rows), np.uint8)
        home = np.repeat(np.arange(len(rows)), sizes)
        ends = np.cumsum(sizes)
        whole = np.arange(len(text)) + size <= ends[home]
        order = suffix_array(text, size)
        alike = np.cumsum(common_prefixes(text, order, size) < size)
        weight = np.where(whole, np.array([r[2] for r in rows])[home], 0)
        times = np.zeros(len(text), np.int64)
        times[order] = np.bincount(alike, weight[order])[alike] > 1
        hit = np.flatnonzero(whole & (times > 0))
        cut = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(home[hit]) > 0)]) if len(hit) else hit
        low, n = hit[cut], np.diff(np.r_[cut, len(hit)])
        run = home[low]
        low = low - (ends - sizes)[run]
        yield pa.record_batch(
            {
                "anchor": pa.array([rows[r][0] for r in run], pa.int64()),
                "content": pa.array([rows[r][1] for r in run], pa.int64()),
                "low": pa.array(low, pa.int32()),
                "high": pa.array(low + n, pa.int32()),
                "times": pa.array(np.full(len(run), 2), pa.int64()),
                "first": pa.array([rows[r][3] for r in run], pa.int64()),
            }
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = []
        for text, spans in zip(as_bytes(block), block.column(2).to_pylist(), strict=True):
            removed, kept, done = merge(spans), [], 0
            for a, b in removed:
                kept.append(text[done:a])
                done = b
            kept = b"".join([*kept, text[done:]])
            rows.append((len(text), sum(b - a for a, b in removed), len(removed), kept, hashlib.sha256(kept).hexdigest()))
        n, gone, runs, kept, digest = map(list, zip(*rows, strict=True))
        yield pa.record_batch(
            {
                "id": block.column(0),
                "n_bytes": pa.array(n, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()),
                "kept_bytes": pa.array(kept, pa.binary()),
                "kept_sha256": pa.array(digest, pa.string()),
            }
        )


def without_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows: Windows = WINDOWS
) -> DataFrame:
    """Texts without the 200-byte strings that occur more than once.

    Returns (id_col, n_bytes, n_removed, n_spans, kept_bytes, kept_sha256), one
    row for each row of ``docs``.  A byte goes if a string of 200 bytes that
    covers it also starts anywhere else, in the same text or another; strings
    never cross texts and are judged on the texts as given.  So all copies of a
    repeated string go, the first one too, and a cut can fall inside a
    character.  A null text counts as empty.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_spans(rows, windows, find_repeats, earlier=False)
    kind = docs.schema[id_col].dataType.simpleString()
    out = rows.select("key", rows[id_col].alias("own"), "text").join(spans, "key", "left").select("own", "text", "spans")
    return out.mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string"
    ).withColumnRenamed("id", id_col)


def run_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated strings."""
    return without_repeated_bytes(table(spark, source_dir, "documents")).drop("kept_bytes")
