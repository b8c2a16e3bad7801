"""Passages of fifty words that an earlier document has too.

Consecutive windows that share a minimiser travel as one packed string (a
super-k-mer) to the bucket of that minimiser, where sorting brings equal
windows together (Li et al., "MSPKmerCounter", 2013).  ``repeats`` describes
the way there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termgrid.llm.repeats import Windows, buckets, keyed, merge, repeated_spans
from termgrid.llm.shared import blocks, table

WINDOWS = Windows(words=True, size=50, gram=8)


def sort_windows(batches: Iterator[pa.RecordBatch], size: int = WINDOWS.size) -> Iterator[pa.RecordBatch]:
    """The smallest id that has each window of the packed runs of whole buckets."""
    for rows in buckets(batches, 1 << 20):
        cut = []
        for r, (_, _, _, first, packed) in enumerate(rows):
            starts = [0]
            while (at := packed.find(b" ", starts[-1])) >= 0:
                starts.append(at + 1)
            starts.append(len(packed) + 1)
            cut += [(packed[starts[i] : starts[i + size] - 1], first, r, i) for i in range(len(starts) - size)]
        cut.sort()
        out, last, least = [], None, 0
        for window, first, r, i in cut:
            if window != last:
                last, least = window, first
            out.append((r, i, least))
        out.sort()
        # Neighbouring windows with the same first id become one verdict.
        spans: list[list[int]] = []
        for r, i, least in out:
            if spans and spans[-1][0] == r and spans[-1][3] == least:
                spans[-1][2] = i + 1
            else:
                spans.append([r, i, i + 1, least])
        yield pa.record_batch(
            {
                "anchor": pa.array([rows[s[0]][0] for s in spans], pa.int64()),
                "content": pa.array([rows[s[0]][1] for s in spans], pa.int64()),
                "low": pa.array([s[1] for s in spans], pa.int32()),
                "high": pa.array([s[2] for s in spans], pa.int32()),
                "times": pa.array([rows[s[0]][2] for s in spans], pa.int64()),
                "first": pa.array([s[3] for s in spans], pa.int64()),
            }
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = []
        for text, spans in zip(block.column(1).cast(pa.binary()).to_pylist(), block.column(2).to_pylist(), strict=True):
            words, removed = (text or b"").split(), merge(spans)
            kept, done = [], 0
            for a, b in removed:
                kept += words[done:a]
                done = b
            kept = b" ".join(kept + words[done:])
            rows.append((len(words), sum(b - a for a, b in removed), kept.decode(), hashlib.sha256(kept).hexdigest()))
        n, gone, kept, digest = map(list, zip(*rows, strict=True))
        yield pa.record_batch(
            {
                "id": block.column(0),
                "n_words": pa.array(n, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
                "kept_sha256": pa.array(digest, pa.string()),
            }
        )


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows: Windows = WINDOWS
) -> DataFrame:
    """Texts without the passages that a document with a smaller id has too.

    Returns (id_col, n_words, n_removed, kept_text, kept_sha256), one row for
    each row of ``docs``.  A word goes if a window of fifty words that covers it
    also starts in a document with a smaller id; windows are judged on the texts
    as given.  Words are runs of anything but ASCII white space; those kept are
    joined by one space.  A null text has no words.  A row without an id counts
    as the last; rows with the same id never remove each other's words.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_spans(rows, windows, sort_windows, earlier=True)
    kind = docs.schema[id_col].dataType.simpleString()
    out = rows.select("key", rows[id_col].alias("own"), "text").join(spans, "key", "left").select("own", "text", "spans")
    return out.mapInArrow(
        _cut, f"id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    ).withColumnRenamed("id", id_col)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return without_repeated_passages(table(spark, source_dir, "documents")).drop("kept_text")
