"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from termgrid.session import new_output_dir

BLOCK_BYTES = 1 << 21


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def hold(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: later steps read the stored rows, also after an
    executor was lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of column ``text`` add up to about
    ``size`` bytes a block; a longer text gets a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(batch: pa.RecordBatch, column: int = 1) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit SipHash of every word."""
    if not words:
        return np.empty(0, np.uint64)
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the splitmix64 finaliser, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
