"""Table writers.

Outputs go to a new folder per run; a job never writes over the table it is
reading.  Reading the written table back cuts the lineage, so a lost
executor re-reads finished output instead of recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new location (fails if it exists)."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def publish(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_table(df, path, fmt)
    return spark.read.format(fmt).schema(df.schema).load(path)
