"""Generic row operators for tables where row order is data.

Sheet tables carry an explicit ``row_id`` (the row's position); "last row
wins", "first row wins" and fill-down are defined over it.  None of these
operators moves a whole table, or a whole key group, through one task:

- numbering (``with_row_id``) range-partitions on the sort key, writes the
  locally numbered rows once and adds per-partition offsets from a
  one-row-per-partition summary;
- fill-down works in fixed ``row_id`` buckets and carries values across
  buckets through a one-row-per-bucket summary;
- latest / first row per key are aggregations of a struct ordered by the
  position, which Spark combines map-side, so a hot key costs no more than
  any other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.text import col_of
from termgrid.session import new_output_dir

_PID = "_part"
_POS = "_pos"


def _names(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def with_row_id(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_id",
    num_partitions: int | None = None,
    hold_input: bool = False,
) -> DataFrame:
    """Number rows 1..n in ``order`` without gaps, over the whole table.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned on the order, sorted inside each partition and given a
    local position.  The tagged rows are written once as a Parquet table in
    the shared work folder and read back, so the positions stay fixed if a
    task is later retried on another executor.  Offsets come from a table
    with one row per partition, whose size is bounded by the partition
    count, and are broadcast back.

    Range partitioning samples its input before shuffling it; pass
    ``hold_input`` when the input is an expensive plan (a report) so that it
    is computed once, not twice.  A plain scan is cheaper to read twice.
    """
    order = [col_of(c) for c in order]
    if hold_input:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition << 33) + position in partition.
    tagged = tagged.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33))
    spark = df.sparkSession
    path = new_output_dir(spark, "numbered")
    tagged.write.parquet(path)
    if hold_input:
        df.unpersist()
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("_offset") + F.col(_POS) + 1).cast("long")
    )
    return numbered.drop(_PID, _POS, "_offset")


def fill_down(
    df: DataFrame, cols: Sequence[str], order: str = "row_id", bucket_rows: int = 1 << 16
) -> DataFrame:
    """Carry each column's last non-null value forward in ``order``; leading
    nulls stay null.  Columns are filled independently.

    The table is cut into buckets of ``bucket_rows`` consecutive positions.
    Inside a bucket a running ``last(ignorenulls)`` fills the gaps; a value
    missing at a bucket's start comes from the last non-null value of an
    earlier bucket, found over a summary with one row per bucket.
    """
    bucket = "_bucket"
    staged = df.withColumn(bucket, F.floor(F.col(order) / bucket_rows))
    inside = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = staged.select(
        "*", *[F.last(F.col(c), ignorenulls=True).over(inside).alias(f"_in_{c}") for c in cols]
    )
    # Last non-null value of each column per bucket.
    summary = staged.groupBy(bucket).agg(
        *[
            F.max(F.struct(F.when(F.col(c).isNotNull(), F.col(order)).alias("o"), F.col(c).alias("v")))
            .getField("v")
            .alias(f"_last_{c}")
            for c in cols
        ]
    )
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        bucket, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    out = filled.join(carry, bucket, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return out.select(*df.columns)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    return _null_safe_join(left, right, keys, how)


def spread_first(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "row_id") -> DataFrame:
    """Give every row of a group the value on the group's first row, even
    when that value is null.  Null keys form a group of their own."""
    firsts = df.groupBy(*keys).agg(
        F.min(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in cols])).alias("_first")
    )
    firsts = firsts.select(*keys, *[F.col("_first").getField(c).alias(f"_first_{c}") for c in cols])
    out = _null_safe_join(df, firsts, keys, "left")
    for c in cols:
        out = out.withColumn(c, F.col(f"_first_{c}"))
    return out.select(*df.columns)


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    rest = _names(df, list(keys))
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row"))
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_id",)) -> DataFrame:
    """The row with the highest ``order`` per key; null keys group together.

    An aggregation, not a window: partial aggregation keeps one candidate per
    key per task before the shuffle, so skewed keys stay cheap.
    """
    return _extreme_per_key(df, keys, list(order), F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_id",)) -> DataFrame:
    """The row with the lowest ``order`` per key (first row wins)."""
    return _extreme_per_key(df, keys, list(order), F.min)


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Sequence[str] = ("row_id",),
    sep: str = "\n",
    name: str | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Join a group's values with ``sep`` in ``order``, duplicates kept."""
    order_sql = ", ".join(f"`{o}`" for o in order)
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
    agg = F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")
    return df.groupBy(*keys).agg(agg.alias(name or value), *extra_aggs)


def distinct_in_order(df: DataFrame, value: str, order: str = "row_id", name: str = "first_row_id") -> DataFrame:
    """Distinct values with the lowest position carrying each."""
    return df.groupBy(value).agg(F.min(order).alias(name))


def pinned_order_key(c: Column | str, first: Sequence[str] = (), last: Sequence[str] = ()) -> Column:
    """Sort key that puts ``first`` values before all others and ``last``
    values after all others, each in the listed order."""
    c = col_of(c)
    first_pos = F.array_position(F.array(*[F.lit(v) for v in first]), c) if first else F.lit(0)
    last_pos = F.array_position(F.array(*[F.lit(v) for v in last]), c) if last else F.lit(0)
    return (
        F.when(first_pos > 0, first_pos - len(first) - 1)
        .when(last_pos > 0, last_pos)
        .otherwise(F.lit(0))
    ).cast("int")


def ordered_union(*dfs: DataFrame, branch: str = "_branch") -> DataFrame:
    """Union by name, null-filling absent columns, with a branch ordinal."""
    out = None
    for i, df in enumerate(dfs):
        tagged = df.withColumn(branch, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def page_rows(
    df: DataFrame, order: Sequence[Column | str], start: int, length: int, name: str = "position",
    whole_table: bool = False,
) -> DataFrame:
    """Rows at positions ``start``..``start + length - 1`` (0-based) of the
    ordered table; ``length = -1`` means all remaining rows.

    A page is a top-k (``offset`` + ``limit``), numbered inside the page.  For
    very large or very late pages, ``whole_table`` numbers the whole table with
    ``with_row_id`` instead, as is always done for all remaining rows; the rows
    are the same.
    """
    order = [col_of(c) for c in order]
    if length >= 0 and not whole_table:
        page = df.orderBy(*order).offset(start).limit(length)
        # The page holds at most ``length`` rows, so one ordered window is cheap.
        return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("long"))
    numbered = with_row_id(df, order, "_seq").withColumn(name, F.col("_seq") - 1).drop("_seq")
    numbered = numbered.where(F.col(name) >= start)
    if length >= 0:
        numbered = numbered.where(F.col(name) < start + length)
    return numbered


def search_rows(
    df: DataFrame, text: str, cols: Sequence[str], column_filters: dict[str, str] | None = None
) -> DataFrame:
    """Rows where every word of ``text`` occurs literally in at least one of
    ``cols`` and every column filter value occurs in its column; case is
    ignored on both sides.  Null columns match nothing."""
    cond = F.lit(True)
    for word in text.split():
        needle = F.lower(F.lit(word))
        any_col = F.lit(False)
        for c in cols:
            any_col = any_col | F.coalesce(F.contains(F.lower(F.col(c)), needle), F.lit(False))
        cond = cond & any_col
    for c, v in (column_filters or {}).items():
        cond = cond & F.coalesce(F.contains(F.lower(F.col(c)), F.lower(F.lit(v))), F.lit(False))
    return df.where(cond)


def duplicate_keys(df: DataFrame, key: Column | str, order: str = "row_id") -> DataFrame:
    """Keys on two or more rows with their count and sorted positions."""
    k = col_of(key)
    return (
        df.select(k.alias("key"), F.col(order).alias("_o"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_list("_o")).alias("row_ids"))
        .where(F.col("count") > 1)
    )


class MissingOrRepeatedId(KeyError):
    """Strict lookup found a missing or repeated id."""


def lookup_rows(df: DataFrame, ids: DataFrame, key: str = "row_id", strict: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``ids``.  Lenient mode drops
    unknown ids; strict mode fails on a missing or repeated id."""
    wanted = ids.select(key).distinct()
    if strict:
        matches = wanted.join(df.select(key).withColumn("_hit", F.lit(1)), key, "left").groupBy(key).agg(
            F.count("_hit").alias("n")
        )
        bad = matches.where(F.col("n") != 1).limit(1).collect()
        if bad:
            raise MissingOrRepeatedId(f"id {bad[0][key]} matches {bad[0]['n']} rows")
    return df.join(wanted, key, "left_semi")


def stable_sort(df: DataFrame, keys: Sequence[Column | str], order: str = "row_id") -> DataFrame:
    """Sort on several keys with nulls last; ties keep table order
    (``order``).  Name keys sort ascending; pass sort Columns such as
    ``F.col(c).desc_nulls_last()`` for other directions."""
    cols = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    return df.orderBy(*cols, F.col(order))


def project_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    positions: Sequence[int] = (),
    pattern: str | None = None,
    computed: dict[str, Column] | None = None,
) -> DataFrame:
    """Add computed columns, then keep the columns chosen by name, by
    0-based position, or by a regular expression on the name, in table
    order (each once)."""
    out = df.withColumns(computed) if computed else df
    regex = re.compile(pattern) if pattern else None
    keep = [
        c for i, c in enumerate(out.columns)
        if c in set(names) or i in set(positions) or (regex is not None and regex.search(c))
    ]
    return out.select(*[F.col(f"`{c}`") for c in keep])


def union_ids(df: DataFrame, *id_sets: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows of ``df`` whose key is in any of ``id_sets`` (each id once),
    keeping only ids that exist in ``df``."""
    ids = None
    for s in id_sets:
        part = s.select(key)
        ids = part if ids is None else ids.unionByName(part)
    return df.join(ids.distinct(), key, "left_semi")
