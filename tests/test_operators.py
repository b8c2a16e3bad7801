"""Generic operators: the distributed forms equal their simple definitions.

Inputs are small random tables built here (with nulls, repeated keys and
sparse positions); each check compares against a single-window or plain
Python version of the same operator, and against repartitioned input.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termgrid.operators import rows as R


def _random_rows(seed: int, n: int = 60):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10 * n), n)
    out = []
    for i in ids:
        key = rng.choice(["a", "b", "B", None, "c"])
        val = rng.choice([None, None, "x", "y", "z"])
        num = rng.choice([None, 1, 2, 3])
        out.append((i, key, val, num))
    return out


DDL = "row_id bigint, k string, v string, n int"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_with_row_id_matches_global_row_number(spark, seed):
    df = spark.createDataFrame(_random_rows(seed), DDL).repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("n").desc_nulls_last(), F.col("row_id")]
    got = {r["row_id"]: r["seq"] for r in R.with_row_id(df, order, "seq", num_partitions=4).collect()}
    want = {r["row_id"]: r["seq"] for r in df.select("row_id", F.row_number().over(Window.orderBy(*order)).alias("seq")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(want) + 1))


@pytest.mark.parametrize("seed", [4, 5])
def test_fill_down_matches_single_window(spark, seed):
    df = spark.createDataFrame(_random_rows(seed), DDL).repartition(3)
    got = {r["row_id"]: (r["k"], r["v"]) for r in R.fill_down(df, ["k", "v"], "row_id", bucket_rows=7).collect()}
    w = Window.orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    want = {
        r["row_id"]: (r["k"], r["v"])
        for r in df.select("row_id", F.last("k", True).over(w).alias("k"), F.last("v", True).over(w).alias("v")).collect()
    }
    assert got == want


def test_fill_down_is_idempotent(spark):
    df = spark.createDataFrame(_random_rows(9), DDL)
    once = R.fill_down(df, ["v"], "row_id", bucket_rows=5)
    twice = R.fill_down(once, ["v"], "row_id", bucket_rows=5)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_spread_first_keeps_null_first_value(spark):
    df = spark.createDataFrame(
        [(1, "g", None), (2, "g", "late"), (3, None, "n1"), (4, None, "n2"), (5, "h", "h1")], "row_id bigint, k string, v string"
    )
    got = {r["row_id"]: r["v"] for r in R.spread_first(df, ["k"], ["v"]).collect()}
    assert got == {1: None, 2: None, 3: "n1", 4: "n1", 5: "h1"}


@pytest.mark.parametrize("seed", [6, 7])
def test_latest_per_key_groups_nulls_and_takes_highest_position(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, DDL).repartition(4)
    got = sorted(tuple(r) for r in R.latest_per_key(df, ["k"]).collect())
    best = {}
    for r in rows:
        if r[1] not in best or r[0] > best[r[1]][0]:
            best[r[1]] = r
    assert got == sorted(best.values(), key=lambda r: tuple(r))


def test_page_rows_bounded_equals_unbounded(spark):
    df = spark.createDataFrame(_random_rows(11), DDL)
    order = [F.col("k").asc_nulls_last(), F.col("row_id")]
    small = [tuple(r) for r in R.page_rows(df, order, 10, 15).orderBy("position").collect()]
    big = [tuple(r) for r in R.page_rows(df, order, 10, 15, whole_table=True).orderBy("position").collect()]
    assert small == big and len(small) == 15 and small[0][-1] == 10
    rest = R.page_rows(df, order, 50, -1).count()
    assert rest == 10


def test_search_rows_is_literal_and_case_blind(spark):
    df = spark.createDataFrame(
        [(1, "Hybrid (A+B)", "MWF"), (2, "hybrid", None), (3, "HYBRID a+b", "mw"), (4, None, "MW")],
        "row_id bigint, notes string, days string",
    )
    got = {r["row_id"] for r in R.search_rows(df, "hybrid a+b", ["notes", "days"], {"days": "mw"}).collect()}
    assert got == {1, 3}


def test_ordered_concat_follows_positions(spark):
    df = spark.createDataFrame([(3, "g", "c"), (1, "g", "a"), (2, "g", "b"), (4, None, "z")], "row_id bigint, k string, v string")
    got = {r["k"]: r["v"] for r in R.ordered_concat(df, ["k"], "v", ["row_id"], ", ").collect()}
    assert got == {"g": "a, b, c", None: "z"}


def test_pinned_order_key(spark):
    df = spark.createDataFrame([("x",), ("MW",), ("MWF",), ("TTH",)], "d string")
    keys = {r["d"]: r["p"] for r in df.select("d", R.pinned_order_key("d", first=["MWF", "TTH", "MW"]).alias("p")).collect()}
    assert keys["MWF"] < keys["TTH"] < keys["MW"] < keys["x"]


def test_duplicate_keys_and_lookup(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "row_id bigint, k string")
    dups = {r["key"]: (r["count"], list(r["row_ids"])) for r in R.duplicate_keys(df, "k").collect()}
    assert dups == {"a": (2, [1, 2]), None: (2, [3, 4])}
    ids = spark.createDataFrame([(1,), (1,), (9,)], "row_id bigint")
    assert [r["row_id"] for r in R.lookup_rows(df, ids).collect()] == [1]
    with pytest.raises(R.MissingOrRepeatedId):
        R.lookup_rows(df, ids, strict=True)


def test_project_columns_by_name_position_and_pattern(spark):
    df = spark.createDataFrame([(1, "a", "x", "y")], "row bigint, k string, fall_2025 string, spring_2026 string")
    out = R.project_columns(df, names=["row"], positions=[1], pattern="^fall_", computed={"n": F.lit(1)})
    assert out.columns == ["row", "k", "fall_2025"]
    assert R.project_columns(df, names=["n"], computed={"n": F.lit(1)}).columns == ["n"]


def test_union_ids_keeps_existing_ids_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "row_id bigint, v string")
    a = spark.createDataFrame([(1,), (1,), (9,)], "row_id bigint")
    b = spark.createDataFrame([(3,), (1,)], "row_id bigint")
    assert sorted(r["row_id"] for r in R.union_ids(df, a, b).collect()) == [1, 3]


def test_stable_sort_nulls_last_ties_in_table_order(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a"), (4, "b")], "row_id bigint, k string")
    assert [r["row_id"] for r in R.stable_sort(df, ["k"]).collect()] == [3, 2, 4, 1]
    assert [r["row_id"] for r in R.stable_sort(df, [F.col("k").desc_nulls_last()]).collect()] == [2, 4, 3, 1]


def test_append_ids_rules(spark):
    from termgrid.plans import edits as E

    table = spark.createDataFrame([(5, "a"), (9, "b")], "row_id bigint, v string")
    unset = spark.createDataFrame([(None, "c"), (None, "d")], "row_id bigint, v string")
    got = sorted(tuple(r) for r in E.assign_append_ids(table, unset, ["v"]).select("row_id", "v").collect())
    assert got == [(10, "c"), (11, "d")]
    kept = spark.createDataFrame([(20, "c")], "row_id bigint, v string")
    assert E.assign_append_ids(table, kept, ["v"]).first()["row_id"] == 20
    mixed = spark.createDataFrame([(None, "c"), (7, "d")], "row_id bigint, v string")
    with pytest.raises(E.AppendError):
        E.assign_append_ids(table, mixed, ["v"])


def test_with_row_id_on_empty_input(spark):
    df = spark.createDataFrame([], DDL)
    out = R.with_row_id(df, ["row_id"], "seq")
    assert out.count() == 0 and "seq" in out.columns
