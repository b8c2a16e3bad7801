"""Typed loading, load reports and fingerprints."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from termgrid import jobs
from termgrid.sources import tables as TB


def _catalog_text(spark):
    # Made-up catalog rows stored as sheet text, in another order, with an extra column.
    return spark.createDataFrame(
        [
            ("x", "lab", 1, "ERTH1010", "Intro", " 3.0 ", "true"),
            ("x", None, 2, "ERTH2010", "Labs", "+4", "FALSE"),
            ("x", "", 3, "ERTH3010", "Field", "1-3", "maybe"),
            ("x", None, 4, "ERTH4010", None, "", None),
            ("x", None, 5, "ERTH5010", None, "2.9", "true"),
        ],
        "extra string, type string, row_id bigint, class string, title string, credits string, inactive string",
    )


def test_typed_scan_binds_by_name_and_coerces(spark):
    typed = TB.typed_scan(_catalog_text(spark), "classes")
    assert typed.columns == ["row_id", "class", "title", "credits", "inactive", "type"]
    got = {r["row_id"]: (r["credits"], r["inactive"]) for r in typed.collect()}
    assert got == {1: (3, True), 2: (4, False), 3: (None, None), 4: (None, None), 5: (2, True)}


def test_typed_scan_rejects_missing_or_extra(spark):
    raw = _catalog_text(spark)
    with pytest.raises(TB.LoadError):
        TB.typed_scan(raw.drop("title"), "classes")
    with pytest.raises(TB.LoadError):
        TB.typed_scan(raw, "classes", ignore_other_cols=False)


def test_load_report_counts_failures(spark):
    report = {r["column"]: (r["declared"], r["present"], r["failures"])
              for r in TB.load_report_for(spark, _catalog_text(spark), "classes").collect()}
    assert report["credits"] == ("int", True, 1)
    assert report["inactive"] == ("boolean", True, 1)
    assert report["row_id"] == ("bigint", True, 0)
    missing = {r["column"]: r["present"] for r in TB.load_report_for(spark, None, "paths").collect()}
    assert not any(missing.values())


def test_csv_reads_by_header(spark, tmp_path):
    path = str(tmp_path / "classes.csv")
    _catalog_text(spark).coalesce(1).write.option("header", True).csv(path)
    typed = TB.typed_scan(TB.read_raw(spark, path, "csv"), "classes")
    assert sorted(r["credits"] for r in typed.collect() if r["credits"] is not None) == [2, 3, 4]


def test_decimal_text_is_truncated_at_any_length(spark):
    texts = ["2.99999999999", "-2.99999999999", ".5", "-.5", "+4", "3.", "90\n", "1-3", "99999999999", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(TB.truncated(F.col("t"), "int")).collect()]
    assert got == [2, -2, 0, 0, 4, 3, None, None, None, None]


def test_fingerprint_sees_stored_text(spark, golden, tmp_path):
    def prints(credits):
        folder = tmp_path / str(credits)
        for name, df in golden.items():
            if name == "classes":
                df = df.withColumn("credits", F.lit(credits).cast("string"))
            df.write.parquet(f"file:{folder}/{name}.parquet")
        return {r["table"]: r["fingerprint"] for r in jobs.run_table_fingerprint(spark, f"file:{folder}").collect()}

    seen = [prints(c) for c in ("3", "3.0", "", None)]
    assert len({p["classes"] for p in seen}) == 4
    assert len({p["sections"] for p in seen}) == 1
