"""The stages of the corpus pipeline on rows with null and repeated ids.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from termgrid.llm import language_id

ROWS = "doc_id long, text string, n_chars int, source string"


def test_copies_without_and_with_repeated_ids(spark):
    rng = random.Random(1)
    a, b, c = (" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(3))
    rows = [(1, a), (2, a), (3, b), (3, b), (4, c), (4, c + " q q q q q q q q q q q q q q q q q q q q q q q q q q q q"),
            (None, "one text"), (None, "one text"), (None, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, len(t or ""), "web") for i, t in rows], ROWS)
    kept = corpus_pipeline.keep_first_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(1, a), (3, b), (4, c), (4, rows[5][1]), (0, "one text"), (0, ""), (5, ""), (6, "")]
    )
    assert corpus_pipeline.keep_first_copies(spark, docs.limit(0), "").count() == 0


def test_texts_in_a_language_that_was_not_learned_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    finnish = (
        "Suomi on tuhansien järvien maa, jossa talvet ovat pitkiä ja pimeitä mutta kesät lyhyitä ja valoisia. "
        "Monet perheet viettävät lomansa mökillä, saunovat illalla ja uivat sen jälkeen viileässä vedessä."
    )
    odd = docs.limit(3).withColumns({"doc_id": -F.col("doc_id") - 1, "text": F.lit(finnish), "lang": F.lit(None).cast("string")})
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), "").select("doc_id").collect()
    assert all(r.doc_id >= 0 for r in kept)
    # Of a thousand texts, a few hold more signs than words.
    assert len(kept) >= 0.995 * docs.where("text rlike '[a-z]'").count()


def test_sample_has_the_smallest_hashes_of_each_language(spark, monkeypatch):
    rows = [("en" if i % 9 else "de", f"text {i % 4000}") for i in range(9000)]
    docs = spark.createDataFrame([*rows, (None, "x"), ("fr", None), ("es", "solo")], "lang string, text string")
    seen = {}

    def counter(held, languages):
        def count(batches):
            for batch in batches:
                yield pa.record_batch({"lang": batch.column(0), "piece": pa.array([5] * len(batch)), "n": pa.array([1] * len(batch))})

        return count

    monkeypatch.setattr(language_id, "_counter", counter)
    model = language_id.learn_languages(docs, language_id.default_model(), sample_per_language=50)
    hashes = docs.dropna().distinct().withColumn("hash", F.xxhash64("text")).collect()
    for lang in ("de", "en", "es"):
        smallest = sorted({r.hash for r in hashes if r.lang == lang})[:50]
        seen[lang] = sum((r["lang"], r.hash) in {(lang, h) for h in smallest}
                         for r in docs.dropna().withColumn("hash", F.xxhash64("text")).collect())
    weights = dict(zip(model.languages, model.weights[5], strict=True))
    pieces = len(model.weights)
    assert {k: round((w * pieces / 2 - 0.5) / (1 - w)) for k, w in weights.items()} == seen


def test_pseudonyms_follow_the_key_of_the_session(spark):
    docs = spark.createDataFrame([(1, "mail me@example.com", 0, None)], ROWS)

    def text():
        return corpus_pipeline.hide_persons(spark, docs, "").first().text

    assert text() != text()
    spark.conf.set("spark.termgrid.pseudonymKey", "made up for the test")
    try:
        assert text() == text()
    finally:
        spark.conf.unset("spark.termgrid.pseudonymKey")
