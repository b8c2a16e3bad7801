"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes the
result of every stage to the shared work folder, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.decontamination import benchmark_leaks
from termgrid.llm.language_id import UNKNOWN, held_out, identify_language, learn_languages
from termgrid.llm.near_duplicates import near_duplicates
from termgrid.llm.piece_encoding import default_model, encode_pieces
from termgrid.llm.pseudonyms import with_pseudonyms
from termgrid.llm.shared import hold, table

MIN_LANGUAGE_SCORE = 0.5
# Surprise per character, as a multiple of the usual, and in all.
MOST_SURPRISE = 1.6
RARE_WORDS = 30


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear.

    Texts without letters go, those that fit no language better than all others
    together, and those whose words surprise far more than is usual for texts
    marked with that language: they are in a language that was not learned, or in
    none.
    """
    model = learn_languages(docs.where(~held_out()), default_model())
    found = hold(identify_language(docs, model, also=tuple(docs.columns)), "languages")
    usual = found.where("lang = lang_pred").groupBy("lang_pred").agg(F.avg("surprise").alias("usual"))
    # A few rare words say little about a short text.
    most = MOST_SURPRISE * F.col("usual") + RARE_WORDS / F.length("text")
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    marked = found.where(clear).join(F.broadcast(usual), "lang_pred", "left")
    return marked.where(F.col("usual").isNull() | (F.col("surprise") <= most)).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that share an id stay if their texts differ.  Rows without an id stay too,
    each text once.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    times = kept.groupBy("doc_id").count()
    once = docs.join(times.where("count = 1").select("doc_id"), "doc_id", "left_semi")
    several = docs.join(times.where("count > 1").select("doc_id"), "doc_id", "left_semi")
    rest = several.unionByName(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"])
    return once.unionByName(rest).select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(hold(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses.

    The session's ``spark.termgrid.pseudonymKey`` links them with those of other
    runs.  Without it, a new secret is drawn, and nobody can undo the pseudonyms.
    """
    key = spark.conf.get("spark.termgrid.pseudonymKey", None) or secrets.token_hex(32)
    return with_pseudonyms(docs, key).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with sampled vocabulary pieces."""
    return encode_pieces(docs, default_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_unleaked),
    ("pseudonyms", hide_persons),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = hold(stage(spark, docs, sf_dir), name)
    return docs
