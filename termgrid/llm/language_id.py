"""Language of a text from piece probabilities, summed over segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A text can be cut into pieces in many ways; the forward algorithm sums over all
of them, so no single segmentation has to be right.  The language under which
the text is likeliest wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrid.llm.lattice import Lattice, Vocabulary, tokens
from termgrid.llm.piece_encoding import default_model
from termgrid.llm.shared import blocks, table

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """``weights`` has a row for each piece and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    vocabulary: Vocabulary


def _counter(held, languages: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value
        seen = np.zeros((len(languages), len(vocabulary.pieces)), np.int64)
        for block in blocks(batches):
            distinct, index, counts = tokens([t.lower() for t in block.column(1).to_pylist()])
            if not len(index):
                continue
            lattice = Lattice.build(distinct, vocabulary)
            token = np.repeat(np.arange(len(distinct)), lattice.last - lattice.first + 1)[lattice.end]
            spoken = np.repeat([languages.index(x) for x in block.column(0).to_pylist()], counts)
            for k in range(len(languages)):
                times = np.bincount(index[spoken == k], minlength=len(distinct))
                seen[k] += np.bincount(lattice.piece, times[token], minlength=seen.shape[1]).astype(np.int64)
        for k, name in enumerate(languages):
            ids = np.flatnonzero(seen[k])
            yield pa.record_batch(
                {"lang": pa.array([name] * len(ids), pa.string()), "piece": pa.array(ids), "n": pa.array(seen[k][ids])}
            )

    return count


def learn_languages(
    docs: DataFrame,
    model_file: str,
    lang_col: str = "lang",
    text_col: str = "text",
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Piece probabilities of each language in ``docs``.

    Learns from at most ``sample_per_language`` texts of each language, those
    with the smallest hashes, so the work and the model stay the same size
    however large ``docs`` is.  Rows without text or language teach nothing.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null"
    )
    order = Window.partitionBy("lang").orderBy("hash")
    hashed = rows.select("lang", F.xxhash64("text").alias("hash"))
    # Hashes are spread evenly, so all but about four times the sample can go
    # before the ranking, however many texts one language has.
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))
    highest = 2.0**64 * F.least(F.lit(1.0), 4.0 * sample_per_language / F.col("n")) - 2.0**63
    chosen = (
        hashed.join(F.broadcast(sizes), "lang")
        .where(F.col("hash") <= highest)
        .select("lang", "hash")
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_per_language)
        .select("lang", "hash")
    )
    languages = sorted(r[0] for r in chosen.select("lang").distinct().collect())
    vocabulary = Vocabulary.load(model_file)
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    # The sample has a fixed size, so it can go to every task.
    sample = rows.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "hash"], "left_semi")
    counted = (
        sample.select("lang", "text")
        .mapInArrow(_counter(held, languages), "lang string, piece long, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    seen = np.zeros((len(vocabulary.pieces), len(languages)))
    seen[counted["piece"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    seen += 0.5
    return LanguageModel(languages, seen / seen.sum(axis=0), vocabulary)


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(language, posterior probability, surprise per character) of each whole text."""
    spoken = [bool(t and LETTER.search(t)) for t in texts]
    distinct, index, counts = tokens([t.lower() if ok else "" for t, ok in zip(texts, spoken, strict=True)])
    if not model.languages or not len(index):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    lattice = Lattice.build(distinct, model.vocabulary)
    known = lattice.forward(model.weights)[lattice.last]
    row = np.repeat(np.arange(len(texts)), counts)
    total = np.stack(
        [np.bincount(row, known[index, k], minlength=len(texts)) for k in range(len(model.languages))], axis=1
    )
    share = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    score = np.where(spoken, share[np.arange(len(texts)), best] / share.sum(axis=1), 0.0)
    size = np.array([len(w) if w.isalpha() else 0 for w in (t.decode().strip() for t in distinct)])
    word = size[index] > 0
    spent = np.bincount(row[word], known[index[word], best[row[word]]], minlength=len(texts))
    surprise = -spent / np.maximum(1, np.bincount(row, size[index], minlength=len(texts)))
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, spoken, strict=True)], score, surprise


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """(*also, lang_pred, score, surprise) for every row of ``docs``.

    ``lang_pred`` is a learned language; it is ``und``, with score 0, if the
    text is null or has no letter, or if no language was learned.  ``score`` is
    the posterior probability of the language among the learned ones.  Equal
    likelihoods go to the first language by name.  ``surprise`` is the negative
    logarithm of the likelihood of all plain words, per character; it is high for a
    text in none of the languages.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text=0):
            names, score, surprise = score_texts(block.column(0).to_pylist(), held.value)
            kept = {f"c{i}": block.column(i + 1) for i in range(len(also))}
            found = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "surprise": pa.array(surprise)}
            yield pa.record_batch(kept | found)

    rows = docs.select(F.col(text_col).alias("text"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(also)])
    kinds = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(also)]
    return rows.mapInArrow(label, ", ".join([*kinds, "lang_pred string", "score double", "surprise double"])).toDF(
        *also, "lang_pred", "score", "surprise"
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, source_dir, "documents")
    model = learn_languages(docs.where(~held_out()), model_file or default_model())
    return identify_language(docs, model, also=("doc_id",)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
