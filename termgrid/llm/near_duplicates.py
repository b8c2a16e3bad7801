"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles.  Two permutations give its
whole signature: the first scatters the shingles, the second, shifted by one
more place for each coordinate, ranks them (Li and Li, "C-MinHash", 2022).
Bands of the signature bring likely pairs together, and each link is confirmed
on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.components import components
from termgrid.llm.shared import as_bytes, blocks, hold, mix, table, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 64
BAND_ROWS = 6


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of one to four words has one shingle, its whole sequence.
    """
    words = [t.lower().split() for t in texts]
    hashes = word_hashes([w for ws in words for w in ws])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        tail = len(hashes) - k
        if tail > 0:
            rolled[:tail] = rolled[:tail] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]
    rolled = mix(rolled)
    out, start = [], 0
    for ws in words:
        n = len(ws)
        if 0 < n < SHINGLE_WORDS:
            own = np.full(1, n, np.uint64)
            for h in hashes[start : start + n]:
                own = own * np.uint64(0x9E3779B97F4A7C15) + h
            out.append(mix(own))
        else:
            out.append(np.unique(rolled[start : start + max(0, n - SHINGLE_WORDS + 1)]))
        start += n
    return out


def signatures(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash signatures, one row for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    scattered = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((size, len(sets)), np.uint32)
    rank = np.empty_like(scattered)
    for k in range(size):
        np.add(scattered, np.uint32(k), out=rank)
        rank *= np.uint32(0x7FEB352D)
        rank ^= rank >> np.uint32(15)
        rank *= np.uint32(0x846CA68B)
        out[k] = np.minimum.reduceat(rank, starts)
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature.astype(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Equal-typed 64-bit arrays as an Arrow list column."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int64), *[a.view(np.int64) for a in arrays]])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(as_bytes(block))
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(full)) if full else ())
        yield pa.record_batch(
            {
                "id": block.column(0),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "content": pa.array(
                    [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    pa.binary(),
                ),
                "bands": _lists([next(keys) if len(s) else np.empty(0, np.int64) for s in sets]),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        yield pa.record_batch({"id": block.column(0), "shingles": _lists(shingle_sets(as_bytes(block)))})


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the size of their common part and of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("s") + F.size("t") - common).alias("either"))
    )


def _alike(common: Column, either: Column) -> Column:
    return common * 100 >= either * MIN_SIMILARITY_PERCENT


def _shared(members: DataFrame, met: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, keys, n, hub, inside, outside) of the documents that can have a link at all.

    ``keys`` are the bands of a document.  ``inside`` counts the shingles that
    it shares with its hub, and ``outside`` those that it shares only with
    other members.  Shingles that no other member has are in neither; no link
    can make up for them if they are over a quarter of a document's set.  An id
    that stands for several texts keeps all their shingles and has no hub.
    """
    hubs = met.groupBy(F.col("b").alias("id")).agg(
        F.max("a").alias("hub"), F.max("common").alias("inside"), F.count("*").alias("texts")
    )
    own = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    own = own.join(hubs.where("texts = 1").drop("texts"), "id", "left")
    everyone = own.select("id").union(own.where("hub is not null").select("hub")).distinct()
    single = everyone.join(sets, "id").select("id", F.explode("shingles").alias("s")).groupBy("s").agg(
        F.count("*").alias("n"), F.min("id").alias("id")
    )
    alone = single.where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    size = F.size("shingles")
    sizes = sets.groupBy("id").agg(F.min(size).alias("n"), F.max(size).alias("most"), F.count("*").alias("texts"))
    inside = F.coalesce("inside", "most")
    return (
        own.join(sizes, "id")
        .join(alone, "id", "left")
        .withColumn("alone", F.when(F.col("texts") == 1, F.coalesce("alone", F.lit(0))).otherwise(0))
        .where(_alike(F.col("n") - F.col("alone"), F.col("n")))
        .select(
            "id",
            "keys",
            "n",
            F.coalesce("hub", "id").alias("hub"),
            inside.alias("inside"),
            F.greatest(F.col("most") - F.col("alone") - inside, F.lit(0)).alias("outside"),
        )
    )


def _hubs(members: DataFrame) -> DataFrame:
    """(a, b): each document b with one other, a, that it shares a band with.

    A document weighs as much as its bands have members.  The heaviest that b
    meets stands near the middle of its group, so b is most likely alike to it.
    """
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    heaviest = members.join(weights, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub"))
    met = members.join(heaviest, "key").groupBy(F.col("id").alias("b")).agg(F.max("hub").alias("hub"))
    return met.select(F.col("hub.id").alias("a"), "b").where("a != b")


def _open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the bands that hold several components, with their component."""
    now = members.drop("component").join(labels, "id", "left")
    now = now.withColumn("component", F.coalesce("component", "id"))
    spread = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return hold(now.join(spread.where("low < high").select("key"), "key"), "open_bands")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (id, component) over all alike pairs that share a band.

    ``members`` has (key, id, size), the size being that of the band.  First
    each document is compared with one hub, which joins most groups.  Then
    documents drop out that cannot have a link, and what still spans several
    components in a band is compared pair by pair.  So no link that could join
    two components is left out.
    """
    met = hold(_compared(_hubs(members), sets), "hub_pairs")
    found = met.where(_alike(F.col("common"), F.col("either"))).select("a", "b")
    labels = components(found)
    near = _open(members.drop("size"), labels)
    near = _open(near.join(hold(_shared(near, met, sets), "shared_sizes"), "id"), labels)
    columns = ("id", "keys", "component", "n", "hub", "inside", "outside")
    one, two = (near.select("key", *[F.col(c).alias(f"{c}_{x}") for c in columns]) for x in "ab")
    # The common part is at most what either shares with anyone, and with one
    # hub this holds inside and outside of the hub's set.
    most = F.when(
        F.col("hub_a") == F.col("hub_b"), F.least("inside_a", "inside_b") + F.least("outside_a", "outside_b")
    ).otherwise(F.least(F.col("inside_a") + F.col("outside_a"), F.col("inside_b") + F.col("outside_b")))
    fits = _alike(most, F.col("n_a") + F.col("n_b") - most)
    # A pair that shares several bands comes out of the first of them alone.
    first = F.array_min(F.array_intersect("keys_a", "keys_b")) == one.key
    pairs = one.join(two, (one.key == two.key) & (F.col("component_a") < F.col("component_b")) & fits & first)
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    confirmed = _compared(pairs, sets).where(_alike(F.col("common"), F.col("either"))).select("a", "b")
    return components(found.unionByName(hold(confirmed, "links")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near duplicates of every document.

    Returns (id_col, n_shingles, component_id, kept), one row for each row of
    ``docs``.  Two documents are linked if their shingle sets have a Jaccard
    similarity of at least 0.75; the component is the smallest id that links
    reach, and that document is the one to keep.  A document without words is
    linked with nothing.  Equal rows get equal results.  A row without an id joins
    the class of its exact copies, and is kept if no copy has an id.
    """
    rows = hold(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _sketch, "id long, n long, content binary, bands array<long>"
        ),
        "sketches",
    )
    # Copies share their set: one stands for all of them from here on.
    firsts = rows.where("content is not null and id is not null").groupBy("content").agg(
        F.min(F.struct("id", "bands")).alias("first")
    )
    firsts = hold(firsts.select("content", "first.id", "first.bands"), "distinct_sketches")
    bands = firsts.select("id", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = hold(bands.join(shared, "key").select("key", "id", "size"), "shared_bands")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = hold(
        texts.join(members.select("id").distinct(), "id").mapInArrow(_sets, "id long, shingles array<long>"),
        "shingle_sets",
    )
    labels = _links(members, sets)
    classes = firsts.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    component = F.coalesce("component", "id")
    return rows.select("id", "n", "content").join(classes.select("content", "component"), "content", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(table(spark, source_dir, "documents"))
