"""Sampled segmentations into vocabulary pieces, and lossless decoding.

Forward filtering sums the weights of all segmentations of a token; backward
sampling then draws one of them, from its last piece to its first (Kudo,
"Subword Regularization", 2018).  The draws are a function of the row's key and
the place in the text, so a row gets the same pieces in every run, on any
executor and in any order of the rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from termgrid.llm.lattice import Lattice, Vocabulary, tokens
from termgrid.llm.shared import blocks, mix, table

MODEL_NAME = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20


def default_model() -> str:
    """The public 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def piece_weights(vocabulary: Vocabulary, sharpness: float) -> np.ndarray:
    """Weight of each piece: its rank to the power of -``sharpness``, as word
    frequencies fall with their rank.  Higher values favour long, common
    segmentations."""
    weights = np.zeros(len(vocabulary.rank))
    usable = vocabulary.rank > 0
    weights[usable] = (vocabulary.rank[usable] + 1.0) ** -sharpness
    return weights


def sample(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, weights: np.ndarray, seed: int) -> list[np.ndarray]:
    """One drawn segmentation (piece ids) of each text."""
    distinct, index, counts = tokens(texts)
    if not len(index):
        return [np.empty(0, np.int32) for _ in texts]
    lattice = Lattice.build(distinct, vocabulary)
    total = lattice.forward(weights[:, None])[:, 0]
    # All ways into all nodes on one scale: node n owns the stretch (n, n + 1].
    order = np.argsort(lattice.end, kind="stable")
    start, end, piece = lattice.start[order], lattice.end[order], lattice.piece[order]
    share = np.exp(total[start] - total[end]) * weights[piece]
    run = np.cumsum(share)
    head = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
    before = np.repeat((run - share)[head], np.diff(np.r_[head, len(end)]))
    scale = end + np.minimum(run - before, 1.0)
    tail = np.r_[head[1:], len(end)] - 1
    scale[tail] = end[tail] + 1.0
    # A chance next to 1 is rounded up to the next node; it means the last way.
    final = np.zeros(len(total), np.int32)
    final[end[tail]] = tail
    # Every token occurrence walks back from its last node; equal tokens go
    # together, which keeps the searches near each other.
    row = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)
    source = mix(mix(keys.view(np.uint64) + np.uint64(seed))[row] + place.astype(np.uint64))
    who = np.argsort(index, kind="stable")
    node, drawn, turn = lattice.last[index[who]], [], 0
    home = lattice.first[index]
    while len(who):
        bits = mix(source[who] + np.uint64(turn << 32))
        chance = (bits >> np.uint64(12)).astype(np.float64) / 2.0**52
        edge = np.minimum(np.searchsorted(scale, node + chance, side="right"), final[node])
        drawn.append((who, piece[edge]))
        node = start[edge]
        on = node > home[who]
        who, node, turn = who[on], node[on], turn + 1
    sizes = np.zeros(len(index), np.int64)
    for turn, (who, _) in enumerate(drawn):
        sizes[who] = turn + 1
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]), np.int32)
    for turn, (who, ids) in enumerate(drawn):
        out[ends[who] - 1 - turn] = ids
    cuts = np.r_[0, ends][np.cumsum(counts)]
    return np.split(out, cuts[:-1])


def spell(ids: pa.Array, pieces: list[bytes]) -> pa.Array:
    """The text of each list of piece ids; null for a null list."""
    flat, cuts = ids.flatten().to_numpy(zero_copy_only=False).tolist(), [0]
    for n in ids.value_lengths().to_pylist():
        cuts.append(cuts[-1] + (n or 0))
    known = ids.is_valid().to_pylist()
    return pa.array(
        [
            b"".join(map(pieces.__getitem__, flat[a:b])).decode() if ok else None
            for a, b, ok in zip(cuts[:-1], cuts[1:], known, strict=True)
        ],
        pa.string(),
    )


def _encoder(vocabulary, weights: np.ndarray, seed: int, text: int, decode: bool) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, BLOCK_BYTES):
            texts = [t or "" for t in block.column(text).to_pylist()]
            keys = block.column(block.num_columns - 1).to_numpy(zero_copy_only=False)
            ids = sample(texts, keys, vocabulary.value, weights, seed)
            offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            found = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))]
            if decode:
                found.append(spell(found[0], vocabulary.value.pieces))
            names = [*block.schema.names[:-1], "pieces", "decoded"]
            yield pa.record_batch([*block.columns[:-1], *found], names=names[: block.num_columns - 1 + len(found)])

    return encode


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    name: str = "pieces",
    sharpness: float = 1.0,
    seed: int = 0,
    decoded: str | None = None,
) -> DataFrame:
    """``docs`` with a sampled segmentation of each whole text, as piece ids.

    Draws depend on ``seed``, the row's key and the place in the text; rows of
    equal key and text get equal pieces.  A null or empty text has no pieces; a
    null key counts as a key of its own.  A column called ``name`` is replaced.
    ``decoded`` names a further column for the text that the pieces spell, to
    check them in the same step.  The vocabulary is a public one of fixed size,
    sent to each executor once.
    """
    vocabulary = Vocabulary.load(model_file)
    rest = [c for c in docs.columns if c not in (name, decoded)]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)], F.xxhash64(key_col).alias("key"))
    found = [StructField("pieces", ArrayType(IntegerType())), StructField("decoded", StringType())]
    names = [name, decoded] if decoded else [name]
    schema = StructType([*rows.drop("key").schema.fields, *found[: len(names)]])
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode = _encoder(held, piece_weights(vocabulary, sharpness), seed, rest.index(text_col), decoded is not None)
    return rows.mapInArrow(encode, schema).toDF(*rest, *names)


def decode_pieces(rows: DataFrame, model_file: str, pieces_col: str = "pieces", name: str = "decoded") -> DataFrame:
    """``rows`` with the text that the piece ids in ``pieces_col`` spell.

    No pieces give an empty text, and null pieces a null text.
    """
    held = rows.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file).pieces)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return spell(ids, held.value)

    return rows.withColumn(name, decode(F.col(pieces_col)))


def run_piece_encoding(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled pieces of every document, and whether they spell its text."""
    model_file = model_file or default_model()
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, model_file, decoded="decoded")
    return coded.select(
        "doc_id",
        "pieces",
        F.size("pieces").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )
