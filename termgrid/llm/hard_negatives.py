"""Hard negatives for contrastive training, by shared candidate lists.

For each anchor vector, the positives are the nearest vectors of its own label.
The hard negatives of a positive are the nearest vectors of other labels that
score at most as high as the positive, but not much lower.

The search is exact.  Anchors are clustered; for each cluster the candidates are
sorted once by an upper bound of their inner product with any member, taken from
the angles to the cluster's centre.  All members walk that one list, and each
stops as soon as the bound proves that nothing better can follow (Abuzaid et
al., "To Index or Not to Index", 2019).  Anchors and candidates meet in blocks of
bounded size, so no task depends on how many vectors share a label or a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.shared import hold

SCALE = 256
BLOCK_BYTES = 1 << 24
CENTRES = 64
# Anchors that walk one list together; a larger cluster is split.
MEMBERS = 256
FIRST_STEP, LAST_STEP = 512, 4096
FOUND = "anchor_id long, slot long, other_id long, score long"
# Scores are compared with bounds that are rounded; this much slack covers it.
SLACK = 1 + 1e-9


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that can take part.

    Rows without an id, label or vector, and those with a null or non-finite
    component, go.  Of rows that share an id, the one with the smallest label and
    vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    clean = rows.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    )
    one = clean.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", "row.label", "row.embedding")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as whole numbers, held as doubles."""
    flat = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return np.floor(flat * SCALE).reshape(len(vectors), -1)


def _clusters(anchors: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the anchors nearest to each of at most ``CENTRES`` spread-out
    anchors, at most ``MEMBERS`` at a time."""
    unit = anchors / np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(unit) - 1, min(CENTRES, len(unit))).astype(int)]
    nearest = np.argmax(unit @ centres.T, axis=1)
    for cluster in np.unique(nearest):
        members = np.flatnonzero(nearest == cluster)
        yield from np.split(members, range(MEMBERS, len(members), MEMBERS))


def _bounds(members: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row, an upper bound of its inner product with any member, for
    members of length one."""
    sizes = np.linalg.norm(members, axis=1, keepdims=True)
    unit = members / np.maximum(sizes, 1e-300)
    centre = unit.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    spread = np.arccos(np.clip(unit @ centre, -1, 1)).max()
    angles = np.arccos(np.clip((rows @ centre) / np.maximum(lengths, 1e-300), -1, 1))
    return lengths * (np.cos(np.maximum(angles - spread, 0)) + 1e-7)


def _keep_best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` best (slot, score, id) of each slot: higher scores first, then
    smaller ids."""
    found = found[np.lexsort((found["id"], -found["score"], found["slot"]))]
    slots = found["slot"]
    first = np.searchsorted(slots, slots)
    return found[np.arange(len(found)) - first < top]


_HIT = np.dtype([("slot", np.int64), ("score", np.float64), ("id", np.int64)])


def walk_list(anchors: dict, slots: dict, rows: dict, same_label: bool, top: int) -> np.ndarray:
    """The best rows of each slot of one cluster of anchors.

    A slot belongs to an anchor and takes scores from ``low`` to ``high``.
    """
    lengths = np.linalg.norm(anchors["vectors"], axis=1)
    bounds = _bounds(anchors["vectors"], rows["vectors"], rows["lengths"])
    order = np.argsort(-bounds, kind="stable")
    found = np.empty(0, _HIT)
    floor = slots["low"].copy()
    at, step = 0, FIRST_STEP
    while at < len(order):
        reach = np.where(lengths > 0, lengths * bounds[order[at]] * SLACK, 0)[slots["anchor"]]
        open_slots = np.flatnonzero((reach >= floor) & (slots["low"] <= slots["high"]))
        if not len(open_slots):
            break
        part = order[at : at + step]
        members, of_member = np.unique(slots["anchor"][open_slots], return_inverse=True)
        scores = anchors["vectors"][members] @ rows["vectors"][part].T
        fits = (anchors["labels"][members][:, None] == rows["labels"][part]) == same_label
        fits &= anchors["ids"][members][:, None] != rows["ids"][part]
        scores = np.where(fits, scores, np.nan)[of_member]
        hit, column = np.nonzero((scores >= floor[open_slots][:, None]) & (scores <= slots["high"][open_slots][:, None]))
        new = np.empty(len(hit), _HIT)
        new["slot"], new["score"], new["id"] = open_slots[hit], scores[hit, column], rows["ids"][part[column]]
        found = _keep_best(np.concatenate([found, new]), top)
        ends = np.flatnonzero(np.bincount(found["slot"], minlength=len(floor)) == top)
        floor[ends] = found["score"][np.searchsorted(found["slot"], ends, side="right") - 1]
        at, step = at + step, min(2 * step, LAST_STEP)
    return found


def _search(anchors: pa.Table, rows: pa.Table, same_label: bool, top: int) -> pa.Table:
    """The best rows of one block for the anchors of another."""
    out = []
    sizes = pc.list_value_length(anchors["embedding"])
    for size in pc.unique(sizes).to_pylist():
        ours = anchors.filter(pc.equal(sizes, size))
        theirs = rows.filter(pc.equal(pc.list_value_length(rows["embedding"]), size))
        if not theirs.num_rows:
            continue
        vectors, table = _matrix(ours["embedding"]), _matrix(theirs["embedding"])
        table_side = {
            "ids": theirs["vec_id"].to_numpy(),
            "labels": theirs["label"].to_numpy(),
            "vectors": table,
            "lengths": np.linalg.norm(table, axis=1),
        }
        ids, labels = ours["vec_id"].to_numpy(), ours["label"].to_numpy()
        windows = ours["windows"].to_pylist()
        for members in _clusters(vectors):
            slots = [(i, w["slot"], w["low"], w["high"]) for i, m in enumerate(members) for w in windows[m]]
            owner, names, low, high = (np.array(x) for x in zip(*slots))
            side = {"ids": ids[members], "labels": labels[members], "vectors": vectors[members]}
            best = walk_list(side, {"anchor": owner, "low": low, "high": high}, table_side, same_label, top)
            out.append((ids[members][owner[best["slot"]]], names[best["slot"]], best["id"], best["score"]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "slot", "other_id", "score"), columns)))


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, top: int) -> DataFrame:
    """The best rows for each window of each anchor, over all rows.

    Both sides are cut into blocks, and each block of anchors meets each block
    of rows once.
    """
    groups, parts = blocks

    def deal(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        placed = df.withColumns(
            {
                own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"),
                other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))),
            }
        )
        return placed.repartition(groups * parts, "anchor_block", "row_block")

    left = deal(anchors, "anchor_block", groups, "row_block", parts).groupBy("anchor_block", "row_block")
    right = deal(rows, "row_block", parts, "anchor_block", groups).groupBy("anchor_block", "row_block")
    found = left.cogroup(right).applyInArrow(partial(_search, same_label=same_label, top=top), FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for the rows (vec_id, label, embedding) that ``is_anchor`` selects.

    A score is the inner product of two vectors whose components are multiplied
    by 256 and rounded down; it is exact below 2**53.  Higher scores come first,
    then smaller ids.  A negative has another label than its anchor and scores
    from ``least_percent`` per cent of the positive's score up to that score; a
    positive with a score below zero thus has none.  Only vectors of the same
    length are compared.  ``usable_vectors`` says which rows take part; an empty
    table, or one without anchors, gives no rows.
    """
    rows = hold(usable_vectors(rows), "vectors")
    anchors = rows.where(is_anchor)
    size = F.sum(F.size("embedding") * 4 + 16)
    n_rows, n_anchors = rows.agg(size).first()[0] or 0, anchors.agg(size).first()[0] or 0
    blocks = (1 + n_anchors // BLOCK_BYTES, 1 + n_rows // BLOCK_BYTES)

    def window(slot: Column, low: Column, high: Column) -> Column:
        return F.struct(slot.cast("long").alias("slot"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    near = _best_rows(anchors.withColumn("windows", F.array(anything)), rows, blocks, True, positives)
    near = hold(near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("positive_id"), F.ceil(score * least_percent / 100), score)).alias("windows")
    )
    # Fresh column names keep both sides apart, as they come from the same table.
    chosen = anchors.join(wanted, "vec_id")
    found = _best_rows(chosen.toDF(*chosen.columns), rows, blocks, False, negatives).select(
        "anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
