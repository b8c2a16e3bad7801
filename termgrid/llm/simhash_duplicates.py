"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each decided by a majority of the text's three-word
shingles.  Documents whose fingerprints differ in few bits are linked.  The
distinct fingerprints form a binary trie.  Pairs of its nodes are followed
downwards together; the bits in which two nodes differ are counted, and a pair
that differs in too many is left (Manku et al., "Detecting Near-Duplicates for
Web Crawling", 2007, states the problem).

The trie is cut into subtrees of bounded size.  Each pair of subtrees that is
near enough is one unit of work, and reports only enough links to connect what
it has found, so a large group of near copies does not become a list of all its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.components import components
from termgrid.llm.shared import as_bytes, blocks, hold, table

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
SUBTREE_SIZE = 1 << 16
CUT_BITS = 2
LEAF_PAIRS = 64
COMPARED = 1 << 21


def simhash(text: bytes) -> int:
    """The fingerprint of one text; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[SHINGLE_WORDS - 1 :] or [len(line) + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COMPARED):
        part = hashes[at : at + COMPARED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _compare(a: np.ndarray, b: np.ndarray, nodes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The near pairs below pairs of small nodes, compared one by one."""
    a_low, a_high, b_low, b_high = nodes[:4]
    width = b_high - b_low
    ends = np.cumsum((a_high - a_low) * width)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + COMPARED, side="right")))
        counts = np.diff(ends[start:end], prepend=done)
        pair = np.repeat(np.arange(start, end), counts)
        place = np.arange(len(pair)) - np.repeat(ends[start:end] - counts - done, counts)
        row, column = np.divmod(place, width[pair])
        i, j = a_low[pair] + row, b_low[pair] + column
        near = np.bitwise_count(a[i] ^ b[j]) <= most
        yield i[near], j[near]
        start = end


def near_pairs(a: np.ndarray, b: np.ndarray, most: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``a`` and ``b`` that differ in at most ``most``
    bits.  Both are sorted, distinct 64-bit numbers; if they are one array, each
    pair comes once, and each element with itself.

    A node of the trie is a range of the sorted numbers with a common prefix.
    """
    same = a is b
    # Rows: range in a, range in b, differing bits so far.
    nodes = np.array([[0], [len(a)], [0], [len(b)], [0]], np.int64)
    for depth in range(65):
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF_PAIRS
        if small.any():
            yield from _compare(a, b, nodes[:, small], most)
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            return
        bit = np.uint64(1 << (63 - depth))
        above = ~(bit | (bit - np.uint64(1)))
        a_mid = np.searchsorted(a, (a[nodes[0]] & above) | bit)
        b_mid = np.searchsorted(b, (b[nodes[2]] & above) | bit)
        a_low, a_high, b_low, b_high, differ = nodes
        twin = (a_low == b_low) & (a_high == b_high) & same
        children = [
            np.stack([a_low, a_mid, b_low, b_mid, differ]),
            np.stack([a_mid, a_high, b_mid, b_high, differ]),
            np.stack([a_low, a_mid, b_mid, b_high, differ + 1]),
            np.stack([a_mid, a_high, b_low, b_mid, differ + 1])[:, ~twin],
        ]
        nodes = np.concatenate(children, axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= most)]


def _roots(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``size`` positions is connected with."""
    root = np.arange(size)
    for a, b in links:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def _link_subtrees(rows: pa.Table, most: int) -> pa.Table:
    """Links (a, b) that connect what is near in one pair of subtrees."""
    prints, first = np.unique(rows["fingerprint"].to_numpy().view(np.uint64), return_index=True)
    ids, own = rows["id"].to_numpy()[first], rows["own"].to_numpy()[first]
    if rows["low"][0].as_py() == rows["high"][0].as_py():
        pairs = near_pairs(prints, prints, most)
    else:
        left, right = np.flatnonzero(own), np.flatnonzero(~own)
        pairs = ((left[i], right[j]) for i, j in near_pairs(prints[left], prints[right], most))
    root = _roots(len(prints), pairs)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": ids[linked], "b": ids[root[linked]]})


def _cut(prints: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First value and prefix length of each subtree, with at most ``size``
    fingerprints each.

    Only nodes that are still too large are cut further, two bits at a time, so
    the driver holds a few numbers for each ``size`` fingerprints.
    """
    spark = prints.sparkSession
    large, depth, found = [0], 0, []
    if prints.count() <= size:
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    while large:
        above = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
        depth += CUT_BITS
        heads = F.broadcast(spark.createDataFrame([(x,) for x in large], "above long"))
        part = prints.select(F.shiftrightunsigned("fingerprint", 64 - depth).alias("prefix"), above.alias("above"))
        counts = part.join(heads, "above", "left_semi").groupBy("prefix").count().collect()
        mask = (1 << 64) - 1
        large = [r["prefix"] for r in counts if r["count"] > size and depth < 64]
        found += [((r["prefix"] << (64 - depth)) & mask, depth) for r in counts if r["count"] <= size or depth == 64]
    found.sort()
    return np.array([f for f, _ in found], np.uint64), np.array([d for _, d in found], np.int64)


def _send(batches: Iterator[pa.RecordBatch], starts: np.ndarray, depths: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Copies of each fingerprint for every subtree that it may be near to."""
    masks = np.array([((1 << int(d)) - 1) << (64 - int(d)) for d in depths], np.uint64)
    for batch in batches:
        ids, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        homes = np.searchsorted(starts, prints, side="right") - 1
        for home in np.unique(homes):
            mine = np.flatnonzero(homes == home)
            shared = np.minimum(masks, masks[home])
            others = np.flatnonzero(np.bitwise_count((starts ^ starts[home]) & shared) <= most)
            for at in range(0, len(mine), 4096):
                some = mine[at : at + 4096]
                apart = np.bitwise_count((prints[some][:, None] ^ starts[others]) & masks[others])
                row, column = np.nonzero(apart <= most)
                to = others[column]
                yield pa.record_batch(
                    {
                        "low": np.minimum(to, home),
                        "high": np.maximum(to, home),
                        "own": to >= home,
                        "id": ids[some[row]],
                        "fingerprint": prints[some[row]].view(np.int64),
                    }
                )


def link_fingerprints(prints: DataFrame, most: int = MAX_BITS, size: int = SUBTREE_SIZE) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (id, fingerprint)
    that differ in at most ``most`` bits, directly or through others."""
    starts, depths = _cut(prints, size)
    # Neighbours in value share a task, so a task looks at few subtrees.
    near = prints.select("id", "fingerprint")
    if len(starts) > 1:
        near = near.repartitionByRange("fingerprint")
    sent = near.mapInArrow(
        lambda batches: _send(batches, starts, depths, most), "low long, high long, own boolean, id long, fingerprint long"
    )
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.repartition(tasks, "low", "high").groupBy("low", "high")
    return pairs.applyInArrow(lambda rows: _link_subtrees(rows, most), "a long, b long")


def _print_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        prints = np.array([simhash(t) for t in as_bytes(batch)], np.uint64)
        yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": prints.view(np.int64)})


def simhash_duplicates(docs: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document (doc_id, text).

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    text of one or two words is one shingle.  Texts that are null, empty or
    blank have fingerprint zero and are linked like any other.  The component is
    the smallest id that can be reached over links of at most ``most`` differing
    bits.  Repeated rows stay.  A row without an id links nothing, and gets the
    component of its fingerprint, or null if no other row has that fingerprint.
    """
    prints = hold(docs.select("doc_id", "text").mapInArrow(_print_texts, "doc_id long, fingerprint long"), "fingerprints")
    known = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    known = hold(known, "distinct_fingerprints")
    groups = components(link_fingerprints(known, most))
    known = known.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(known, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash_duplicates(table(spark, source_dir, "documents"))
