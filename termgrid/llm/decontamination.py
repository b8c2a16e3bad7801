"""Benchmark items that leaked into documents, also with small edits.

The CGK random walk (Chakraborty, Goldenberg and Koucky, "Streaming Algorithms
for Embedding and Computing Edit Distance", 2016) reads a string byte by byte
and at every step either stays or moves on, as a random bit for that step and
byte says.  Two strings that differ by an edit soon walk in step again, so few
edits leave most of what the walks read equal: edit distance becomes Hamming
distance.  Some steps of a walk, drawn at random, make a key (bit sampling).
Windows of a document that share any of several keys with a window of an item
are candidates.  Those whose parts alone need too many edits go, and an exact
edit distance decides on the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.shared import as_bytes, blocks, mix, table

WALKS = 4
KEYS_PER_WALK = 2
STEPS = 28
SAMPLED_STEPS = 16
# Windows start at every byte of an item and at every fourth of a document.  A
# walk from one of the first four bytes of an exact copy then ends inside it.
STRIDE = 4
FILTER_BITS = 20
PART_BYTES = 64
PAIRS_AT_ONCE = 1 << 20
WINDOWS_AT_ONCE = 1 << 13
KEY_FACTOR = np.int64(0x1E3779B97F4A7C15)
COMPARED_AT_ONCE = 1 << 13


def normalise(text: bytes) -> bytes:
    """A-Z in lower case, words joined by one space."""
    return b" ".join(text.lower().split())


def embedded_keys(text: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the windows at ``starts``, in rising order, for each table."""
    text = np.r_[text, np.zeros(STEPS, np.uint8)]
    for walk in range(WALKS):
        draw = np.random.default_rng([STEPS, walk])
        # Every byte moves on in half of the steps, so no walk gets stuck.  Bit i
        # of a byte's code says whether it moves in step i.
        moves = draw.permuted(np.tile(np.arange(STEPS) % 2, (256, 1)), axis=1)
        sampled = [set(draw.choice(STEPS, SAMPLED_STEPS, replace=False).tolist()) for _ in range(KEYS_PER_WALK)]
        code = (moves << np.arange(STEPS)).sum(axis=1)
        keys = np.zeros((KEYS_PER_WALK, len(starts)), np.int64)
        for a in range(0, len(starts), WINDOWS_AT_ONCE):
            at, part = starts[a : a + WINDOWS_AT_ONCE] - starts[a], keys[:, a : a + WINDOWS_AT_ONCE]
            codes, seen = code[text[starts[a] : starts[a] + at[-1] + STEPS]], np.empty_like(at)
            for step in range(STEPS):
                codes.take(at, out=seen, mode="clip")
                for k in range(KEYS_PER_WALK):
                    if step in sampled[k]:
                        part[k] *= KEY_FACTOR
                        part[k] += seen
                seen >>= step
                seen &= 1
                at += seen
        yield from map(mix, keys.view(np.uint64))


@dataclass
class ItemIndex:
    """Windows of the items: per table, sorted keys with their place in the
    joined items, and a bitmap that rules most other keys out.

    Each item is also cut into ``parts`` equal parts of ``size`` bytes, from
    number ``part`` on; ``masks`` has the places of every byte in a part, in the
    high bits, above places that any byte fits.
    """

    texts: list[bytes]
    first: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    parts: np.ndarray
    size: np.ndarray
    part: np.ndarray
    masks: np.ndarray

    @staticmethod
    def build(texts: list[bytes]) -> ItemIndex:
        joined = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        first, tables = np.cumsum(sizes) - sizes, []
        for keys in embedded_keys(joined, np.arange(len(joined))):
            order = np.argsort(keys, kind="stable")
            bitmap = np.zeros(1 << FILTER_BITS, bool)
            bitmap[keys & np.uint64((1 << FILTER_BITS) - 1)] = True
            tables.append((keys[order], order.astype(np.int32), bitmap))
        parts = -(-sizes // PART_BYTES)
        size, part = sizes // parts, np.cumsum(parts) - parts
        masks = np.zeros((int(parts.sum()), 256), np.uint64)
        for i in range(len(texts)):
            free = PART_BYTES - int(size[i])
            masks[part[i] : part[i] + parts[i]] = (1 << free) - 1
            for k in range(parts[i]):
                for place, byte in enumerate(texts[i][k * size[i] : (k + 1) * size[i]], free):
                    masks[part[i] + k, byte] |= np.uint64(1 << place)
        return ItemIndex(texts, first, tables, parts, size, part, masks.ravel())


def candidates(text: np.ndarray, ends: np.ndarray, index: ItemIndex, unit: np.ndarray) -> np.ndarray:
    """Distinct rows (text, item, place where the item would start, in units of
    the item's ``unit``) of all shared keys; ``ends`` cuts ``text`` into texts."""
    starts, found = np.arange(0, len(text), STRIDE), []
    # Places lie between minus the longest item and the longest text.
    low = int(index.first[-1] + len(index.texts[-1])) + 1
    span = low + len(text) + 1
    base = np.r_[0, ends[:-1]]
    for keys, (known, places, bitmap) in zip(embedded_keys(text, starts), index.tables, strict=True):
        maybe = np.flatnonzero(bitmap.take((keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)))
        left = np.searchsorted(known, keys[maybe], side="left")
        times = np.searchsorted(known, keys[maybe], side="right") - left
        hit = np.flatnonzero(times)
        at, left, times = starts[maybe[hit]], left[hit], times[hit]
        # Monotonous texts share very many keys, so pairs are made in turns.
        turn = np.cumsum(times) // PAIRS_AT_ONCE
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(at)]):
            n = times[a:b]
            place = places[np.arange(n.sum()) + np.repeat(left[a:b] - np.cumsum(n) + n, n)]
            item = np.searchsorted(index.first, place, side="right") - 1
            home = np.repeat(np.searchsorted(ends, at[a:b], side="right"), n)
            start = np.repeat(at[a:b], n) - base[home] - (place - index.first[item])
            found.append(np.unique((home * len(index.texts) + item) * span + start // unit[item] + low))
    pair, start = np.divmod(np.unique(np.concatenate(found)), span)
    return np.stack([*np.divmod(pair, len(index.texts)), start - low], axis=1)


def part_edits(text: np.ndarray, start: np.ndarray, columns: int, masks: np.ndarray, part: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each part into any substring of the ``columns``
    bytes of ``text`` from its ``start``; as ``edits``, for many parts at once."""
    one, sign = np.uint64(1), np.int64(PART_BYTES - 1)
    up, down = ~np.uint64(0) << (PART_BYTES - size).astype(np.uint64), np.zeros(len(part), np.uint64)
    now, at, row = size.astype(np.int64), start.copy(), part * 256
    best, byte, match = now.copy(), np.empty(len(part), np.uint8), np.empty(len(part), np.uint64)
    for _ in range(columns):
        text.take(at, out=byte, mode="clip")
        masks.take(row + byte, out=match, mode="clip")
        at += 1
        diagonal = match & up
        diagonal += up
        diagonal ^= up
        match |= down
        diagonal |= match
        rise, fall = ~(diagonal | up), up & diagonal
        rise |= down
        # The highest bit, as a sign, is the change at the end of the part.
        now -= rise.view(np.int64) >> sign
        now += fall.view(np.int64) >> sign
        np.minimum(best, now, out=best)
        rise <<= one
        fall <<= one
        down = rise & diagonal
        rise |= diagonal
        up = np.invert(rise, out=rise)
        up |= fall
    return best


def possible(text: np.ndarray, start: np.ndarray, item: np.ndarray, index: ItemIndex, allowed: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Whether the parts of each item, each at its best place near ``start``,
    need no more edits together than the item may have.  A whole item never
    needs fewer edits than its parts, so no match is lost."""
    spent, order = np.zeros(len(item), np.int64), np.argsort(spare[item], kind="stable")
    for a in range(0, len(order), COMPARED_AT_ONCE):
        who, k = order[a : a + COMPARED_AT_ONCE], 0
        while len(who):
            i = item[who]
            columns = int((index.size[i] + spare[i]).max())
            spent[who] += part_edits(text, start[who] + k * index.size[i], columns, index.masks, index.part[i] + k, index.size[i])
            k += 1
            who = who[(spent[who] <= allowed[i]) & (index.parts[i] > k)]
    return spent <= allowed[item]


def edits(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into any substring of ``text`` (the
    bit-parallel algorithm of Myers, 1999)."""
    if item in text:
        return 0
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for byte in text:
        match = masks.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        best = min(best, now)
    return best


def leaked(texts: list[bytes], index: ItemIndex, min_similarity: float) -> dict[tuple[int, int], int]:
    """Edits of the best match of every (text, item) that is similar enough."""
    best: dict[tuple[int, int], int] = {}
    allowed = np.array([int(len(t) * (1 - min_similarity) + 1e-9) for t in index.texts])
    # Places that differ by less than a unit need one comparison.  Edits can move
    # an item's start and end by as many bytes as there may be edits, and walks that
    # meet may have started a few bytes apart.
    unit, reach = np.maximum(4, allowed // 4), allowed + 2 * STRIDE
    spare = 2 * reach + unit
    text = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    found = candidates(text, ends, index, unit)
    home, item = found[:, 0], found[:, 1]
    start = found[:, 2] * unit[item] - reach[item]
    near = possible(text, start + np.r_[0, ends][home], item, index, allowed, spare)
    for h, i, at in zip(home[near].tolist(), item[near].tolist(), start[near].tolist(), strict=True):
        if best.get((h, i)) == 0:
            continue
        most = int(allowed[i])
        distance = edits(index.texts[i], texts[h][max(0, at) : max(0, at + len(index.texts[i]) + int(spare[i]))])
        if distance <= min(most, best.get((h, i), most)):
            best[h, i] = distance
    return best


def _inside_word(text: str, border: int) -> bool:
    """Whether ``border`` cuts a word of ASCII letters and digits."""
    sides = text[max(0, border - 1) : border + 1]
    return len(sides) == 2 and border > 0 and sides.isascii() and sides.isalnum()


def quoted(texts: list[bytes], items: list[str]) -> set[tuple[int, int]]:
    """(text, item) for the items that a text holds word by word."""
    search = ahocorasick.Automaton()
    for i, item in enumerate(items):
        search.add_word(item, i)
    search.make_automaton()
    found = set()
    for home, text in enumerate(t.decode() for t in texts):
        for last, i in search.iter(text):
            if not _inside_word(text, last + 1) and not _inside_word(text, last + 1 - len(items[i])):
                found.add((home, i))
    return found


def _search(held, ids: list[list[int]], short: dict[str, list[int]], min_similarity: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts, rows = [normalise(t) for t in as_bytes(block)], []
            if ids:
                rows += [
                    (home, own, distance, 1 - distance / len(held.value.texts[i]))
                    for (home, i), distance in leaked(texts, held.value, min_similarity).items()
                    for own in ids[i]
                ]
            if short:
                names = list(short)
                rows += [(home, own, 0, 1.0) for home, i in quoted(texts, names) for own in short[names[i]]]
            home, item, distance, similarity = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.record_batch(
                {
                    "id": block.column(0).take(pa.array(home, pa.int64())),
                    "item_id": pa.array(item, pa.int64()),
                    "edits": pa.array(distance, pa.int64()),
                    "similarity": pa.array(similarity, pa.float64()),
                }
            )

    return search


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = 0.75,
    min_edited_bytes: int = 32,
    min_item_bytes: int = 16,
    block_items: int = 2000,
) -> DataFrame:
    """(id_col, item_id, edits, similarity): items found inside documents.

    ``items`` has (item_id, text).  An item leaked into a document if some part
    of the document turns into it by edits to at most a quarter of its bytes;
    case and white space do not count.  Exact copies are always found; where
    edits to a quarter of the bytes are scattered all over an item, a few in a
    hundred can be missed, more of short items.  There is one row for each such document
    and item, with the fewest edits found.  Items shorter than
    ``min_edited_bytes`` match without edits and as whole words only; those shorter
    than ``min_item_bytes`` match nothing, as any text may hold them, and neither do
    null texts.  Items are taken in blocks of ``block_items``, and
    every block is compared with all documents.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, item_id long, edits long, similarity double"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stream = items.where("text is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator()
    found = None
    while block := list(islice(stream, block_items)):
        ids: dict[bytes, list[int]] = {}
        short: dict[str, list[int]] = {}
        for item in block:
            text = normalise(item["text"].encode())
            if len(text) >= min_edited_bytes:
                ids.setdefault(text, []).append(item["item_id"])
            elif len(text) >= min_item_bytes:
                short.setdefault(text.decode(), []).append(item["item_id"])
        if not ids and not short:
            continue
        held = spark.sparkContext.broadcast(ItemIndex.build(list(ids)) if ids else None)
        part = rows.mapInArrow(_search(held, list(ids.values()), short, min_similarity), schema)
        found = part if found is None else found.unionByName(part)
    return (found if found is not None else spark.createDataFrame([], schema)).withColumnRenamed("id", id_col)


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return benchmark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
