"""Hard negatives, SimHash groups and conversation repair against brute force.

All vectors, texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termgrid.llm import conversation_repair, hard_negatives, simhash_duplicates

VECTORS = "vec_id long, embedding array<float>, label int, windows string"


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(700):
        v = centres[i % 6] * 0.4 + rng.normal(size=8) * 0.2
        if i % 5 == 0:
            v = centres[0] * 0.4
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(4)), None))
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [0.5] * 7, [300.0] * 8]
    rows += [(700 + 10 * i, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(800, [0.1] * 8, None, None), (None, [0.1] * 8, 1, None), rows[20], rows[21]]


def _expected_negatives(rows, positives=5, negatives=5):
    known = {}
    for vec_id, v, label, _ in rows:
        if None not in (vec_id, v, label) and all(x is not None and math.isfinite(x) for x in v):
            known[vec_id] = (label, np.array([math.floor(256 * x) for x in v], dtype=object))
    out = []
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scored = [(-int((v * w).sum()), i, other) for i, (other, w) in known.items() if i != a and len(w) == len(v)]
        scored.sort()
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, pid, k, i, -p, -n) for k, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 23, 9000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 16)
    rows = _vectors()
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _expected_negatives(rows)


def test_lists_end_early_for_clustered_vectors():
    rng = np.random.default_rng(1)
    near, far = rng.normal(50, 1, (20, 4)), rng.normal(-50, 1, (5000, 4))
    vectors = np.floor(np.concatenate([near, far]))
    rows = {
        "ids": np.arange(len(vectors)),
        "labels": np.zeros(len(vectors), int),
        "vectors": vectors,
        "lengths": np.linalg.norm(vectors, axis=1),
    }

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counting.read += len(key)
            return np.asarray(self)[key]

    anchors = {"ids": np.arange(2), "labels": np.zeros(2, int), "vectors": vectors[:2]}
    slots = {"anchor": np.arange(2), "low": np.full(2, -np.inf), "high": np.full(2, np.inf)}
    hard_negatives.walk_list(anchors, slots, rows | {"ids": rows["ids"].view(Counting)}, True, 5)
    assert Counting.read < 2000


def test_vectors_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    some = spark.createDataFrame([(1, [1.0], 1, None)], VECTORS)
    assert hard_negatives.hard_negatives(some, F.col("vec_id") % 10 == 0).count() == 0


def _texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(200)]
    base = rng.choices(words, k=300)
    texts = []
    for i in range(300):
        text = list(base) if i % 2 else rng.choices(words, k=rng.randint(1, 60))
        for _ in range(i % 9 if i % 2 else 0):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    texts += ["", None, " \n", "One", "one", "one two", "x" * 5000, texts[1], texts[0].upper()]
    return [(7 * i, t, "a", 1) for i, t in enumerate(texts)]


def _expected_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size", [1 << 16, 20])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(simhash_duplicates.link_fingerprints, "__defaults__", (3, size))
    rows = _texts()
    prints = {i: _expected_simhash(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                group[a], changed = group[b], True
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates.simhash_duplicates(df).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert 1 < len(set(group.values())) < len(group)


def test_simhash_rows_without_id_and_repeated_rows(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "other words in here"), (None, None)]
    got = simhash_duplicates.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash_duplicates.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_pairs_find_every_pair():
    rng = np.random.default_rng(2)
    low = rng.integers(0, 1 << 9, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([low, low << np.uint64(50), rng.integers(0, 1 << 63, 200, dtype=np.uint64)]))
    got = {(int(i), int(j)) for a, b in simhash_duplicates.near_pairs(values, values) for i, j in zip(a, b)}
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    assert {tuple(sorted(p)) for p in got} == {tuple(sorted(map(int, p))) for p in near}


SOUND = re.compile(r"(s?(ua)+)?")


def _brute_repair(codes: str) -> tuple[int, str]:
    """All edit strings by rising cost, without any chart."""
    best = None
    heap = [(0, "", "", 0)]
    limit = 2 * len(codes)
    while heap:
        cost, audit, roles, at = heap.pop()
        if cost > limit or (best and cost > best[0]):
            continue
        if at == len(codes) and SOUND.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        for role in "ua":
            heap.append((cost + 5, audit + "I", roles + role, at))
        if at < len(codes):
            code, extra = codes[at], 5 if codes[at].isupper() else 0
            heap.append((cost + 2, audit + "D", roles, at + 1))
            if code != "x":
                heap.append((cost + extra, audit + "K", roles + code.lower(), at + 1))
                for role in "ua":
                    heap.append((cost + 1 + extra, audit + "R", roles + role, at + 1))
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(4)
    cases = ["".join(p) for n in range(4) for p in product("suaUx", repeat=n)]
    cases += ["".join(rng.choices("suauauaoSAx", k=5)) for _ in range(60)]
    for codes in cases:
        assert conversation_repair.cheapest_edits(codes) == _brute_repair(codes), codes


def test_long_conversations_split_like_short_ones():
    rng = random.Random(6)
    for n in (7, 8, 9, 40, 333):
        codes = "".join(rng.choices("uauauasxA", k=n))
        whole = conversation_repair.INSERTIONS
        for c in codes:
            whole = conversation_repair._combine(whole, conversation_repair._turn(c))
        best = min(whole[k] for k in whole if k[0] == "-" and k[1] in "-a")
        assert conversation_repair.cheapest_edits(codes) == best


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes!"), (1, 3, "assistant", "Yes!"), (1, None, "system", "Be kind."),
        (2, 0, "user", "Hi."), (2, 1, "user", "Well?"), (2, 2, "assistant", "cut"),
        (3, None, None, None),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(df).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 1, 0, 1, 2, "KKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes!")]
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 1, 3, "KRD")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hi."), ("assistant", "Well?")]
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert got[None].audit == "KK"
    assert conversation_repair.repair_conversations(df.limit(0)).count() == 0
