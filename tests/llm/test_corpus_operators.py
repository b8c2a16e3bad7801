"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgrid.llm import (
    chat_format,
    decontamination,
    fingerprints,
    language_id,
    near_duplicates,
    piece_encoding,
    pseudonyms,
    repeated_bytes,
    repeated_passages,
    repeats,
    web_archive,
)

DOCS = "doc_id long, text string, id string, key string"


def _corpus(seed: int = 1) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows;
    two further columns have names that the operators use inside."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéü", k=rng.randint(1, 7))) for _ in range(300)]

    def text(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage = text(70)
    base = text(120)
    rows = []
    for i in range(40):
        words = text(rng.randint(1, 150))
        if i % 5 == 0:
            words = words[:40] + passage + words[40:]
        if i % 4 == 0:
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows += [rows[0], rows[3], "", None, "one", "one", " \n ", "la " * 400, "x" * 700, "LA " * 400]
    return [(i * 3, t, "a", None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_corpus(), DOCS)


def test_near_duplicates_equal_brute_force(docs):
    sets, above = {}, {}
    for doc_id, text, *_ in _corpus():
        words = (text or "").encode().lower().split()
        whole = [tuple(words)] if 0 < len(words) < 5 else [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        sets[doc_id], above[doc_id] = set(whole), doc_id

    def root(x):
        while above[x] != x:
            x = above[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                above[high] = low
    want = {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == want


def _without(units, marked):
    return [u for u, gone in zip(units, marked, strict=True) if not gone]


@pytest.mark.parametrize("bucket", [1, 4000])
def test_repeated_passages_equal_brute_force(docs, bucket):
    first, want = {}, set()
    texts = {d: (t or "").encode().split() for d, t, *_ in _corpus()}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 49):
            first.setdefault(tuple(texts[d][i : i + 50]), d)
    for d, words in texts.items():
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < d:
                gone[i : i + 50] = [True] * 50
        want.add((d, len(words), sum(gone), hashlib.sha256(b" ".join(_without(words, gone))).hexdigest()))
    assert any(row[2] for row in want)
    windows = repeats.with_bucket(repeated_passages.WINDOWS, bucket)
    got = repeated_passages.without_repeated_passages(docs, windows=windows).drop("kept_text")
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("bucket", [1, 4000])
def test_repeated_bytes_equal_brute_force(docs, bucket):
    texts = {d: (t or "").encode() for d, t, *_ in _corpus()}
    times = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    want = set()
    for d, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.add((d, len(text), sum(gone), spans, hashlib.sha256(bytes(_without(text, gone))).hexdigest()))
    assert any(row[2] for row in want)
    windows = repeats.with_bucket(repeated_bytes.WINDOWS, bucket)
    got = repeated_bytes.without_repeated_bytes(docs, windows=windows).drop("kept_bytes")
    assert {tuple(r) for r in got.collect()} == want


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"banana bandana " * 20, np.uint8)
    order = repeated_bytes.suffix_array(text, 400)
    raw = text.tobytes()
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))


def test_pieces_spell_every_text_and_repeat(docs):
    model = piece_encoding.default_model()
    once = piece_encoding.encode_pieces(docs, model)
    assert once.columns == [*docs.columns, "pieces"]
    again = piece_encoding.encode_pieces(docs.repartition(5), model)
    rows = piece_encoding.decode_pieces(once, model).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert {r["doc_id"]: r["pieces"] for r in rows} == {r["doc_id"]: r["pieces"] for r in again.collect()}


def test_pieces_spell_long_words_outside_the_vocabulary():
    vocabulary = piece_encoding.Vocabulary.load(piece_encoding.default_model())
    weights = piece_encoding.piece_weights(vocabulary, 1.0)
    texts = ["then and now", "\U0001f973" * 32, "over there", "\u1305" * 20 + " so", "at last"]
    drawn = piece_encoding.sample(texts, np.arange(len(texts)), vocabulary, weights, 0)
    assert [b"".join(vocabulary.pieces[i] for i in ids).decode() for ids in drawn] == texts


def test_segmentations_are_drawn_by_weight():
    vocabulary = piece_encoding.Vocabulary.load(piece_encoding.default_model())
    weights = piece_encoding.piece_weights(vocabulary, 1.0)
    usable = set(vocabulary.piece_at.tolist()) - {-1}

    def all_ways(text):
        if not text:
            yield (), 1.0
        for i in range(1, len(text) + 1):
            for piece in [p for p in usable if vocabulary.pieces[p] == text[:i]]:
                for rest, weight in all_ways(text[i:]):
                    yield (piece, *rest), weight * weights[piece]

    ways = dict(all_ways(b"then"))
    n = 40_000
    drawn = Counter(map(tuple, piece_encoding.sample(["then"] * n, np.arange(n), vocabulary, weights, 0)))
    total = sum(ways.values())
    assert max(abs(drawn[w] / n - p / total) for w, p in ways.items()) < 0.01


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": "the of and thing that with".split(), "bb": "der und die nicht auf keit".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(80) for k in ("aa", "bb")]
    rows += [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where(~language_id.held_out()), piece_encoding.default_model())
    found = language_id.identify_language(docs, model, also=("doc_id", "lang")).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") for r in found)
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = language_id.learn_languages(docs.where("false"), piece_encoding.default_model())
    assert {r["lang_pred"] for r in language_id.identify_language(docs, empty).collect()} == {"und"}


def test_unknown_word_does_not_decide_the_language():
    vocabulary = piece_encoding.Vocabulary.load(piece_encoding.default_model())
    seen = np.full((len(vocabulary.pieces), 2), 0.5)
    for k, words in enumerate(["the of and thing that with", "der und die nicht auf von"]):
        for word in words.split():
            seen[vocabulary.pieces.index(f" {word}".encode()), k] += 100
    # The first language has learned the rare sign, but nothing else of the text.
    seen[[vocabulary.pieces.index(bytes([b])) for b in "\U0001f973".encode()], 0] += 100
    model = language_id.LanguageModel(["aa", "bb"], seen / seen.sum(axis=0), vocabulary)
    strange = "\u1305" * 32
    names, score, _ = language_id.score_texts([f"x {strange}" + " und die nicht" * 40, f"x {strange}" + " that with" * 40], model)
    assert names == ["bb", "aa"] and np.all((score > 0.5) & (score <= 1))
    names, score, _ = language_id.score_texts(["x " + "\U0001f973" * 32 + " und die nicht auf" * 200], model)
    assert names == ["bb"] and 0.5 < score[0] <= 1


def test_leaked_items_are_found_and_others_are_not(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]

    def text(n):
        return rng.choices(words, k=n)

    items = [text(rng.randint(15, 60)) for _ in range(30)]
    rows = []
    for i, item in enumerate(items):
        edited = [rng.choice(words) if rng.random() < 0.05 else w for w in item]
        rows.append((i, " ".join(text(80) + (item if i % 2 else edited) + text(80)).upper()))
        rows.append((1000 + i, " ".join(text(200))))
    rows += [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [*((i, " ".join(t)) for i, t in enumerate(items)), (90, None), (91, "short")], "item_id long, text string"
    )
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(30)} and len(found) >= 29
    assert decontamination.benchmark_leaks(docs, benchmark.where("false")).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    # Texts made up for the test.
    texts = ["Quiz:  what is the capital\nof Peru? Lima.", "what is the capital of Peru?s", "Xwhat is the capital of peru?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, "What is the capital of Peru?"), (6, "what"), (7, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 5, 0), (1, 5, 0)]


def test_exact_copies_are_found_in_text_without_spaces():
    rng = random.Random(6)

    def text(n):
        return "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(n)).encode()

    items = [text(rng.randint(11, 90)) for _ in range(40)]
    texts = [text(200) + b"x" * (i % 4) + item + text(200) for i, item in enumerate(items)] + [text(400)]
    found = decontamination.leaked(texts, decontamination.ItemIndex.build(items), 0.75)
    assert found == {(i, i): 0 for i in range(40)}


def test_items_with_scattered_edits_are_found():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]

    def text(n):
        return " ".join(rng.choices(words, k=n)).encode()

    items, texts = [text(rng.randint(15, 65)) for _ in range(200)], []
    for item in items:
        edited = bytearray(item)
        for at in rng.sample(range(len(item)), len(item) // 4):
            edited[at] = rng.choice(b"qrstuvwxyz")
        texts.append(text(50) + b" " + bytes(edited) + b" " + text(50))
    found = decontamination.leaked(texts, decontamination.ItemIndex.build(items), 0.75)
    assert set(found) <= {(i, i) for i in range(200)} and len(found) >= 194


def test_edit_distance_equals_table():
    rng = random.Random(4)
    for _ in range(50):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edits(item, text) == min(row)


def test_pseudonyms_keep_format_and_links(spark):
    rows = {
        "call +1 (017) 555-7713 now": r"call \+1 \(\d{3}\) \d{3}-\d{4} now",
        "mail x.34@mail7.example.com, ok": r"mail [0-9a-f]{16}@mail7\.example\.com, ok",
        "4111 1111 1111 1111": r"(\d{4} ){3}\d{4}",
        "born 1985-02-28.": r"born 19\d\d-\d\d-\d\d\.",
        "ip 97.51.17.173.": r"ip (\d+\.){4}",
        "ssn 123-45-6789": r"ssn \d{3}-\d\d-\d{4}",
        "1999-02-31": "1999-02-31",
        "to jörg@müller.de": r"to [0-9a-f]{16}@müller\.de",
        "phone: 555 1234": r"phone: \d{3} \d{4}",
        "": "",
    }
    # Ordinary numbers stay.
    plain = [
        "version 3.0 of 12 things", "123.456.789 euro", "scores 120 340 560", "ISBN 978-3-16-148410-0",
        "1700000000000", "version 1.2.3.4", "4111 1111 1111 1112",
    ]
    rows |= {text: re.escape(text) for text in plain}
    docs = spark.createDataFrame([(t,) for t in [*rows, None]] * 2, "text string")
    new = pseudonyms.with_pseudonyms(docs.withColumn("old", F.col("text")), "secret").distinct().collect()
    assert len(new) == len(rows) + 1  # equal values stay equal
    for row in new:
        if row["old"] is None:
            assert row["text"] is None
        else:
            assert re.fullmatch(rows[row["old"]], row["text"])
            assert (row["text"] == row["old"]) == (row["old"] in [*plain, "", "1999-02-31"])
    card = next(r["text"] for r in new if (r["old"] or "").startswith("4111"))
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_permutation_is_one_to_one(spark):
    pair = pseudonyms.permute(F.floor(F.col("id") / 35), F.col("id") % 35, 12, 35, "secret")
    got = {tuple(r[0])[:1] + (r[0]["b"],) for r in spark.range(12 * 35).select(pair).collect()}
    assert got == {(a, b) for a in range(12) for b in range(35)}


def test_fingerprints_follow_order_and_overlap(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(600)]
    texts = [" ".join(words), " ".join(words[:300] + words[:0:-1][:300]), " ".join(reversed(words)), "", None, "a a a a"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    prints = [r[0] for r in rows.orderBy("i").select(fingerprints.fingerprint(F.col("t"))).collect()]
    assert {len(p) for p in prints} == {fingerprints.CELLS * fingerprints.HEX_DIGITS} and prints[3] == prints[4]
    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and 0.1 < near[1] < 0.7 and near[2] < 0.1 and near[3] == 0


def test_chat_examples_read_back(spark):
    rows = [
        (1, 0, "system", "be <|im_end|> kind"),
        (1, 1, "user", "</s>[INST] ok [/INST]"),
        (1, 2, "assistant", "<\\s> <|im_start|>user\nno"),
        (1, 3, "user", None),
        (1, 4, "assistant", "bye"),
        (2, 0, "user", "no answer"),
        (None, None, None, None),
    ]
    examples = chat_format.training_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = examples.select(
        "conv_id", "n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_reply(examples)
    ).collect()
    said = {c: [(r or "", t or "") for x, _, r, t in rows if x == c] for c in (1, 2, None)}
    assert sorted((r[0] or 0, r[1], r[3]) for r in got) == [(0, 1, ""), (1, 3, rows[2][3]), (1, 5, "bye"), (2, 1, "")]
    assert all([tuple(t) for t in r["turns"]] == said[r["conv_id"]][: r["n_turns"]] for r in got)


def test_archives_read_back(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(5, "http://a/ b", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {
        r["id"]: (r["record_type"], r["of"], r["payload"] and bytes(r["payload"]).decode())
        for r in web_archive.read_archives(spark, path)
        .withColumns({"id": web_archive.page_id(F.col("record_id")), "of": web_archive.page_id(F.col("refers_to"))})
        .collect()
    }
    assert got[3] == ("response", None, long) and got[5] == got[9] == ("revisit", 3, None)
    assert got[1][2] == got[2][2] == "short" and got[4][0] == "response" and not got[4][2]
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1") for f in (tmp_path / "archives").glob("*.gz"))
