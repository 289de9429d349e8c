"""Near-duplicates and benchmark leaks against brute-force comparisons of all texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pagewise.llm.decontamination import contaminated, drop_contaminated
from pagewise.llm.near_dedup import drop_near_duplicates, fine_sketches, near_duplicates, pairs_across, sketch
from pagewise.llm.words import mixed

DOCS = "doc_id long, text string, n_shingles string, id string"


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII spaces split
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force_components(rows: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    parent = {i: i for i, _ in rows}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingle_set(t, size)) for i, t in rows]
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: top(i) for i in parent}


@pytest.fixture(scope="module")
def copies() -> list[tuple[int, str | None]]:
    """Made-up texts: chains of edits, a large group of near copies, exact copies and odd rows."""
    rng = random.Random(3)

    def word() -> str:
        return rng.choice("abcdefghij") + str(rng.randrange(400))

    rows: list[tuple[int, str | None]] = []
    for _ in range(12):
        words = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(6):  # each text differs a little from the one before
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = word()
    base = [word() for _ in range(120)]
    for _ in range(150):
        edited = list(base)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(120)] = word()
        rows.append((len(rows), " ".join(edited)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " \n", "one", "ONE", "two words", "É one", "é one"])]
    return rows


def test_components_equal_brute_force(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in copies], DOCS).repartition(5)
    got = {r.doc_id: r for r in near_duplicates(docs, size=4).collect()}
    want = brute_force_components(copies, 4)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingle_set(t, 4)) for i, t in copies}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_one_of_each_group_stays_with_its_columns(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in copies], DOCS)
    left = drop_near_duplicates(docs, size=4)
    assert left.columns == docs.columns
    want = brute_force_components(copies, 4)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_rows_without_id_or_repeated_do_not_fail(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(-1, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketch_fills_every_bin_and_estimates_similarity():
    values = mixed(np.arange(3000, dtype=np.uint64))
    for n in (1, 2, 30, 3000):
        assert (sketch(values[:n]) != np.uint64(2**64 - 1)).all()
    agree = np.mean(sketch(values[:2000], 2000) == sketch(values[500:2500], 2000))
    assert abs(agree - 0.6) < 0.05


def test_leaks_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet"))
    tests = [(r.item_id, shingle_set(r.text, 5)) for r in items.collect()]
    want = set()
    for r in docs.collect():
        own = shingle_set(r.text, 5)
        want |= {(r.doc_id, i) for i, s in tests if s and len(s & own) >= 0.8 * len(s)}
    found = contaminated(docs, items)
    assert want and {(r.doc_id, r.item_id) for r in found.collect()} == want
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - len({d for d, _ in want})


def test_leaks_in_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(30))
    long_text = " ".join(f"x{i}" for i in range(30_000))
    rows = [(1, f"{long_text} {item}\n{long_text}"), (None, item), (3, None), (4, ""), (5, "w1 w2 w3"), (6, "a b")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    assert got == {(1, 10), (None, 10), (6, 13)}
    assert sorted(r.text or "" for r in drop_contaminated(docs, items).collect()) == ["", "", "w1 w2 w3"]
    assert contaminated(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_components_of_a_home_meet_in_every_block(spark, copies, block_rows):
    """Every similar pair under different labels is found, or another pair links the same two labels."""
    rows = [(i, t) for i, t in copies[72:222]]  # the large group of near copies, many of them close to the threshold
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fine = fine_sketches(docs, docs.selectExpr("doc_id as id"), 4)
    label = {i: 500 if i % 3 else i for i, _ in rows}
    members = spark.createDataFrame([(500, i, x) for i, x in label.items()], "home long, id long, label long")
    found = {(r.a, r.b) for r in pairs_across(members, fine, 80, block_rows).collect()}
    sets = {i: shingle_set(t, 4) for i, t in rows}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    linked = {frozenset((label[a], label[b])) for a, b in found & similar}
    assert all(len(pair) == 2 for pair in linked)
    assert linked == {frozenset((label[a], label[b])) for a, b in similar if label[a] != label[b]}


def test_large_group_just_below_the_threshold(spark):
    """Made-up copies of one text; many of those with more edits are just too far from all others."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(200), 3 + i % 2 * 2):
            words[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    want = brute_force_components(rows, 4)
    assert 10 < len(set(want.values())) < 290
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, size=4).collect()} == want
