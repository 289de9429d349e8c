"""Removal of repeated passages against a comparison of all strings."""

import random

import pytest

from pagewise.llm import passages
from pagewise.llm.passages import without_repeats


def expected(docs, length):
    """(kept, spans) of each document by looking up every string in a table of first owners."""
    texts = {doc: (text or "").encode() for doc, text in docs}
    owner = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - length + 1):
            owner.setdefault(texts[doc][i : i + length], doc)
    found = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if owner[text[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc] = (kept, sum(g and not before for before, g in zip([False, *gone], gone)))
    return found


def result(df):
    return {r.doc_id: (bytes(r.kept), len(r.starts)) for r in df.collect()}


def invented(rng, n):
    return "".join(rng.choice("ab é,") for _ in range(n))


@pytest.mark.parametrize(("length", "piece"), [(50, 1 << 20), (50, 300), (24, 1 << 20), (90, 1 << 20)])
def test_removal_equals_brute_force(spark, monkeypatch, length, piece):
    monkeypatch.setattr(passages, "PIECE_BYTES", piece)
    rng = random.Random(length + piece)
    shared = [invented(rng, rng.randint(length - 5, 3 * length)) for _ in range(12)]
    docs = []
    for doc in range(400):
        text = "".join(invented(rng, rng.randint(0, 60)) + rng.choice(shared) for _ in range(rng.randint(0, 6)))
        if docs and doc % 5 == 0:  # a near copy: some characters differ
            text = "".join(c if rng.random() < 0.99 else "x" for c in docs[rng.randrange(len(docs))][1])
        docs.append((doc, text))
    docs += [(1000 + i, docs[7][1] or "a") for i in range(20)] + [(2000, "ab" * 400), (2001, "ab" * 300), (2002, ""), (-5, shared[0])]
    rng.shuffle(docs)
    assert result(without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(7), length)) == expected(docs, length)


def test_long_groups_cross_batches(spark):
    """Hundreds of documents share a passage, in batches of a few rows."""
    rng = random.Random(2)
    line = invented(rng, 70)
    docs = [(doc, invented(rng, 30) + line + invented(rng, 30)) for doc in range(500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert result(without_repeats(spark.createDataFrame(docs, "doc_id long, text string"))) == expected(docs, 50)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    text = "A made-up sentence that is long enough to be found again elsewhere."
    rows = [(None, text), (1, text), (1, text), (2, text), (3, text), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "2 as size", "3 as doc", "4 as rank")
    found = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in without_repeats(docs).collect())
    size = len(text)
    assert found == [(0, size, size), (1, size, size), (1, size, size), (2, size, size), (3, size, 0), (4, 0, 0)]
    assert without_repeats(docs.where("doc_id > 9")).count() == 0
    with pytest.raises(ValueError, match="at least"):
        without_repeats(docs, 10)
