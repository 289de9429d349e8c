"""Spelling variants against a comparison of every word with every other."""

import random

from pagewise.llm import spelling
from pagewise.llm.spelling import corpus_spelling_variants, spelling_variants


def edits(word, letters):
    """All strings one inserted, deleted or replaced code point away."""
    found = {word[:i] + word[i + 1 :] for i in range(len(word))}
    found |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    found |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return found - {word}


def expected(counts, ratio=10):
    letters = set("".join(counts))
    rows = {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= ratio * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word] = (row[0], root, *row[1:])
    return rows


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 300)  # many blocks, and prefixes longer than one
    rng = random.Random(4)
    counts = {}
    for _ in range(300):
        word = "".join(rng.choice("abé\U0001d4b3") for _ in range(rng.randint(7, 9)))
        counts[word] = rng.choice([2, 3, 30, 400])
    for word in list(counts)[:40]:
        long = word * 5
        counts[long], counts[long[:-1]] = 2, 25
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("onlyonce",)]
    rng.shuffle(rows)
    assert result(spelling_variants(spark.createDataFrame(rows, "word string"))) == expected(counts)


def test_forms_lead_to_one_root(spark):
    counts = {"spelling": 1000, "speling": 100, "spelin": 10}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    found = result(spelling_variants(spark.createDataFrame(rows, "word string"), least_length=1))
    assert found == expected(counts)
    assert found["spelin"][:2] == ("speling", "spelling")


def test_runs_of_letters(spark):
    texts = ["Château-CHÂTEAUX château1Château", "châteaux" * 2000 + " " + "châteaux" * 2000, None, "", "çédille çÉdille"]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, word int, n int")
    found = result(corpus_spelling_variants(docs))
    assert found["château"] == (None, "château", 3, 0, None)
    assert found["châteaux" * 2000][2] == 2
    assert set(found) == {"château", "châteaux" * 2000}  # only A-Z change case
    assert corpus_spelling_variants(docs.where("text = ''")).count() == 0
