"""Operators on single texts: personal data, quality, toxicity and page extraction."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from pagewise.llm.html_text import extract_main_text, main_text
from pagewise.llm.privacy import find_personal_data, personal_data_report, redact
from pagewise.llm.quality import judge_quality, measures
from pagewise.llm.toxicity import drop_toxic, score_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans_by_search(text: str) -> str:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if is_valid(kind, m.group())
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_personal_data_equals_plain_search(spark):
    # Made-up texts that mix fragments of addresses and numbers; none belongs to anybody.
    rng = random.Random(5)
    bits = ["a", "@", ".", "b", "é", "😀", " ", "-", "1", "25", "+", "(", "\n", "%", "1.2.3", "4539578763621486", "+49 30 123456", "x@y.z"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(50))) for _ in range(600)]
    texts += ["", None, "1" * 50_000, "a" * 50_000, "a@b" + ".c" * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data_report(docs).collect()}
    for i, text in enumerate(texts[:602]):
        want = spans_by_search(text or "")
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [want.count(k + ":") for k in PATTERNS]


def test_words_that_disclose_a_value_are_found(spark):
    # A made-up name that stands only near one made-up address, among words that stand everywhere.
    rng = random.Random(1)
    plain = ["time", "water", "paper", "green", "house"]
    texts = [f"{rng.choice(plain)} {i} Quillon wrote from q@mail.example {rng.choice(plain)} today" for i in range(12)]
    texts = [f"note {t} number{i} {plain[i % 5]}" for i, t in enumerate(texts)]
    texts += [" ".join(rng.choices([*plain, "today", "wrote", "from", "note"], k=9)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = find_personal_data(docs)
    marked = {texts[r.doc_id][s.start : s.end] for r in spans.collect() for s in r.spans}
    assert marked == {"q@mail.example", "Quillon"}
    clean = {r.doc_id: r.text for r in redact(docs, spans).collect()}
    assert "[term] wrote from [email]" in clean[0] and clean[50] == texts[50]


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    # Made-up names and addresses. Quillon stands far from the address or without it; Zeppo only in copies of one text.
    rng = random.Random(3)
    plain = ["time", "water", "paper", "green", "house", "stone", "river", "cloud", "light", "train"]

    def some(n: int) -> str:
        return " ".join(rng.choices(plain, k=n))

    copied = some(60)
    texts = [f"Quillon, {some(40)} {'Q' if i % 2 else 'q'}@mail.example {some(9)}" for i in range(8)]
    texts += [f"{some(20)} QUILLON. {some(5)} Quillon"] + [f"Zeppo {copied} z@mail.example {i}" for i in range(8)]
    texts += [some(30) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in find_personal_data(docs).collect()}
    assert marked[0] == ["Quillon", "q@mail.example"] and marked[8] == ["QUILLON", "Quillon"]
    assert marked[9] == ["z@mail.example"] and not any(marked[i] for i in range(17, len(texts)))


def test_measures_equal_brute_force(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(150).collect()
    for text in [r.text for r in rows] + [None, "", "a a a a", "x y z x y z", " \n\n \n", "é\xa0é #\n#"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert measures(text)[:5] == want


def test_quality_follows_the_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    judged = [r for r in judge_quality(docs).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in judged if labels[r.doc_id]]
    bad = [r.kept for r in judged if not labels[r.doc_id]]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2
    assert judge_quality(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, sf001):
    folder = os.path.dirname(sf001)
    docs = spark.read.parquet(os.path.join(folder, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "sf0.1", "labels.parquet"))
    rows = score_documents(docs.join(labels.select("doc_id"), "doc_id"), labels).where("held_out").collect()
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    hit = [r.predicted for r in rows if toxic[r.doc_id]]
    miss = [r.predicted for r in rows if not toxic[r.doc_id]]
    assert np.mean(hit) > 0.8 and np.mean(miss) < 0.01


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert [r.score for r in score_documents(docs, none).collect()] == [0.0, 0.0]
    assert drop_toxic(docs, none).columns == docs.columns


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>One\n two.<p><b>T</b>hree<br>four.", "One two.\nThree four."),
        ("<body><nav>Menu</nav><article><h1>T</h1><p>Text, long.</p><form>Send</form></article><footer>F</footer>", "T\nText, long."),
        ("<div class='cookie-notice'>We use them.</div><div><p>A, b.</p></div><div id=comments><p>Nice, nice, nice!</p></div>", "A, b."),
        ("<script>var a = '<p>no</p>'</script><main><p>Yes.</p><aside>Side.</aside></main>", "Yes."),
        (
            "<body><ul><li>Menu</ul><div id=content><h1>Title</h1><p>Lead</p><div class=text>" + "Long, long text. " * 300 + "</div></div>",
            "Title\nLead\n" + ("Long, long text. " * 300).strip(),
        ),
        ("<article><p>One, two.</p></article><article><p>Three, four, five.</p></article><p>Out</p>", "One, two.\nThree, four, five."),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<article><p>A.</p></article>", "x"), (None, None, None, None)],
        "page_id long, url string, html string, text string",
    )
    got = {(r.page_id, r.url, r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got == {(1, "u", "A.", 2), (None, None, "", 0)}


PROSE = "<h1>Title</h1><p>" + "A made-up sentence, long enough to count. " * 5 + "</p>"
PROSE_TEXT = "Title\n" + " ".join(["A made-up sentence, long enough to count."] * 5)


@pytest.mark.parametrize(
    "html, text",
    [
        (f'<article class="post category-social">{PROSE}</article>', PROSE_TEXT),
        (f'<form action="/page"><div>{PROSE}</div></form>', PROSE_TEXT),
        (
            f'<article>{PROSE}<h2 id="related-work">Related work</h2><section id="notice-period"><p>Short.</p></section></article>',
            PROSE_TEXT + "\nRelated work\nShort.",
        ),
        (
            f'<article>{PROSE}<div class="siteFooter">1</div><ins class="adsbygoogle">2</ins>'
            '<ol class="commentlist"><li>3</li></ol><form><label>4</label></form></article>',
            PROSE_TEXT,
        ),
    ],
)
def test_names_of_elements_do_not_cost_the_article(html, text):
    assert main_text(html) == text


def test_deeply_nested_page():
    assert main_text("<div>x " * 20_000).count("x") == 20_000
