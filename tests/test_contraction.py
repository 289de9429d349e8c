"""Components of long chains and stars, and paged reads from services that answer with part of a page."""

from __future__ import annotations

import json

from pagewise.operators.contraction import linked_components
from pagewise.sources import paged


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 2000 + i) for i in range(500)]
    links = spark.createDataFrame(chain + star + [(7, 7), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in linked_components(links).collect()}
    assert got == {i: 0 for i in range(1001)} | {2000 + i: 2000 for i in range(500)} | {5000: 2000}
    assert linked_components(links.limit(0)).count() == 0


def test_pages_are_filled_from_partial_answers(monkeypatch):
    remote = {i: str(i) for i in range(100) if i not in (30, 31)}

    def answer(fetcher, offset, size):
        return [(i, remote[i]) for i in range(offset, offset + size) if i in remote][:7]

    monkeypatch.setattr(paged, "fetch_page", answer)
    reader = paged.PagedReader({"fetcher": "{}", "start": "0", "page_size": "20", "pages": "6"})
    rows = [r for p in reader.partitions() for r in reader.read(p)]
    assert [(o, t) for _, o, t in rows] == sorted(remote.items())


def test_records_keep_their_text():
    page = '[ {"a": 1.10, "b": "é\\u00e9"},\n{"c": [1, 2]} , 3 ]'
    assert paged.raw_elements(page) == ['{"a": 1.10, "b": "é\\u00e9"}', '{"c": [1, 2]}', "3"]
    assert [json.loads(r) for r in paged.raw_elements(page)] == json.loads(page)
    assert paged.raw_elements("[]") == []
