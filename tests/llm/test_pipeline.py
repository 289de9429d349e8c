"""The corpus pipeline: what its last stage returns."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import in_mixing_order, in_shards


def test_slots_follow_the_mixing_order(spark, tmp_path):
    source = "case when id < 6400 then 'big' when id < 8000 then 'mid' else 'small' end"
    docs = spark.range(8400).selectExpr("id as doc_id", f"{source} as source", "concat('text ', id) as text")
    mixed = in_mixing_order(spark, docs, str(tmp_path))
    place = {r.doc_id: n for n, r in enumerate(mixed.collect())}
    shards: dict[int, list] = {}
    for r in in_shards(spark, mixed, str(tmp_path)).collect():
        shards.setdefault(r.shard, []).append(r)
    assert sum(map(len, shards.values())) == 8400 and len(shards) == 16
    early: Counter = Counter()
    for rows in shards.values():
        rows.sort(key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert [place[r.doc_id] for r in rows] == sorted(place[r.doc_id] for r in rows)
        early.update(r.source for r in rows[:40])
    # Targets are the roots of 6400, 1600 and 400: 4/7, 2/7 and 1/7.
    for name, share in (("big", 4 / 7), ("mid", 2 / 7), ("small", 1 / 7)):
        assert abs(early[name] / 640 - share) < 0.06
