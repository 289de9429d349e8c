"""Operators that arrange documents: shards, mixing order, boilerplate lines and chat templates."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pagewise.llm.chat import best_branches, conversation_digest, format_replies, read_back
from pagewise.llm.line_dedup import drop_boilerplate_lines
from pagewise.llm.mixing import mix_sources
from pagewise.llm.sharding import shard_documents, shard_report


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randrange(1, 400) + str(i) for i in range(4000)] + ["copy " * 20] * 60 + [None, "", "é"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shard_report(docs, 8).collect()
    sizes, slots, by_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        by_text[texts[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.02 * sum(sizes.values()) / 8 and min(sizes.values()) > 0.9 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert shard_documents(docs, 8).groupBy("shard").count().count() == 8
    assert shard_report(docs.limit(0)).count() == 0


def test_a_text_above_an_even_share_is_split(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) as text")
    sizes = [r["bytes"] for r in shard_documents(docs, 10).groupBy("shard").agg({"text": "count"}).toDF("s", "bytes").collect()]
    assert len(sizes) == 10 and max(sizes) < 2 * min(sizes)


def test_every_stretch_holds_the_target_weights(spark):
    source = "case when id % 2 = 0 then 'big' when id % 4 = 1 then 'mid' when id % 100 = 3 then null else 'small' end"
    docs = spark.range(8000).selectExpr("id as doc_id", f"{source} as source", "id as mix_position")
    rows = mix_sources(docs, {"big": 5, "mid": 3, "small": 2}, block_rows=4, period=12).orderBy("mix_position").collect()
    assert len(rows) == 8000 and len({r.mix_position for r in rows}) == 8000
    seen: Counter = Counter()
    for n, r in enumerate(rows[:450], 1):
        seen[r.source] += 1
        for name, share in (("big", 5 / 12), ("mid", 3 / 12), ("small", 2 / 12)):
            assert abs(seen[name] - share * n) < 2 * 4
    assert mix_sources(docs.limit(0)).count() == 0


def test_lines_of_one_site_only(spark):
    rows = [(i, "a", f"Menu \nown {i}\n\nMenu") for i in range(20)] + [(50 + i, "b", f"Menu\nother {i}") for i in range(3)]
    rows += [(90, None, None), (91, "a", ""), (92, "a", "Menus")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, _total int")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(docs, ratio=0.5, min_pages=10).collect()}
    assert got[0] == ("own 0\n", 2)
    assert got[50] == ("Menu\nother 0", 0)
    assert (got[90], got[91], got[92]) == ((None, 0), ("", 0), ("Menus", 0))


def test_passages_on_a_few_percent_of_a_site(spark):
    # Made-up passages: the first stands on 3% of the big site's pages, the second on 2%, the last on 9 pages.
    passages = [" ".join(f"{name}{k}" for k in range(60)) for name in ("first", "second", "rare")]

    def text(i: int) -> str:
        return "\n".join([f"own {i}", *(p for p, some in zip(passages, (i % 100 < 3, i % 50 == 7, i < 9)) if some), "end " * (i % 7 + 1) + str(i)])

    docs = spark.createDataFrame(
        [(i, "big", text(i)) for i in range(1000)] + [(2000 + i, "small", passages[0]) for i in range(5)],
        "doc_id long, source string, text string",
    )
    got = {r.doc_id: r for r in drop_boilerplate_lines(docs).collect()}
    assert not any(p in got[i].text for i in range(1000) for p in passages[:2])
    assert sum(got[i].n_dropped_lines for i in range(1000)) == 30 + 20
    assert sum(passages[2] in got[i].text for i in range(1000)) == 9
    assert all(got[2000 + i].text == passages[0] for i in range(5))


def test_best_branch_of_a_reply_tree(spark):
    # A made-up tree: 1 has the replies 2 and 3, 3 has the reply 4; 8 and 9 answer each other.
    nodes = [(1, None, 0.0), (2, 1, 0.1), (3, 1, 0.9), (4, 3, 0.9), (8, 9, 1.0), (9, 8, 1.0)]
    messages = spark.createDataFrame(
        [("t", n, p, s, "user" if n == 1 else "assistant", f"m{n} <|im_end|> <\\|") for n, p, s in nodes],
        "tree string, node int, parent int, score double, role string, text string",
    )
    assert {r.branch: r.nodes for r in best_branches(messages, 5).collect()} == {1: [1, 3, 4], 2: [1, 2]}
    done = format_replies(messages).withColumn("turns", read_back(F.col("formatted"))).collect()
    assert [(t.role, t.text) for t in done[0].turns] == [
        (role, f"m{n} <|im_end|> <\\|") for n, role in ((1, "user"), (3, "assistant"), (4, "assistant"))
    ]
    assert done[0].formatted.count("<|im_end|>") == 3


def test_odd_conversations(spark):
    rows = [(1, 0, "user", None), (1, 0, "user", None), (None, 1, None, "x"), (2, None, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.n_turns) for r in conversation_digest(table).collect()} == {(1, 2), (None, 1), (2, 1)}
    assert conversation_digest(table.limit(0)).count() == 0
