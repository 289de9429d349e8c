"""Manufacturer markets against a union-find over the same rows."""

from __future__ import annotations

import pandas as pd

from pagewise.plans.graph import manufacturer_components


def test_components_match_union_find(spark, sf001):
    df = pd.read_parquet(f"{sf001}/spending_records.parquet", columns=["Mftr_Name", "Gnrc_Name"])
    df = df[df.Mftr_Name.notna() & (df.Mftr_Name != "Overall")]
    parent = {m: m for m in df.Mftr_Name}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in df[df.Gnrc_Name.notna()].groupby("Gnrc_Name"):
        names = list(grp.Mftr_Name)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for m in parent:
        members.setdefault(find(m), []).append(m)
    expected = {m: (min(v), len(v)) for v in members.values() for m in v}
    got = {r.manufacturer_name: (r.component, r.component_size) for r in manufacturer_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_made_up_rows(spark):
    from pagewise.operators.components import connected_components

    # Made-up links: a-b share g1, b-c share g2, d alone, e-f share g3, NULL groups are dropped.
    links = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("e", "g3"), ("f", "g3"), ("e", "g3")]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    edges = spark.createDataFrame(links, "node string, group string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2),
    }


def test_components_match_sql(spark, sf001):
    from pagewise.plans.graph import MANUFACTURER_COMPONENTS_SQL
    from tests.compare import assert_same, duck

    assert_same(manufacturer_components(spark, sf001), duck(sf001), MANUFACTURER_COMPONENTS_SQL)
