"""Connected components of nodes linked through shared groups (a bipartite node-group graph).

The members of a group are linked with its smallest member, which gives one link per membership
instead of all pairs; the components of these links follow by contraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators.contraction import linked_components


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, component_size); component is the smallest node name of the component.

    ``nodes`` has column node; ``edges`` has node and group (a node linked to a group).
    """
    first = edges.groupBy("group").agg(F.min("node").alias("a"))
    links = edges.join(first, "group").select("a", F.col("node").alias("b"))
    labels = (
        nodes.select("node")
        .distinct()
        .join(linked_components(links), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
