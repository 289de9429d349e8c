"""Markets of manufacturers: manufacturers selling the same generic name are linked, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators.components import connected_components
from pagewise.sources.tables import landed_records
from pagewise.spec import OVERALL


def manufacturer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manufacturer with its market (smallest manufacturer name in it) and the market size."""
    rows = landed_records(spark, data_dir).where(
        F.col("Mftr_Name").isNotNull() & (F.col("Mftr_Name") != OVERALL)
    )
    nodes = rows.select(F.col("Mftr_Name").alias("node"))
    edges = rows.where(F.col("Gnrc_Name").isNotNull()).select(
        F.col("Mftr_Name").alias("node"), F.col("Gnrc_Name").alias("group")
    )
    return connected_components(nodes, edges).select(
        F.col("node").alias("manufacturer_name"), "component", "component_size"
    )


MANUFACTURER_COMPONENTS_SQL = """WITH RECURSIVE m AS (
  SELECT DISTINCT "Mftr_Name" AS n, "Gnrc_Name" AS g FROM spending_records
  WHERE "Mftr_Name" IS NOT NULL AND "Mftr_Name" <> 'Overall'),
nodes AS (SELECT DISTINCT n FROM m),
e AS (SELECT DISTINCT a.n AS x, b.n AS y FROM m a JOIN m b ON a.g = b.g),
r(x, y) AS (SELECT n, n FROM nodes UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS manufacturer_name, min(y) AS component, count(*) AS component_size FROM r GROUP BY x"""
