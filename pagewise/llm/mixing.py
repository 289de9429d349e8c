"""Ordering a corpus so that every stretch of it holds the sources in their target proportions.

Each source gets a whole number of blocks per round. Its k-th block may start at k/weight and is due at
(k+1)/weight; always taking the started block that is due first gives an order in which no source
is ever a whole block ahead of or behind its share. The order of one round is worked out once and
repeated, so a document's place follows from its number within its source. No document is dropped:
when a source runs out, its places stay empty and the others go on in their own proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import numbered, present, staged

# One round: at each time the earliest due among the blocks that have started, as an array of sources.
_ROUND = """aggregate(sequence(0, period - 1),
  named_struct('taken', transform(quotas, q -> 0), 'turns', cast(array() as array<int>)),
  (s, t) -> transform(
    array(array_min(filter(
      transform(quotas, (q, i) -> if(s.taken[i] < q and s.taken[i] * period div q <= t,
                                     named_struct('due', ((s.taken[i] + 1) * period + q - 1) div q, 'i', i), null)),
      b -> b is not null)).i),
    pick -> named_struct('taken', transform(s.taken, (n, i) -> if(i = pick, n + 1, n)),
                         'turns', concat(s.turns, array(pick))))[0],
  s -> s.turns)"""


def round_plan(sources: DataFrame, period: int) -> DataFrame:
    """(_key, _quota, _turns, _period) from ``sources`` (_key, _weight): each source's places in a round.

    Every source gets at least one block, so a round can be slightly longer than ``period``.
    """
    listed = (
        sources.agg(F.sort_array(F.collect_list(F.struct("_key", "_weight"))).alias("s"), F.sum("_weight").alias("w"))
        .where(F.size("s") > 0)
        .selectExpr("s", f"transform(s, x -> greatest(1, cast(round(x._weight / w * {period}) as int))) as quotas")
        .selectExpr("*", "aggregate(quotas, 0, (n, q) -> n + q) as period")
    )
    # Staged, so that quotas and turns are read in the loops below instead of worked out at each step.
    turns = staged(listed, "mixing-quotas").selectExpr("s", "quotas", "period", _ROUND + " as turns")
    return staged(turns, "mixing-turns").selectExpr("quotas", "period", "turns", "posexplode(s) as (i, source)").selectExpr(
        "source._key as _key",
        "quotas[i] as _quota",
        "filter(transform(turns, (x, t) -> if(x = i, t, null)), t -> t is not null) as _turns",
        "period as _period",
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    block_rows: int = 16,
    period: int = 1000,
    smoothing: float = 0.5,
) -> DataFrame:
    """``docs`` with mix_position: sorted by it, the corpus holds the sources in their target weights.

    ``weights`` gives a positive target per source; sources it leaves out share the weight of the
    least one. Without ``weights`` a source's target is its number of documents to the power
    ``smoothing``. Blocks have ``block_rows`` documents. Positions are unique, and have gaps where a
    source has run out. A NULL source is a source of its own. Sources are a curated list: their
    table is planned in one row. An existing column mix_position is replaced.
    """
    keyed = docs.drop("mix_position").withColumn("_key", present(source))
    counts = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_docs"))
    if weights:
        least = min(weights.values())
        given = F.create_map(*[F.lit(x) for k, w in weights.items() for x in ("=" + k, float(w))])
        weight = F.coalesce(F.try_element_at(given, F.col("_key")), F.lit(float(least)))
    else:
        weight = F.pow(F.col("_docs").cast("double"), F.lit(smoothing))
    plan = staged(round_plan(counts.select("_key", weight.alias("_weight")), period), "mixing-round")
    placed = numbered(keyed, "_key", doc_id, "_number").join(plan, "_key")
    block = F.floor(F.col("_number") / block_rows)
    turn = F.floor(block / F.col("_quota")) * F.col("_period") + F.element_at(
        "_turns", (block % F.col("_quota")).cast("int") + 1
    )
    position = turn * block_rows + F.col("_number") % block_rows
    return placed.withColumn("mix_position", position).drop("_key", "_number", "_quota", "_turns", "_period")
