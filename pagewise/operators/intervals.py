"""Interval operators over offset ranges [start, end): coverage runs and pairwise overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators.scan import running


def coverage_runs(ranges: DataFrame, universe_end: int) -> DataFrame:
    """Maximal intervals of [0, universe_end) on which coverage by ``ranges`` does not change.

    ``ranges`` has columns start and end (start < end). Returns interval_start, interval_end,
    covered and file_count (ranges overlapping a covered interval; 0 for gaps). Ranges are clipped
    to the universe. The plan is +1/-1 boundary events aggregated per offset and two distributed
    running scans: the coverage depth, then the start of the run each segment belongs to.
    """
    spark = ranges.sparkSession
    clipped = ranges.select(
        F.greatest(F.col("start"), F.lit(0)).alias("start"),
        F.least(F.col("end"), F.lit(universe_end)).alias("end"),
    ).where(F.col("start") < F.col("end"))
    bounds = spark.createDataFrame([(0, 0, 0), (universe_end, 0, 0)], "pos bigint, delta int, starts int")
    events = (
        clipped.select(F.col("start").alias("pos"), F.lit(1).alias("delta"), F.lit(1).alias("starts"))
        .unionByName(clipped.select(F.col("end").alias("pos"), F.lit(-1).alias("delta"), F.lit(0).alias("starts")))
        .unionByName(bounds)
        .groupBy("pos")
        .agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
    )
    depth = running(events, "pos", [("delta", "sum", "depth")], next_col="next_pos")
    segments = depth.where(F.col("pos") < universe_end).select(
        "pos",
        "next_pos",
        "starts",
        (F.col("depth") > 0).alias("covered"),
        F.when(
            (F.col("pos") == 0) | ((F.col("depth") > 0) != (F.col("depth") - F.col("delta") > 0)),
            F.col("pos"),
        ).alias("_mark"),
    )
    runs = running(segments, "pos", [("_mark", "max", "run_start")])
    return runs.groupBy("run_start").agg(
        F.max("next_pos").alias("interval_end"),
        F.max(F.col("covered").cast("int")).alias("_covered"),
        F.sum("starts").alias("_starts"),
    ).select(
        F.col("run_start").cast("bigint").alias("interval_start"),
        F.col("interval_end").cast("bigint"),
        (F.col("_covered") == 1).alias("covered"),
        F.when(F.col("_covered") == 1, F.col("_starts")).otherwise(F.lit(0)).cast("bigint").alias("file_count"),
    )


def overlapping_pairs(ranges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct ranges that intersect, without a cross join.

    ``ranges`` has id, start, end. Each range is cut into aligned pieces whose lengths are powers of two, at most two per length,
    so a range of any length gives few rows. Where two ranges meet, a piece of one lies in a piece of the other. So pieces
    meet equal pieces, and the larger blocks around the pieces of other ranges, by equi-join. A pair is kept only at the
    piece that holds the start of its intersection, so it appears once.
    """
    longest = ranges.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    levels = ranges.select("id", "start", "end", F.explode(F.sequence(F.lit(0), F.lit(int(longest).bit_length()))).alias("level"))
    first, last = F.expr("-shiftright(-start, level)"), F.expr("shiftright(end, level)")
    inside = F.array(F.when(first % 2 != 0, first), F.when(last % 2 != 0, last - 1))
    pieces = levels.where(first < last).select("*", F.explode(inside).alias("piece")).where("piece is not null")
    edges = F.array_distinct(F.array(F.expr("shiftright(start, level)"), F.expr("shiftright(end - 1, level)")))
    cut = (F.expr("shiftleft(piece, level)") < F.col("start")) | (F.expr("shiftleft(piece + 1, level)") > F.col("end"))
    around = levels.select("*", F.explode(edges).alias("piece")).where(cut)

    a = pieces.select("level", "piece", *[F.col(c).alias(f"a_{c}") for c in ("id", "start", "end")])
    b = pieces.withColumn("equal", F.lit(True)).unionByName(around.withColumn("equal", F.lit(False)))
    b = b.select("level", "piece", "equal", *[F.col(c).alias(f"b_{c}") for c in ("id", "start", "end")])
    lo, hi = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    once = (~F.col("equal") & (F.col("a_id") != F.col("b_id"))) | (F.col("a_id") < F.col("b_id"))
    met = a.join(b, ["level", "piece"]).withColumns({"lo": lo, "hi": hi})
    return met.where(once & (F.col("lo") < F.col("hi")) & (F.expr("shiftright(lo, level)") == F.col("piece"))).select(
        F.least("a_id", "b_id").alias("id_a"),
        F.greatest("a_id", "b_id").alias("id_b"),
        F.col("lo").alias("overlap_start"),
        F.col("hi").alias("overlap_end"),
        ((F.col("a_start") == F.col("b_start")) & (F.col("a_end") == F.col("b_end"))).alias("same_range"),
    )
