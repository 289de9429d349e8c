"""Shards of near equal size: the smallest capacity that lets ordered groups fill the shards in turn.

Documents with equal texts form a group and stay together. Groups are dealt by a hash of the text
into a fixed number of lots, so the list that is cut into shards has the same length at every corpus
size. Outsized lots come first, the largest at the head; a binary search finds the smallest capacity with
which filling one shard after another needs no more than the wished number of shards, and the
list is cut there. A text whose copies alone exceed an even share cannot stay whole in shards of
near equal size: its copies are dealt to several lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import numbered, staged

LOTS_PER_SHARD = 1024
#: A text above an even share is split into parts of at most this fraction of a share.
SPLIT_PART = 0.125

# How many shards greedy filling needs at capacity {cap}.
_NEEDED = """aggregate(sizes, named_struct('n', 1L, 'fill', 0L),
  (s, x) -> if(s.fill + x > {cap}, named_struct('n', s.n + 1L, 'fill', x),
                                   named_struct('n', s.n, 'fill', s.fill + x)),
  s -> s.n)"""

_CAPACITY = """aggregate(sequence(1, 63), named_struct('lo', low, 'hi', high),
  (b, i) -> if(b.lo >= b.hi, b,
    if({needed} <= {shards},
       named_struct('lo', b.lo, 'hi', (b.lo + b.hi) div 2),
       named_struct('lo', (b.lo + b.hi) div 2 + 1L, 'hi', b.hi))),
  b -> b.lo)"""

# Positions in the list at which a new shard begins. The capacity travels in the state, so that it is worked out once.
_CUTS = """aggregate(sizes,
  named_struct('cap', {capacity}, 'at', 0, 'fill', 0L, 'cuts', cast(array() as array<int>)),
  (s, x) -> if(s.fill + x > s.cap,
    named_struct('cap', s.cap, 'at', s.at + 1, 'fill', x, 'cuts', concat(s.cuts, array(s.at))),
    named_struct('cap', s.cap, 'at', s.at + 1, 'fill', s.fill + x, 'cuts', s.cuts)),
  s -> s.cuts)"""


def cut_into_shards(lots: DataFrame, shards: int, share: float) -> DataFrame:
    """(lot, shard) for ``lots`` (lot, size): the contiguous cut whose largest shard is smallest.

    ``lots`` must be a short table (its rows are put into one array); ``share`` is an even share.
    """
    outsized = f"if(size > {share / 64}, size, 0L) as ahead"
    ordered = F.sort_array(F.collect_list(F.struct("ahead", "lot", "size")), asc=False)
    listed = lots.selectExpr("*", outsized).agg(ordered.alias("lots"))
    listed = listed.where(F.size("lots") > 0).selectExpr("lots", "transform(lots, x -> x.size) as sizes")
    largest, total = "array_max(sizes)", "aggregate(sizes, 0L, (s, x) -> s + x)"
    bounds = listed.selectExpr(
        "*",
        f"greatest({largest}, ({total} + {shards} - 1) div {shards}) as low",
        f"{total} div {shards} + {largest} + 1L as high",
    )
    needed = _NEEDED.format(cap="(b.lo + b.hi) div 2")
    capacity = _CAPACITY.format(needed=needed, shards=shards)
    cuts = bounds.selectExpr("lots", _CUTS.format(capacity=capacity) + " as cuts")
    return staged(cuts, "shard-cuts").selectExpr("cuts", "posexplode(lots) as (at, item)").selectExpr(
        "item.lot as lot", "size(filter(cuts, c -> c <= at)) as shard"
    )


def text_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with _size (UTF-8 bytes plus 1) and _text_key (a 128-bit hash of the text)."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("_size", F.octet_length(value).cast("long") + 1).withColumn(
        "_text_key", F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))
    )


def assign_shards(sized: DataFrame, docs: DataFrame, shards: int = 16, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a column shard from 0 to ``shards`` - 1 of near equal total _size.

    Both tables carry the columns of ``text_sizes``; ``sized`` may be a narrow staged copy of
    ``docs``. A NULL text counts as empty, and an empty table gives an empty result. An existing
    column ``shard`` is replaced.
    """
    total = sized.agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("bytes")).first()["bytes"]
    share = total / shards
    # Fewer texts than shards can exceed an even share, so this table has a fixed bound.
    split = staged(
        sized.groupBy("_text_key")
        .agg(F.sum("_size").alias("_bytes"))
        .where(F.col("_bytes") > share)
        .select("_text_key", F.ceil(F.col("_bytes") / F.lit(max(share * SPLIT_PART, 1.0))).alias("_parts")),
        "split-texts",
    )
    part = F.coalesce(F.pmod(F.xxhash64(doc_id), F.col("_parts")), F.lit(0))

    def dealt(df: DataFrame) -> DataFrame:
        lot = F.pmod(F.xxhash64("_text_key", part), F.lit(shards * LOTS_PER_SHARD))
        return df.join(F.broadcast(split), "_text_key", "left").withColumn("_lot", lot).drop("_parts")

    lots = dealt(sized).groupBy(F.col("_lot").alias("lot")).agg(F.sum("_size").alias("size"))
    placed = staged(cut_into_shards(lots, shards, share), "shards").withColumnRenamed("lot", "_lot")
    kept = [c for c in docs.columns if c != "shard"]
    return dealt(docs.select(*kept)).join(F.broadcast(placed), "_lot").drop("_lot")


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    slot is the gapless place in the shard. law says what the shards have in common, their bytes;
    grown_shard is NULL, as another number of shards deals all documents anew.
    """
    facts = text_sizes(docs.select("doc_id", "text")).select(
        "doc_id", "_size", "_text_key", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    facts = staged(facts, "text-sizes")
    placed = assign_shards(facts, facts, shards)
    return numbered(placed, "shard", "doc_id", "slot").select(
        "doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The documents with all their columns and their ``shard``; texts are not shuffled."""
    sized = text_sizes(docs)
    narrow = staged(sized.select("doc_id", "_size", "_text_key"), "text-sizes")
    return assign_shards(narrow, sized, shards).drop("_size", "_text_key")
