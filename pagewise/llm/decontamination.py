"""Test items inside training documents, found by a MinHash containment search.

A short item inside a long document shares few of the document's word shingles but nearly all of its
own, so the search asks how much of the item a document contains. Of each item the shingles with the
smallest hashes are a fair sample; documents that hold enough of the sample are candidates, and the
share of all the item's shingles decides. Items are partitioned by size: small ones are searched with
all their shingles, larger ones with a fixed number and a correspondingly looser demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged

#: Largest item size of each partition, how many shingles to look for, and the share that must be found.
#: A document that contains 0.8 of an item misses the looser demands less than once in a million times.
PARTITIONS = ((16, 16, 0.8), (64, 24, 0.4), (None, 32, 0.4))


def shingles_of(text: str, size: int) -> str:
    """SQL for the hashes of all runs of ``size`` words, in lower case; a shorter text is one run."""
    words = rf"regexp_extract_all(lower(coalesce({text}, '')), r'[^\x20\x09-\x0D]+', 0)"
    return f"""transform(array({words}), w -> if(size(w) = 0, cast(array() as array<bigint>),
      transform(sequence(0, greatest(size(w) - {size}, 0)), i -> xxhash64(slice(w, i + 1, {size})))))[0]"""


def _by_size(values: list) -> F.Column:
    """The value of the item's size partition."""
    case = F.lit(values[-1])
    for (limit, _, _), value in reversed(list(zip(PARTITIONS, values))[:-1]):
        case = F.when(F.size("_item") <= limit, value).otherwise(case)
    return case


def contaminated(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8) -> DataFrame:
    """(_doc, doc_id, item_id, item_shingles, shared_shingles): documents that contain test items.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document contains an item if it holds
    at least ``containment`` of the item's distinct shingles of ``size`` words. An item with fewer words
    matches only documents that are nothing else; NULL and empty texts match nothing. _doc is a hash
    of id and text, which names a document even where ids are NULL or repeated.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), F.col("text").alias("_text"))
    tests = staged(
        items.select("item_id", F.array_distinct(F.expr(shingles_of("text", size))).alias("_item")).where(
            F.size("_item") > 0
        ),
        "test-items",
    )
    wanted = F.slice(F.sort_array("_item"), 1, _by_size([n for _, n, _ in PARTITIONS]))
    sample = tests.select("item_id", wanted.alias("_sample"), _by_size([s for _, _, s in PARTITIONS]).alias("_share"))
    sample = staged(
        sample.select(
            "item_id", F.ceil(F.size("_sample") * F.col("_share")).alias("_needed"), F.explode("_sample").alias("_hash")
        ),
        "test-samples",
    )
    # Both tables of items are staged, so they are broadcast while they are small and shuffled otherwise.
    candidates = staged(
        keyed.select("_doc", F.explode(F.expr(shingles_of("_text", size))).alias("_hash"))
        .join(sample, "_hash")
        .groupBy("_doc", "item_id", "_needed")
        .agg(F.count_distinct("_hash").alias("_hits"))
        .where("_hits >= _needed")
        .select("_doc", "item_id"),
        "contamination-candidates",
    )
    texts = keyed.join(candidates.select("_doc").distinct(), "_doc", "left_semi").select(
        "_doc", "doc_id", F.array_distinct(F.expr(shingles_of("_text", size))).alias("_own")
    )
    return (
        texts.join(candidates, "_doc")
        .join(tests, "item_id")
        .select(
            "_doc",
            "doc_id",
            "item_id",
            F.size("_item").alias("item_shingles"),
            F.size(F.array_intersect("_own", "_item")).alias("shared_shingles"),
        )
        .where(F.col("shared_shingles") >= F.col("item_shingles") * containment)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, with their own columns."""
    found = staged(contaminated(docs, items).select("_doc").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["_doc"], "left_anti")
