"""Near-duplicate documents by MinHash: sketches, bands, and a check of every link on the full texts.

A document is its set of word shingles. Its sketch comes from fast similarity sketching: in each round
every shingle falls into one hashed bin and the smallest hash of a bin stays, until every bin is
filled; in the later rounds each bin takes from all shingles, so none can stay empty. Two sets agree
in a bin about as often as their Jaccard similarity. Documents that agree in all bins of some band are
candidates.

Equal sets are joined first. In a bucket of candidates each one is compared with the bucket's centre only,
the member that shares the most buckets with others. Buckets that this leaves in several components get the
missing comparisons between the components, so links are complete. All buckets in which the same component
prevails are settled together by finer sketches, which rule out most comparisons before any text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged
from pagewise.llm.words import joined, mixed, shingles
from pagewise.operators.contraction import linked_components

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: Members of a bucket that one task compares with the centre at a time.
GROUP_ROWS = 256
#: Bins of the sketches that settle most comparisons between the components of a bucket.
FINE_BINS = 4096
#: Documents in a block; one task compares two blocks at a time.
BLOCK_ROWS = 4096
_EMPTY = np.uint64(2**64 - 1)
_HALF = np.uint64(32)


def sketch(hashes: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a set of 64-bit hashes with at least one member."""
    filled = np.full(bins, _EMPTY)
    at_once = max(1, 3 * bins // len(hashes))  # small sets need many rounds
    for start in range(0, bins, at_once):
        rounds = np.arange(start, min(start + at_once, bins), dtype=np.uint64)[:, None]
        values = mixed(hashes ^ mixed(rounds + np.uint64(1)))
        bin_of = ((values & np.uint64(2**32 - 1)) * np.uint64(bins)) >> _HALF
        np.minimum.at(filled, bin_of.ravel().astype(np.int64), ((rounds << _HALF) | (values >> _HALF)).ravel())
        if not (filled == _EMPTY).any():
            return filled
    for b in np.flatnonzero(filled == _EMPTY):
        turn = np.array([bins + b], np.uint64)
        values = mixed(hashes ^ mixed(turn + np.uint64(1)))
        filled[b] = ((turn << _HALF) | (values >> _HALF)).min()
    return filled


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the sketch."""
    rows = sketch(hashes).reshape(BANDS, ROWS).T
    return joined(np.arange(BANDS, dtype=np.uint64), *rows).view(np.int64)


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, NULL for none) and bands of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingles(t, size) for t in b.text]
            yield pd.DataFrame(
                {
                    "doc_id": b.doc_id.array,
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": [band_keys(s) if len(s) else [] for s in sets],
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of ids whose full shingle sets have the wanted similarity.

    The text of ``a`` meets the texts of its partners in groups of bounded size, so one document with
    very many partners is shared out among tasks.
    """
    pairs = staged(pairs, "candidate-pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("parts"))
    partners = pairs.join(groups, "a").select(
        F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part")
    )
    firsts = groups.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = staged(firsts.unionByName(partners), "comparisons")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, first = None, None
        for batch in batches:
            linked = []
            for a, part, doc_id, text in zip(batch.a, batch.part, batch.id, batch.text):
                own = shingles(text, size)
                if doc_id == a:
                    group, first = (a, part), own
                elif group == (a, part):
                    shared = len(np.intersect1d(first, own, assume_unique=True))
                    if 100 * shared >= percent * (len(first) + len(own) - shared):
                        linked.append((a, doc_id))
            yield pd.DataFrame(linked, columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return (
        texts.join(wanted, "id")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("id") != F.col("a"))
        .mapInPandas(run, "a long, b long")
    )


def crowded(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (bucket, id) without most of those that are alone in their bucket.

    Sorted by range, a full bucket spreads over several partitions. Rows at the ends of a batch may have
    company elsewhere and stay.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = b.bucket.to_numpy()
            as_before = np.ones(len(keys) + 1, bool)
            as_before[1:-1] = keys[1:] == keys[:-1]
            yield b[as_before[: len(keys)] | as_before[1:]]

    ordered = buckets.repartitionByRange("bucket", "id").sortWithinPartitions("bucket", "id")
    return ordered.mapInPandas(run, "bucket long, id long")


def fine_sketches(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, n, fine) for each of ``ids`` (id): its number of shingles and one bit of each of ``FINE_BINS`` bins."""

    def fine(hashes: np.ndarray) -> bytes:
        return np.packbits((mixed(sketch(hashes, FINE_BINS)) & np.uint64(1)).astype(np.uint8)).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingles(t, size) for t in b.text]
            yield pd.DataFrame({"id": b.id.array, "n": [len(s) for s in sets], "fine": [fine(s) for s in sets]})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(staged(ids, "open-ids"), "id", "left_semi")
    return texts.mapInPandas(run, "id long, n long, fine binary").dropDuplicates(["id"])


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of equal ``keys`` in batches that are sorted by them."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for start, end in pairwise(starts):
            yield rows[start:end]
        rest = rows[starts[-1] :]
    if rest is not None:
        yield rest


def similar_across(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs (a, b) of ids between strays and the other rows of a block whose fine sketches are close.

    Similar sets differ in a known share of the bits; five standard deviations more are allowed, so a pair at
    exactly the wanted similarity is missed less than once in a million times. Where the closest pair of two
    components is as far on the safe side, it stands for all pairs of the two.
    """
    home = block.home.iloc[0]
    signs = np.unpackbits(np.frombuffer(b"".join(block.fine), np.uint8).reshape(len(block), -1), axis=1).astype(np.float32) * 2 - 1
    asks = block.asks.to_numpy()
    ids, label, n = (block[c].to_numpy()[~asks] for c in ("id", "label", "n"))
    share = (1 - percent / 100) / 2  # bins with different values have equal bits half the time
    expected, margin = FINE_BINS * share, 5 * (FINE_BINS * share * (1 - share)) ** 0.5
    found = []
    strays = np.flatnonzero(asks)
    for some in np.array_split(strays, len(strays) // 256 + 1):
        own_id, own_label, own_n = (block[c].to_numpy()[some, None] for c in ("id", "label", "n"))
        differing = (FINE_BINS - signs[some] @ signs[~asks].T) / 2
        near = (differing <= expected + margin) & (own_label != label)
        near &= (label == home) | (own_id < ids)  # two strays ask for each other
        near &= 100 * np.minimum(own_n, n) >= percent * np.maximum(own_n, n)
        one, other = np.nonzero(near)
        labels = np.sort([own_label[one, 0], label[other]], axis=0)
        found.append(np.stack([own_id[one, 0], ids[other], *labels, differing[near].astype(np.int64)]))
    one, other, low, high, differing = np.concatenate(found, axis=1)
    order = np.lexsort((differing, high, low))
    one, other, low, high, differing = (x[order] for x in (one, other, low, high, differing))
    closest = np.ones(len(one), bool)
    closest[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    certain = differing[closest] <= expected - margin
    wanted = closest | ~certain[np.cumsum(closest) - 1]
    return pd.DataFrame({"a": np.minimum(one, other)[wanted], "b": np.maximum(one, other)[wanted]})


def pairs_across(members: DataFrame, fine: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of ``members`` (home, id, label) of one home that may be similar and link different labels.

    Home is the label that prevails. Each wanted pair has a stray, a member with another label. Strays and all
    members are dealt to blocks, and each block of strays meets each block of members in one task. With few strays
    nearly every sketch is sent once.
    """
    stray = F.col("label") != F.col("home")
    counts = members.groupBy("home").agg(
        F.ceil(F.count("id") / block_rows).cast("int").alias("parts"),
        F.ceil(F.count_if(stray) / block_rows).cast("int").alias("stray_parts"),
    )

    def dealt(parts: str):
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def each(parts: str):
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    known = members.join(counts.where("stray_parts > 0"), "home")
    row = ["home", "id", "label"]
    asked = known.select(*row, F.lit(False).alias("asks"), dealt("parts").alias("part"), each("stray_parts").alias("stray_part"))
    asking = known.where(stray).select(*row, F.lit(True).alias("asks"), each("parts").alias("part"), dealt("stray_parts").alias("stray_part"))
    keys = ["home", "part", "stray_part"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(batches, keys):
            if block.asks.any():
                yield similar_across(block, percent)

    blocks = asked.unionByName(asking).join(fine, "id")
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "a long, b long").distinct()


def with_centres(buckets: DataFrame) -> DataFrame:
    """(bucket, id, centre) for the ``buckets`` (bucket, id) with several members.

    The centre is the member with the most company over all its buckets. In a group of edited copies that is one
    with few edits, to which most others are similar, and it is the same one in most buckets of the group.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("id").alias("size")).where("size > 1")
    shared = staged(buckets.join(sizes, "bucket"), "shared-buckets")
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    rank = F.struct((-F.col("company")).alias("company"), F.col("id").alias("id"))
    centres = shared.join(company, "id").groupBy("bucket").agg(F.min(rank)["id"].alias("centre"))
    return staged(shared.select("bucket", "id").join(centres, "bucket"), "centres")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in lower case; a shorter text is
    one shingle) have a Jaccard similarity of at least ``percent`` / 100. component_id is the
    smallest id reachable over links, and the document with that id is kept. Texts that are NULL or
    have no words are linked with nothing and kept. Rows with a NULL id are kept with a NULL component_id.
    """
    sketches = staged(sketch_documents(docs, size), "sketches")
    sets = staged(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")),
        "distinct-sets",
    )
    buckets = staged(crowded(sets.select("id", F.explode("bands").alias("bucket")).select("bucket", "id")), "buckets")
    centred = with_centres(buckets)
    # Most documents have no candidates, so the texts to compare are fetched once, not in every step below.
    compared = staged(centred.select("id").distinct(), "compared-ids")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = staged(docs.join(compared, F.col("doc_id") == F.col("id"), "left_semi"), "compared-texts")
    members = centred.where("id != centre")
    near_centre = members.select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = staged(confirmed(near_centre, docs, size, percent), "links")

    labels = linked_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    others = staged(members.join(labels, "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("label")), "labelled")
    shares = others.groupBy("bucket", "label").agg((-F.count("id")).alias("n"))
    split = (
        shares.groupBy("bucket")
        .agg(F.min(F.struct("n", "label"))["label"].alias("home"), F.count("label").alias("labels"))
        .where("labels > 1")
        .select("bucket", "home")
    )
    open_members = staged(others.join(split, "bucket").select("home", "id", "label").distinct(), "open-members")
    fine = staged(fine_sketches(docs, open_members.select("id").distinct(), size), "fine-sketches")
    missing = pairs_across(open_members, fine, percent)
    late = staged(confirmed(missing, docs, size, percent), "late-links")
    final = linked_components(links.unionByName(late))

    components = staged(
        sets.select("set_key", "id")
        .join(final, F.col("id") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "id").alias("_component")),
        "set-components",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return sketches.join(components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns.

    Rows that repeat a kept id and its text all stay.
    """
    found = near_duplicates(docs, size, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(staged(found, "copies"), F.col("doc_id") == F.col("_copy"), "left_anti")
