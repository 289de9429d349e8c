"""Compact codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers first, so distances are exact and every run gives the same codes.
Codebooks are trained over all vectors: Spark sums the parts that each entry attracts, and only these sums,
one row per component of an entry, reach the driver.

The nearest entry is found by slicing. In each dimension the entries are sorted, and a prefix mask says which
of them lie below a place in that order. The distance to one nearby entry gives a radius, the radius a
range per dimension, and a range is two prefix masks apart. Entries in all ranges are those that can be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged

SCALE = 4096


class NearestEntry:
    """Looks up the nearest of at most 64 entries (squared distance; the first of equally near ones)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = entries.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.below = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.below[1:])
        self.widest = int(np.ptp(entries, axis=0).argmax()) if len(entries) else 0
        self.by_widest = order[:, self.widest]

    def distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """One mask per point: the entries at most ``radius`` away in every dimension."""
        found = np.full(len(points), np.iinfo(np.uint64).max)
        for d in range(points.shape[1]):
            start = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            end = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            found &= self.below[end, d] ^ self.below[start, d]
        return found

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each point."""
        place = np.searchsorted(self.sorted[:, self.widest], points[:, self.widest])
        nearby = self.by_widest[np.minimum(place, len(self.entries) - 1)]
        radius = np.sqrt(self.distances(points, nearby).astype(np.float64)).astype(np.int64) + 1
        masks = self.candidates(points, radius)
        best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            reached = self.distances(points[rows], entry)
            closer = reached < distance[rows]
            best[rows[closer]], distance[rows[closer]] = entry, reached[closer]
        return best, distance


def whole_vectors(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """(vec_id, label, v) of the usable vectors with components floor(4096 * x), and the number of components.

    That number is taken from the vector with the smallest vec_id.
    """
    usable = vectors.where("embedding is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    # Within this limit all squared distances of a vector add up to less than 2**63.
    limit = isqrt(2**62 // width) // 2
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = usable.where(F.size("embedding") == width).where(
        F.forall("embedding", lambda x: F.abs(x.cast("double") * SCALE) < limit)
    )
    return staged(kept.select("vec_id", "label", scaled.alias("v")), "whole-vectors"), width


def _parts(column: pd.Series, parts: int) -> np.ndarray:
    """The vectors of a batch as an array (part, vector, component)."""
    return np.stack(column.to_numpy()).astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [NearestEntry(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch.v, parts) if len(batch) else []):
                nearest, _ = search[part](points)
                np.add.at(sums[part], nearest, points)
                counts[part] += np.bincount(nearest, minlength=entries)[:, None]
        part, entry, place = np.nonzero(counts)
        yield pd.DataFrame(
            {"part": part, "entry": entry, "place": place, "total": sums[counts > 0], "n": counts[counts > 0]}
        )

    totals = whole.select("v").mapInPandas(run, "part int, entry int, place int, total long, n long")
    moved = books.copy()
    for r in totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.part, r.entry, r.place] = r.total // r.n
    return moved


def compressed_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding, label): vec_id, code, error, label_error and
    codebooks_sha256.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance between the vector and what its
    code stands for, in units of 1/4096, and ``label_error`` adds it up over equal labels (NULL is a label).
    ``codebooks_sha256`` tells codebooks apart: codes of different codebooks can't be compared.

    The codebook of a part starts as that part of the ``entries`` (at most 64) vectors with the smallest ids, of all
    if there are fewer. An entry that attracts nothing stays. Left out are vectors that are NULL or empty, hold NULL or
    non-finite components, have another length than the first one, or components so large that squared
    distances don't fit 64 bits (beyond about 32,000 for 64 components). Repeated rows are coded each; an empty
    table gives an empty result.
    """
    whole, width = whole_vectors(vectors.select("vec_id", "embedding", "label"), parts)
    firsts = whole.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.array([r.v for r in firsts], np.int64).reshape(len(firsts), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if firsts else 0):
        books = improved(whole, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [NearestEntry(book) for book in books]
        for batch in batches:
            if not len(batch):
                continue
            found = [search[part](points) for part, points in enumerate(_parts(batch.v, parts))]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame(
                {
                    "vec_id": batch.vec_id.array,
                    "label": batch.label.array,
                    "code": [row.tobytes().hex() for row in codes],
                    "error": sum(distance for _, distance in found),
                }
            )

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    coded = whole.mapInPandas(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    coded = staged(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
