"""Finds and removes passages that already stand in an earlier document, byte by byte.

Prefix doubling on sampled positions. The rank of a byte string is a hash put together from the ranks of two
shorter ones at an offset, so it can reach further and further. Every string of the wanted length holds one anchor, the place with the
smallest rank of ``ANCHOR`` bytes, and neighbouring strings mostly share it. Only these runs of strings are sorted:

1. by the rank of the anchor, then by that of the whole run. Most ranks are unique and drop out, and a run that
   an earlier document has as a whole is settled;
2. runs whose anchor also stands in other surroundings are taken apart, and their strings are sorted by rank.

So copies cost one row per run, not one per byte. What repeats inside one task's batch is settled before the sort, so a
passage that very many documents share reaches the sort about once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged
from pagewise.llm.words import mixed

ANCHOR = 24
#: Bytes that are ranked at a time; longer texts are cut into overlapping pieces.
PIECE_BYTES = 1 << 17
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: ``place`` holds the first byte, the length and whether the row is known to repeat. Bytes that differ from row to row stand
#: side by side, from the upper end of ``rank`` to the lower end of ``place``, so the rest compresses well in the shuffle.
_ROWS = "rank long, run long, place long, doc long"
#: Bits of an anchor's rank that are sent. Equal ones of different anchors only cost a closer look.
ANCHOR_BITS = 48


def packed_place(at: np.ndarray, size: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One number: from its lower end ``known``, 7 bits of ``size``, ``at``, and the rest of ``size``."""
    at, size = at.astype(np.int64), size.astype(np.int64)
    return (size >> 7) << 40 | at << 8 | (size & 127) << 1 | known


def unpacked_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``at``, ``size`` and ``known`` of packed places."""
    return place >> 8 & 0xFFFFFFFF, (place >> 40 & 0xFFFFFF) << 7 | place >> 1 & 127, place & 1 == 1


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = first * _SPREAD
    value += second
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(29)
    return value


class Ranks:
    """Ranks of the strings that start at the bytes of ``data`` and have at least 16 bytes."""

    def __init__(self, data: bytes):
        # Eight bytes from each position on, read as one number.
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.sixteen = _pair(eight[:-8], eight[8:])

    def __call__(self, at: np.ndarray, reach: int) -> np.ndarray:
        """The ranks of ``reach`` bytes from the positions ``at``, from the ranks of two halves that may overlap."""
        if reach == 16:
            return self.sixteen[at]
        half = 1 << (reach - 1).bit_length() - 1
        return _pair(self(at, half), self(at + (reach - half), half))

    def everywhere(self, reach: int) -> np.ndarray:
        """The ranks of ``reach`` bytes, from 17 to 32, from every position."""
        return _pair(self.sixteen[: len(self.sixteen) - reach + 16], self.sixteen[reach - 16 :])


class Pieces:
    """Parts of documents side by side: their bytes, and the documents and places they come from."""

    def __init__(self, pieces: list[tuple[int, int, bytes]], length: int):
        self.length = length
        data = b"".join(text for _, _, text in pieces)
        sizes = np.array([len(text) for _, _, text in pieces])
        self.piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        self.doc = np.array([doc for doc, _, _ in pieces], np.int64)
        self.shift = np.array([at for _, at, _ in pieces], np.int64) - (np.cumsum(sizes) - sizes)
        self.ranks = Ranks(data)
        #: For each position: does a string of the wanted length start here and end in the same piece?
        self.inside = self.piece[: 1 - length] == self.piece[length - 1 :]

    def rows(self, rank: np.ndarray, run: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
        """Rows for the runs of strings that start at ``first`` to ``last``."""
        piece = self.piece[first]
        return pd.DataFrame(
            {
                "rank": rank.view(np.int64),
                "run": run.view(np.int64),
                "doc": self.doc[piece],
                "at": (first + self.shift[piece]).astype(np.int32),
                "size": (last - first + self.length).astype(np.int32),
            }
        )

    def strings(self) -> pd.DataFrame:
        """Every string by itself."""
        at = np.flatnonzero(self.inside)
        return self.rows(self.ranks(at, self.length), np.zeros(len(at), np.uint64), at, at)

    def runs(self) -> pd.DataFrame:
        """Neighbouring strings with the same anchor as one row."""
        anchors = self.ranks.everywhere(ANCHOR)
        place_bits = np.uint64((1 << len(anchors).bit_length()) - 1)
        # The smallest rank of a stretch together with its place, the first of equal ones.
        smallest = (anchors & ~place_bits) | np.arange(len(anchors), dtype=np.uint64)
        stretch, width = 1, self.length - ANCHOR + 1
        while stretch < width:
            step = min(stretch, width - stretch)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            stretch += step
        anchor = (smallest & place_bits).astype(np.int64)
        same = np.zeros(len(anchor) + 1, bool)  # does a string continue the run of the one before it?
        same[1:-1] = (anchor[1:] == anchor[:-1]) & self.inside[1:] & self.inside[:-1]
        first, last = np.flatnonzero(self.inside & ~same[:-1]), np.flatnonzero(self.inside & ~same[1:])
        at = anchor[first]
        shape = mixed(((last - first) * self.length + at - first).astype(np.uint64))
        # The first and the last string overlap, so together they cover the run.
        run = _pair(_pair(self.ranks(first, self.length), self.ranks(last, self.length)), shape)
        return self.rows(anchors[at] << np.uint64(64 - ANCHOR_BITS), run, first, last)


def _in_pieces(texts: Iterator[tuple[int, int, bytes]], length: int) -> Iterator[Pieces]:
    """The texts (doc, at, bytes) in groups of about ``PIECE_BYTES``; every string lies in exactly one piece."""
    group, held = [], 0
    for doc, at, text in texts:
        for start in range(0, len(text) - length + 1, PIECE_BYTES):
            part = text[start : start + PIECE_BYTES + length - 1]
            group.append((doc, at + start, part))
            held += len(part)
            if held >= PIECE_BYTES:
                yield Pieces(group, length)
                group, held = [], 0
    if group:
        yield Pieces(group, length)


def _settled_first(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a batch, with those known to repeat joined to longer stretches and dealt anywhere."""
    doc, at, size = (rows[c].to_numpy() for c in ("doc", "at", "size"))
    whole = (rows["rank"] + rows["run"]).to_numpy()  # a single string has no rank as a run
    order = whole.argsort()
    starts = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0))
    known = np.empty(len(rows), bool)
    known[order] = doc[order] > np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(starts, append=len(rows)))
    k = np.flatnonzero(known)
    apart = np.ones(len(k) + 1, bool)
    gap = at[k[1:]] - at[k[:-1]]
    apart[1:-1] = (np.diff(k) > 1) | (doc[k[1:]] != doc[k[:-1]]) | (gap < 0) | (gap > size[k[:-1]])
    first, last = k[apart[:-1]], k[apart[1:]]
    stretches = rows.iloc[first].assign(size=at[last] + size[last] - at[first], known=True)
    stretches["rank"] = mixed((doc[first] * 31 + at[first]).astype(np.uint64)).view(np.int64)
    found = pd.concat([rows[~known].assign(known=False), stretches])
    place = packed_place(*(found[c].to_numpy() for c in ("at", "size")), found["known"].to_numpy(bool))
    return found.assign(place=place)[["rank", "run", "place", "doc"]]


def _sorted_repeats(rows: DataFrame) -> DataFrame:
    """(doc, at, size, open): rows that an earlier document repeats, and as open those that it may repeat in part."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first_doc = None, 0
        for b in batches:
            if not len(b):
                continue
            rank, runs, doc, place = (b[c].to_numpy() for c in ("rank", "run", "doc", "place"))
            at, size, known = unpacked_place(place)
            whole = rank + runs
            starts = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
            firsts = doc[starts]
            if whole[0] == last:
                firsts[0] = first_doc
            last, first_doc = whole[-1], firsts[-1]
            repeated = (doc > np.repeat(firsts, np.diff(starts, append=len(b)))) | known

            starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
            several = np.minimum.reduceat(runs, starts) != np.maximum.reduceat(runs, starts)
            several &= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            several[[0, -1]] = True  # these may go on in another batch
            unsettled = np.repeat(several, np.diff(starts, append=len(b))) & ~repeated
            found = repeated | unsettled
            yield pd.DataFrame({"doc": doc[found], "at": at[found], "size": size[found], "open": unsettled[found]})

    ordered = rows.repartition("rank").sortWithinPartitions("rank", "run", "doc")
    return ordered.mapInPandas(run, "doc long, at int, size int, open boolean")


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """(doc_id, text, at, size) with all places of a document as two arrays."""
    lists = places.groupBy("doc").agg(F.collect_list("at").alias("at"), F.collect_list("size").alias("size"))
    return docs.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("doc"), how).drop("doc")


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """(doc, at, size): stretches of bytes covered by strings of ``length`` bytes that a smaller doc_id has too.

    Stretches of a document can overlap. ``docs`` has distinct doc_ids.
    """

    def in_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = ((doc, 0, text.encode("utf-8", "replace")) for doc, text in zip(b.doc_id, b.text))
            if rows := [pieces.runs() for pieces in _in_pieces(texts, length)]:
                yield _settled_first(pd.concat(rows, ignore_index=True))

    def in_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = (
                (doc, start, text[start : start + size])
                for doc, text, at, sizes in zip(b.doc_id, (t.encode("utf-8", "replace") for t in b.text), b["at"], b["size"])
                for start, size in zip(at.tolist(), sizes.tolist())
            )
            if rows := [pieces.strings() for pieces in _in_pieces(texts, length)]:
                yield _settled_first(pd.concat(rows, ignore_index=True))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.octet_length("text") >= length)
    runs = staged(_sorted_repeats(texts.mapInPandas(in_runs, _ROWS)), "repeated-runs")
    strings = _with_places(texts, runs.where("open"), "inner").mapInPandas(in_strings, _ROWS)
    # Written before they meet the texts again, so that the shuffles behind them can be freed.
    found = staged(_sorted_repeats(strings).where("not open").drop("open"), "repeated-strings")
    return runs.where("not open").drop("open").unionByName(found)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, starts, ends and kept.

    A byte is removed if it lies in a string of ``length`` UTF-8 bytes (at least 24) that also starts in a document with a
    smaller doc_id. Both are judged on the whole input, so a passage stays in the first document that has it.
    ``starts`` and ``ends`` are the removed stretches in order, and ``kept`` holds the remaining bytes; a cut may
    go through a character.

    A NULL text counts as empty. Rows with a NULL doc_id, or one that stands on several rows, have no place in the order:
    nothing is removed from them or because of them.
    """
    if length < ANCHOR:
        raise ValueError(f"repeated strings must have at least {ANCHOR} bytes")
    repeated_ids = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    ordered = docs.select("doc_id", "text").where("doc_id is not null").join(repeated_ids, "doc_id", "left_anti")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, at, size in zip(b.text, b["at"], b["size"]):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if at is not None:
                    np.add.at(depth, at, 1)
                    np.subtract.at(depth, at + size, 1)
                gone = np.cumsum(depth) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                rows.append((len(data), edges[::2], edges[1::2], data[~gone[:-1]].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "starts", "ends", "kept"]).assign(doc_id=b.doc_id.array)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, starts array<int>, ends array<int>, kept binary"
    return _with_places(docs, repeated_places(ordered, length), "left").mapInPandas(cut, schema)


def repeats_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """``without_repeats`` in figures: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the kept bytes."""
    return without_repeats(docs, length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
