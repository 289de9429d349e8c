"""A toxicity score for texts: sparse logistic regression over hashed word patterns.

Features are the presence of words, word stems, word pairs and skip-grams (two words one or two places
apart), hashed to a fixed range. FTRL-proximal learns a rate per coordinate and keeps a coordinate at
zero until the evidence exceeds the L1 penalty, so a few thousand weights remain, which every task
can hold. Features are computed and texts scored on all executors; only the fit is one task, over
a sample of labelled documents with a fixed upper size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged
from pagewise.llm.words import joined, word_hashes

WORD = re.compile(r"\w+")
STEMS = (4, 5)
SKIPS = (1, 2, 3)
BITS = 20


def features(text: str | None) -> np.ndarray:
    """The hashed features present in a text, each once."""
    words = WORD.findall((text or "").lower())
    plain = word_hashes([w.encode("utf-8", "replace") for w in words])
    parts = [plain]
    for size in STEMS:
        stems = word_hashes([w[:size].encode("utf-8", "replace") for w in words if len(w) > size])
        parts.append(joined(stems, np.full(len(stems), size, np.uint64)))
    for gap in SKIPS:
        first, second = plain[:-gap], plain[gap:]
        parts.append(joined(first, second, np.full(len(first), gap, np.uint64)))
    return np.unique((np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def ftrl(
    rows: list[np.ndarray], labels: list[int], rate: float = 0.3, l1: float = 5.0, epochs: int = 8
) -> tuple[np.ndarray, float]:
    """Weights for all coordinates and the intercept, which has no penalty."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z, bias_n = 0.0, 0.0

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) * rate / (1 + np.sqrt(ns)))

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w, bias = weights(z[at], n[at]), -bias_z * rate / (1 + bias_n**0.5)
            error = sigmoid(w.sum() + bias) - label
            squared = error * error
            z[at] += error - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * w
            n[at] += squared
            bias_z += error - ((bias_n + squared) ** 0.5 - bias_n**0.5) / rate * bias
            bias_n += squared
    return weights(z, n), -bias_z * rate / (1 + bias_n**0.5)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """(feature, weight) from labelled documents; feature -1 is the intercept.

    ``labels`` has doc_id and toxic (0 or 1); NULLs are ignored, and of several labels of one id the
    highest counts. The fit uses at most ``max_rows`` ids, those with the smallest hashes.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The sample has a fixed upper size, so it can be broadcast.
    texts = docs.select("doc_id", F.col("text").alias("text")).join(F.broadcast(staged(sample, "labels")), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "toxic": b.toxic, "features": [features(t) for t in b.text]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, toxic = [], []
        for b in batches:
            rows.extend(b.features)
            toxic.extend(b.toxic)
        if rows:
            w, bias = ftrl(rows, toxic)
            used = np.flatnonzero(w)
            yield pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(w[used], bias)})

    extracted = texts.mapInPandas(extract, "doc_id long, toxic int, features array<int>")
    ordered = staged(extracted, "toxicity-features").orderBy(F.xxhash64("doc_id"), "doc_id").coalesce(1)
    return staged(ordered.mapInPandas(learn, "feature int, weight double"), "toxicity-weights")


def toxicity_score(text: Column, weights: DataFrame) -> Column:
    """A score from 0 to 1 for a text column; higher is likelier toxic.

    Empty and NULL texts get the intercept's score, and without any weights every score is 0.
    """
    table = weights.orderBy("feature").toPandas()  # at most 2**BITS + 1 rows
    shared = weights.sparkSession.sparkContext.broadcast((table.feature.to_numpy(), table.weight.to_numpy()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, weight = shared.value
        dense = np.zeros(1 << BITS)
        dense[at[1:]] = weight[1:]
        for texts in batches:
            yield pd.Series([sigmoid(dense[features(t)].sum() + weight[0]) if len(at) else 0.0 for t in texts])

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all ids whose labels are kept from the fit, to measure it."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` on)."""
    weights = fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("text").alias("text"))
    scored = scored.select("doc_id", "held_out", toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    weights = fit_toxicity(docs, labels.where(~held_out()))
    return docs.where(toxicity_score(F.col("text"), weights) < threshold)
