"""Quality rules: documents whose make-up is far from that of ordinary text in any known language.

A document's characters are counted by class and its words by a short list of the commonest words of
each language. Every language has a reference for both, the sum over all documents that use its common
words most. A document is kept if its Jensen-Shannon distances to the nearest language stay below
their limits. Short documents have unreliable histograms, so distances are judged only from a minimum
number of words on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged

#: The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with by be this at from or an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más".split(),
}
VOCABULARY = {w: i for i, w in enumerate(sorted({w for ws in COMMON_WORDS.values() for w in ws}))}
LANGUAGES = list(COMMON_WORDS)

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
#: Character classes: lower, upper, digit, white space, sentence marks, symbols, other ASCII, beyond ASCII.
N_CLASSES = 8
_CLASS = np.full(256, 6, np.uint8)
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("0") : ord("9") + 1] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]], _CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)], _CLASS[SYMBOLS] = 3, 4, 5
_CLASS[0x80:0xC0], _CLASS[0xC0:] = 255, 7  # bytes that continue a character count as nothing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
HISTOGRAMS = "classes array<long>, common array<long>"


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that occurs more than once in the text."""
    if len(words) < 4:
        return 0
    seen: dict[str, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, at, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[at] > 1)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[again + shift] = True
    return int(covered.sum())


def measures(text: str | None) -> tuple:
    """The counts of ``MEASURES`` and ``HISTOGRAMS`` for one text; NULL counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    classes = np.bincount(_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=N_CLASSES)
    common = np.zeros(len(VOCABULARY) + 1, np.int64)
    for w in words:
        common[VOCABULARY.get(w.strip(".,;:!?'\"()").lower(), -1)] += 1
    return (
        len(words),
        sum(map(len, words)),
        int(classes[5]),
        len(lines) - len(set(lines)),
        repeated_words(words),
        classes[:N_CLASSES],
        common,
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and histograms of each text."""
    columns = [c.split()[0] for c in f"{MEASURES}, {HISTOGRAMS}".split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = pd.DataFrame([measures(t) for t in b.text], columns=columns)
            out.insert(0, "doc_id", b.doc_id.array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {MEASURES}, {HISTOGRAMS}")


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between distributions along the last axis."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.sum(np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, middle, 1)), 0), axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def language_references(measured: DataFrame) -> DataFrame:
    """(language, classes, common): summed histograms, one row per language found in the corpus.

    A document counts towards the language whose common words it uses most.
    """
    hits = [
        F.struct(sum(F.col("common")[VOCABULARY[w]] for w in words).alias("n"), F.lit(lang).alias("language"))
        for lang, words in COMMON_WORDS.items()
    ]
    best = measured.withColumn("_best", F.greatest(*hits)).where("_best.n > 0")
    sums = [F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(N_CLASSES)]
    sums += [F.sum(F.col("common")[i]).alias(f"w{i}") for i in range(len(VOCABULARY) + 1)]
    return (
        best.groupBy(F.col("_best.language").alias("language"))
        .agg(*sums)
        .select(
            "language",
            F.array(*[f"c{i}" for i in range(N_CLASSES)]).alias("classes"),
            F.array(*[f"w{i}" for i in range(len(VOCABULARY) + 1)]).alias("common"),
        )
    )


def judge_quality(
    docs: DataFrame,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.32,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """One row per document: its counts, base_failed, both distances, the nearest language and kept.

    base_failed is true below ``min_words`` words or where more than ``max_repeated`` of them lie in
    repeated three-word windows. NULL texts count as empty, and so fail. Distances are NULL where the
    corpus has no reference.
    """
    measured = staged(measure_documents(docs), "text-measures")
    references = language_references(measured).toPandas()  # at most one row per language
    names = references.language.to_numpy()
    if len(names):
        classes = _shares(np.stack(references.classes.to_numpy()).astype(float))
        common = _shares(np.stack(references.common.to_numpy()).astype(float))

    @F.pandas_udf("class_distance double, word_distance double, language string")
    def distances(own_classes: pd.Series, own_common: pd.Series) -> pd.DataFrame:
        if not len(names) or not len(own_classes):
            empty = [None] * len(own_classes)
            return pd.DataFrame({"class_distance": empty, "word_distance": empty, "language": empty})
        by_class = js_distance(_shares(np.stack(own_classes.to_numpy()).astype(float))[:, None], classes)
        by_word = js_distance(_shares(np.stack(own_common.to_numpy()).astype(float))[:, None], common)
        nearest, rows = np.argmin(by_class + by_word, axis=1), np.arange(len(by_class))
        return pd.DataFrame(
            {
                "class_distance": by_class[rows, nearest],
                "word_distance": by_word[rows, nearest],
                "language": names[nearest],
            }
        )

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeated)
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return (
        measured.withColumn("_far", distances("classes", "common"))
        .select(
            "doc_id",
            *[c.split()[0] for c in MEASURES.split(", ")],
            failed.alias("base_failed"),
            "_far.class_distance",
            "_far.word_distance",
            "_far.language",
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
    )
