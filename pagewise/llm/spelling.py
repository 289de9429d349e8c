"""Groups spelling variants: words of a corpus that differ by one character from a far more frequent word.

Near words are found with an index searched from both ends. If two words differ by one inserted, deleted or
replaced character, one half of either word stands unchanged in the other. So each word is looked up twice: its
first half must match and the rest may hold one error, then the same for the reversed words.

The vocabulary, each word once forwards and once reversed, is sorted and cut into blocks of bounded size. A task
indexes one block, and a word is sent to those blocks only that can hold words beginning with its exact half.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import staged

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a block of the index (each word is in two blocks).
BLOCK_WORDS = 32_768
#: First characters of an indexed word: they keep words and reversed words apart.
FORWARDS, REVERSED = "<", ">"
_LAST = "\U0010ffff"


def letter_runs(text: str | Column, least: int = 1) -> Column:
    """The runs of at least ``least`` letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"([{LETTERS}]{{{least},}})"), 1)


def _codes(words: list[str]) -> np.ndarray:
    """The characters of all words in a row, as numbers from 1."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1


class WordIndex:
    """A suffix-rank index of distinct sorted words, searched from their first character on.

    Every word is stored backwards with an end mark (0). A prefix of words is then an interval in the order of
    all suffixes, and one more character leads to another interval. Inside an interval, words keep
    their order, so equal next characters are neighbours.
    """

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes)
        text = np.zeros(ends[-1], np.int64)
        of_word = np.repeat(np.arange(len(words)), sizes)
        mark = (ends - 1)[of_word]
        place = np.arange(len(text))
        stored = place < mark
        text[stored] = _codes([w[::-1] for w in words])

        rank, reach = text, 1
        while reach < sizes.max():
            pair = rank * (rank.max() + 1) + rank[np.minimum(place + reach, mark)]
            rank, reach = np.unique(pair, return_inverse=True)[1], 2 * reach
        order = np.argsort(rank, kind="stable")

        is_start = np.zeros(len(text), bool)
        is_start[ends - sizes] = True
        self.following = np.where(is_start, 0, text[place - 1])[order]
        self.word = of_word[order]
        self.size = len(text)
        self.words = len(words)
        self.steps = np.sort(self.following * self.size + place)
        changes = np.append(np.flatnonzero(self.following[1:] != self.following[:-1]) + 1, self.size)
        self.same_until = changes[np.searchsorted(changes, place, "right")]

    def follow(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character."""
        return np.searchsorted(self.steps, code * self.size + low), np.searchsorted(self.steps, code * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(index of the interval, character, low, high) for every character that follows in each interval."""
        found, at = [], np.arange(len(low))
        while len(at):
            end = np.minimum(self.same_until[low], high)
            found.append((at, self.following[low], low, end))
            more = end < high
            at, low, high = at[more], end[more], high[more]
        at, code, low, end = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4
        inner = code > 0
        at, code, low, end = at[inner], code[inner], low[inner], end[inner]
        return at, code, *self.follow(low, end, code)

    def one_error(self, queries: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for words that differ from a query by one character after the first ``exact`` ones.

        ``queries`` has one row of character numbers per query; all have the same length.
        """
        query, length = np.arange(len(queries)), queries.shape[1]
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.words)
        done = skipped = (np.empty(0, np.int64),) * 3  # intervals with their error behind them
        for at in range(length + 1):
            if at >= exact:
                branch, code, start, end = self.branches(low, high)
                owner = query[branch]
                inserted = (owner, start, end)
                done = tuple(map(np.concatenate, zip(done, skipped, inserted)))
                if at < length:
                    other = code != queries[owner, at]
                    replaced = (owner[other], start[other], end[other])
                    skipped = tuple(map(np.concatenate, zip((query, low, high), replaced)))
            if at < length:
                low, high = self.follow(low, high, queries[query, at])
                query, low, high = (x[low < high] for x in (query, low, high))
                owner, start, end = done
                start, end = self.follow(start, end, queries[owner, at])
                done = tuple(x[start < end] for x in (owner, start, end))
        owner, start, _ = done
        whole = self.following[start] == 0
        pairs = np.unique(owner[whole] * self.words + self.word[start[whole]])
        return pairs // self.words, pairs % self.words


def _exact(key: str) -> int:
    """How many first characters of an indexed word must match: its mark and one half."""
    half = (len(key) - 1) // 2
    return 1 + (half if key[0] == FORWARDS else len(key) - 1 - half)


def _plain(key: str) -> str:
    return key[1:] if key[0] == FORWARDS else key[:0:-1]


def _near_in_block(index: WordIndex, keys: list[str], counts: np.ndarray, queries: list[str]) -> pd.DataFrame:
    """For each query with near words among ``keys``: their number, and the most frequent one."""
    shapes: dict[tuple[int, int], list[str]] = {}
    for q in queries:
        shapes.setdefault((len(q), _exact(q)), []).append(q)
    rows = []
    for (length, exact), group in shapes.items():
        found: dict[str, list[tuple[int, str]]] = {}
        for q, w in zip(*index.one_error(_codes(group).reshape(-1, length), exact)):
            query, key = group[q], keys[w]
            # What also matches in its other half was found forwards.
            if query[0] == FORWARDS or not key.endswith(query[exact:]):
                found.setdefault(query, []).append((-counts[w], _plain(key)))
        rows += [(_plain(query), len(near), *min(near)) for query, near in found.items()]
    return pd.DataFrame(rows, columns=["word", "near", "minus_n", "form"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for words of ``vocabulary`` (distinct word, n) that have near words in it.

    ``form`` is the most frequent near word, the first in code-point order of equally frequent ones.
    """
    blocks = -(-2 * vocabulary.count() // BLOCK_WORDS) or 1
    both = vocabulary.select(
        F.explode(F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(REVERSED), F.reverse("word")))).alias("key"), "n"
    )
    cut = both.repartitionByRange(blocks, "key").select(F.spark_partition_id().alias("block"), "key", "n")
    indexed = staged(cut, "word-blocks")
    # One row per block: its first and last word.
    bounds = indexed.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("low").collect()
    lows, highs, ids = [b.low for b in bounds], [b.high for b in bounds], [b.block for b in bounds]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch.key:
                half = key[: _exact(key)]
                rows += [(b, True, key, 0) for b in ids[bisect_left(highs, half) : bisect_right(lows, half + _LAST)]]
            yield pd.DataFrame(rows, columns=["block", "asks", "key", "n"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, words, counts, index = None, [], [], None
        for batch in batches:
            for (at, asks), rows in batch.groupby(["block", "asks"]):
                if at != block:
                    block, words, counts, index = at, [], [], None
                if not asks:
                    words += rows.key.tolist()
                    counts += rows.n.tolist()
                    continue
                index = index or WordIndex(words)
                yield _near_in_block(index, words, counts, rows.key.tolist())

    schema = "block int, asks boolean, key string, n long"
    queries = indexed.select("key").mapInPandas(send, schema)
    found = (
        indexed.select("block", F.lit(False).alias("asks"), "key", "n")
        .unionByName(queries)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "asks", "key")
        .mapInPandas(search, "word string, near long, minus_n long, form string")
    )
    best = F.min(F.struct("minus_n", "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end, for each word of ``forms`` (word, form).

    Each round doubles the steps taken. Forms grow more frequent with each step, so there are few.
    """
    ends = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        later = ends.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = staged(ends.join(later, "root", "left"), "later-forms")
        if moved.where("later is not null").isEmpty():
            return ends
        ends = moved.select("word", F.coalesce("later", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (word, one row per occurrence) that is long and frequent enough.

    Two words are near if they differ by one inserted, deleted or replaced code point. ``form`` is a word's most
    frequent near word (of equally frequent ones the first in code-point order) if that is at least ``ratio`` times as
    frequent, else NULL; ``root`` is where following forms ends, the word itself if it has none. ``n``, ``n_near``
    and ``form_n`` count occurrences, near words and the form's occurrences.

    NULL is no word. Without words the result is empty.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = staged(counted.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).withColumnRenamed("word", "_word")
    accepted = F.col("form_n") >= ratio * F.col("n")
    joined = vocabulary.join(near, F.col("word") == F.col("_word"), "left").select(
        "word",
        F.when(accepted, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("form_n")).alias("form_n"),
    )
    found = staged(joined, "near-words")
    roots = last_forms(found.where("form is not null")).withColumnRenamed("word", "_word")
    return found.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def corpus_spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``spelling_variants`` of the letter runs in all texts of ``docs`` (a NULL text has none)."""
    words = docs.select(F.explode(letter_runs("text", least_length)).alias("word"))
    return spelling_variants(words, least_length, least_count, ratio)
