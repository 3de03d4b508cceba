"""Spelling variants of the words in a corpus, found through an index of variable-length grams.

Grams start with two letters and grow while they are frequent, so that every
list in the index stays short. One edit changes only the grams that cover it,
so of two grams of a word that do not overlap, one is left alone: it is enough
to merge the lists of these two. Grams are kept as 64-bit hashes; pairs that
share a list are verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trainbook.llm.common import written

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST, LONGEST = 2, 7


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters in `docs` (text), with A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


class Grams(NamedTuple):
    """Grams as hashes, in ascending order, with their counts."""
    gram: np.ndarray
    count: np.ndarray

    def count_of(self, gram: np.ndarray) -> np.ndarray:
        """The count of each gram, 0 for those that are not listed."""
        if not len(self.gram):
            return np.zeros(gram.shape, np.int64)
        at = np.minimum(np.searchsorted(self.gram, gram), len(self.gram) - 1)
        return np.where(self.gram[at] == gram, self.count[at], 0)


def _mixed(*parts) -> np.ndarray:
    """A 64-bit hash of each row of numbers."""
    h = np.uint64(0)
    for part in parts:
        h = (h ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h = h ^ (h >> np.uint64(29))
    return h.astype(np.int64)


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, letters) for words of equal length; letters as code points between two marks."""
    lengths = words.map(len).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        text = "".join(f"^{w}$" for w in words.iloc[rows]).encode("utf-32-le")
        yield int(length), rows, np.frombuffer(text, np.uint32).reshape(len(rows), -1)


def _growing(letters: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each gram size from the shortest, the gram at every position that has room for it."""
    gram = _mixed(letters)
    for size in range(2, min(longest, letters.shape[1]) + 1):
        gram = _mixed(gram[:, :-1], letters[:, size - 1:])
        yield gram


def frequent_grams(words: DataFrame, share: float = 1e-4) -> Grams:
    """Grams at more than `share` of all letter positions.

    At most 1 / `share` grams of each size can be that frequent, whatever the
    number of words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [gram.ravel() for _, _, letters in _by_length(batch["word"]) for gram in _growing(letters, LONGEST)]
            gram, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": n})

    positions = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = (words.select("word").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") > share * positions).orderBy("gram").toPandas())
    return Grams(found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.int64))


def decompose(letters: np.ndarray, frequent: Grams, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams of words of equal length and their sizes: one starts at every position and grows while it is frequent."""
    sizes = _growing(letters, longest)
    gram = next(sizes).copy()
    size = np.full(gram.shape, SHORTEST)
    for reached, longer in enumerate(sizes, SHORTEST):
        room = longer.shape[1]
        grows = (size[:, :room] == reached) & (frequent.count_of(gram[:, :room]) > 0)
        gram[:, :room][grows] = longer[grows]
        size[:, :room][grows] += 1
    return gram, size


def two_apart(gram: np.ndarray, size: np.ndarray, frequent: Grams) -> np.ndarray:
    """For each word, the positions of the two rarest grams that do not overlap."""
    n, width = gram.shape
    cost = frequent.count_of(gram)
    best = np.full((n, width + SHORTEST + 1), np.iinfo(np.int64).max // 2)
    where = np.zeros(best.shape, int)
    for at in range(width - 1, -1, -1):
        own = cost[:, at] < best[:, at + 1]
        best[:, at] = np.where(own, cost[:, at], best[:, at + 1])
        where[:, at] = np.where(own, at, where[:, at + 1])
    after = np.arange(width) + size
    first = (cost + np.take_along_axis(best, after, 1)).argmin(1)
    return np.stack([first, where[np.arange(n), after[np.arange(n), first]]], 1)


def near_pairs(words: DataFrame, frequent: Grams) -> DataFrame:
    """Pairs (a, b) of `words` (word, n) that differ by one inserted, deleted or replaced letter, each pair once.

    `b` is the longer word or, if both are equally long, the later one. Grams
    that an edit leaves alone keep their distance from the start or from the
    end. So the lists are kept apart by the gram's position and by the length
    of the shorter word. Grams reach at most over half of that length, so
    that every word has two that do not overlap.
    """
    half = lambda length: min(LONGEST, (length + 3) // 2)

    def lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows, letters in _by_length(batch["word"]):
                gram, size = decompose(letters, frequent, half(length))
                at = two_apart(gram, size, frequent)
                key = _mixed(np.take_along_axis(gram, at, 1), at, np.full(at.shape, length))
                yield batch.iloc[np.repeat(rows, 2)].assign(key=key.ravel())

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows, letters in _by_length(batch["word"]):
                equal, _ = decompose(letters, frequent, half(length))
                longer, _ = decompose(letters, frequent, half(length - 1))
                at = np.broadcast_to(np.arange(equal.shape[1]), equal.shape)
                shorter = np.full(at.shape, length - 1)
                key = np.concatenate([_mixed(equal, at, np.full(at.shape, length)), _mixed(longer, at, shorter),
                                      _mixed(longer[:, 1:], at[:, :-1], shorter[:, 1:])], 1)
                yield batch.iloc[np.repeat(rows, key.shape[1])].assign(key=key.ravel())

    schema = "word string, n long, key long"
    a = words.mapInPandas(lookups, schema).select(F.col("word").alias("a"), F.col("n").alias("a_n"), "key")
    b = words.mapInPandas(lists, schema).select(F.col("word").alias("b"), F.col("n").alias("b_n"), "key")
    ordered = (F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))
    # The lists have some thirty rows per word, but Spark takes them to be as small as `words`, and would send them to every task.
    return a.join(b.hint("merge"), "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following `forms` (word, form) ends. Each round doubles the steps taken."""
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        seen = Observation()
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = written(now.join(onward, "root", "left").observe(seen, F.count("next").alias("moved"))
                      .select("word", F.coalesce("next", "root").alias("root")), "roots")
        if not seen.get["moved"]:
            return now


def group_variants(docs: DataFrame, min_ratio: int = 2, **options) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per frequent word of `docs` (text).

    Two words are near if one edit turns one into the other. A word's `form`
    is its most frequent near word (ties: the smallest), if that occurs at
    least `min_ratio` times as often, else null; `root` is where forms lead,
    the word itself if it has none. `n` counts occurrences, `n_near` near
    words, and `form_n` the form's occurrences. `options` go to
    `word_counts`. Null and empty texts have no words, repeated rows count
    each time, and other columns are ignored.
    """
    words = written(word_counts(docs, **options), "words")
    pairs = written(near_pairs(words, frequent_grams(words)), "pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= min_ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
