"""Phrases whose words occur together more often than chance, mined from an FM-index per shard.

A shard is a block of text as word numbers. Its index keeps the word before
each position, in the order of the words that follow (the Burrows-Wheeler
transform). A phrase is an interval of that order. Going back along the
transform extends all intervals to the left by one word, and where the
interval of a phrase splits, its extensions to the right begin. So one pass
over the index counts all phrases of a length. Counts are summed across shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.llm.common import written

LONGEST = 5
SHARD = 1 << 18
ROWS = 1 << 16
HELD = 1 << 20
HASH_BITS = 30
BREAK = "\n"


def tokens(texts: pa.Array) -> pa.Array:
    """The words of all texts in lower case (A-Z only), with a break wherever a phrase cannot go on."""
    texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), "[.,;:!?\n-\r]+", f" {BREAK} ")
    words = pc.list_flatten(pc.split_pattern_regex(pc.binary_join_element_wise(texts, BREAK, " "), "[ \t]+"))
    return words.filter(pc.not_equal(words, ""))


def transform(numbers: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The Burrows-Wheeler transform of a text of word numbers, exact for phrases of up to `longest` words.

    Positions are sorted by as many of the words that follow as fit into one
    64-bit number, and then by twice as many, using the ranks found before.
    The text counts as a circle; it ends in a break, which no phrase crosses.
    """
    numbers = numbers.astype(np.int64)
    bits = max(1, int(numbers.max(initial=0)).bit_length())
    span = min(63 // bits, longest)
    key = numbers.copy()
    for ahead in range(1, span):
        key = key << bits | np.roll(numbers, -ahead)
    order = np.argsort(key)
    while span < longest:
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        key = rank * len(rank) + np.roll(rank, -span)
        order, span = np.argsort(key), 2 * span
    return np.roll(numbers, 1)[order]


def intervals(before: np.ndarray, keep: Callable[[np.ndarray], np.ndarray], longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to `longest`: the phrases of an index, a row of word numbers each, and their counts.

    A phrase is extended only if `keep` holds for it; those that fail are left
    out. Number 0 is the break, which no phrase holds.
    """
    back = np.argsort(before, kind="stable")
    first = before[back]
    turn = np.diff(first, prepend=-1) != 0
    row, phrases = np.zeros(len(first), np.int64), np.zeros((1, 0), np.int64)
    for _ in range(longest):
        # `row` is the phrase that follows each position's word, -1 if that was left out.
        starts = np.flatnonzero(turn | (np.diff(row, prepend=-2) != 0))
        counts = np.diff(np.append(starts, len(first)))
        alive = np.flatnonzero((first[starts] != 0) & (row[starts] >= 0))
        phrases = np.column_stack([first[starts[alive]], phrases[row[starts[alive]]]])
        kept = keep(phrases)
        alive, phrases = alive[kept], phrases[kept]
        yield phrases, counts[alive]
        label = np.full(len(starts), -1)
        label[alive] = np.arange(len(alive))
        row = np.repeat(label, counts)[back]


def index_shards(docs: DataFrame) -> DataFrame:
    """(lang, words, before) per shard of `docs` (lang, text): its different words, the break first, and its index."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("before", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This pool gives memory back once a shard is done; the default one keeps it.
        pa.set_memory_pool(pa.system_memory_pool())
        held: dict[str, list[pa.Array]] = {}

        def index(lang: str) -> pa.RecordBatch:
            coded = pa.chunked_array([pa.array([BREAK]), *held.pop(lang)]).combine_chunks().dictionary_encode()
            before = transform(coded.indices.to_numpy()).astype("<i4").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([coded.dictionary], schema.field(1).type), pa.array([before])], schema=schema)

        # A few texts at a time, so that a shard is hardly larger than it should be.
        for batch in (b.slice(at, 200) for b in batches for at in range(0, len(b), 200)):
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], lang))
                held.setdefault(lang, []).append(tokens(own))
                if sum(map(len, held[lang])) >= SHARD:
                    yield index(lang)
        for lang in list(held):
            yield index(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(build, "lang string, words array<string>, before binary")


def _by_first_word(found: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Counts (lang, first, rest, n) added up, a row per first word: its phrases' other words and their counts, as lines of text.

    Text is far smaller than arrays once compressed. The batches are small
    enough to be passed on without using much memory.
    """
    added = pa.concat_tables(found).group_by(["lang", "first", "rest"], use_threads=False).aggregate([("n", "sum")])
    added = added.set_column(added.column_names.index("n_sum"), "n", added["n_sum"].cast(pa.string()))
    rows = added.group_by(["lang", "first"], use_threads=False).aggregate([("rest", "list"), ("n", "list")])
    lines = {c: pc.binary_join(rows[f"{c}_list"], BREAK) for c in ("rest", "n")}
    return iter(pa.table({"lang": rows["lang"], "first": rows["first"], **lines}).to_batches(ROWS))


def _head(hashes: np.ndarray, phrases: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the first `size` words of each phrase, or of all if there are fewer."""
    found = np.zeros(len(phrases), np.uint64)
    for column in phrases.T[:size]:
        found = (found ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def _keep(hashes: np.ndarray, table: np.ndarray, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """Whether the first `size` words of a phrase have their bit set in `table`."""
    def keep(phrases: np.ndarray) -> np.ndarray:
        if not size:
            return np.ones(len(phrases), bool)
        bit = _head(hashes, phrases, size) >> np.uint64(62 - len(table).bit_length())
        return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return keep


def _added(found: list[tuple[np.ndarray, np.ndarray]], most: int) -> pa.RecordBatch:
    """Counts (hashes, n) added up by the first `HASH_BITS` bits of the hash, `most` at most.

    A row holds all counts whose first bits agree, so it needs only the 16
    bits in which they differ. Counts take a byte; larger ones come in pieces.
    """
    hashes, n = (np.concatenate(arrays) for arrays in zip(*found))
    numbers = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    order = np.argsort(numbers)
    starts = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    n = np.minimum(np.add.reduceat(n[order], starts), most) if len(n) else n
    pieces = -(-n // 127)
    numbers, bytes_ = np.repeat(numbers[order][starts], pieces), np.full(pieces.sum(), 127, np.int8)
    bytes_[np.cumsum(pieces) - 1] = n - 127 * (pieces - 1)
    rows = np.flatnonzero(np.diff(numbers >> 16, prepend=-1))
    ends = pa.array(np.append(rows, len(numbers)), pa.int32())
    return pa.RecordBatch.from_pydict({
        "high": pa.array(numbers[rows] >> 16, pa.int32()),
        "low": pa.ListArray.from_arrays(ends, pa.array(numbers.astype(np.uint16).view(np.int16))),
        "n": pa.ListArray.from_arrays(ends, pa.array(bytes_))})


def frequent_phrases(index: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A table of 2 ** `bits` bits in which each phrase of less than `LONGEST` words with at least `min_count` occurrences sets the bit of its hash.

    Words are counted first, then the pairs of frequent words, and so on: a
    phrase is counted only if the two phrases that lack its first or its last
    word are frequent. The table has the same size for every corpus. Other
    phrases may share a set bit, which costs time but changes no count.
    """
    table = np.zeros(1 << bits - 3, np.uint8)
    for size in range(1, LONGEST):
        frequent = index.sparkSession.sparkContext.broadcast(table)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = []
            for batch in batches:
                for before, hashes in zip(batch["before"], batch["hashes"]):
                    hashes = hashes.values.to_numpy().view(np.uint64)
                    *_, (phrases, n) = intervals(np.frombuffer(before.as_py(), "<i4"), _keep(hashes, frequent.value, size - 1), size)
                    found.append((_head(hashes, phrases, size), n))
                    if sum(len(n) for _, n in found) >= HELD:
                        yield _added(found, min_count)
                        found = []
            if found:
                yield _added(found, min_count)

        counts = (index.select("before", "hashes").mapInArrow(count, "high int, low array<smallint>, n array<tinyint>")
                  .repartition("high").select("high", F.inline(F.arrays_zip("low", "n"))).groupBy("high", "low").agg(F.sum("n").alias("n")))
        bit = F.shiftright(F.shiftleft("high", 16).bitwiseOR(F.col("low").cast("int").bitwiseAND(0xFFFF)), HASH_BITS - bits)
        cells = (counts.where(F.col("n") >= min_count).select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("cell"))
                 .agg(F.bit_or(F.expr("shiftleft(1, bit & 7)")).alias("bits")).toPandas())
        frequent.unpersist()
        table = table.copy()
        table[cells["cell"].to_numpy(np.int64)] |= cells["bits"].to_numpy(np.uint8)
    return table


def count_phrases(docs: DataFrame, min_count: int = 100, bits: int = 24) -> DataFrame:
    """(lang, phrase, n) for all phrases of up to `LONGEST` words with `min_count` or more occurrences; phrase '' counts all words.

    No phrase is more frequent than a shorter one in it. So the first passes
    over the indexes find the frequent phrases of each length by their hashes,
    and the last counts only these, and the longest ones made of them, by
    their words.
    """
    index = written(index_shards(docs), "index", rows_per_file=8, compression="zstd").withColumn("hashes", F.transform("words", lambda w: F.xxhash64("lang", w)))
    frequent = index.sparkSession.sparkContext.broadcast(frequent_phrases(index, min_count, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for lang, words, before, hashes in zip(*[batch[c] for c in ("lang", "words", "before", "hashes")]):
                before, hashes = np.frombuffer(before.as_py(), "<i4"), hashes.values.to_numpy().view(np.uint64)

                def rows(first, rest, n):
                    return pa.table({"lang": pa.repeat(lang, len(n)), "first": first, "rest": rest, "n": pa.array(n, pa.int64())})

                found.append(rows(pa.array([""]), pa.array([""]), [np.count_nonzero(before)]))
                for phrases, n in intervals(before, _keep(hashes, frequent.value, LONGEST - 1)):
                    first, *rest = [words.values.take(pa.array(column)) for column in phrases.T]
                    found.append(rows(first, pc.binary_join_element_wise(*rest, " ") if rest else pa.repeat("", len(n)), n))
                if sum(map(len, found)) >= HELD:
                    yield from _by_first_word(found)
                    found = []
        if found:
            yield from _by_first_word(found)

    lines = F.arrays_zip(F.split("rest", BREAK).alias("rest"), F.split("n", BREAK).cast("array<long>").alias("n"))
    counts = (index.mapInArrow(count, "lang string, first string, rest string, n string").repartition("lang", "first")
              .select("lang", "first", F.inline(lines)).groupBy("lang", "first", "rest").agg(F.sum("n").alias("n")))
    return (counts.where((F.col("n") >= min_count) | (F.col("first") == ""))
            .select("lang", F.concat_ws(" ", "first", F.nullif("rest", F.lit(""))).alias("phrase"), "n"))


def collocations(docs: DataFrame, k: int = 2000, min_count: int = 100, covered: float = 1.0, bits: int = 24) -> DataFrame:
    """The `k` strongest phrases per language of `docs` (lang, text): (lang, rank, phrase, a, l, r, n, score).

    A phrase of two to five words occurs `a` times, its language has `n`
    words. Cut in two, its parts occur `l` and `r` times; `score` is 1000 a n
    / (l r), rounded down, for the cut where it is lowest (ties: the first).
    Phrases are left out if one that holds them occurs at least `covered`
    times as often. `bits` (at most `HASH_BITS`) sizes the table in `frequent_phrases`. Ties in score go to the more frequent phrase, then to the
    smaller one. Phrases do not cross `.,;:!?` or line ends. A null language
    is `und`; null and empty texts have no words; repeated rows count each
    time; other columns are ignored.
    """
    counts = written(count_phrases(docs, min_count, bits), "phrases").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    count_of = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    size = F.size("words")
    phrases = counts.where(size > 1)
    # Whatever holds a phrase also holds one of its extensions by one word, which is at least as frequent.
    longer = phrases.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    open_ = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < covered * F.col("n"))
    cuts = open_.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = (cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size).alias("right"))
            .join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
            .join(counts.where("phrase = ''").select("lang", "n"), "lang"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.withColumn("top", (exact("a") * exact("n")).cast("decimal(34,0)") * 1000).withColumn("bottom", exact("l") * exact("r"))
    best = F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r", "n")).alias("b")
    scored = scored.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "b.l", "b.r", "b.n", "b.score")
    # The best of a language are found among the best of its parts, so no task sees them all.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
