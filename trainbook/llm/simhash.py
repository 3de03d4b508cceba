"""Near-duplicate documents by SimHash, compared with bit-sliced counters."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.llm.common import components, written

SEED = 42
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
CHUNK = 512
PIECES = 4


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as lower case; words end at ASCII white space. A bit is set if
    more than half of the shingles' XXH64 hashes have it. A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words)))) if len(tokens) > words else iter([b" ".join(tokens)])
    ones, n = np.zeros(64, np.int64), 0
    while digests := b"".join([xxhash.xxh64_digest(s, SEED) for s in islice(shingles, 1 << 16)]):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
        n += len(bits)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row of `docs`."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(add, "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of a block whose fingerprints differ in at most `radius` bits.

    The block is stored as 64 bit planes, each with one bit per fingerprint,
    so one operation on a 64-bit word updates 64 distances. Carry-save
    counters start so high that they overflow exactly when a distance exceeds
    the radius; words whose 64 distances all have are abandoned.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    lanes = np.zeros((64, -(-n // 64) * 64), np.uint8)
    lanes[:, :n] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    masks = np.where(bits == 1, FULL, np.uint64(0))
    size = radius.bit_length()
    first, second = [], []
    for at in range(0, n, 64):
        probes = masks[at:at + 64]
        alive = np.arange(at // 64, planes.shape[1])
        start = (1 << size) - 1 - radius
        counters = [np.full((len(probes), len(alive)), FULL if start >> b & 1 else 0, np.uint64) for b in range(size)]
        over = np.zeros((len(probes), len(alive)), np.uint64)
        for p in range(64):
            carry = planes[p, alive][None, :] ^ probes[:, p, None]
            for c in counters:
                carry, c[:] = c & carry, c ^ carry
            over |= carry
            if p % 8 == 7:
                left = (over != FULL).any(0)
                if not left.all():
                    alive, over, counters = alive[left], over[:, left], [c[:, left] for c in counters]
                if not len(alive):
                    break
        if len(alive):
            near = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8), axis=1, bitorder="little").reshape(len(probes), len(alive), 64)
            i, word, lane = near.nonzero()
            i, j = i + at, alive[word] * 64 + lane
            keep = (i < j) & (j < n)
            first.append(i[keep])
            second.append(j[keep])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *first]), np.concatenate([none, *second])


def forest(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node reached) that connect what the pairs connect."""
    label = nodes.copy()
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == label).all():
            linked = label != nodes
            return nodes[linked], label[linked]
        label = new


def links(unique: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all rows of `unique` (node, fingerprint) within `radius` bits.

    The bits fall into pieces; fingerprints within the radius agree on all
    pieces but `radius`, so every close pair meets under some choice of the
    others. Fingerprints that share a key are compared in blocks. Keys with
    more than a block are cut into chunks that meet pairwise, each pair of
    chunks in a task of its own.
    """
    pieces = radius + 2
    width = -(-64 // pieces)
    piece = [((1 << width) - 1) << s & (1 << 64) - 1 for s in range(0, 64, width)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [signed(sum(m)) for m in combinations(piece, len(piece) - radius)]
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for t, m in enumerate(masks)])
    rows = unique.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.t", "k.key")
    shared = written(rows.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "keys")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    meet = F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(F.least(own, c).alias("i"), F.greatest(own, c).alias("j")))
    cells = rows.join(shared, ["t", "key"]).select("node", "fingerprint", "t", "key", F.explode(meet).alias("c"))
    cells = cells.select("node", "fingerprint", F.xxhash64("t", "key", "c.i", "c.j").alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the rows of whole cells, several small cells at a time."""
        def linked(block):
            i, j = close_pairs(block[1], radius)
            a, b = forest(block[0], i, j)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.diff(held[2])) + 1
            done = 0
            while len(starts) and starts[-1] - done >= CHUNK:
                end = starts[np.searchsorted(starts, done + CHUNK)]
                yield linked(held[:, done:end])
                done = end
            held = held[:, done:]
        if held.shape[1]:
            yield linked(held)

    return (cells.repartition("cell").sortWithinPartitions("cell").select("node", "fingerprint", "cell")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of `docs`.

    Documents are linked if their fingerprints differ in at most `radius`
    bits; `component_id` is the smallest document id that links reach. Null
    and empty texts have fingerprint 0 and are linked like any other. Rows
    without an id get no component; repeated rows each give a row; other
    columns are ignored.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    unique = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    joined = components(links(unique, radius))
    whole = unique.join(joined, "node", "left").select(F.col("fingerprint").alias("f"), F.coalesce("component", "node").alias("component_id"))
    whole = written(whole, "components")
    return (prints.join(whole, F.col("fingerprint") == F.col("f"), "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
