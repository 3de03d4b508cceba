"""Near-duplicate vectors by sorted projection passes.

Each pass draws random planes; which side of each plane a vector lies on
gives a hash of 62 bits. Similar vectors share long prefixes of it, so they
lie close together once all vectors are sorted, and only neighbours are
compared. Passes with other planes find what one pass leaves apart, and the
links of all passes are united into components. Within a component every
vector's links are then counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.llm.common import components, written
from trainbook.llm.simhash import forest
from trainbook.llm.vectors import usable

PLANES = 62


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def neighbour_pairs(group: np.ndarray, unit: np.ndarray, least: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j, at most `window` apart, of rows of one group with a cosine of at least `least`."""
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for offset in range(1, min(window, len(group) - 1) + 1):
        i = np.flatnonzero(group[:-offset] == group[offset:])
        i = i[np.einsum("ij,ij->i", unit[i], unit[i + offset]) >= least]
        first.append(i)
        second.append(i + offset)
    return np.concatenate(first), np.concatenate(second)


def similar_vectors(vectors: DataFrame, least: float, passes: int = 16, window: int = 16, seed: int = 11) -> DataFrame:
    """Links (a, b) that connect the pairs found among `vectors` (node, label, embedding).

    Pairs have equal labels and a cosine of at least `least`. A pass gives at
    most one link per vector, however many of its neighbours are similar.
    """
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].map(len)):
                unit = _unit(rows["embedding"])
                rng = np.random.default_rng([seed, unit.shape[1]])
                for p in range(passes):
                    side = unit @ rng.normal(size=(unit.shape[1], PLANES)) > 0
                    yield rows.assign(turn=p, hash=side @ (1 << np.arange(PLANES)[::-1]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            # A window of rows is carried on, so that comparisons reach across batches.
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(window)
            length = rows["embedding"].map(len).to_numpy()
            group = np.cumsum(np.concatenate([[0], (np.diff(rows["turn"]) != 0) | (np.diff(rows["label"]) != 0) | (np.diff(length) != 0)]))
            for size in np.unique(length):
                own = length == size
                found = neighbour_pairs(group[own], _unit(rows["embedding"][own]), least, window)
                a, b = forest(rows["node"].to_numpy()[own], *found)
                yield pd.DataFrame({"a": a, "b": b})

    order = ["turn", "label", F.size("embedding"), "hash", "node"]
    return (vectors.select("node", "label", "embedding")
            .mapInPandas(project, "node long, label long, embedding array<double>, turn int, hash long")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(compare, "a long, b long").distinct())


def link_counts(members: DataFrame, least: float, chunk: int = 2048) -> DataFrame:
    """(node, others) for `members` (node, component, copies, embedding): the copies of all similar vectors of the component.

    All vectors of a component are compared; one that is alone gets no row. Components of more than `chunk`
    vectors are cut into chunks that meet pairwise, each two in a cell of
    their own, so no task holds a large component and no pair becomes a row.
    """
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    meet = F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(F.least(own, c).alias("i"), F.greatest(own, c).alias("j")))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    cells = (members.join(sizes, "component").select("component", "node", "copies", "embedding", own.alias("own"), F.explode(meet).alias("c"))
             .select("node", "copies", "embedding", "component", "c.i", "c.j", (F.col("own") == F.col("c.i")).alias("left")))
    keys = ["component", "i", "j"]

    def counted(cell: pd.DataFrame) -> pd.DataFrame:
        unit, copies, left = _unit(cell["embedding"]), cell["copies"].to_numpy(), cell["left"].to_numpy()
        others = np.zeros(len(cell), np.int64)
        if cell["i"].iloc[0] == cell["j"].iloc[0]:
            near = unit @ unit.T >= least
            np.fill_diagonal(near, False)
            others[:] = near @ copies
        else:
            near = unit[left] @ unit[~left].T >= least
            others[left], others[~left] = near @ copies[~left], copies[left] @ near
        return pd.DataFrame({"node": cell["node"], "others": others})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count whole cells; the last one of a batch may go on in the next."""
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_cell = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            held = rows[open_cell]
            done = [counted(cell) for _, cell in rows[~open_cell].groupby(keys, sort=False)]
            if done:
                yield pd.concat(done)
        if held is not None:
            yield counted(held)

    return (cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(count, "node long, others long")
            .groupBy("node").agg(F.sum("others").alias("others")))


def near_duplicates(embeddings: DataFrame, least: float = 0.98, **options) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of `embeddings` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and not null and their
    cosine is at least `least`. Equal vectors are compared once and count as
    linked. `n_links` counts the other vectors linked directly,
    `component_id` is the smallest id that links reach, and `kept` marks that
    vector. Vectors that are null or zero, or hold null or non-finite
    components, link with nothing; so do rows without an id. Every row gives
    a row; other columns are ignored. `options` go to `similar_vectors`.
    """
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))
    key = [F.when(able, F.xxhash64(F.lit(i), "label", "embedding")) for i in (1, 2)]
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"), key[0].alias("k1"), key[1].alias("k2"))
    classes = written(rows.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vectors")
    joined = written(components(written(similar_vectors(classes, least, **options), "links")), "components")
    members = (classes.join(joined.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
               .select("k1", "k2", "node", "copies", "embedding", F.coalesce("component", "node").alias("component")))
    others = link_counts(members, least).withColumnRenamed("node", "n")
    found = written(members.join(others, F.col("node") == F.col("n"), "left")
                    .select(F.col("k1").alias("c1"), F.col("k2").alias("c2"), F.col("component").alias("component_id"),
                            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "components")
    return (rows.select("vec_id", "k1", "k2").join(found, (F.col("k1") == F.col("c1")) & (F.col("k2") == F.col("c2")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
