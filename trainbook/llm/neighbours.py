"""Approximate nearest neighbours with learned partitions.

A bounded sample yields a neighbour graph, which is cut into partitions of
equal size that keep neighbours together. A small neural classifier learns
which partitions hold a vector's neighbours. It gives every row its partition
and sends each query to the most probable partitions, whose rows are ranked by
their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.llm.common import written
from trainbook.llm.vectors import usable

BLOCK = 1024


def neighbour_graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """The `k` nearest other rows of each row."""
    found = []
    for i in range(0, len(x), 128):
        d = (x**2).sum(1) - 2 * x[i:i + 128] @ x.T
        d[np.arange(len(d)), np.arange(i, i + len(d))] = np.inf
        found.append(np.argpartition(d, k, 1)[:, :k])
    return np.concatenate(found)


def balanced_partition(x: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into `parts` of about equal size, keeping neighbours together.

    Rows start at the nearest centre with room. Then rows move to the part
    where most of their neighbours are, those that gain most first, while
    that part has room.
    """
    n, room = len(x), math.ceil(len(x) / parts * 1.05)
    centres = x[rng.choice(n, parts, replace=False)]
    for _ in range(8):
        near = x @ centres.T - (centres**2).sum(1) / 2
        ranked = np.argsort(-near, 1)
        part, free = np.empty(n, int), np.full(parts, room)
        for i in np.argsort(-near.max(1)):
            part[i] = next(c for c in ranked[i] if free[c])
            free[part[i]] -= 1
        centres = np.stack([x[part == c].mean(0) if (part == c).any() else centres[c] for c in range(parts)])
    one = np.concatenate([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    other = np.concatenate([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])
    for _ in range(20):
        votes = np.zeros((n, parts))
        np.add.at(votes, (one, part[other]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain)[: (gain > 0).sum()]:
            # Half of the moves wait, or two neighbours could swap sides for ever.
            if size[best[i]] < room and rng.random() < 0.5:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
    return part


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_router(x: np.ndarray, shares: np.ndarray, rng: np.random.Generator, hidden: int = 256,
                 steps: int = 400) -> Callable[[np.ndarray], np.ndarray]:
    """A classifier with one hidden layer that predicts each row of `shares` from its vector."""
    scale = math.sqrt(x.shape[1] / (x**2).sum(1).mean())
    parts = [rng.normal(size=(x.shape[1], hidden)) * math.sqrt(2 / x.shape[1]), np.zeros(hidden),
             rng.normal(size=(hidden, shares.shape[1])) / math.sqrt(hidden), np.zeros(shares.shape[1])]
    m, v = [0.0] * 4, [0.0] * 4
    for t in range(1, steps + 1):
        rows = rng.choice(len(x), min(1024, len(x)), replace=False)
        batch = x[rows] * scale
        active = np.maximum(batch @ parts[0] + parts[1], 0)
        error = (_softmax(active @ parts[2] + parts[3]) - shares[rows]) / len(rows)
        back = (error @ parts[2].T) * (active > 0)
        for i, g in enumerate((batch.T @ back + 1e-4 * parts[0], back.sum(0), active.T @ error + 1e-4 * parts[2], error.sum(0))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g**2
            parts[i] = parts[i] - 0.01 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    a, b, c, d = parts
    return lambda y: _softmax(np.maximum(y * scale @ a + b, 0) @ c + d)


def learn(sample: np.ndarray, parts: int, seed: int = 7) -> Callable[[np.ndarray], np.ndarray]:
    """A router: for each vector, the share of its neighbours expected in each of `parts` partitions."""
    if parts == 1:
        return lambda y: np.ones((len(y), 1))
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(sample)
    part = balanced_partition(sample, graph, parts, rng)
    shares = np.zeros((len(sample), parts))
    np.add.at(shares, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph.ravel()]), 1 / graph.shape[1])
    return train_router(sample, shares, rng)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's `k` nearest rows with another id: (query_id, vec_id, score), ties to smaller ids."""
    rough = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    rough[query_ids[:, None] == ids] = np.inf
    slack = 1e-9 * ((queries**2).sum(1) + (vectors**2).sum(1).max(initial=0))
    out = []
    for i, row in enumerate(rough):
        edge = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        near = np.flatnonzero((row <= edge + slack[i]) & (row < np.inf))
        exact = np.sqrt(((vectors[near] - queries[i])**2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(embeddings: DataFrame, is_query, k: int = 10, share: float = 0.97, partition_rows: int = 4096,
           max_sample: int = 8000) -> DataFrame:
    """The `k` nearest other rows of each query: (query_id, rank, vec_id, score), by Euclidean distance.

    `is_query` is a condition on `embeddings` (vec_id, embedding). A query
    visits its most probable partitions until they are expected to hold
    `share` of its neighbours and do hold more than `k` rows. There are at
    least eight partitions, more if they would hold over `partition_rows` rows
    on average, and fewer only below 32 rows for each. The model is fitted on at most `max_sample` vectors, chosen by a hash of
    their id; every row is indexed.

    Vectors that are null or zero, or hold null or non-finite components,
    take no part, nor do rows without an id or vectors of another length than
    most. Rows that repeat an id count once. Equal vectors tie by id. An empty table gives an empty result.
    """
    rows = (embeddings.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
            .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "is_query"))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.mode(F.size("embedding"), True).alias("length"), F.count_if("is_query").alias("queries")).first()
    same_length = rows.where(F.size("embedding") == (total["length"] or 0))
    rows = same_length.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toPandas()
    parts = max(1, min(max(8, math.ceil(total["n"] / partition_rows)), len(sample) // 32))
    router = learn(_matrix(sample["embedding"]), parts) if parts > 1 else learn(np.zeros((0, 1)), 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(part=router(_matrix(batch["embedding"])).argmax(1))

    homes = written(rows.mapInPandas(place, "vec_id long, embedding array<double>, is_query boolean, part int"), "vectors")
    sizes = np.zeros(parts, int)
    for r in homes.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK))
    rounds = max(1, -(-total["queries"] // BLOCK))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            likely = router(_matrix(batch["embedding"]))
            ranked = np.argsort(-likely, 1, kind="stable")
            before = lambda x: np.cumsum(x, 1) - x
            visit = (before(np.take_along_axis(likely, ranked, 1)) < share) | (before(sizes[ranked]) <= k)
            yield batch[["vec_id", "embedding"]].assign(part=[r[v] for r, v in zip(ranked, visit)])

    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    block_count = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("part") + 1)
    cells = ["part", "block", "round"]
    candidates = (homes.select("vec_id", "embedding", "part", hashed(block_count).alias("block"))
                  .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(int(rounds - 1))))))
    queries = (homes.where("is_query").select("vec_id", "embedding")
               .mapInPandas(route, "vec_id long, embedding array<double>, part array<int>")
               .withColumn("part", F.explode("part")).withColumn("round", hashed(F.lit(int(rounds))).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (block_count - 1).cast("long")))))

    def rank(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), some["vec_id"].to_numpy(),
                       _matrix(some["embedding"]), k)

    found = (candidates.groupBy(*cells).cogroup(queries.groupBy(*cells))
             .applyInPandas(rank, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
