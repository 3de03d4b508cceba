"""Packing: length buckets with the least padding, and batches of a token budget inside each bucket."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.llm.common import running_totals, spread, word_count, written


def _bin(length: Column) -> Column:
    """Lengths below 256 as they are; longer ones with eight significant bits, so that a few thousand bins cover any length."""
    step = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 7, F.lit(0)).cast("int")
    return F.floor(length / F.pow(F.lit(2), step)) * F.pow(F.lit(2), step)


def best_boundaries(longest: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """Boundaries that minimise the padded total, by dynamic programming.

    `longest` and `count` describe bins of rising length. A bucket pads its
    texts to the longest; the last boundary is the longest text. The real
    words are the same for any choice, so the least total is the least padding.
    """
    n = len(longest)
    before = np.concatenate([[0], np.cumsum(count)]).astype(float)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # Ending at bin j after i bins in earlier buckets costs cost[i] + longest[j] * texts between.
        total = cost[None, :n] + longest[:, None] * (before[1:, None] - before[None, :n])
        total[np.arange(n)[None, :] > np.arange(n)[:, None]] = np.inf
        choice = total.argmin(1)
        choices.append(choice)
        cost = np.concatenate([[np.inf], total[np.arange(n), choice]])
    ends, j = [], n - 1
    for choice in reversed(choices):
        ends.append(int(longest[j]))
        j = int(choice[j]) - 1
        if j < 0:
            break
    return ends[::-1]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = 16, batch_tokens: int = 32768) -> DataFrame:
    """Batches of similar lengths: (doc_id, tokens, padded, batch) per row of `docs`.

    `length` counts a text's tokens (default: its words). The histogram of
    all lengths decides the `buckets` boundaries with the least padding;
    `padded` is the row's boundary. Each bucket's rows are shuffled by a hash
    of their id and cut into full batches of at most `batch_tokens` padded
    tokens; `batch` numbers them within the bucket. A text longer than the
    budget stays whole and has a batch to itself. Null and empty texts have
    length 0. Repeated rows are packed as often as they occur; other columns
    are ignored.
    """
    tokens = word_count(F.col("text")) if length is None else F.coalesce(length, F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", tokens.alias("tokens")), "lengths")
    bins = (sizes.groupBy(_bin(F.col("tokens")).alias("bin")).agg(F.max("tokens").alias("longest"), F.count(F.lit(1)).alias("n"))
            .orderBy("longest").toPandas())
    if not len(bins):
        return sizes.select("doc_id", "tokens", F.lit(0).cast("long").alias("padded"), F.lit(0).cast("long").alias("batch"))
    ends = best_boundaries(bins["longest"].to_numpy(), bins["n"].to_numpy(), buckets)
    padded = F.element_at(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e >= F.col("tokens")), 1)
    rows = sizes.select("doc_id", "tokens", padded.alias("padded"), F.lit(1).cast("long").alias("one"), spread(F.col("doc_id")).alias("place"))
    numbered = running_totals(rows, ["padded"], "place", "one", int(bins["n"].sum()), ["doc_id", "tokens"])
    fit = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded", F.lit(1))), F.lit(1))
    return numbered.select("doc_id", "tokens", "padded", F.floor((F.col("running") - 1) / fit).alias("batch"))
