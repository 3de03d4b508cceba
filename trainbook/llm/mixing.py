"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.llm.common import running_totals, spread, word_count, written

MOST_PASSES = 3


def targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): the words that each source should give.

    Sources in the order of their names, null last, weigh 1, 2, 3 and so on
    in turn. They share the total size by weight, but none gives more than
    three times its own size; what is left goes to the others by weight. With
    the sources ordered by the level at which they are full, the first one
    that its fair share does not fill gives the final level for all others.
    Only one row per source is ordered here.
    """
    alone = Window.partitionBy(F.lit(0))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = by_source.withColumn("weight", (F.row_number().over(alone.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    full = F.col("source_size") * MOST_PASSES
    by_level = alone.orderBy("level", F.asc_nulls_last("source"))
    levels = weighed.withColumn("full", full).withColumn("level", F.col("full") / F.col("weight")).select(
        "*", (F.sum("source_size").over(alone) - F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("left"),
        F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)).alias("weights"))
    share = F.col("left") / F.col("weights")
    final = F.max(F.when(share <= F.col("level"), share)).over(alone)
    return levels.select("source", "source_size", F.least(F.col("full").cast("double"), final * F.col("weight")).alias("target"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of `docs`: (doc_id, source, size, source_size, target, copies).

    A source's documents are shuffled by a hash of their id and queue up to
    three times over. A document's finish time is the words its source has
    given by then, over the source's target. All sources' documents are
    ordered by finish time and taken until the next would exceed the total
    size, so every source comes within a document of its target. The result
    depends on the rows alone, not on how they are stored. A null source is a
    source of its own; null and empty texts have size 0, and a source without
    any words is taken once; other columns are ignored.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                spread(F.col("doc_id"), seed=seed).alias("place")), "sizes")
    total = sizes.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")).first()
    goals = written(targets(sizes).withColumnRenamed("source", "_source"), "targets")
    queued = written(running_totals(sizes, ["source"], "place", "size", total["n"], ["doc_id", "size"]), "queues")
    queued = queued.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "place")

    def turn(number):
        """A document's place in the mix on its first, second or third pass."""
        finish = (number * F.col("source_size") + F.col("running")) / F.col("target")
        return F.struct(finish.alias("finish"), F.col("doc_id").alias("doc_id"), F.col("size").alias("size"), number.alias("number"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), turn)
    order = (queued.where("target > 0").select(F.explode(turns).alias("t"))
             .select("t", F.col("t.size").alias("size"), (F.col("t.finish") / (F.col("t.finish") + 1)).alias("place")))
    taken = running_totals(order, [], "place", "size", MOST_PASSES * total["n"], ["t"]).where(F.col("running") <= total["words"])
    last = taken.agg(F.max("t").alias("t")).first()["t"]
    kind = queued.select(turn(F.lit(0)).alias("t")).schema["t"].dataType
    limit = F.lit(None).cast(kind) if last is None else F.struct(*[F.lit(last[f.name]).cast(f.dataType).alias(f.name) for f in kind])
    copies = F.when(F.col("target") > 0, F.size(F.filter(turns, lambda t: t <= limit))).otherwise(1)
    return queued.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))
