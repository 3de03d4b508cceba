"""Helpers shared by the corpus operators: tables, text sizes, running totals and connected components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trainbook.sources.store import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, rows_per_file: int = 0, compression: str | None = None) -> DataFrame:
    """`df` written as Parquet under the cluster's shared folder and read back.

    This cuts lineage: a later stage that loses an executor reads the files
    again instead of repeating the work behind them. Very large rows need few
    `rows_per_file` (0: any number), as tasks hold many rows of a file at once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, group: list[str], position: str, value: str, rows: int,
                   ties: list[str], cell_rows: int = 128) -> DataFrame:
    """Add `running`, the sum of `value` up to and including each row, by `position` within `group`.

    `position` is a double in [0, 1) that spreads the rows evenly, and `rows`
    the size of `df`. Rows fall into small cells of neighbouring positions,
    cells into blocks of 256; each level is summed on its own and offset by
    the level above. No task sees more than a cell of rows or a block of
    cells, even if one group holds most of the table.
    """
    cells = max(1, math.ceil(rows / cell_rows))
    placed = df.withColumn("_cell", F.floor(F.col(position) * cells))

    def ahead(sums: DataFrame, keys: list[str], by: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return sums.withColumn("_ahead", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))

    def offset(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        """`left` with `right`'s `_ahead`, joined on equal or equally null keys."""
        named = right.select(F.col("_ahead").alias("_offset"), *[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)])
        same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)]
        return left.join(named, same).drop(*[f"_{i}" for i in range(len(keys))])

    sums = placed.groupBy(*group, "_cell").agg(F.sum(value).alias("_sum")).withColumn("_block", F.floor(F.col("_cell") / 256))
    blocks = ahead(sums.groupBy(*group, "_block").agg(F.sum("_sum").alias("_sum")), group, "_block")
    inner = offset(ahead(sums, [*group, "_block"], "_cell"), blocks, [*group, "_block"])
    inner = inner.withColumn("_ahead", F.col("_ahead") + F.col("_offset")).drop("_offset")
    so_far = (Window.partitionBy(*group, "_cell").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, 0))
    return offset(placed, inner, [*group, "_cell"]).select(
        *df.columns, (F.col("_offset") + F.sum(value).over(so_far)).alias("running"))


def spread(*cols: Column, seed: int = 0) -> Column:
    """A double in [0, 1) that looks random and depends only on the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of `edges` (a, b): one row (node, component) per linked node.

    `component` is the smallest node that links reach. Alternating star
    contractions: first every larger neighbour of a node, then every smaller
    one, is tied to the node's smallest neighbour. Chains shrink
    exponentially, so a few rounds suffice; each is written to the shared
    folder. A node with very many links is split by the skew handling of the
    joins, and only partial minima are shuffled for it.
    """
    def star(pairs: DataFrame, later: Column) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
        # The round-robin step leaves both sides of the join with exchanges of
        # their own, which adaptive execution may split for a skewed node.
        centre = smallest.withColumn("m", F.least("a", "m")).repartition(parts)
        return pairs.where(later).join(centre, "a")

    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last = None
    while True:
        seen = Observation()
        now = written(now.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")), "links")
        state = (seen.get["n"], seen.get["x"])
        if not state[0] or state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = written(star(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .where("a != b").distinct(), "links")
        small = star(large, F.lit(True))
        now = (small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(small.select("a", F.col("m").alias("b"))).distinct())
