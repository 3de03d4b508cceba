"""Chat formatting: collapse logged snapshots of growing conversations, then render the complete ones.

A chat service that logs the whole conversation after every turn leaves each
conversation many times, each a prefix of the next. Everything runs as
DataFrame operations inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.llm.common import written

PART_TURNS = 1024


def _turns(chats: DataFrame) -> DataFrame:
    """Distinct turns with `part`, a run of `PART_TURNS` turn numbers; a null turn comes first."""
    rows = chats.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    return rows.withColumn("at", F.coalesce("turn", F.lit(-1))).withColumn("part", F.floor(F.col("at") / PART_TURNS))


def prefix_hashes(chats: DataFrame) -> DataFrame:
    """(conv_id, at, turns, x, y, last): the hash of each conversation up to and including each turn number.

    A prefix's hash combines the hashes of its turns, which include their
    numbers, so it rolls forward turn by turn. Parts of long conversations
    are hashed on their own and then offset, so no task holds a whole one.
    """
    turn = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "at", "role", "text", F.col("role").isNull(), F.col("text").isNull()))
    steps = _turns(chats).groupBy("conv_id", "part", "at").agg(
        F.count(F.lit(1)).alias("n"), turn(1).alias("x"), turn(2).alias("y"))
    parts = steps.groupBy("conv_id", "part").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"),
                                                 F.bit_xor("y").alias("y"), F.max("at").alias("end"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    offsets = parts.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
                           F.coalesce(F.bit_xor("x").over(earlier), F.lit(0)).alias("x0"),
                           F.coalesce(F.bit_xor("y").over(earlier), F.lit(0)).alias("y0"),
                           F.max("end").over(whole).alias("end"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return steps.join(offsets, ["conv_id", "part"]).select(
        "conv_id", "at", (F.col("n0") + F.sum("n").over(so_far)).alias("turns"),
        F.col("x0").bitwiseXOR(F.bit_xor("x").over(so_far)).alias("x"),
        F.col("y0").bitwiseXOR(F.bit_xor("y").over(so_far)).alias("y"), (F.col("at") == F.col("end")).alias("last"))


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """`conv_id` of the conversations that are no proper prefix of another; of equal ones the smallest id."""
    hashes = written(prefix_hashes(chats), "prefixes")
    key = ["at", "turns", "x", "y"]
    whole = hashes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = hashes.where("not last").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id")


def render(chats: DataFrame) -> DataFrame:
    """Maximal conversations as text: (conv_id, part, turns, text).

    Each turn becomes `<|role|>`, a new line, its text and `<|end|>`. A
    conversation is one row, or one row for every 1024 turn numbers, to be
    read in the order of `part`. Repeated rows count once. Turns that share a
    number follow each other by role and text; a null role is written as
    `unknown` and a null text as empty. Rows without a conversation id belong
    to no conversation and are left out; other columns are ignored.
    """
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>"))
    kept = _turns(chats).join(maximal_conversations(chats), "conv_id", "left_semi")
    turns = F.sort_array(F.collect_list(F.struct("at", "role", "text", line.alias("line"))))
    return (kept.groupBy("conv_id", "part").agg(turns.alias("turns"))
            .select("conv_id", "part", F.size("turns").cast("long").alias("turns"),
                    F.array_join(F.transform("turns", lambda t: t["line"]), "\n").alias("text")))
