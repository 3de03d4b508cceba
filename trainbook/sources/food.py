"""The daily nutrition input from the food-logging service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOD_SCHEMA = ("subject_id BIGINT, date DATE, kcal DOUBLE, protein_g DOUBLE, "
               "carbs_g DOUBLE, fat_g DOUBLE")
FOOD_VALUES = ["kcal", "protein_g", "carbs_g", "fat_g"]


def food_daily(food_days: DataFrame | None, since=None, spark: SparkSession | None = None) -> DataFrame:
    """The service's current totals per person and day: the latest fetch wins.

    With `since`, only days on or after it are kept (the filter is on the
    input, so it reaches the Parquet scan). Without a food input at all the
    result is an empty table with the same columns, so the daily build still
    runs.
    """
    if food_days is None:
        return spark.createDataFrame([], FOOD_SCHEMA)
    if since is not None:
        if isinstance(since, str):
            since = dt.date.fromisoformat(since)
        food_days = food_days.where(F.col("date") >= F.lit(since))
    latest = F.max_by(F.struct(*FOOD_VALUES, "fetched_at"), "fetched_at")
    return (
        food_days.groupBy("subject_id", "date")
        .agg(latest.alias("f"))
        .select("subject_id", "date", *[F.col(f"f.{c}").alias(c) for c in FOOD_VALUES])
    )


def food_refetch_changes(food_days: DataFrame) -> DataFrame:
    """Days fetched more than once, with the first and latest totals and whether they differ."""
    food = food_days.dropDuplicates(["subject_id", "date", "fetched_at"])
    per_day = food.groupBy("subject_id", "date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.min_by(F.struct(*FOOD_VALUES), "fetched_at").alias("f"),
        F.max_by(F.struct(*FOOD_VALUES), "fetched_at").alias("l"),
    ).where(F.col("fetches") >= 2)
    same = F.lit(True)
    for v in FOOD_VALUES:
        same = same & F.col(f"f.{v}").eqNullSafe(F.col(f"l.{v}"))
    return per_day.select(
        "subject_id", "date", "fetches", "first_fetched_at", "last_fetched_at",
        F.col("f.kcal").alias("first_kcal"), F.col("l.kcal").alias("last_kcal"),
        F.col("f.protein_g").alias("first_protein_g"), F.col("l.protein_g").alias("last_protein_g"),
        (~same).alias("changed"))
