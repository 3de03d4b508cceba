"""Typed staging tables over the raw note tables.

Conversions are lenient on purpose: text that does not read as a number
becomes NULL (and is reported by the lost-text check) instead of failing the
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.functions import casts as C
from trainbook.functions.text import strip


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip whitespace from text columns; a blank value becomes NULL."""
    return df.select(*[F.nullif(strip(F.col(c)), F.lit("")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def stage_checkins(raw: DataFrame) -> DataFrame:
    """Ratings and typed sleep as DOUBLE; no decimal-comma repair ('7,2' is NULL)."""
    return raw.select(
        "subject_id", "date", "file",
        C.to_double(F.col("energy")).alias("energy"),
        C.to_double(F.col("mood")).alias("mood"),
        C.to_double(F.col("gut")).alias("gut"),
        C.to_double(F.col("sleep_h")).alias("sleep_h_manual"),
    )


def stage_health(raw: DataFrame) -> DataFrame:
    """Watch days with locale repair: ',' as decimal point; steps keep digits only."""
    return raw.select(
        "subject_id", "date", "file",
        C.comma_decimal_to_double(F.col("sleep_h")).alias("sleep_h"),
        C.comma_decimal_to_double(F.col("resting_hr")).alias("resting_hr"),
        C.digits_to_int(F.col("steps")).alias("steps"),
    )


def normalize_name(c):
    """Surrounding whitespace removed, letters lower-cased."""
    return F.lower(strip(c))


def stage_sets(raw: DataFrame) -> DataFrame:
    """Gym sets with the exercise name trimmed and lower-cased."""
    return raw.select(
        "subject_id", "date", normalize_name(F.col("exercise")).alias("exercise"),
        "set_number", "weight_kg", "reps", F.col("raw").alias("set_text"), "file",
    )


def stage_workouts(raw: DataFrame) -> DataFrame:
    """Watch workouts with the workout name trimmed and lower-cased."""
    return raw.select(
        "subject_id", "date", normalize_name(F.col("workout")).alias("workout"),
        "workout_number", "duration_min", "distance_km", "kcal",
        F.col("raw").alias("workout_text"), "file",
    )
