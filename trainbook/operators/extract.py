"""From note text to raw tables.

Every function here is a narrow transformation of the notes table (no
shuffle): headers and bullets are parsed with column expressions, and rows
are multiplied with `posexplode` only where the output grain is finer than a
note (one row per bullet or per set token).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.functions import text as T
from trainbook.functions.dates import WEEKDAYS

# Header keys read from each kind of note.
CHECKIN_KEYS = ["energy", "mood", "gut", "sleep_h"]
HEALTH_KEYS = ["sleep_h", "resting_hr", "steps"]
GOAL_KEYS = ["kcal_training", "protein_training", "kcal_rest", "protein_rest"]
PLAN_KEYS = list(WEEKDAYS)

NOTE_KEY = ["subject_id", "folder", "file"]


def _body(notes: DataFrame) -> DataFrame:
    return notes.where(F.col("text").isNotNull()).withColumn("body", T.normalize_text(F.col("text")))


def header_values(notes: DataFrame) -> DataFrame:
    """One row per note and header key, with the cleaned text value."""
    return (
        _body(notes)
        .select(*NOTE_KEY, F.explode(T.header_entries(F.col("body"))).alias("h"))
        .select(*NOTE_KEY, F.col("h.key").alias("key"), F.col("h.value").alias("value"))
    )


def note_fields(notes: DataFrame) -> DataFrame:
    """One row per `name:: value` bullet, numbered in order within the note."""
    return (
        _body(notes)
        .select(*NOTE_KEY, F.posexplode(T.field_entries(F.col("body"))).alias("pos", "f"))
        .select(
            *NOTE_KEY,
            (F.col("pos") + 1).cast("int").alias("field_number"),
            F.col("f.name").alias("name"),
            F.col("f.value").alias("value"),
        )
    )


def _with_header_keys(notes: DataFrame, keys: list[str]) -> DataFrame:
    h = T.header_entries(T.normalize_text(F.col("text")))
    return notes.withColumn("_h", F.coalesce(h, F.array().cast("array<struct<key:string,value:string>>")))


def raw_checkins(dated: DataFrame) -> DataFrame:
    """Days notes: one row per note with energy, mood, gut and sleep_h as text."""
    days = _with_header_keys(dated.where(F.col("folder") == "Days"), CHECKIN_KEYS)
    return days.select("subject_id", "date", "file",
                       *[T.header_value(F.col("_h"), k).alias(k) for k in CHECKIN_KEYS])


def raw_health(dated: DataFrame) -> DataFrame:
    """Health notes: one row per note with sleep_h, resting_hr and steps as text."""
    health = _with_header_keys(dated.where(F.col("folder") == "Health"), HEALTH_KEYS)
    return health.select("subject_id", "date", "file",
                         *[T.header_value(F.col("_h"), k).alias(k) for k in HEALTH_KEYS])


def _dated_fields(dated: DataFrame, folder: str) -> DataFrame:
    notes = dated.where(F.col("folder") == folder)
    return (
        notes.select("subject_id", "date", "file",
                     F.posexplode(T.field_entries(T.normalize_text(F.col("text")))).alias("pos", "f"))
        .select("subject_id", "date", "file", (F.col("pos") + 1).cast("int").alias("field_number"),
                F.col("f.name").alias("name"), F.col("f.value").alias("value"))
    )


def raw_sets(dated: DataFrame) -> DataFrame:
    """Workouts bullets: one row per set token, unparsed tokens kept with NULL numbers."""
    fields = _dated_fields(dated, "Workouts")
    tokens = fields.select(
        "subject_id", "date", "file", F.col("name").alias("exercise"),
        F.posexplode(T.set_tokens(F.col("value"))).alias("pos", "raw"),
    )
    return T.parse_sets(tokens, "raw").select(
        "subject_id", "date", "file", "exercise",
        (F.col("pos") + 1).cast("int").alias("set_number"),
        "weight_kg", "reps", "raw",
    )


def raw_workouts(dated: DataFrame) -> DataFrame:
    """Health bullets: one row per bullet with minutes, distance and energy."""
    fields = T.parse_measures(_dated_fields(dated, "Health"), "value")
    return fields.select(
        "subject_id", "date", "file",
        F.col("name").alias("workout"),
        F.col("field_number").alias("workout_number"),
        F.col("min").alias("duration_min"), F.col("km").alias("distance_km"), "kcal",
        T.strip(F.col("value")).alias("raw"),
    )


def config_row(subjects: DataFrame, notes: DataFrame, file: str, keys: list[str]) -> DataFrame:
    """One row per subject with chosen header keys of a root note ('Plan.md', 'Goals.md').

    A missing note, or one with NULL text, gives an all-NULL row, because the
    subjects table drives the (left) join.
    """
    config = (
        notes.where((F.col("folder") == "") & (F.col("file") == file) & F.col("text").isNotNull())
        .select("subject_id", T.header_entries(T.normalize_text(F.col("text"))).alias("_h"))
        .select("subject_id", *[T.header_value(F.col("_h"), k).alias(k) for k in keys])
    )
    return subjects.select("subject_id").join(config, "subject_id", "left")


def current_plan_row(subjects: DataFrame, notes: DataFrame) -> DataFrame:
    """The raw plan row per person: the seven weekday texts of the current Plan.md."""
    return config_row(subjects, notes, "Plan.md", PLAN_KEYS)


def current_goals_row(subjects: DataFrame, notes: DataFrame) -> DataFrame:
    """The raw goals row per person: the four target texts of the current Goals.md."""
    return config_row(subjects, notes, "Goals.md", GOAL_KEYS)
