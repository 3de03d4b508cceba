"""Data checks. Each check returns its offending rows; no rows means it passes.

The configured checks are plain lists below (table, column, bounds or
severity), so adding one is a one-line change. The report counts every
check's rows with one aggregation per kind and joins the counts to the list
of checks, so a passing check still gets its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.functions import casts as C
from trainbook.functions.dates import WEEKDAYS
from trainbook.functions.text import strip
from trainbook.operators.daily import FOOD_STATUSES, PLAN_STATUSES
from trainbook.operators.extract import GOAL_KEYS

# Inclusive ranges: (table, column, low, high).
RANGE_CHECKS = [
    ("checkins", "energy", 1, 5), ("checkins", "mood", 1, 5), ("checkins", "gut", 1, 5),
    ("sets", "reps", 1, 100), ("sets", "weight_kg", 0, 400),
    ("health", "sleep_h", 0, 16), ("health", "resting_hr", 30, 120), ("health", "steps", 0, 100000),
    ("workouts", "duration_min", 1, 600), ("workouts", "distance_km", 0, 300), ("workouts", "kcal", 0, 5000),
    ("goals", "kcal_training", 800, 6000), ("goals", "kcal_rest", 800, 6000),
    ("goals", "protein_training", 0, 400), ("goals", "protein_rest", 0, 400),
    ("weekly_training", "adherence", 0, 1),
]

# Required columns: (table, column, severity).
NOT_NULL_CHECKS = [
    ("checkins", "date", "error"), ("health", "date", "error"),
    ("sets", "reps", "warn"), ("workouts", "duration_min", "warn"),
    ("daily", "date", "error"), ("daily", "plan_status", "error"), ("daily", "food_status", "error"),
    ("weekly_training", "week_start", "error"),
]

# One row per subject and value: (table, column).
UNIQUE_CHECKS = [("checkins", "date"), ("health", "date"), ("daily", "date"), ("weekly_training", "week_start")]

# Allowed labels: (table, column, values).
ACCEPTED_CHECKS = [
    ("plan", "weekday", WEEKDAYS),
    ("daily", "plan_status", PLAN_STATUSES),
    ("daily", "food_status", FOOD_STATUSES),
]

# Text typed in notes that must survive conversion: (table, typed column, raw column).
LOST_TEXT_CHECKS = [
    ("checkins", "energy", "energy"), ("checkins", "mood", "mood"), ("checkins", "gut", "gut"),
    ("checkins", "sleep_h_manual", "sleep_h"),
    ("health", "sleep_h", "sleep_h"), ("health", "resting_hr", "resting_hr"), ("health", "steps", "steps"),
    *[("goals", k, k) for k in GOAL_KEYS],
]

# Which date column locates a row of each table.
ROW_DATE = {"checkins": "date", "sets": "date", "health": "date", "workouts": "date",
            "goals": "valid_from", "weekly_training": "week_start", "daily": "date", "plan": "valid_from"}
HAS_FILE = {"checkins", "sets", "health", "workouts"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _file(table: str):
    return F.col("file") if table in HAS_FILE else F.lit(None).cast("string")


def check_between(df: DataFrame, table: str, column: str, lo, hi) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL passes."""
    v = F.col(column)
    return df.where(~v.between(lo, hi)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "subject_id",
        F.col(ROW_DATE[table]).alias("row_date"), _file(table).alias("file"), v.cast("double").alias("value"))


def check_not_null(df: DataFrame, table: str, column: str, severity: str) -> DataFrame:
    """Rows with NULL in a required column."""
    date_col = ROW_DATE[table]
    row_date = F.lit(None).cast("date") if date_col == column else F.col(date_col)
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(severity).alias("severity"),
        "subject_id", (_file(table) if table in HAS_FILE else F.lit(None).cast("string")).alias("file"),
        row_date.alias("row_date"))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row of the same subject."""
    counts = df.where(F.col(column).isNotNull()).groupBy("subject_id", column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "subject_id",
        F.col(column).alias("value"), "rows")


def check_accepted_values(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Distinct values outside the allowed list (exact, case-sensitive); NULL passes."""
    bad = df.where(~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated composite keys; NULLs group together."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All sixteen range checks over the staged tables and the weekly mart."""
    return _union([check_between(tables[t], t, c, lo, hi) for t, c, lo, hi in RANGE_CHECKS])


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All eight not-null checks."""
    return _union([check_not_null(tables[t], t, c, s) for t, c, s in NOT_NULL_CHECKS])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The four per-subject uniqueness checks."""
    return _union([check_unique(tables[t], t, c) for t, c in UNIQUE_CHECKS])


def accepted_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Label checks for plan weekdays and the daily statuses."""
    return _union([check_accepted_values(tables[t], t, c, v) for t, c, v in ACCEPTED_CHECKS])


def duplicate_session_keys(sessions: DataFrame) -> DataFrame:
    """Repeated (subject_id, date, exercise) keys of the exercise-session table."""
    return check_unique_combination(sessions, ["subject_id", "date", "exercise"])


def _converted(table: str, typed: str, raw_col):
    if table == "checkins":
        return C.to_double(raw_col)
    if table == "health":
        return C.digits_to_int(raw_col) if typed == "steps" else C.comma_decimal_to_double(raw_col)
    return C.rounded_int(strip(raw_col))


def lost_text_warnings(raw_checkins: DataFrame, raw_health: DataFrame, goal_ranges: DataFrame) -> DataFrame:
    """Text present in a note whose converted value is NULL.

    The conversion is recomputed from the raw text with the same expression
    the staging table uses, so no join between raw and typed rows is needed.
    `goal_ranges` are the kept goals versions with their `valid_from`.
    """
    sources = {"checkins": raw_checkins, "health": raw_health, "goals": goal_ranges}
    frames = []
    for table, typed, raw in LOST_TEXT_CHECKS:
        df = sources[table]
        raw_col = F.col(raw)
        frames.append(df.where(raw_col.isNotNull() & _converted(table, typed, raw_col).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(typed).alias("column_name"), "subject_id",
            _file(table).alias("file"), F.col(ROW_DATE[table]).alias("row_date"),
            raw_col.alias("raw_value")))
    return _union(frames)


def unparsed_tokens(sets: DataFrame, workouts: DataFrame) -> DataFrame:
    """Gym tokens and watch lines that kept their text but gave no numbers."""
    s = sets.where(F.col("reps").isNull()).select(
        F.lit("set").alias("kind"), "subject_id", "date", "file",
        F.col("exercise").alias("name"), F.col("set_text").alias("text"))
    w = workouts.where(F.coalesce("duration_min", "distance_km", "kcal").isNull()).select(
        F.lit("workout").alias("kind"), "subject_id", "date", "file",
        F.col("workout").alias("name"), F.col("workout_text").alias("text"))
    return s.unionByName(w)


REPORT_SCHEMA = "check_name STRING, table_name STRING, column_name STRING, severity STRING"


def check_list(spark: SparkSession) -> DataFrame:
    """Every configured check with its kind, table, column and severity."""
    rows = []
    for t, c, _, _ in RANGE_CHECKS:
        rows.append(("between", t, c, "error"))
    for t, c, s in NOT_NULL_CHECKS:
        rows.append(("not_null", t, c, s))
    for t, c in UNIQUE_CHECKS:
        rows.append(("unique", t, c, "error"))
    for t, c, _ in ACCEPTED_CHECKS:
        rows.append(("accepted_values", t, c, "error"))
    rows.append(("unique_combination", "exercise_sessions", "date,exercise", "error"))
    for t, c, _ in LOST_TEXT_CHECKS:
        rows.append(("lost_text", t, c, "warn"))
    rows.append(("note_errors", "notes", "file", "warn"))
    return spark.createDataFrame(
        [(f"{k}:{t}.{c}", t, c, s) for k, t, c, s in rows], REPORT_SCHEMA)


def quality_report(spark: SparkSession, ranges: DataFrame, nulls: DataFrame, dups: DataFrame,
                   labels: DataFrame, session_dups: DataFrame, lost: DataFrame, note_errors: DataFrame) -> DataFrame:
    """One row per check: failures and pass, warn or error."""
    def counted(df: DataFrame, kind: str, table=None, column=None) -> DataFrame:
        t = F.col("table_name") if table is None else F.lit(table)
        c = F.col("column_name") if column is None else F.lit(column)
        return df.select(F.concat(F.lit(kind + ":"), t, F.lit("."), c).alias("check_name"))

    failing = _union([
        counted(ranges, "between"), counted(nulls, "not_null"), counted(dups, "unique"),
        counted(labels, "accepted_values"),
        counted(session_dups, "unique_combination", "exercise_sessions", "date,exercise"),
        counted(lost, "lost_text"), counted(note_errors, "note_errors", "notes", "file"),
    ]).groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    report = check_list(spark).join(failing, "check_name", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return report.select(
        "check_name", "table_name", "column_name", "severity", failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))


def _counts_row(df: DataFrame, named: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregation over `df` giving a (check_name, failures) row per named count."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(named)])
    cells = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").cast("bigint").alias("failures"))
                      for i, (n, _) in enumerate(named)])
    return agg.select(F.inline(cells))


def _grouped_count(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Failures of a uniqueness check: the number of keys that occur more than once."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


def check_counts(tables: dict[str, DataFrame], raw_checkins: DataFrame, raw_health: DataFrame,
                 goal_ranges: DataFrame, sessions: DataFrame, note_errors: DataFrame) -> DataFrame:
    """Failure count of every check, with one aggregation per table.

    Row checks (ranges, required columns, lost text) become `count_if`
    columns of a single pass over their table, label checks count distinct
    offending values, and uniqueness checks count repeated keys. The counts
    equal the row counts of the matching violation queries.
    """
    per_table: dict[str, list[tuple[str, F.Column]]] = {}
    for t, c, lo, hi in RANGE_CHECKS:
        per_table.setdefault(t, []).append((f"between:{t}.{c}", F.count_if(~F.col(c).between(lo, hi))))
    for t, c, _ in NOT_NULL_CHECKS:
        per_table.setdefault(t, []).append((f"not_null:{t}.{c}", F.count_if(F.col(c).isNull())))
    for t, c, values in ACCEPTED_CHECKS:
        bad = F.when(~F.col(c).isin(list(values)), F.col(c))
        per_table.setdefault(t, []).append((f"accepted_values:{t}.{c}", F.count_distinct(bad)))
    frames = [_counts_row(tables[t], named) for t, named in per_table.items()]
    for t, c in UNIQUE_CHECKS:
        frames.append(_grouped_count(tables[t].where(F.col(c).isNotNull()), f"unique:{t}.{c}", ["subject_id", c]))
    frames.append(_grouped_count(sessions, "unique_combination:exercise_sessions.date,exercise",
                                 ["subject_id", "date", "exercise"]))
    sources = {"checkins": raw_checkins, "health": raw_health, "goals": goal_ranges}
    lost: dict[str, list[tuple[str, F.Column]]] = {}
    for table, typed, raw in LOST_TEXT_CHECKS:
        raw_col = F.col(raw)
        lost.setdefault(table, []).append(
            (f"lost_text:{table}.{typed}", F.count_if(raw_col.isNotNull() & _converted(table, typed, raw_col).isNull())))
    frames += [_counts_row(sources[t], named) for t, named in lost.items()]
    frames.append(note_errors.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("note_errors:notes.file").alias("check_name"), "failures"))
    return _union(frames)


def report_from_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Join failure counts to the list of checks and decide pass, warn or error."""
    report = check_list(spark).join(counts, "check_name", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return report.select(
        "check_name", "table_name", "column_name", "severity", failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))
