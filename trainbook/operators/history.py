"""Versioned history (type-2 slowly changing dimension) of plans and goals.

Each nightly run observes a person's Plan.md and Goals.md. History keeps one
row per version: the texts plus the observation time that opened the version
and the one that closed it. All windows are partitioned by subject, so work
spreads over people and no subject affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.functions.dates import DAWN, FOREVER, WEEKDAYS
from trainbook.functions import casts as C
from trainbook.functions.text import strip
from trainbook.operators.extract import GOAL_KEYS, PLAN_KEYS

# Session words that mean a rest day.
REST_WORDS = ["rest", "off", "-"]


def scd2_history(observations: DataFrame, cols: list[str], key: str = "subject_id", ts: str = "observed_at") -> DataFrame:
    """Versions from observations: a version opens at the first observation and
    at each observation whose tracked texts differ (case-sensitive, NULL-safe)
    from the previous one; it closes where the next version opens.

    A repeated observation equals the one before it and opens nothing. Both
    steps use one order of a subject's observations, so rows are shuffled once.
    """
    order = Window.partitionBy(key).orderBy(ts)
    texts = F.struct(*cols)
    opened = (observations.select(key, ts, *cols, F.lag(texts).over(order).alias("_before"))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(texts)))
    return opened.select(key, F.col(ts).alias("version_from"), F.lead(ts).over(order).alias("version_to"), *cols)


def scd2_apply(history: DataFrame, runs: DataFrame, cols: list[str], key: str = "subject_id",
               ts: str = "observed_at") -> DataFrame:
    """Merge one or more runs into stored history and return the full new history.

    Closed versions pass through untouched. For each subject the open version
    is replayed together with its runs that are newer than the version's start;
    a run at or before that start is a retry or out of date and changes
    nothing. Applying runs in one batch gives the same history as applying
    them one at a time, and applying the same runs again changes nothing.
    """
    closed = history.where(F.col("version_to").isNotNull())
    open_ = history.where(F.col("version_to").isNull())
    starts = open_.select(key, F.col("version_from").alias("_open_from"))
    fresh = (
        runs.select(key, ts, *cols)
        .join(starts, key, "left")
        .where(F.col("_open_from").isNull() | (F.col(ts) > F.col("_open_from")))
        .drop("_open_from")
    )
    seeds = open_.select(key, F.col("version_from").alias(ts), *cols)
    rebuilt = scd2_history(seeds.unionByName(fresh), cols, key, ts)
    return closed.select(rebuilt.columns).unionByName(rebuilt)


def plan_history(plan_observations: DataFrame) -> DataFrame:
    """History of each person's weekly plan."""
    return scd2_history(plan_observations, PLAN_KEYS)


def goals_history(goal_observations: DataFrame) -> DataFrame:
    """History of each person's nutrition targets."""
    return scd2_history(goal_observations, GOAL_KEYS)


def drop_empty_versions(history: DataFrame, cols: list[str]) -> DataFrame:
    """Versions whose tracked texts are all NULL (a missing or emptied file) are dropped."""
    return history.where(F.coalesce(*[F.col(c) for c in cols]).isNotNull())


def mark_first_version(history: DataFrame, key: str = "subject_id") -> DataFrame:
    """Flag each subject's earliest version (`is_first`)."""
    order = Window.partitionBy(key).orderBy("version_from")
    return history.withColumn("is_first", F.lag("version_from").over(order).isNull())


def validity_intervals(history: DataFrame, cols: list[str], key: str = "subject_id") -> DataFrame:
    """Drop empty versions, then turn version times into half-open date ranges.

    Emptiness is judged before the first version is found, so the earliest
    kept version is stretched back to 1900-01-01; the open version runs to
    9999-12-31. A version that was closed by an emptied file keeps its end,
    which leaves a gap.
    """
    kept = mark_first_version(drop_empty_versions(history, cols), key)
    return kept.select(
        *[c for c in kept.columns if c != "is_first"],
        F.when(F.col("is_first"), F.lit(DAWN)).otherwise(F.to_date("version_from")).alias("valid_from"),
        F.coalesce(F.to_date("version_to"), F.lit(FOREVER)).alias("valid_to"),
    )


def unpivot_schedule(versions: DataFrame, days=tuple(WEEKDAYS)) -> DataFrame:
    """One row per version and weekday with a non-NULL text (`weekday`, `text`)."""
    cells = F.array(*[F.struct(F.lit(d).alias("weekday"), F.col(d).alias("text")) for d in days])
    keep = [c for c in versions.columns if c not in days]
    return versions.select(*keep, F.inline(cells)).where(F.col("text").isNotNull())


def staged_plan(history: DataFrame) -> DataFrame:
    """One row per kept plan version and filled weekday, with a training flag."""
    ranges = validity_intervals(history, PLAN_KEYS).select("subject_id", "valid_from", "valid_to", *WEEKDAYS)
    cells = unpivot_schedule(ranges)
    session = F.lower(strip(F.col("text")))
    return cells.select(
        "subject_id", "valid_from", "valid_to", "weekday",
        session.alias("session"),
        (~session.isin(REST_WORDS)).alias("is_training"),
    )


def staged_goals(history: DataFrame) -> DataFrame:
    """One row per kept goals version with integer targets (rounded half away from zero)."""
    ranges = validity_intervals(history, GOAL_KEYS)
    return ranges.select(
        "subject_id", "valid_from", "valid_to",
        *[C.rounded_int(strip(F.col(c))).alias(c) for c in GOAL_KEYS],
    )


def uncovered_ranges(ranges: DataFrame, key: list[str]) -> DataFrame:
    """Maximal half-open ranges inside [1900-01-01, 9999-12-31) that no
    `[valid_from, valid_to)` of the same key covers (gaps and islands)."""
    spans = ranges.where(F.col("valid_from") < F.col("valid_to")).select(*key, "valid_from", "valid_to")
    w = Window.partitionBy(*key).orderBy("valid_from", "valid_to")
    reach = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    inner = spans.select(*key, reach.alias("gap_from"), F.col("valid_from").alias("gap_to"))
    inner = inner.where(F.col("gap_from").isNotNull() & (F.col("gap_from") < F.col("gap_to")))
    bounds = ranges.groupBy(*key).agg(
        F.min(F.when(F.col("valid_from") < F.col("valid_to"), F.col("valid_from"))).alias("lo"),
        F.max(F.when(F.col("valid_from") < F.col("valid_to"), F.col("valid_to"))).alias("hi"),
    )
    head = bounds.select(*key, F.lit(DAWN).alias("gap_from"),
                         F.coalesce("lo", F.lit(FOREVER)).alias("gap_to"))
    tail = bounds.where(F.col("hi").isNotNull()).select(*key, F.col("hi").alias("gap_from"),
                                                         F.lit(FOREVER).alias("gap_to"))
    edges = head.unionByName(tail).where(F.col("gap_from") < F.col("gap_to"))
    return inner.unionByName(edges)


def config_gaps(plan: DataFrame, goals: DataFrame) -> DataFrame:
    """Date spans with no plan or no goals in force, per subject and kind."""
    p = plan.select("subject_id", "valid_from", "valid_to", F.lit("plan").alias("kind"))
    g = goals.select("subject_id", "valid_from", "valid_to", F.lit("goals").alias("kind"))
    gaps = uncovered_ranges(p.unionByName(g), ["subject_id", "kind"])
    return gaps.select("subject_id", "kind", "gap_from", "gap_to")


def plan_change_log(history: DataFrame) -> DataFrame:
    """One row per plan version (except a subject's first) and weekday whose text changed."""
    w = Window.partitionBy("subject_id").orderBy("version_from")
    prev = history.select(
        "subject_id", "version_from",
        F.lag("version_from").over(w).alias("_prev_from"),
        *[F.col(d).alias(f"new_{d}") for d in WEEKDAYS],
        *[F.lag(d).over(w).alias(f"old_{d}") for d in WEEKDAYS],
    ).where(F.col("_prev_from").isNotNull())
    days = F.array(*[
        F.struct(F.lit(d).alias("weekday"), F.col(f"old_{d}").alias("old_session"),
                 F.col(f"new_{d}").alias("new_session"))
        for d in WEEKDAYS
    ])
    cells = prev.select("subject_id", F.col("version_from").alias("changed_at"), F.inline(days))
    return cells.where(~F.col("old_session").eqNullSafe(F.col("new_session")))
