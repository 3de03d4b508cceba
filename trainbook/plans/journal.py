"""The journal's tables, built lazily from the landing tables.

`Journal` wires the operators together the way the nightly job does: notes to
raw tables, staging, history, the three marts and the data checks. Each
property is a lazy DataFrame; nothing runs until a caller writes or collects
one, so Catalyst sees each requested table as one plan and prunes what it
does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trainbook.operators import daily as D
from trainbook.operators import extract as X
from trainbook.operators import history as H
from trainbook.operators import periodic as P
from trainbook.operators import quality as Q
from trainbook.operators import sessions as S
from trainbook.operators import staging as ST
from trainbook.sources.food import food_daily
from trainbook.sources.notes import all_dated_notes, current_notes, dated_notes, note_date_errors
from trainbook.sources.tables import optional_table, read_table

# The calendar end used when a caller gives none: the last day of the data year.
DEFAULT_AS_OF = "2026-12-31"


class Journal:
    """Derived tables of a population's journals, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, journal_files: DataFrame | None, plan_observations: DataFrame | None = None,
                 goal_observations: DataFrame | None = None, food_days: DataFrame | None = None,
                 subjects: DataFrame | None = None, as_of=DEFAULT_AS_OF, food_since=None):
        self.spark = spark
        self.journal_files = journal_files
        self.plan_observations = plan_observations
        self.goal_observations = goal_observations
        self.food_days = food_days
        self.subjects = subjects
        self.as_of = as_of
        self.food_since = food_since
        self.given: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> "Journal":
        """Read the landing tables from `<root>/<name>.parquet`."""
        def t(name):
            return read_table(spark, root, name)
        return cls(spark, t("journal_files"), t("plan_observations"), t("goal_observations"),
                   optional_table(spark, root, "food_days"), t("subjects"), as_of=as_of)

    def using(self, **tables: DataFrame) -> "Journal":
        """A copy whose named tables (any property below) are replaced, for
        example by tables that a job has already written. Replacements made
        before stay in force."""
        other = Journal(self.spark, self.journal_files, self.plan_observations, self.goal_observations,
                        self.food_days, self.subjects, as_of=self.as_of, food_since=self.food_since)
        other.given = {**self.given, **tables}
        other.__dict__.update(other.given)
        return other

    # Notes and raw tables.
    @cached_property
    def notes(self) -> DataFrame:
        return current_notes(self.journal_files)

    @cached_property
    def dated(self) -> DataFrame:
        return dated_notes(self.notes)

    @cached_property
    def note_errors(self) -> DataFrame:
        return note_date_errors(self.notes)

    @cached_property
    def raw_checkins(self) -> DataFrame:
        return X.raw_checkins(self.dated)

    @cached_property
    def raw_sets(self) -> DataFrame:
        return X.raw_sets(self.dated)

    @cached_property
    def raw_health(self) -> DataFrame:
        return X.raw_health(self.dated)

    @cached_property
    def raw_workouts(self) -> DataFrame:
        return X.raw_workouts(self.dated)

    @cached_property
    def raw_plan(self) -> DataFrame:
        return X.current_plan_row(self.subjects, self.notes)

    @cached_property
    def raw_goals(self) -> DataFrame:
        return X.current_goals_row(self.subjects, self.notes)

    # Staging.
    @cached_property
    def checkins(self) -> DataFrame:
        return ST.stage_checkins(self.raw_checkins)

    @cached_property
    def health(self) -> DataFrame:
        return ST.stage_health(self.raw_health)

    @cached_property
    def sets(self) -> DataFrame:
        return ST.stage_sets(self.raw_sets)

    @cached_property
    def workouts(self) -> DataFrame:
        return ST.stage_workouts(self.raw_workouts)

    @cached_property
    def food(self) -> DataFrame:
        return food_daily(self.food_days, since=self.food_since, spark=self.spark)

    # History.
    @cached_property
    def plan_history(self) -> DataFrame:
        return H.plan_history(self.plan_observations)

    @cached_property
    def goals_history(self) -> DataFrame:
        return H.goals_history(self.goal_observations)

    @cached_property
    def staged_plan(self) -> DataFrame:
        return H.staged_plan(self.plan_history)

    @cached_property
    def staged_goals(self) -> DataFrame:
        return H.staged_goals(self.goals_history)

    # Marts.
    @cached_property
    def spine(self) -> DataFrame:
        return D.date_spine(D.logged_dates(self.checkins, self.sets, self.health, self.food), self.as_of)

    @cached_property
    def daily(self) -> DataFrame:
        j = self
        if not self.given.keys() & {"notes", "dated", "raw_sets"}:
            # Nothing is written yet: read the captures once for all kinds of notes.
            j = self.using(dated=all_dated_notes(self.journal_files))
        return D.daily_facts(j.checkins, j.sets, j.health, j.workouts, j.food, j.staged_plan, j.staged_goals, self.as_of)

    @cached_property
    def sessions(self) -> DataFrame:
        return S.exercise_sessions(self.sets)

    @cached_property
    def weekly(self) -> DataFrame:
        return P.weekly_training(self.daily)

    # Checks.
    @cached_property
    def check_tables(self) -> dict[str, DataFrame]:
        return {
            "checkins": self.checkins, "sets": self.sets, "health": self.health,
            "workouts": self.workouts, "goals": self.staged_goals, "plan": self.staged_plan,
            "daily": self.daily, "weekly_training": self.weekly,
        }

    def range_violations(self) -> DataFrame:
        return Q.range_violations(self.check_tables)

    def null_violations(self) -> DataFrame:
        return Q.null_violations(self.check_tables)

    def duplicate_keys(self) -> DataFrame:
        return Q.duplicate_keys(self.check_tables)

    def accepted_value_violations(self) -> DataFrame:
        return Q.accepted_value_violations(self.check_tables)

    def duplicate_session_keys(self) -> DataFrame:
        return Q.duplicate_session_keys(self.sessions)

    def lost_text_warnings(self) -> DataFrame:
        goal_ranges = H.validity_intervals(self.goals_history, X.GOAL_KEYS)
        return Q.lost_text_warnings(self.raw_checkins, self.raw_health, goal_ranges)

    def quality_report(self) -> DataFrame:
        """One row per data check, counted with one aggregation per table."""
        goal_ranges = H.validity_intervals(self.goals_history, X.GOAL_KEYS)
        counts = Q.check_counts(self.check_tables, self.raw_checkins, self.raw_health, goal_ranges,
                                self.sessions, self.note_errors)
        return Q.report_from_counts(self.spark, counts)
