"""Runnable jobs: each takes a SparkSession and the folder of landing tables
and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the
landing tables it needs from `<root>/<name>.parquet` and composes operators;
none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.operators import daily as D
from trainbook.operators import extract as X
from trainbook.operators import history as H
from trainbook.operators import notes_out as O
from trainbook.operators import periodic as P
from trainbook.operators import population as N
from trainbook.operators import sessions as S
from trainbook.operators import wearables as W
from trainbook.operators.staging import normalize_name
from trainbook.plans.journal import DEFAULT_AS_OF, Journal
from trainbook.sources.food import food_daily as _food_daily
from trainbook.sources.tables import read_table


def _j(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> Journal:
    return Journal.from_root(spark, root, as_of=as_of)


# Notes and raw tables.
def current_notes(spark, root):
    """Latest capture of every note path."""
    return _j(spark, root).notes


def dated_notes(spark, root):
    """Current dated-folder notes with a real date in the name."""
    return _j(spark, root).dated


def note_date_errors(spark, root):
    """Dated-folder notes with an impossible date or undecodable text."""
    return _j(spark, root).note_errors


def header_values(spark, root):
    """Header keys and values of every current note."""
    return X.header_values(_j(spark, root).notes)


def note_fields(spark, root):
    """Every bullet of every current note."""
    return X.note_fields(_j(spark, root).notes)


def raw_checkins(spark, root):
    """Raw check-ins: one row per dated Days note with its ratings and typed sleep as text."""
    return _j(spark, root).raw_checkins


def raw_sets(spark, root):
    """Raw gym sets: one row per set token of every Workouts bullet, bad tokens kept."""
    return _j(spark, root).raw_sets


def raw_health(spark, root):
    """Raw watch days: one row per dated Health note with sleep, heart rate and steps as text."""
    return _j(spark, root).raw_health


def raw_workouts(spark, root):
    """Raw watch workouts: one row per Health bullet with minutes, distance and energy."""
    return _j(spark, root).raw_workouts


def current_plan_row(spark, root):
    """The plan row per person as read now from the current Plan.md."""
    return _j(spark, root).raw_plan


def current_goals_row(spark, root):
    """The goals row per person as read now from the current Goals.md."""
    return _j(spark, root).raw_goals


def food_daily(spark, root, since=None):
    """The food service's current totals per person and day."""
    return _food_daily(read_table(spark, root, "food_days"), since=since)


# Staging.
def stage_checkins(spark, root):
    """Typed check-ins (no decimal-comma repair)."""
    return _j(spark, root).checkins


def stage_health(spark, root):
    """Typed watch days with decimal-comma repair and digits-only steps."""
    return _j(spark, root).health


def stage_sets(spark, root):
    """Gym sets with trimmed, lower-cased exercise names."""
    return _j(spark, root).sets


def stage_workouts(spark, root):
    """Watch workouts with trimmed, lower-cased names."""
    return _j(spark, root).workouts


# History.
def plan_history(spark, root):
    """Versioned history of each person's weekly plan."""
    return _j(spark, root).plan_history


def goals_history(spark, root):
    """Versioned history of each person's nutrition targets."""
    return _j(spark, root).goals_history


def staged_plan(spark, root):
    """Plan validity table: version and weekday with a half-open date range."""
    return _j(spark, root).staged_plan


def staged_goals(spark, root):
    """Goals validity table with integer targets."""
    return _j(spark, root).staged_goals


def config_gaps(spark, root):
    """Date spans with no plan or no goals in force."""
    j = _j(spark, root)
    return H.config_gaps(j.staged_plan, j.staged_goals)


def plan_change_log(spark, root):
    """Every weekday edit of every plan."""
    return H.plan_change_log(_j(spark, root).plan_history)


# The daily table and its parts.
def date_spine(spark, root, as_of=DEFAULT_AS_OF):
    """Dense calendar per person from the first logged day to the as-of date."""
    return _j(spark, root, as_of).spine


def plan_as_of(spark, root, as_of=DEFAULT_AS_OF):
    """The planned session in force on each calendar day."""
    j = _j(spark, root, as_of)
    return D.plan_as_of(j.spine, j.staged_plan).select("subject_id", "date", "planned_session", "is_planned_training")


def goals_as_of(spark, root, as_of=DEFAULT_AS_OF):
    """The targets in force on each calendar day."""
    j = _j(spark, root, as_of)
    return D.goals_as_of(j.spine, j.staged_goals).select("subject_id", "date", *D.GOAL_TARGETS)


def daily_cardio(spark, root):
    """Daily watch cardio minutes, distance and energy."""
    return D.daily_cardio(_j(spark, root).workouts)


def daily_strength(spark, root):
    """Daily distinct exercises, parsed sets and volume."""
    return D.daily_strength(_j(spark, root).sets)


def daily_plan_status(spark, root, as_of=DEFAULT_AS_OF):
    """Each day judged against the plan: done, planned, skipped, extra or rest."""
    j = _j(spark, root, as_of)
    return D.daily_plan_status(D.plan_as_of(j.spine, j.staged_plan), D.daily_strength(j.sets), as_of)


def daily_nutrition(spark, root, as_of=DEFAULT_AS_OF):
    """Each day's intake against the plan-chosen targets."""
    j = _j(spark, root, as_of)
    return D.daily_nutrition(D.plan_as_of(j.spine, j.staged_plan), D.goals_as_of(j.spine, j.staged_goals), j.food)


def daily_wellbeing(spark, root, as_of=DEFAULT_AS_OF):
    """Daily ratings, sleep, vitals and next-morning ratings."""
    j = _j(spark, root, as_of)
    return D.daily_wellbeing(j.spine, j.checkins, j.health, as_of)


def daily_facts(spark, root, as_of=DEFAULT_AS_OF):
    """The daily table."""
    return _j(spark, root, as_of).daily


def exercise_sessions(spark, root):
    """Strength progression per person, day and exercise."""
    return _j(spark, root).sessions


def weekly_training(spark, root, as_of=DEFAULT_AS_OF):
    """Weekly plan adherence per person."""
    return _j(spark, root, as_of).weekly


def personal_records(spark, root):
    """Sessions that beat the best earlier estimated one-rep max."""
    return S.personal_records(_j(spark, root).sessions)


def weekly_exercise_volume(spark, root):
    """Weekly sets, reps, volume and session days per exercise."""
    return S.weekly_exercise_volume(_j(spark, root).sets)


def exercise_popularity_topk(spark, root, k=10):
    """Each month's most widely practised exercises."""
    return S.exercise_popularity_topk(_j(spark, root).sets, k)


def distinct_exercises_approx(spark, root):
    """Monthly approximate count of distinct exercise names."""
    return S.distinct_exercises_approx(_j(spark, root).raw_sets)


def monthly_summary(spark, root, as_of=DEFAULT_AS_OF):
    """Monthly days tracked, outcomes, food logging and averages."""
    return P.monthly_summary(_j(spark, root, as_of).daily)


def rolling_7day_means(spark, root, as_of=DEFAULT_AS_OF):
    """Trailing seven-day means of sleep, steps, intake and energy."""
    return P.rolling_7day_means(_j(spark, root, as_of).daily)


def energy_correlations(spark, root, as_of=DEFAULT_AS_OF):
    """Per person, correlation of day measures with next-morning ratings."""
    return P.energy_correlations(_j(spark, root, as_of).daily)


def weekday_adherence(spark, root, as_of=DEFAULT_AS_OF):
    """Population adherence per weekday."""
    return P.weekday_adherence(_j(spark, root, as_of).daily)


def protein_hit_rate_weekly(spark, root, as_of=DEFAULT_AS_OF):
    """Weekly share of judged days that met the protein target."""
    return P.protein_hit_rate_weekly(_j(spark, root, as_of).daily)


def adherence_quantiles_approx(spark, root, as_of=DEFAULT_AS_OF):
    """Weekly approximate quartiles of adherence across people."""
    return P.adherence_quantiles_approx(_j(spark, root, as_of).weekly)


def workout_type_monthly(spark, root):
    """Monthly watch workouts per person and type."""
    return P.workout_type_monthly(_j(spark, root).workouts)


def subject_activity_summary(spark, root, as_of=DEFAULT_AS_OF):
    """Per person, how much of each data kind exists."""
    j = _j(spark, root, as_of)
    return P.subject_activity_summary(j.subjects, j.spine, j.dated, j.food, j.plan_history, j.goals_history)


def note_capture_lag(spark, root):
    """Notes per folder and days between a note's date and when it was written."""
    from trainbook.sources.notes import note_capture_lag as _lag
    return _lag(_j(spark, root).notes)


def food_refetch_changes(spark, root):
    """Days whose food totals were fetched more than once, with first and last values."""
    from trainbook.sources.food import food_refetch_changes as _changes
    return _changes(read_table(spark, root, "food_days"))


# Data checks.
def range_violations(spark, root):
    """Rows outside the configured inclusive ranges."""
    return _j(spark, root).range_violations()


def null_violations(spark, root):
    """NULLs in required columns."""
    return _j(spark, root).null_violations()


def duplicate_keys(spark, root):
    """Per-person dates that occur more than once."""
    return _j(spark, root).duplicate_keys()


def accepted_value_violations(spark, root):
    """Labels outside the allowed lists."""
    return _j(spark, root).accepted_value_violations()


def duplicate_session_keys(spark, root):
    """Repeated session keys in the exercise-session table."""
    return _j(spark, root).duplicate_session_keys()


def lost_text_warnings(spark, root):
    """Typed text lost in conversion to numbers."""
    return _j(spark, root).lost_text_warnings()


def unparsed_tokens(spark, root):
    """Gym tokens and watch lines that gave no numbers."""
    j = _j(spark, root)
    from trainbook.operators.quality import unparsed_tokens as _unparsed
    return _unparsed(j.sets, j.workouts)


def quality_report(spark, root):
    """One row per data check with failures and outcome."""
    return _j(spark, root).quality_report()


# Wearables.
def _samples(spark, root):
    return read_table(spark, root, "device_samples"), read_table(spark, root, "subjects")


def wearable_daily(spark, root):
    """Daily band sleep, resting heart rate and steps."""
    return W.wearable_daily(*_samples(spark, root))


def wearable_workouts(spark, root):
    """Band workouts numbered within the day."""
    return W.wearable_workouts(*_samples(spark, root))


def source_overlap(spark, root):
    """Days on which both band and phone logged steps."""
    return W.source_overlap(*_samples(spark, root))


def sleep_episodes(spark, root):
    """Band sleep samples merged into episodes."""
    return W.sleep_episodes(*_samples(spark, root))


def sample_sync_lag(spark, root):
    """Rows per source and sync-delay bucket, with re-sends."""
    return W.sample_sync_lag(read_table(spark, root, "device_samples"))


def active_subjects_approx(spark, root):
    """Per day, samples and approximate active people."""
    return W.active_subjects_approx(read_table(spark, root, "device_samples"))


def daily_steps_quantiles_approx(spark, root):
    """Per day, approximate percentiles of band steps."""
    return W.daily_steps_quantiles_approx(wearable_daily(spark, root))


def health_note_consistency(spark, root):
    """Health-note figures next to the same day's figures recomputed from band samples."""
    return W.health_note_consistency(_j(spark, root).health, wearable_daily(spark, root))


def daily_facts_from_samples(spark, root, as_of=DEFAULT_AS_OF):
    """The daily table with sleep, vitals and cardio from band samples instead of Health notes."""
    j = _j(spark, root, as_of)
    samples, subjects = _samples(spark, root)
    band_days = W.wearable_daily(samples, subjects)
    band_workouts = W.wearable_workouts(samples, subjects).select(
        "subject_id", "date", normalize_name(F.col("workout")).alias("workout"),
        "duration_min", "distance_km", "kcal")
    return D.daily_facts(j.checkins, j.sets, band_days, band_workouts, j.food,
                         j.staged_plan, j.staged_goals, as_of)


# Model, history and whole-run jobs.
def next_energy_model(spark, root, as_of=DEFAULT_AS_OF):
    """Next-morning energy predicted for every day by a population model."""
    from trainbook.operators.model import next_energy_model as _model
    return _model(_j(spark, root, as_of).daily)


def history_replay(spark, root, history_path=None):
    """Plan history rebuilt by replaying every run in time order, stored after each step."""
    from trainbook.plans.stateful import replay_history
    from trainbook.sources.store import run_dir
    path = history_path or run_dir(spark, "plan-history-replay")
    return replay_history(spark, read_table(spark, root, "plan_observations"), X.PLAN_KEYS, path)


def restated_days(spark, root, cutoff=None, as_of="2026-09-30"):
    """Days whose daily rows change when data arriving after `cutoff` is added."""
    import datetime as dt
    from trainbook.plans.stateful import restated_days as _restated
    cutoff = cutoff or dt.datetime(2026, 10, 1)
    return _restated(_j(spark, root), cutoff, as_of)


def nightly_refresh(spark, root, out_dir=None, as_of=DEFAULT_AS_OF):
    """The whole nightly job; returns its data-check report."""
    from trainbook.plans.nightly import nightly_refresh as _nightly
    return _nightly(spark, root, out_dir, as_of)


def training_load_ratio(spark, root, as_of=DEFAULT_AS_OF):
    """Acute (7-day) to chronic (28-day) strength load per person and day."""
    j = _j(spark, root, as_of)
    return P.training_load_ratio(j.spine, D.daily_strength(j.sets))


def sleep_regularity(spark, root):
    """Weekly nights slept and spread of bedtimes and wake times from band sleep."""
    return W.sleep_regularity(sleep_episodes(spark, root))


def target_change_effect(spark, root, as_of=DEFAULT_AS_OF):
    """Intake against target in the two weeks before and after each goals change."""
    j = _j(spark, root, as_of)
    return P.target_change_effect(j.daily, j.staged_goals)


def lift_trends(spark, root, as_of=DEFAULT_AS_OF):
    """Best estimate, sessions since then and weekly gain per person and exercise."""
    return S.lift_trends(_j(spark, root, as_of).sessions, as_of)


def journal_retention(spark, root, as_of=DEFAULT_AS_OF):
    """Share of each enrolment month's people who still log anything, month by month."""
    j = _j(spark, root, as_of)
    return N.journal_retention(j.subjects, D.logged_dates(j.checkins, j.sets, j.health, j.food), as_of)


def check_in_words(spark, root):
    """Words of the morning notes with the energy that goes with them."""
    return N.check_in_words(_j(spark, root).dated)


def imported_energy_model(spark, root):
    """Next-morning energy of every imported day, predicted from the day's measures."""
    from trainbook.operators.model import imported_energy_model as _model
    return _model(read_table(spark, root, "imported_days"))


def _exported(spark, notes, folder, vault, replace):
    """Write the notes once as a table, then as files of the vault; return the table."""
    from trainbook.sources.notes import write_note_files, write_notes_table
    from trainbook.sources.store import run_dir
    written = write_notes_table(notes, run_dir(spark, "written-notes"))
    write_note_files(written.withColumns({"folder": F.lit(folder), "content": F.encode("text", "UTF-8")}),
                     vault or run_dir(spark, "vault"), replace)
    return written


def dashboard_notes(spark, root, vault=None, as_of=DEFAULT_AS_OF):
    """A dashboard note per person and week, written to the `Dashboard` folder of the vaults under `vault`."""
    j = _j(spark, root, as_of)
    return _exported(spark, O.dashboard_notes(j.weekly, j.daily, j.sessions, as_of), "Dashboard", vault, True)


def health_note_backfill(spark, root, vault=None):
    """The missing Health notes, written from band samples to the vaults under `vault`; readable notes stay."""
    samples, subjects = _samples(spark, root)
    notes = O.missing_health_notes(W.wearable_daily(samples, subjects), W.wearable_workouts(samples, subjects), _j(spark, root).dated)
    return _exported(spark, notes, "Health", vault, False)
