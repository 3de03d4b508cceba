"""Views across the population: who keeps logging, and which words go with how people feel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.functions import text as T
from trainbook.functions.casts import to_double
from trainbook.functions.dates import as_date, month_start

WORD = r"[\p{L}\p{M}]+"


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def journal_retention(subjects: DataFrame, dates: DataFrame, as_of) -> DataFrame:
    """Per enrolment month and month since: how many of its people logged anything.

    Every month up to `as_of` has a row, also when nobody logged. Dates before
    the enrolment month or after `as_of` do not count.
    """
    end = as_date(as_of)
    people = subjects.select("subject_id", month_start(F.col("enrolled_at")).cast("date").alias("cohort_month")).where(F.col("cohort_month") <= end)
    months = (dates.where(F.col("date") <= end).select("subject_id", month_start(F.col("date")).alias("month")).distinct()
              .join(people, "subject_id").where(F.col("month") >= F.col("cohort_month")))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("month_number")
    active = months.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active"))
    cohorts = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("people"))
    last = _month_number(end) - _month_number(F.col("cohort_month"))
    grid = cohorts.select("cohort_month", "people", F.explode(F.sequence(F.lit(0), last)).alias("month_number"))
    counted = grid.join(active, ["cohort_month", "month_number"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return counted.select("cohort_month", "month_number", "people", "active", (F.col("active") / F.col("people")).alias("share"))


def check_in_words(dated: DataFrame) -> DataFrame:
    """Per word of the morning notes: notes and writers, their energy, and the energy these writers usually have.

    A word counts once per note, in lower case. Words are first counted per
    writer, so a frequent word or a busy writer is reduced before the join.
    """
    text = T.normalize_text(F.col("text"))
    words = F.array_distinct(F.transform(F.regexp_extract_all(T.body_text(text), F.lit(WORD), 0), F.lower))
    notes = (dated.where(F.col("folder") == "Days").withColumn("_h", T.header_entries(text))
             .select("subject_id", to_double(T.header_value(F.col("_h"), "energy")).alias("energy"), words.alias("words")))
    usual = notes.groupBy("subject_id").agg(F.avg("energy").alias("_usual"))
    written = notes.select("subject_id", "energy", F.explode("words").alias("word")).groupBy("word", "subject_id").agg(
        F.count(F.lit(1)).alias("_notes"), F.sum("energy").alias("_sum"), F.count("energy").alias("_rated"))
    rated = F.nullif(F.sum("_rated"), F.lit(0))
    return written.join(usual, "subject_id").groupBy("word").agg(
        F.sum("_notes").alias("notes"), F.count(F.lit(1)).alias("subjects"),
        (F.sum("_sum") / rated).alias("avg_energy"), (F.sum(F.col("_usual") * F.col("_rated")) / rated).alias("usual_energy"))
