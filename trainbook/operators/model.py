"""A population model of next-morning energy from the day's sleep, training,
activity and intake.

Training uses Spark ML's distributed linear regression over the daily table;
missing inputs are filled with training medians and flagged, so days with
partial data still score. People are split into training and held-out groups
by a hash of their id, so the held-out error measures how the model does on
people it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.functions.dates import as_date
from trainbook.sources.store import checkpoint_ready

NUMERIC = ["sleep_h", "steps", "kcal", "protein_g", "volume_kg", "cardio_min", "energy"]
FLAGS = ["trained", "planned_training", "skipped"]


def _flags() -> dict:
    return {
        "trained": F.col("plan_status").isin("done", "extra"),
        "planned_training": F.col("is_planned_training"),
        "skipped": F.col("plan_status") == "skipped",
    }


def _features(daily: DataFrame, holdout_share: float) -> DataFrame:
    rows = daily.select(
        "subject_id", "date", F.col("next_energy").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.coalesce(e, F.lit(False)).cast("double").alias(n) for n, e in _flags().items()],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC],
    )
    bucket = F.pmod(F.xxhash64("subject_id"), F.lit(1000)) / F.lit(1000.0)
    return rows.withColumn("split", F.when(bucket < holdout_share, "test").otherwise("train"))


def next_energy_model(daily: DataFrame, holdout_share: float = 0.2, reg: float = 0.1) -> DataFrame:
    """Fit on training people's labelled days and score every day.

    Returns one row per daily row: subject_id, date, split, next_energy (the
    label, NULL when tomorrow has no check-in) and predicted_next_energy.
    """
    # Fitting passes over the data several times; cut the lineage once so the
    # daily table is not recomputed on every pass.
    checkpoint_ready(daily.sparkSession)
    rows = _features(daily, holdout_share).checkpoint()
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    # Medians of the training rows fill missing inputs (0 where a column has
    # no value at all); one row of medians comes back to the driver.
    medians = train.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in NUMERIC]).first()
    imputed = [f"{c}_filled" for c in NUMERIC]
    rows = rows.select("*", *[F.coalesce(F.col(c), F.lit(medians[c] if medians[c] is not None else 0.0))
                              .cast("double").alias(f"{c}_filled") for c in NUMERIC])
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    stages = [
        VectorAssembler(inputCols=imputed + list(FLAGS) + [f"{c}_missing" for c in NUMERIC],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                         standardization=True),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(rows)
    return scored.select("subject_id", "date", "split", F.col("label").alias("next_energy"),
                         F.col("prediction").alias("predicted_next_energy"))


HISTORY_MEASURES = ["sleep_h", "steps", "volume_kg", "cardio_min", "kcal", "protein_g"]


def imported_energy_model(days: DataFrame, test_from="2025-12-20", reg: float = 0.01) -> DataFrame:
    """Next-morning energy learned from an imported history (one row per person and day; copies count once).

    Days from `test_from` on are scored but never learned from. A missing
    measure is flagged, and the flag's weight stands in for its value. Without
    any rated day to learn from, predictions are NULL.
    """
    checkpoint_ready(days.sparkSession)
    day = ["subject_id", "date"]
    once = days.dropDuplicates(day)
    tomorrow = once.select("subject_id", F.date_sub("date", 1).alias("date"), F.col("energy").alias("next_energy"))
    measures = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in HISTORY_MEASURES]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in HISTORY_MEASURES]
    split = F.when(F.col("date") >= as_date(test_from), "test").otherwise("train")
    rows = (once.join(tomorrow, day, "left").select(*day, split.alias("split"), "next_energy", *measures, *missing).checkpoint())
    train = rows.where("split = 'train' and next_energy is not null")
    if train.isEmpty():
        return rows.select(*day, "split", "next_energy", F.lit(None).cast("double").alias("predicted_next_energy"))
    gather = VectorAssembler(inputCols=HISTORY_MEASURES + [f"{c}_missing" for c in HISTORY_MEASURES], outputCol="features")
    model = LinearRegression(labelCol="next_energy", regParam=reg).fit(gather.transform(train))
    return model.transform(gather.transform(rows)).select(*day, "split", "next_energy", F.col("prediction").alias("predicted_next_energy"))


def holdout_error(scored: DataFrame) -> DataFrame:
    """Root-mean-square error of the model and of always predicting the training mean, per split."""
    labelled = scored.where(F.col("next_energy").isNotNull())
    mean = labelled.where(F.col("split") == "train").agg(F.avg("next_energy")).first()[0]
    return labelled.groupBy("split").agg(
        F.sqrt(F.avg((F.col("predicted_next_energy") - F.col("next_energy")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("next_energy")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("days"),
    )
