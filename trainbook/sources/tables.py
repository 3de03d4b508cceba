"""Reading the landing tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# The landing tables and the columns each job reads from them.
LANDING_COLUMNS = {
    "subjects": ["subject_id", "enrolled_at", "locale", "time_zone", "watch_source"],
    "journal_files": ["subject_id", "folder", "file", "text", "modified_at"],
    "plan_observations": ["subject_id", "observed_at", "monday", "tuesday", "wednesday",
                          "thursday", "friday", "saturday", "sunday"],
    "goal_observations": ["subject_id", "observed_at", "kcal_training", "protein_training",
                          "kcal_rest", "protein_rest"],
    "food_days": ["subject_id", "date", "kcal", "protein_g", "carbs_g", "fat_g", "fetched_at"],
    "device_samples": ["sample_id", "subject_id", "source", "type", "label", "start_ts", "end_ts",
                       "value", "distance_km", "kcal", "synced_at"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table, `<root>/<name>.parquet`, with its declared columns."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = LANDING_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A landing table that may be absent (the food input is optional); None when missing."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
