"""Run a query with Spark and its reference SQL with DuckDB; compare the rows."""

import datetime as dt
import math
from collections import Counter

import duckdb

LANDING = ["subjects", "journal_files", "plan_observations", "goal_observations", "food_days", "device_samples"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, root: str, sql: str):
    """Return (ok, message) after comparing Spark rows with DuckDB rows as multisets."""
    cols, drows = duck_rows(root, sql)
    scols = spark_df.columns
    if set(cols) != set(scols):
        return False, f"columns differ: spark={scols} duckdb={cols}"
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    s, d = Counter(srows), Counter(drows)
    if s == d:
        return True, f"{len(srows)} rows"
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return False, f"spark={len(srows)} duckdb={len(drows)} only_spark={only_s} only_duckdb={only_d}"
