"""From raw documents to training batches: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and returns the documents it leaves;
the last returns their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.llm import lines, mixing, packing, quality, simhash
from trainbook.llm.common import table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably poor or toxic, by a model trained on the labelled ones."""
    model = quality.train(table(spark, sf_dir, "documents"), quality.grades(table(spark, sf_dir, "labels")))
    return quality.score(docs, model).where("kept").select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share from all documents but one."""
    return lines.remove_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows are grouped by numbers of their own, as ids may repeat or be missing.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the sources' target weights; one that is taken again is repeated."""
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of similar lengths within a token budget."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("shared lines", remove_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixture", mix_sources),
    ("batches", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
