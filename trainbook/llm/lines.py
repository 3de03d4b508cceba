"""Boilerplate lines: text that many sites carry is cut from all documents but one.

Everything runs as DataFrame operations inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainbook.llm.common import written


def _hash(line):
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, line): the hash of every different line that is not blank, once per document."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    hashes = F.array_distinct(F.transform(lines, _hash))
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", F.xxhash64("source").alias("site"), F.explode(hashes).alias("line")))


def boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """(line, keeper, doc_id) for every document holding a line that at least `min_sites` sites carry.

    A small HyperLogLog sketch of its sites is merged for every line. Sketches
    settle the lines that are clearly rare or clearly common; lines estimated
    between a quarter and twice the threshold get an exact count of their
    sites. `keeper` is the smallest document id with the line.
    """
    spread = (_lines(docs).groupBy("line").agg(F.approx_count_distinct("site", 0.15).alias("sites"),
                                               F.min("doc_id").alias("keeper")))
    wide = written(spread.where(F.col("sites") >= min_sites / 4), "lines")
    held = written(_lines(docs).join(wide, "line"), "lines")
    near = held.where(F.col("sites") <= 2 * min_sites).groupBy("line").agg(F.count_distinct("site").alias("exact"))
    common = (near.where(F.col("exact") >= min_sites).select("line")
              .unionByName(wide.where(F.col("sites") > 2 * min_sites).select("line")))
    return held.join(written(common, "lines"), "line", "left_semi").select("line", "keeper", "doc_id")


def remove_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """`docs` with its columns, less the lines that at least `min_sites` different values of `source` carry.

    The threshold is low enough for passages that a handful of sites share, and
    high enough for a document with a few near copies to keep its text. Lines
    are compared without surrounding spaces. The document with the
    smallest id keeps its copy, so no text leaves the corpus altogether, and
    every document stays, if need be with an empty text. `n_chars`, where
    present, is brought up to date. A null source counts as one site; rows
    with a null id or text pass unchanged; rows that share an id lose the
    same lines.
    """
    cut = (boilerplate(docs, min_sites).where("doc_id != keeper").groupBy("doc_id")
           .agg(F.collect_set("line").alias("_cut")))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_cut", _hash(x)) | (F.trim(x) == "")), "\n")
    text = F.when(F.col("_cut").isNull() | F.col("text").isNull(), F.col("text")).otherwise(left)
    # The cut lines grow with the documents, so they are never broadcast.
    out = docs.join(cut.withColumnRenamed("doc_id", "_doc").hint("merge"), F.col("doc_id") == F.col("_doc"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        chars = F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
