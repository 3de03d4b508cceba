"""Each corpus operator over its whole table, as functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.llm import chat, lines, mixing, neighbours, packing, phrases, pii, quality, secrets, simhash, spans, urls, vector_copies
from trainbook.llm.common import table

# Which sites a crawl takes: host, '/' and the start of the path.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _digest(found: DataFrame, kinds: list[str]) -> list[Column]:
    """A count per kind, a digest of the spans of known kinds and the list of all spans."""
    return [*[spans.count(found["known"], k).alias(f"n_{k}") for k in kinds],
            F.sha2(spans.listed(found["known"]), 256).alias("base_sha256"), spans.listed(found["spans"]).alias("spans")]


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of known shapes, their digest and all spans."""
    docs = table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    return found.select("doc_id", *_digest(found, ["assign", "access", "hex"]))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and probability of the top grade per document, and whether it is kept."""
    docs = table(spark, root, "documents")
    model = quality.train(docs, quality.grades(table(spark, root, "labels")))
    return quality.score(docs.select("doc_id", "text"), model).drop("text")


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Complete conversations as training text, without the snapshots they outgrew."""
    return chat.render(table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.search(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def length_batches(spark: SparkSession, root: str) -> DataFrame:
    """Documents in batches of similar length."""
    return packing.pack(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return (mixing.mix(table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents, less the lines that many sources share."""
    return lines.remove_boilerplate(table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprint."""
    return (simhash.near_duplicates(table(spark, root, "documents"))
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of known forms, their digest and all spans."""
    found = pii.find_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", *_digest(found, ["email", "ip", "card", "phone"]))


def vector_copies_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate vectors with equal labels."""
    return vector_copies.near_duplicates(table(spark, root, "embeddings"))


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(table(spark, root, "documents"))


def judged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' addresses are allowed or blocked."""
    return urls.judge(table(spark, root, "pages"), table(spark, root, "documents"), SITE_RULES)
