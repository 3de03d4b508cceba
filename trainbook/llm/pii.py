"""Personal data in text: known forms, and unseen identifiers found through the words that introduce them.

Everything runs as DataFrame operations and SQL expressions inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.llm import spans
from trainbook.llm.common import WORD, written

# A match can start only where the one before ended or where no earlier start
# in the same run of characters was possible; saying so keeps long runs cheap.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
# Codes that may identify someone: digits and letters with joining marks, led by a digit or a few capitals.
CODE = r"(?:[A-Z]{1,4}+[./_-]?)?[0-9](?:[./_-]?[A-Za-z0-9]){3,}+"
INTRODUCTION = r"(?:^|\s)(\S{1,40}\s+\S{1,40})\s+\S{0,2}$"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def weigh(d, i):
        twice = d.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda a, x: a + x) % 10 == 0


def known_forms(text: Column) -> Column:
    """E-mail and IPv4 addresses, payment card numbers and international phone numbers."""
    card = lambda hit: F.when(F.length(_digits(hit)) <= 19, _luhn(_digits(hit))).otherwise(False)
    return spans.merged({
        "email": spans.find(text, EMAIL, lambda hit: F.lit(True), "@"),
        "ip": spans.find(text, IP, lambda hit: F.forall(F.split(hit, r"\."), lambda part: part.rlike(BYTE))),
        "card": spans.find(text, CARD, card),
        "phone": spans.find(text, PHONE, lambda hit: F.length(_digits(hit)).between(10, 15), "+"),
    })


def _with_context(text: Column, found: Column) -> Column:
    """Each span with its context: the two words before it, in lower case ('' if there are fewer)."""
    def add(s):
        before = F.substring(text, F.greatest(s["start"] - 89, F.lit(1)), F.least(s["start"], F.lit(90)))
        context = F.lower(F.regexp_replace(F.regexp_extract(before, INTRODUCTION, 1), r"\s+", " "))
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["hit"].alias("hit"), context.alias("context"))
    return F.transform(found, add)


def mentions(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: a row number, `doc_id`, the `known` spans, and `seeds` and `codes` with contexts."""
    text = F.coalesce("text", F.lit(""))
    code = lambda hit: F.length(_digits(hit)) >= 4
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
                        known_forms(text).alias("known"), spans.find(text, CODE, code).alias("codes"))
    return written(found.select(
        "row", "doc_id", "known", _with_context(F.col("text"), F.col("known")).alias("seeds"),
        _with_context(F.col("text"), spans.apart(F.col("codes"), F.col("known"))).alias("codes")), "mentions")


def context_documents(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """`contexts` (context) with `documents`: how many documents hold each word pair anywhere in their text.

    Word pairs are counted by their hashes before the join, so neither the
    number of contexts nor a pair that most documents hold matters.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    texts = docs.where("text is not null").select(words.alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(F.concat_ws(" ", a, b)))
    counts = texts.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    return contexts.withColumn("pair", F.xxhash64("context")).join(counts, "pair").select("context", "documents")


def discover(docs: DataFrame, found: DataFrame, rounds: int = 3, min_seeds: int = 3, min_score: float = 0.8,
             min_pattern_score: float = 0.1) -> DataFrame:
    """Identifiers that no known form covers: (context, instance, score), from the contexts they share with known ones.

    Contexts that introduce at least `min_seeds` different known instances
    become patterns, however large the corpus is. A pattern's score is the
    share of the documents holding its words in which a known instance
    follows them. Common word pairs stand before a few identifiers by chance;
    below `min_pattern_score` they say nothing, or a number seen after many
    of them would pass. An instance's score is the chance that at least one
    of its patterns is right. Instances of `min_score` or
    more count as known in the next round, so patterns and instances confirm
    each other.
    """
    mention = lambda name, seed: (found.select("row", F.explode(name).alias("m")).where("m.context != ''")
                                  .select("row", "m.context", F.lower("m.hit").alias("instance"), F.lit(seed).alias("seed")))
    graph = (mention("seeds", True).unionByName(mention("codes", False))
             .groupBy("context", "instance", "row").agg(F.max("seed").alias("seed")))
    patterns = mention("seeds", True).groupBy("context").agg(F.count_distinct("instance").alias("n")).where(F.col("n") >= min_seeds)
    sizes = written(context_documents(docs, patterns.select("context")), "contexts")
    graph = written(graph.join(sizes, "context"), "graph")
    known = graph.select("instance", F.lit(1.0).alias("score")).limit(0)
    for _ in range(rounds):
        linked = graph.join(known, "instance", "left")
        sure = F.when(F.col("seed") | F.col("score").isNotNull(), F.col("row"))
        scores = (linked.groupBy("context").agg((F.count_distinct(sure) / F.max("documents")).alias("pattern_score"))
                  .where(F.col("pattern_score") >= min_pattern_score))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("pattern_score"), F.lit(1e-9)))))
        known = written(graph.where("not seed").select("context", "instance").distinct()
                        .join(scores, "context").groupBy("instance").agg((1 - doubt).alias("score"))
                        .where(F.col("score") >= min_score), "instances")
    return graph.where("not seed").select("context", "instance").distinct().join(scores.select("context"), "context").join(known, "instance")


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """`doc_id`, `known` and `spans` per row of `docs`: spans of known forms, and all spans.

    `spans` adds kind `code`: identifiers found through their contexts (see
    `discover`, which takes `options`), where they follow one of two words
    that introduce them. A null text counts as empty; repeated rows each give
    a row; other columns of `docs` are ignored.
    """
    found = mentions(docs)
    unseen = discover(docs, found, **options)
    code = F.struct("m.start", F.lit(4).alias("rank"), "m.stop", F.lit("code").alias("kind"), "m.hit")
    extra = (found.select("row", F.explode("codes").alias("m")).withColumn("instance", F.lower("m.hit"))
             .withColumn("context", F.col("m.context")).join(unseen, ["context", "instance"], "left_semi").groupBy("row").agg(F.collect_list(code).alias("extra")))
    return (found.join(extra, "row", "left")
            .select("doc_id", "known", F.when(F.col("extra").isNull(), F.col("known"))
                    .otherwise(F.sort_array(F.concat("known", F.col("extra")))).alias("spans")))
