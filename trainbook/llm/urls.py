"""Web addresses allowed or blocked: by rules where one fits, else by the words in host and path.

Host names run words together. They are split by the likeliest sequence of
words of a corpus (Viterbi over single-word frequencies), and a multinomial
naive Bayes model scores host and path words. Its examples are the addresses
that rules decide, without the part that a rule names: that part says what the
rule covers, not what the site is like.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.llm.common import written
from trainbook.llm.spelling import CAPITALS, word_counts

LONGEST_WORD = 24
BUCKETS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path, both empty for a null url or one without '://'."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    piece = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(piece(1), CAPITALS, CAPITALS.lower()), piece(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of `rules` that fits, else null.

    A rule is a host, '/' and the start of a path; it fits the host and all
    its subdomains.
    """
    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up `name`, given how often each word occurs among `total`.

    A piece that is no word counts as ten times rarer with each letter.
    """
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        def cost(start):
            n = counts.get(name[start:stop])
            return best[start][0] + (math.log(total / n) if n else math.log(total + 1) + (stop - start) * math.log(10))
        best.append(min((cost(start), start) for start in range(max(0, stop - LONGEST_WORD), stop)))
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1]:stop])
        stop = best[stop][1]
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """(site, words) per different site name of `hosts`, split with the frequencies in `words` (word, n).

    Only the pieces of host names are looked up, so neither table needs to
    fit into one task.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    names = hosts.select("site").distinct().select("site", F.explode(F.filter(F.split("site", "[^a-zà-ÿ]+"), lambda x: x != "")).alias("name"))
    names = written(names, "names")
    length = F.length("name")
    sizes = lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), length - at + 1)), lambda n: F.substring("name", at, n))
    pieces = names.select("name").distinct().select("name", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), length), sizes))).alias("word")).distinct()
    known = pieces.join(words, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [{k["word"]: k["n"] for k in known} for known in batch["known"]]
            yield pd.DataFrame({"name": batch["name"], "words": [split_name(n, c, total) for n, c in zip(batch["name"], counts)]})

    parts = known.mapInPandas(split, "name string, words array<string>")
    return names.join(parts, "name").groupBy("site").agg(F.flatten(F.collect_list("words")).alias("words"))


def train(examples: DataFrame) -> np.ndarray:
    """Naive Bayes weights from `examples` (buckets, blocked): how much each bucket of words speaks for blocking.

    The last weight is the share of blocked examples. Only word counts per
    bucket, of a fixed number, come to the driver.
    """
    seen = examples.groupBy("blocked").count().toPandas().set_index("blocked")["count"]
    found = examples.select("blocked", F.explode("buckets").alias("bucket")).groupBy("blocked", "bucket").count().toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[found["blocked"].to_numpy(int), found["bucket"].to_numpy(int)] = found["count"]
    different = max(1, (counts.sum(0) > 0).sum())
    likely = np.log(counts + 1) - np.log(counts.sum(1, keepdims=True) + different)
    return np.append(likely[1] - likely[0], math.log((seen.get(True, 0) + 1) / (seen.get(False, 0) + 1)))


def judge(pages: DataFrame, texts: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) per row of `pages` (page_id, url).

    `rules` maps each rule (see `fitting_rule`) to its verdict, `allow` or
    `block`. Where none fits, the sign of `score`, the log odds of blocking,
    decides. Host names are split by the words of `texts` (text); numbers in
    a path count as one word. An address without words, or without any
    example to learn from, is judged by the examples' balance, ties allowed.
    Repeated rows each give a row; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    named = F.length(F.substring_index("rule", "/", 1))
    left_over = lambda part, ruled: F.when(F.col("rule").isNull(), F.col(part)).otherwise(ruled)
    rows = rows.withColumn("site", left_over("host", F.substring("host", F.lit(1), F.length("host") - named)))
    rest = left_over("path", F.substring("path", F.length("rule") - named + 1, F.length("path")))
    words = host_words(rows, written(word_counts(texts, min_length=1, min_count=2), "words"))
    path_words = F.regexp_extract_all(F.regexp_replace(F.lower(rest), "[0-9]+", "0"), F.lit("[a-zà-ÿ]+|0"), F.lit(0))
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.transform(path_words, lambda w: F.concat(F.lit("/"), w)))
    buckets = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int"))
    ruling = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    # The round-robin step lets adaptive execution split a host with very many pages.
    spread = rows.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = written(spread.join(words, "site", "left").select("page_id", "host", "path", "rule", ruling.alias("ruling"), buckets.alias("buckets")), "addresses")
    weights = train(rows.where("ruling is not null").select("buckets", (F.col("ruling") == "block").alias("blocked")))

    @F.pandas_udf("double")
    def score(buckets: pd.Series) -> pd.Series:
        return pd.Series([weights[b].sum() + weights[-1] for b in buckets], dtype=float)

    scored = rows.withColumn("score", score("buckets"))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"), "score")
