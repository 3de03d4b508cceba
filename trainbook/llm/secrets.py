"""Secrets in text: known shapes, and random-looking strings told from identifiers by two Markov models.

Everything runs as SQL expressions inside Spark's own engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.llm import spans

# The first letter decides quickly whether a word can be one of the names.
ASSIGN = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
OPAQUE = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_][A-Za-z0-9_-]{5,}+"


def known_shapes(text: Column) -> Column:
    """Assigned passwords and keys, cloud access keys and long hexadecimal strings."""
    always = lambda hit: F.lit(True)
    return spans.merged({
        "assign": spans.find(text, ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6),
        "access": spans.find(text, ACCESS, always, "AKIA"),
        "hex": spans.find(text, HEX, always),
    })


def labelled_strings(docs: DataFrame, keys: int = 2000) -> DataFrame:
    """Training strings (token, random, n): ordinary identifiers, and keys that are random by make.

    The identifiers are the longer words of all documents with their number of
    occurrences `n`. The keys are digests of `keys` running numbers in the two
    spellings that keys usually have.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("token")).where(~F.col("token").rlike("[0-9]"))
    ordinary = words.groupBy("token").agg(F.count(F.lit(1)).alias("n")).select("token", F.lit(False).alias("random"), "n")
    digest = F.sha2(F.col("id").cast("string"), 256)
    spelled = F.explode(F.array(F.base64(F.unhex(digest)), F.substring(digest, 1, 40)))
    return ordinary.unionByName(docs.sparkSession.range(keys).select(spelled.alias("token"), F.lit(True).alias("random"), F.lit(1).cast("long").alias("n")))


def _symbol(char: Column) -> Column:
    return F.instr(F.lit(SYMBOLS), char)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of symbol pairs, random over ordinary, from labelled strings (token, random, n).

    The result is a square table, row by row; row and column 0 stand for the
    string's start and for any symbol outside the alphabet. Only pair counts,
    at most two per table entry, come to the driver.
    """
    side = len(SYMBOLS) + 1
    chars = F.split("token", "")
    pairs = F.zip_with(F.concat(F.array(F.lit("")), chars), chars, lambda a, b: F.struct(
        F.when(a != "", _symbol(a)).otherwise(0).alias("a"), F.when(b.isNotNull(), _symbol(b)).alias("b")))
    counts = (samples.where("token != '' and random is not null").select("random", "n", F.explode(pairs).alias("p"))
              .where("p.b is not null").groupBy("random", "p.a", "p.b").agg(F.sum("n").alias("n")).collect())
    table = {kind: [[0.0] * side for _ in range(side)] for kind in (True, False)}
    for r in counts:
        table[r["random"]][r["a"]][r["b"]] += r["n"]

    def logs(rows: list[list[float]]) -> list[list[float]]:
        """Pair probabilities, drawn towards the frequency of the second symbol where a pair's first is rare."""
        single = [1 + sum(column) for column in zip(*rows)]
        share = [n / sum(single) for n in single]
        return [[math.log((n + side * s) / (sum(row) + side)) for n, s in zip(row, share)] for row in rows]

    log = {kind: logs(rows) for kind, rows in table.items()}
    return [x - y for a, b in zip(log[True], log[False]) for x, y in zip(a, b)]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier `token` is as a random string than as an identifier (natural log)."""
    side = len(SYMBOLS) + 1
    weights = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")

    def step(acc, char):
        now = _symbol(char)
        return F.struct(now.alias("last"), (acc["sum"] + F.get(weights, acc["last"] * side + now)).alias("sum"))

    return F.aggregate(F.split(token, ""), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), step,
                       lambda acc: acc["sum"])


def find_secrets(docs: DataFrame, model: list[float], min_ratio: float = 10.0) -> DataFrame:
    """`doc_id`, `known` and `spans` per row of `docs`: spans of known shapes, and all spans.

    `spans` adds kind `random`: strings of 20 or more symbols whose
    log-likelihood ratio is at least `min_ratio` and that overlap no known
    shape. Somewhere a letter must stand next to a digit, as in any random key
    of that length; in dated paths and numbered names marks stand between. A null text counts as empty; repeated rows each give a
    row; other columns of `docs` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    opaque = lambda hit: hit.rlike("[0-9][A-Za-z]|[A-Za-z][0-9]") & (log_ratio(hit, model) >= min_ratio)
    found = docs.select("doc_id", known_shapes(text).alias("known"),
                        spans.merged({"random": spans.find(text, OPAQUE, opaque)}).alias("random"))
    late = F.transform(spans.apart(F.col("random"), F.col("known")), lambda s: s.withField("rank", F.lit(3)))
    return found.select("doc_id", "known", F.sort_array(F.concat("known", late)).alias("spans"))
