"""Spelling variants, phrases and web addresses against plain versions, over small tables made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trainbook.llm import phrases, spelling, urls
from trainbook.llm.common import written

EXTRA = "n int, word string, key int, rank int, hash int, host int, score int, words int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(spark, rows):
    """Documents (lang, text) with extra columns named like the operators' own."""
    return spark.createDataFrame([(lang, text, 1, "x", 2, 3, 4, 5, 6, 7) for lang, text in rows], f"lang string, text string, {EXTRA}").repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    syllables = ["an", "be", "cor", "dé", "lis", "mo", "ta", "Un"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 6))) for _ in range(200)]
    # Deliberately misspelt words, each the same way every time.
    words += [w[:len(w) // 2] + rng.choice(["", "x"]) + w[len(w) // 2 + rng.randrange(2):] for w in words[:100]]
    marks = [" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", " ;"]

    def text(n):
        return "".join(rng.choice(words[:rng.choice([5, 40, 300])]) + rng.choice(marks) for _ in range(n))

    found = [(rng.choice(["en", "fr", None]), text(rng.randrange(200))) for _ in range(60)]
    return found + found[:5] + [("en", None), ("en", ""), (None, " .\n"), ("xx", "Alone"), ("en", text(20000)), ("fr", "a" * 3000 + " ") , ("fr", ("b" * 3000 + " ") * 4)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark, rows):
    counts = Counter(w.translate(LOWER) for _, text in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 10
    assert {tuple(r) for r in spelling.group_variants(texts(spark, rows)).collect()} == expected


def test_gram_lists_are_joined_in_parts(spark, capsys):
    """The lists are many times larger than the words they are made from, so no process can hold them whole."""
    words = written(spark.createDataFrame([("garden", 9), ("gardn", 3)], "word string, n long"), "words")
    spelling.near_pairs(words, spelling.frequent_grams(words)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_variants_of_nothing(spark):
    assert spelling.group_variants(texts(spark, [])).collect() == []
    assert spelling.group_variants(texts(spark, [("en", None), ("en", "one two")])).collect() == []


def plain_phrases(rows, min_count, k):
    found, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update((lang or "und", *words[i:i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= found[(p[0], *p[i:j])]}
    best = defaultdict(list)
    for (lang, *p), a in frequent.items():
        if (lang, *p) not in inside:
            l_r = lambda cut: (found[(lang, *p[:cut])], found[(lang, *p[cut:])])
            score, _, (l, r) = min((1000 * a * totals[lang] // (l_r(cut)[0] * l_r(cut)[1]), cut, l_r(cut)) for cut in range(1, len(p)))
            best[lang].append((-score, -a, " ".join(p), l, r))
    return {(lang, i, p, -a, l, r, totals[lang], -s) for lang in best for i, (s, a, p, l, r) in enumerate(sorted(best[lang])[:k], 1)}


@pytest.mark.parametrize("shard", [300, phrases.SHARD])
def test_phrases_equal_plain_counting(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", shard)
    found = {tuple(r) for r in phrases.collocations(texts(spark, rows), k=40, min_count=4, bits=12).collect()}
    assert found == plain_phrases(rows, 4, 40)
    assert {lang for lang, *_ in found} == {"en", "fr", "und"}


def test_only_phrases_of_frequent_phrases_are_counted(spark):
    """Frequent pairs do not make a frequent phrase; counting all that they could make grows much faster than the text."""
    docs = texts(spark, [("en", "one two. two three")] * 300 + [("en", "one two three four")])
    index = phrases.index_shards(docs).withColumn("hashes", F.transform("words", lambda w: F.xxhash64("lang", w)))
    table = phrases.frequent_phrases(index, 200, 24)
    words = ["one", "two", "three", "four"]
    hashes = np.array(spark.createDataFrame([(words,)], "w array<string>").select(F.transform("w", lambda w: F.xxhash64(F.lit("en"), w))).first()[0])
    kept = lambda *phrase: phrases._keep(hashes.view(np.uint64), table, 4)(np.array([phrase])).tolist()
    assert kept(0) == kept(0, 1) == kept(1, 2) == [True]
    assert kept(3) == kept(2, 3) == kept(0, 1, 2) == [False]


def test_few_shards_share_a_file(spark, monkeypatch):
    """A shard is a row of megabytes, and tasks hold many rows of a file at once."""
    found = []
    monkeypatch.setattr(phrases, "SHARD", 1)
    monkeypatch.setattr(phrases, "written", lambda *a, **options: found.append(written(*a, **options)) or found[-1])
    phrases.count_phrases(texts(spark, [("en", "one two")] * 6000), 4, 12)
    rows = [r["count"] for r in found[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 30 and max(rows) <= 8


def test_phrases_of_nothing(spark):
    assert phrases.collocations(texts(spark, [])).collect() == []
    assert phrases.collocations(texts(spark, [("en", None), (None, "...")])).collect() == []


def test_phrase_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r, n = 3 * 10**12 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3, 10**15 + 9
    counts = spark.createDataFrame([("en", "", n), ("en", "x", l), ("en", "y", r), ("en", "x y", a)], "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counts)
    assert phrases.collocations(None).first()["score"] == 1000 * a * n // (l * r)


RULES = {"org/": "allow", "news.org/ads/": "block", "com/": "block"}


def judged(spark, addresses, corpus):
    pages = spark.createDataFrame([(i, u, "x", 1, 2, "y") for i, u in enumerate(addresses)], "page_id long, url string, html string, rule int, site int, words string")
    return {r["page_id"]: r for r in urls.judge(pages, texts(spark, corpus), RULES).collect()}


def test_rules_and_parts_of_addresses(spark):
    cases = {
        "https://A.News.ORG/ads/1?x=/y": ("a.news.org", "/ads/1", "news.org/ads/", "block"),
        "http://news.org/Ads/#top": ("news.org", "/Ads/", "org/", "allow"),
        "http://fakenews.org/ads/": ("fakenews.org", "/ads/", "org/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"), "http://x.com?q=http://y.org/": ("x.com", "", None, "allow"),
        "x.com/a": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "://": ("", "", None, "allow"), "http://" + "long" * 500 + ".com/": ("long" * 500 + ".com", "/", "com/", "block"),
        "http://y.org/a": ("y.org", "/a", "org/", "allow"), "http://z.org/a": ("z.org", "/a", "org/", "allow"),
    }
    found = judged(spark, cases, [("en", "long words"), ("en", None)])
    assert [tuple(found[i])[1:5] for i in range(len(cases))] == list(cases.values())
    assert judged(spark, [], []) == {}


def test_words_inside_host_names_decide_elsewhere(spark):
    """Names that never occurred are judged by the words they are made of."""
    rng = random.Random(1)
    good, bad = ["garden", "school", "music", "river"], ["casino", "bonus", "poker", "jackpot"]
    name = lambda words: "".join(rng.sample(words + ["best", "my", "home"], 3))
    train = [f"http://{name(good)}.org/read/{i}" for i in range(150)] + [f"http://{name(bad)}.com/play/{i}" for i in range(150)]
    test = ["http://riverschool.net/7", "http://mygardenmusic.net/", "http://pokerbonus.net/7", "http://bestcasinojackpot.net/"]
    found = judged(spark, train + test, [("en", " ".join(good + bad + ["best", "my", "home"]) + " ")] * 9)
    assert [found[300 + i]["verdict"] for i in range(4)] == ["allow", "allow", "block", "block"]


def test_names_split_into_their_likeliest_words():
    counts = {"the": 50, "best": 9, "car": 5, "be": 20, "a": 30}
    assert urls.split_name("thebestcar", counts, 200) == ["the", "best", "car"]
    assert urls.split_name("xqzthe", counts, 200) == ["xqz", "the"]
