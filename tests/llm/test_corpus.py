"""The corpus operators against plain versions, over small tables made up for these tests.

The tables hold nulls, empty and long texts, ties, repeated rows and extra
columns named like the operators' own. Credentials and personal data in them
are invented.
"""

import random
from collections import Counter, defaultdict

import brute
import corpus_pipeline
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trainbook.llm import chat, lines, mixing, neighbours, packing, pii, quality, secrets, simhash, spans, vector_copies

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tin vor zum ped".split()]
EXTRA = "hit int, line int, node int, size int, copies int, label string, cell int, row int, running int"
DOCS = f"doc_id long, text string, source string, n_chars long, {EXTRA}"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    full = [(i, t, s, None if t is None else len(t), 1, 2, 3, 4, 5, "x", 6, 7, 8) for i, t, s in rows]
    return spark.createDataFrame(full, DOCS).repartition(3)


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents as Spark and as (id, text, source); one row occurs twice."""
    rng = random.Random(5)
    base = [prose(rng, 60) for _ in range(12)]
    rows = [(i, base[i % 12] if i % 3 else prose(rng, rng.randrange(3, 90)), f"s{i % 5}" if i % 7 else None) for i in range(80)]
    rows += [(100, None, "s1"), (101, "", "s1"), (102, " \n\t", None), (103, "Two Words", "s2"), (104, prose(rng, 30000), "s3"),
             (105, base[1] + " end", "s0"), (106, base[1].upper(), "s0"), (106, base[1].upper(), "s0"), (None, base[1], None)]
    return documents(spark, rows), rows


SPANS = [
    'é password = "hunter22" token:abc secret=token:abcdefgh API_KEY=\'a.b_c-d\'', "AKIA" + "Q7" * 8 + " AKIASHORT",
    "xx 0123456789abcdef0123456789abcdef", "token" + " " * 3000 + "=" + "a" * 40,
    "ü ann@mail.example.com_b@c.d, 10.0.0.255 1.2.3.400 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111-1111-1111-1112 " + "7" * 500,
    "+1 (202) 555-0100 +44 +123456789012345678", "a.b" * 20000 + "@" + ".x" * 30000, "key Zx9Kq2Lm8Pw4Rt7Yv3Nb6Hc1 baran_cesel_ditin_fovor2",
    None, "",
]


@pytest.mark.parametrize("name", ["secrets", "personal"])
def test_known_spans_match_plain_search(spark, name):
    rng = random.Random(3)
    ordinary = [(i, " ".join("_".join(rng.choices(WORDS, k=3)) for _ in range(99)), None) for i in range(100, 120)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(SPANS)] + ordinary)
    if name == "secrets":
        found, kinds = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs))), brute.SECRETS
    else:
        found, kinds = pii.find_personal_data(docs), brute.PRIVATE
    got = {r["doc_id"]: r for r in found.select("doc_id", spans.listed("known").alias("known"), spans.listed("spans").alias("all")).collect()}
    assert len(got) == len(SPANS) + len(ordinary)
    for i, text in enumerate(SPANS):
        assert got[i]["known"] == brute.spans(kinds, text)[1]
        assert set(got[i]["known"].split(",")) <= set(got[i]["all"].split(",")) | {""}
    if name == "secrets":
        numbered = spark.createDataFrame([(1, "archive/2024/05/12/story-20240512")], "doc_id long, text string")
        assert secrets.find_secrets(numbered, secrets.train(secrets.labelled_strings(numbered))).first()["spans"] == []
        assert got[8]["all"] == "random:4:28" and all(got[i]["all"] == "" for i, *_ in ordinary)


def test_contexts_reveal_unseen_identifiers(spark):
    rng = random.Random(1)
    known = [(i, f"{prose(rng, 20)} member contact: u{i}@example.org {prose(rng, 5)}", None) for i in range(12)]
    unseen = [(52, "member contact: 2024 ok", None), (53, "born in 2024", None),
              (50, f"{prose(rng, 9)} member contact: 7781-33-QX ok", None), (51, f"{prose(rng, 9)} order 7781-44-QX", None)]
    found = pii.find_personal_data(documents(spark, known + unseen)).select("doc_id", spans.listed("spans").alias("s"))
    got = dict(found.where("doc_id >= 50").collect())
    start = unseen[2][1].index("7781")
    assert got == {50: f"code:{start}:{start + 10}", 51: "", 52: "code:16:20", 53: ""}


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Addresses and codes are made up for this test.
    many = [(i, " ".join(f"write to: m{i}.{j}@example.org" for j in range(70)), None) for i in range(100)]
    few = [(200 + i, f"our member contact: u{i}@example.org", None) for i in range(6)]
    found = pii.find_personal_data(documents(spark, [*many, *few, (300, "our member contact: 7781-33-QX", None)]))
    assert found.where("doc_id = 300").select(spans.listed("spans")).first()[0] == "code:20:30"


def test_common_word_pairs_reveal_nothing(spark):
    # Each of 40 word pairs stands before an invented address in 3 of 60 documents, and else before the same number.
    text = lambda d: " ".join(f"{WORDS[p]} {WORDS[p + 1]} " + (f"u{d}.{p}@example.org" if (d + p) % 20 == 0 else "7000-1") for p in range(40))
    found = pii.find_personal_data(documents(spark, [(d, text(d), None) for d in range(60)]))
    assert found.where(F.exists("spans", lambda s: s["kind"] == "code")).count() == 0


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(2)
    # Three made-up grades: broken text, text with a made-up insult, and plain text.
    make = [lambda: " ".join(w + "&&&" for w in prose(rng, 40).split()), lambda: prose(rng, 40) + " grobnik", lambda: prose(rng, 41)]
    rows = [(i, make[i % 3](), None) for i in range(450)]
    docs = documents(spark, [*rows, (900, None, None), (901, "", None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(300)] + [(7, 1, None), (999, 1, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    out = {r["doc_id"]: r for r in quality.score(docs, quality.train(docs, quality.grades(labels))).collect()}
    assert len(out) == 452
    right = [out[i]["kept"] == (i % 3 == 2) for i in range(300, 450)]
    assert np.mean(right) > 0.95
    assert np.mean([out[i]["expected_grade"] for i in range(300, 450, 3)]) < 0.5
    empty = quality.train(docs, quality.grades(labels.limit(0)))
    assert quality.score(docs, empty).count() == 452


def test_chats_keep_only_complete_conversations(spark):
    # Turns are made up for this test.
    full = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None), (3, None, "bye")]
    chats = {1: full[:2], 2: full, 3: full[:3], 4: full, 5: [(0, "user", "hi"), (1, "assistant", "other")], 6: [(None, "user", "hi")],
             7: [(t, "user", f"t{t}") for t in range(3000)], 8: [(t, "user", f"t{t}") for t in range(2500)]}
    rows = [(c, *t, 1) for c, ts in chats.items() for t in ts] + [(5, 0, "user", "hi", 1), (None, 0, "user", "hi", 1)]
    out = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")).collect()
    assert Counter(r["conv_id"] for r in out) == {2: 1, 5: 1, 6: 1, 7: 3}
    text = {r["conv_id"]: r["text"] for r in out}
    assert text[2] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<|unknown|>\nbye<|end|>"
    assert sum(r["turns"] for r in out if r["conv_id"] == 7) == 3000


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, l, 1, 2) for i, v, l in rows], "vec_id long, embedding array<float>, label int, part int, node int").repartition(3)


def odd_vectors(n, seed):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=16).tolist(), int(i % 3)) for i in range(n)]
    return rows + [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1),
                   (n + 4, [float("inf")] + [1.0] * 15, 1), (n + 5, rows[4][1], rows[4][2]), (n + 6, rows[4][1], None)]


def test_nearest_vectors(spark):
    rows = odd_vectors(3000, 3)
    want = brute.nearest([(i, v) for i, v, _ in rows], 10)
    twice = vectors(spark, rows).unionByName(vectors(spark, rows))
    exact = neighbours.search(twice, F.col("vec_id") % 100 == 0, share=2).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in exact) == sorted(w[:3] for w in want)
    split = neighbours.search(vectors(spark, rows), F.col("vec_id") % 100 == 0, partition_rows=400).collect()
    assert Counter(r["query_id"] for r in split) == Counter(w[0] for w in want)
    assert len({(r["query_id"], r["vec_id"]) for r in split} & {(w[0], w[2]) for w in want}) >= 0.9 * len(want)
    few = neighbours.search(vectors(spark, rows[:3]), F.col("vec_id") == 0)
    assert few.count() == 2 and neighbours.search(vectors(spark, rows).limit(0), F.lit(True)).count() == 0


def test_vector_copies(spark):
    rows = odd_vectors(300, 4)
    rng = np.random.default_rng(9)
    rows += [(1000 + i, (np.array(rows[i % 5][1]) * 3 + rng.normal(size=16) * 0.1).tolist(), rows[i % 5][2]) for i in range(150)]
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v, l in rows if l is not None and brute.usable(v)}
    label = {i: l for i, _, l in rows}
    pairs = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    links = Counter(x for p in pairs for x in p)
    group = brute.components(label, pairs)
    got = vector_copies.near_duplicates(vectors(spark, rows)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {i: (links[i], group[i], group[i] == i) for i in label}
    assert vector_copies.near_duplicates(vectors(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("batch", [40, 10000])
def test_dense_group_of_vectors_keeps_all_links(spark, batch):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    rows = vectors(spark, [(i, (centre + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(400)])
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = vector_copies.near_duplicates(rows).collect()
        assert {(r["n_links"], r["component_id"]) for r in got} == {(399, 0)} and len(got) == 400
        members = rows.selectExpr("vec_id node", "0L component", "1L copies", "cast(embedding as array<double>) embedding")
        assert {r["others"] for r in vector_copies.link_counts(members, 0.98, chunk=50).collect()} == {399}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_document_copies(spark, corpus):
    docs, rows = corpus
    prints = {i: brute.simhash(t) for i, t, _ in rows if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    group = brute.components(prints, links)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["fingerprint"] % (1 << 64), r["component_id"]) == (prints[r["doc_id"]], group[r["doc_id"]])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    seed = rng.integers(0, 1 << 62, 40)
    prints = np.concatenate([seed ^ sum(1 << int(b) for b in rng.choice(62, k, replace=False)) for k in range(1, 6)] + [seed])
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
    assert set(zip(*map(np.ndarray.tolist, simhash.close_pairs(prints, radius)))) == want


def test_long_chain_of_fingerprints_is_one_group(spark):
    chain = [(i, (1 << i) - 1) for i in range(60)]
    unique = spark.createDataFrame(chain, "node long, fingerprint long")
    from trainbook.llm.common import components
    assert {tuple(r) for r in components(simhash.links(unique, 2)).collect()} == {(i, 0) for i in range(1, 60)}


def test_shared_lines_stay_in_one_document(spark):
    notice = "All rights reserved by nobody"
    rows = [(i, f"own text {i}\n  {notice} \nrare {i % 4}\n\n", f"s{i % 12}") for i in range(5, 41)]
    rows += [(1, f"{notice}\n{notice}", None), (2, None, "s0"), (3, "", "s0"), (None, notice, "s0")]
    out = {r["doc_id"]: r for r in lines.remove_boilerplate(documents(spark, rows), min_sites=10).collect()}
    assert len(out) == len(rows) and out[1]["text"] == f"{notice}\n{notice}" and out[None]["text"] == notice
    assert out[2]["text"] is None and out[3]["text"] == ""
    for i in range(5, 41):
        assert out[i]["text"] == f"own text {i}\nrare {i % 4}\n\n" and out[i]["n_chars"] == len(out[i]["text"])


def test_lines_on_a_handful_of_sources_are_cut_but_near_copies_stay(spark):
    rng = random.Random(8)
    passage, clean = prose(rng, 60), [prose(rng, 12) for _ in range(5)]
    rows = [(i, f"own text {i}\n{passage}", f"s{i}") for i in range(5)]
    rows += [(10 + i, "\n".join([*clean, f"copy {i}"]), f"s{i}") for i in range(4)]
    out = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(documents(spark, rows)).collect()}
    assert out == {i: t if i in (0, 10, 11, 12, 13) else f"own text {i}" for i, t, _ in rows}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(2, a, None), (1, a, None), (1, a, None), (None, a, None), (None, b, None), (None, b, None), (2, c, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == {(1, a): 1, (None, b): 1, (2, c): 1}


def test_mix_meets_targets(spark, corpus):
    docs, rows = corpus
    got = [tuple(r) for r in mixing.mix(docs).collect()]
    assert sorted(got, key=str) == sorted((tuple(r) for r in mixing.mix(docs.repartition(7)).collect()), key=str)
    size = defaultdict(int)
    for _, t, s in rows:
        size[s] += len((t or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    target, open_, left = {}, {s: i % 3 + 1 for i, s in enumerate(order)}, sum(size.values())
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 3 * size[s]] or list(open_)
        done = {s: min(share[s], 3 * size[s]) for s in full}
        target |= done
        left -= sum(done.values())
        open_ = {s: w for s, w in open_.items() if s not in done}
    taken, largest = defaultdict(int), defaultdict(int)
    for _, source, words, source_size, goal, copies in got:
        assert source_size == size[source] and goal == pytest.approx(target[source]) and 0 <= copies <= 3
        taken[source] += words * copies
        largest[source] = max(largest[source], words)
    assert sum(taken.values()) <= sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 2 * max(largest.values()) for s in size)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_batches_fit_their_budget(spark, corpus):
    docs, rows = corpus
    out = packing.pack(docs, buckets=4, batch_tokens=500).toPandas()
    assert sorted(out["tokens"]) == sorted(len((t or "").split()) for _, t, _ in rows)
    assert out["padded"].nunique() == 4 and (out["tokens"] <= out["padded"]).all()
    for padded, bucket in out.groupby("padded"):
        fit, sizes = max(1, 500 // max(padded, 1)), bucket.groupby("batch").size().sort_index()
        assert (sizes.iloc[:-1] == fit).all() and sizes.iloc[-1] <= fit
    assert packing.pack(docs.limit(0)).count() == 0


def test_boundaries_waste_least():
    from itertools import combinations
    longest, count = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 7, 1, 3, 2])
    cost = lambda ends: sum(c * min(e for e in ends if e >= l) for l, c in zip(longest, count))
    best = min(cost([*some, 30]) for some in combinations(longest[:-1], 2))
    assert cost(packing.best_boundaries(longest, count, 3)) == best
