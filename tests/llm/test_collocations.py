"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from climatrail.llm import queries
from climatrail.llm.collocations import collocations, score

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top, least):
    """``rows``: (lang, text)."""
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            times[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in times.items():
        covered = {p for t, n in f.items() if len(t) == 3 and n >= least for p in (t[:2], t[1:]) if 100 * n >= 50 * f[p]}
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and p not in covered:
                s, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("name, top", [("sf0.001", 2000), ("sf0.01", 2000), ("odd", 2000)])
def test_documents(spark, data_dir, name, top):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir}/{name}/documents.parquet").collect()]
    want = expected(rows, top, 10)
    assert want and sorted(map(tuple, queries.phrase_collocations(spark, f"{data_dir}/{name}").collect())) == want


@pytest.mark.parametrize("first_goal", [1, 5, 1000])
def test_frontier_grows_until_settled(spark, first_goal):
    # Made-up texts over few words, so that most pairs are covered by longer phrases; odd characters and missing values.
    r = random.Random(1)
    line = lambda: " ".join(r.choice(["a", "b", "c d e", "F g h", "é\x00", "i j", "k. l", "m\tn", "o\x0bp"]) for _ in range(r.randint(0, 30)))
    rows = [(r.choice(["x", "y", None]), r.choice([None, "", *[line() for _ in range(20)]])) for _ in range(150)]
    docs = spark.createDataFrame([(*x, {"n": 1}, "w") for x in rows], "lang string, text string, n map<string, int>, w1 string").repartition(4)
    found = collocations(docs, top=12, min_count=3, first_goal=first_goal)
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 3)
    assert collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**12 + 7, 10**12 + 9, 10**13 + 1), (3 * 10**9, 3 * 10**9, 3 * 10**9), (10, 11, 12)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", score("a", "l", "r").alias("s")).collect()
    assert all(x.s == 1000000 * x.a**2 // (x.l * x.r) for x in found)
