"""Removal of repeated passages against a search of every place."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from climatrail.llm import queries
from climatrail.llm.repeats import LENGTH, STRETCH, Hasher, anchors, run_end, without_repeats


def expected(rows):
    """``rows``: (id, text), repeats taken once; ids that are null come last."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        covered = bytearray(len(text))
        for s in range(len(text) - LENGTH + 1):
            passage = text[s : s + LENGTH]
            if passage in seen:
                covered[s : s + LENGTH] = b"\1" * LENGTH
            seen.add(passage)
        left = bytes(c for c, gone in zip(text, covered) if not gone)
        runs = sum(gone and not (k and covered[k - 1]) for k, gone in enumerate(covered))
        out[i, text] = (i, len(text), sum(covered), runs, hashlib.sha256(left).hexdigest())
    return sorted((out[r] for r in rows), key=str)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()), key=str)


def test_small_texts(spark):
    # Made-up texts: a passage shared at several places, one cut at both ends, runs of one letter, copies and rows without text or id.
    r = random.Random(5)
    word = lambda n: "".join(r.choice("abcdefg ") for _ in range(n))
    a, b = word(260), word(130)
    texts = [a, word(50) + a[20:150] + word(70) + b, b[:99], b[:100], b + b + b, "x" * 350, "é" + a[100:] + b[10:], a, "", None,
             word(30) + a[60:159] + word(30), "y" + "x" * 120]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, a[:180])] + [(4, b + b + b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(without_repeats(docs)) == expected([(i, (t or "").encode()) for i, t in rows])
    assert without_repeats(docs.limit(0)).count() == 0


def test_runs_and_patterns(spark):
    # Made-up texts: runs of one letter and of short patterns, met again inside and outside the run, next to its ends and alone.
    r = random.Random(3)
    word = lambda n: "".join(r.choice("abcdefg ") for _ in range(n))
    end = word(90)
    texts = ["x" * 700, word(80) + "x" * 400 + end, "x" * 60 + end + "xy" * 150, "xy" * 300 + end, "abc" * 70, "c" + "abc" * 50 + word(9),
             "xyz" * 20 + "x" * 120, (word(45) * 9), word(60) * 5, "x" * 149, "x" * 151 + "\0" * 200, "\0" * 130]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("m", F.create_map("doc_id", "text")).repartition(3)
    assert result(without_repeats(docs)) == expected([(i, t.encode()) for i, t in rows])


def test_a_long_run_sends_two_anchors():
    # A made-up text of 8 MB: one letter, in a stretch after another.
    text = b"x" * (8 << 20)
    places, _ = anchors(text, Hasher(STRETCH))
    assert len(places) < 2000 and run_end(text, 200, 1) == len(text)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_documents(spark, data_dir, name):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{data_dir}/{name}/documents.parquet").collect()]
    assert result(queries.repeated_passages(spark, f"{data_dir}/{name}")) == expected(rows)
