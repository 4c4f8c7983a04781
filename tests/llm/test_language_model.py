"""The back-off model against a plain dictionary version, and its sums over the vocabulary."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from climatrail.llm import queries
from climatrail.llm.language_model import K, LARGE_LOSS, discounts, language_scores

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["</s>"]


class Plain:
    def __init__(self, texts):
        self.words, self.after = Counter(), defaultdict(Counter)
        for t in texts:
            w = words_of(t)
            self.words.update(w)
            for a, b in zip(["<s>", *w], w):
                self.after[a][b] += 1
        self.total = sum(self.words.values())
        times = Counter(self.words.values())
        self.d1 = discounts([times[r] for r in range(1, K + 2)])
        pairs = Counter(n for c in self.after.values() for n in c.values())
        self.d2 = discounts([pairs[r] for r in range(1, K + 2)])
        self.unknown = sum((1 - d) * r * times[r] for r, d in enumerate(self.d1, 1)) / self.total

    def single(self, w):
        n = self.words[w]
        return self.unknown if not n else n * (self.d1[n - 1] if n <= K else 1) / self.total

    def pair(self, a, b):
        seen = self.after.get(a)
        if not seen:
            return self.single(b)
        total = sum(seen.values())
        kept = lambda n: n * self.d2[n - 1] if n <= K else n - LARGE_LOSS
        if b in seen:
            return kept(seen[b]) / total
        return (1 - sum(map(kept, seen.values())) / total) / (1 - sum(map(self.single, seen))) * self.single(b)

    def score(self, text):
        w = words_of(text)
        return sum(math.log10(self.pair(a, b)) for a, b in zip(["<s>", *w], w))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scores_equal_a_plain_model(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select("doc_id", "text").collect()
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    model = Plain([r.text for r in rows if not held(r.doc_id)])
    expected = []
    for r in rows:
        w = words_of(r.text)
        base = sum(math.log10((model.words[x] + 1) / (model.total + len(model.words) + 1)) for x in w)
        expected.append((r.doc_id is None, r.doc_id or 0, len(w), sum(model.words[x] > 0 for x in w), held(r.doc_id), model.total, base, model.score(r.text)))
    got = [(r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.held_out, r.train_tokens, r.base_score, r.score)
           for r in queries.language_scores(spark, f"{data_dir}/{name}").collect()]
    assert len(got) == len(expected)
    for a, b in zip(sorted(got), sorted(expected)):
        assert a[:6] == b[:6] and a[6:] == pytest.approx(b[6:], rel=1e-9, abs=1e-9)


def test_every_context_sums_to_one():
    model = Plain(["a b a b c", "a c d", "b a a b", "e"] * 3 + ["f g h"])
    for context in ["<s>", "a", "b", "c", "never seen"]:
        assert sum(model.pair(context, w) for w in [*model.words, "<unknown>"]) == pytest.approx(1)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.score) for r in language_scores(docs, F.lit(False)).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
    assert language_scores(docs.limit(0), F.lit(True)).count() == 0
