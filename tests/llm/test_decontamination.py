"""Benchmark items in documents, against scoring every item in every passage; all texts are made up for the test."""

import math
import random
from collections import Counter

import pytest

from climatrail.llm import decontamination
from climatrail.llm.decontamination import B, K1, OVERLAP, THRESHOLD, contaminated, decontaminate, question_and_answer


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([
        (1, "Capital of Peru? Lima."), (2, "水的化学式是什么？氧化氢。"), (3, "日本で一番高い山は何ですか。富士山です。"), (4, "..."), (5, None),
        (6, "Which river flows through the old town of Passau? The Danube, the Inn and the Ilz."),
    ], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "They asked: capital of Peru?\nLima, of course."), (2, "Lima is the capital of Peru."), (3, "capital of Peru limas"),
        (4, "考试题目：水的化学式是什么？氧化氢。请回答"), (5, "水是一种化学物质，化学式是什么并不重要"),
        (6, "問題です。日本で一番高い山は何ですか。富士山です。正解。"), (7, None), (8, ""),
        (9, "Quiz: which river flows through the old town of Passau? The Danube, the Inn and the Ilz. Next one."),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    assert found == {(1, 1), (4, 2), (6, 3), (9, 6)}
    only_short = items.filter("item_id < 3")
    assert {r.doc_id for r in decontaminate(docs, only_short).collect()} == {2, 3, 5, 6, 7, 8, 9}


def exhaustive(docs, items):
    """(document, item, start) of the best passage, by scoring every item in every passage of its length."""
    texts = {i: t.encode().split() for i, t in items}
    texts = {i: [w.strip(b".?") for w in own] for i, own in texts.items()}
    holders = Counter(w for own in texts.values() for w in set(own))
    mean = sum(map(len, texts.values())) / len(texts)
    found = {}
    for i, text in items:
        own = texts[i]
        rarity = {w: math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) for w in own}
        weight = {w: rarity[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(own) / mean)) for w, n in Counter(own).items()}
        stride = next(2**k for k in range(20) if 2**k >= len(own))
        parts = [set(zip(p, p[1:])) for p in question_and_answer(text.encode())]
        for d, t in docs:
            words = t.encode().split()
            for start in range(0, len(words), stride):
                passage = words[start : start + 2 * stride]
                score = sum(weight[w] for w in weight if w in set(passage)) / sum(weight.values())
                here = set(zip(passage, passage[1:]))
                if score >= THRESHOLD - 1e-9 and all(len(p & here) >= OVERLAP * len(p) for p in parts):
                    if score > found.get((d, i), (0, 0))[0] + 1e-9:
                        found[d, i] = score, start
    return {(d, i, start) for (d, i), (_, start) in found.items()}


def made_up(pick):
    """Items of 10 to 300 words, and documents that hold some of them whole, torn apart or with words changed."""
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(3000)]
    line = lambda n: [pick.choice(common if pick.random() < 0.5 else rare) for _ in range(n)]
    bodies = [line(n) for n in (10, 12, 16, 17, 30, 33, 60, 64, 65, 130, 300) for _ in range(3)]
    items = [(i, " ".join(b[:-4]) + "? " + " ".join(b[-4:]) + ".") for i, b in enumerate(bodies)]
    docs = []
    for d in range(120):
        words = line(pick.randrange(0, 400))
        for body in pick.sample(bodies, 2):
            kind = pick.randrange(4)
            if kind == 1:
                body = [w if pick.random() < 0.8 else pick.choice(rare) for w in body]
            elif kind == 2:
                body = [x for k in range(0, len(body), 4) for x in body[k : k + 4] + line(pick.choice([1, 30]))]
            elif kind == 3:
                body = body[: len(body) * 2 // 3]
            words += body + line(pick.randrange(60))
        docs.append((d, " ".join(words)))
    return docs, items


@pytest.mark.parametrize("shard_items", [5000, 7])
def test_results_equal_exhaustive_scoring(spark, shard_items):
    docs, items = made_up(random.Random(3))
    expected = exhaustive(docs, items)
    assert len(expected) > 60
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), shard_items=shard_items)
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == expected


def test_passages_are_scored_a_bounded_number_at_a_time(monkeypatch):
    docs, items = made_up(random.Random(4))
    own = {i: decontamination.item_words(t.encode()) for i, t in items}
    frequency = Counter(w for x in own.values() for w in set(x))
    index = decontamination.ItemIndex([(i, t.encode()) for i, t in items], frequency, len(items), sum(map(len, own.values())) / len(own), THRESHOLD)
    search = lambda: [index.search(t.encode().split(), OVERLAP) for _, t in docs]
    whole = search()
    monkeypatch.setattr(decontamination, "CELLS", 10)
    assert any(whole) and search() == whole


def test_an_item_is_judged_without_regard_to_longer_ones(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghij", k=7))
    item = [word() for _ in range(40)]
    # The item's words in pairs, scattered over some 440 words.
    text = " ".join(" ".join(item[k : k + 2] + [word() for _ in range(20)]) for k in range(0, 40, 2))
    docs = spark.createDataFrame([(1, text), (2, " ".join(item))], "doc_id long, text string")
    for others in ([], [(2, " ".join(word() for _ in range(1500)))]):
        items = spark.createDataFrame([(1, " ".join(item)), *others], "item_id long, text string")
        assert {r.doc_id for r in contaminated(docs, items).collect()} == {2}
