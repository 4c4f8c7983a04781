"""The whole corpus pipeline over a small folder made up for the test: its texts, addresses and questions are invented."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randrange(3, 9)))
    line = lambda n: " ".join(word() for _ in range(n))
    body = lambda: "\n".join(line(12) for _ in range(8))
    item = f"Which {line(14)}? It is {line(4)}."
    copied = body()
    texts = {i: body() for i in range(40)}
    texts |= {40 + i: copied for i in range(30)}
    texts |= {70: f"{body()}\n{item}\n{line(10)}", 71: f"{body()}\nWrite to jo.doe@example.org today.", 72: "too short", 73: "", 74: None,
              75: "again and again " * 60}
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), i, {"a": "b"}) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Two columns are named like those that the last stage adds, and one can't be compared or hashed.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot long, start map<string, string>"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_run(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(found) == {*range(40), 40, 71}
    assert all(found[i].text == texts[i] and found[i].slot == i and found[i].start == {"a": "b"} for i in range(41))
    assert "jo.doe" not in found[71].text and found[71].n_chars == len(found[71].text)
    assert len({(r.mixture_slot, r.mixture_start) for r in found.values()}) == len(found)


def test_stages_keep_the_columns_and_take_empty_tables(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, path)
        assert out.count() == 0 and out.columns[: len(docs.columns)] == docs.columns, name
        assert name == "source mixture" or len(out.columns) == len(docs.columns)
