"""Toxicity learned from labels: held-out documents of each language, the grammar's marks, odd rows."""

import random

import pytest

from climatrail.llm import queries
from climatrail.llm.toxicity import LISTED, THREAT, Lexicon, evidence, grammar, toxicity_scores


def test_held_out_documents_of_each_language(spark, data_dir):
    found = queries.toxicity_report(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").join(langs, "doc_id").filter("toxic IS NOT NULL").collect()
    caught = lambda some: sum(r.predicted for r in some) / len(some)
    assert caught([r for r in rows if r.toxic]) >= 0.85
    # About twenty toxic documents teach Spanish here.
    for lang, least in {"en": 0.9, "de": 0.8, "fr": 0.8, "es": 0.5}.items():
        toxic, clean = ([r for r in rows if r.lang == lang and r.toxic == y] for y in (1, 0))
        assert caught(toxic) >= least and caught(clean) <= 0.02, (lang, caught(toxic), caught(clean))


@pytest.mark.parametrize("text, weight", [
    ("What a zorg.", 7), ("You zorgling!", 7.5), ("He is not a zorg", 0.7), ("She said zorg", 1.75), ("a moron", LISTED),
    ("I will hurt you", THREAT), ("I will hurt. You know", 0), ("A zorg. A moron. A moron.", 7 + LISTED / 2), ("a zor", 0), ("", 0)])
def test_clauses(text, weight):
    # A made-up insult and all its forms.
    lexicon = Lexicon({b"zorg": 7.0})
    assert evidence(text.encode(), grammar(lexicon), lexicon)[0] == pytest.approx(weight)


def test_learns_made_up_words_and_takes_odd_rows(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    text = lambda i: " ".join([*(word() for _ in range(30)), *(["xöx" + word()] if i % 5 == 0 else [])])
    rows = [(i, text(i), {"a": 1}) for i in range(400)] + [(None, None, None), (7, "", None), (7, "", None), (900, text(5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, evidence map<string, int>")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows)
    assert all((x.score >= 0.7) == (x.doc_id is not None and x.doc_id % 5 == 0) for x in found)
    assert toxicity_scores(docs, labels.limit(0)).filter("score > 0").count() == 0
    assert toxicity_scores(docs.limit(0), labels).count() == 0
