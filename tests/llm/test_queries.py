"""The queries against plain Python versions of what they promise, over a small folder of tables."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from climatrail.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def check(df, columns, expected):
    """Same rows, repeats included, in any order."""
    got = [tuple(r) for r in df.select(*columns).collect()]
    key = lambda r: tuple((x is not None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_license_scan(spark, folder, documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = []
    for i, text in documents:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        hits = [(k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        expected.append((i, len(w), len(hits), min((k for k, _ in hits), default=None),
                         max((k for k, _ in hits), default=None), ",".join(sorted({x for _, x in hits}))))
    found = queries.license_scan(spark, folder).cache()
    check(found, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    assert found.filter("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert found.filter("size(array_except(split(base_labels, ','), split(labels, ','))) > 0 AND n_base > 0").count() == 0


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def test_personal_data(spark, folder, documents):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    expected = []
    for i, text in documents:
        spans, counts = [], []
        for kind, (pattern, sure) in kinds.items():
            own = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text)
                   if sure(m[0], re.sub("[^0-9]", "", m[0]))]
            counts.append(len(own))
            spans += own
        expected.append((i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    check(queries.personal_data_spans(spark, folder), ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected)


def test_document_quality(spark, folder, documents):
    expected = []
    for i, text in documents:
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for k in range(len(w) - 2):
            places[tuple(w[k : k + 3])].append(k)
        repeated = {k + j for p in places.values() if len(p) > 1 for k in p for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w)))
    found = queries.document_quality(spark, folder).cache()
    check(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    assert found.filter("kept IS NULL OR (base_failed AND kept)").count() == 0


def test_near_duplicate_groups(spark, folder, documents):
    prints = []
    for i, text in documents:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append((i, sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))))
    distinct = sorted({p for _, p in prints})
    group = {p: p for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in distinct:
        for b in distinct:
            if a < b and (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root(p)] = min(i, least.get(root(p), i))
    check(queries.near_duplicate_groups(spark, folder), ["doc_id", "fingerprint", "component_id"],
          [(i, f"{p:016x}", least.get(root(p))) for i, p in prints])


def test_toxicity_on_held_out_documents(spark, folder, documents):
    found = queries.toxicity_report(spark, folder).cache()
    assert found.count() == len(documents)
    assert found.filter("score IS NULL OR score < 0 OR score > 1 OR predicted <> int(score >= 0.7)").count() == 0
    fold = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 3 == 1
    check(found, ["doc_id", "held_out"], [(i, fold(i)) for i, _ in documents])
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    held = found.filter("held_out").join(labels, "doc_id").filter("toxic IS NOT NULL")
    right = held.filter("predicted = toxic").count() / held.count()
    assert right > 0.85
    assert held.filter("predicted = 1 AND toxic = 0").count() <= 0.05 * held.filter("predicted = 1").count()


def test_page_captures(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    first = {}
    for i, html in pages:
        if i is not None:
            first[html] = min(i, first.get(html, i))
    expected = [(i, len(html), b32encode(hashlib.sha1(html).digest()).decode(),
                 "response" if first.get(html, i) == i else "revisit", None if first.get(html, i) == i else first[html])
                for i, html in pages]
    found = queries.page_captures(spark, folder).cache()
    check(found, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], expected)


def test_benchmark_leaks(spark, folder, documents):
    words = lambda t: " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))) + " "
    items = [(r.item_id, words(r.text or "")) for r in spark.read.parquet(f"{folder}/benchmark.parquet").distinct().collect()]
    held = {(i, k) for i, t in documents if (w := words(t)) for k, item in items if len(item.split()) >= 8 and item in w}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert held and held <= found
    assert len(found) <= 1.2 * len(held)


def test_mixture_stays_within_a_block_of_its_targets(spark, folder, documents):
    found = queries.source_mixture(spark, folder).cache()
    assert found.count() == len(documents)
    # Every slot belongs to one source and block, and a source's blocks come in order.
    slots = found.groupBy("slot").agg(F.count_distinct("source", "block").alias("n"), F.first("source").alias("source"),
                                      F.first("block").alias("block"), F.first("share").alias("share"))
    rows = slots.collect()
    assert all(r.n == 1 for r in rows)
    # Before slot t a source has had its blocks up to this one: within one block of t times its share.
    assert all(-1 < r.block - r.slot * r.share < 1 for r in rows)
    # The shares are the exact targets: sources weigh as the square root of their size.
    sizes = spark.read.parquet(f"{folder}/documents.parquet").groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars")).collect()
    targets = {r.source: (r.chars + 1) ** 0.5 for r in sizes}
    assert all(r.share == pytest.approx(targets[r.source] / sum(targets.values()), rel=1e-9) for r in rows)
