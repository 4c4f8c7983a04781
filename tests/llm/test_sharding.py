"""Shards through virtual slots: sizes, places, and what a new version of the map moves."""

import random
import zlib

import pytest

from climatrail.llm import queries
from climatrail.llm.sharding import bytes_per_slot, edited, load_map, rebalance, shard_documents, sized


def loads(shard_of, sizes, shards):
    total = [0] * shards
    for shard, size in zip(shard_of, sizes):
        total[shard] += size
    return total


def test_edits_move_few_slots():
    r = random.Random(3)
    sizes = [r.randint(500, 1500) for _ in range(4096)]
    first = edited([None] * 4096, sizes, 24)
    assert max(loads(first, sizes, 24)) - min(loads(first, sizes, 24)) < 1500
    assert edited(first, sizes, 24) == first
    # One more shard takes slots from all others, and they give to no other.
    grown = edited(first, sizes, 25)
    assert {b for a, b in zip(first, grown) if a != b} == {24}
    assert max(loads(grown, sizes, 25)) <= 1.03 * sum(sizes) / 25
    # Without the last shards only their slots move, apart from what balance needs.
    shrunk = edited(first, sizes, 20)
    assert max(shrunk) == 19 and sum(a != b for a, b in zip(first, shrunk) if a < 20) == 0
    # A slot that outgrows a whole shard stays alone in it as far as the others fit elsewhere.
    sizes[7] = sum(sizes)
    lone = edited(first, sizes, 24)
    assert sum(sizes[s] for s, b in enumerate(lone) if b == lone[7]) < 1.05 * sizes[7]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_documents_in_shards(spark, data_dir, name):
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{data_dir}/{name}/documents.parquet").collect()]
    rows = queries.document_shards(spark, f"{data_dir}/{name}").collect()
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=key) == sorted(
        ((i, len(t) + 8, zlib.crc32(t)) for i, t in texts), key=key)
    held = [[r for r in rows if r.shard == s] for s in range(24)]
    assert sum(map(len, held)) == len(rows)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held)
    total = [sum(r.size for r in own) for own in held]
    assert max(total) - min(total) <= max(r.size for r in rows)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}


def test_map_versions_and_odd_rows(spark, tmp_path):
    # Made-up rows: repeated and null ids, null and empty texts, columns named like the results.
    rows = [(i % 40 if i % 5 else None, "x" * (i % 17) if i % 7 else None, i, i, {"a": i}) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long, shard long, _part map<string, long>").repartition(5)
    path = str(tmp_path / "map")
    found = shard_documents(docs, path, 3)
    assert found.count() == 300 and found.select("shard", "place").distinct().count() == 300
    version, first = load_map(spark, path)
    more = sized(docs.union(docs.filter("doc_id < 4")).union(docs.filter("doc_id < 4")))
    assert version == 1 and rebalance(spark, path, more, 4)[0] == 2
    assert load_map(spark, path, 1) == (1, first)
    grown = load_map(spark, path)[1]
    assert set(grown) <= {0, 1, 2, 3} and grown != first
    assert sum(bytes_per_slot(more)) == more.agg({"size": "sum"}).first()[0]
    assert shard_documents(docs.limit(0), str(tmp_path / "empty"), 3).count() == 0
