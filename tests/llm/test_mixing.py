"""Source mixtures against the exact targets."""

import numpy as np

from climatrail.llm.mixing import mixing_order, schedule


def test_every_source_keeps_its_own_weight(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 1000) AS source", "repeat('x', 100) AS text")
    weights = {f"s{i}": 1.0 + i % 7 for i in range(1000)}
    total = sum(weights.values())
    rows = mixing_order(docs, weights, block_chars=100).collect()
    assert len(rows) == len({r.slot for r in rows}) == 3000
    assert all(-1 < r.block - r.slot * weights[r.source] / total < 1 for r in rows)


def test_long_mixtures_do_not_drift_from_their_targets(spark):
    # Texts of one block each; in 20,000 slots a share rounded to thousandths would be nine blocks off.
    weights = {"a": 0.12345, "b": 0.0001, "c": 0.87645}
    docs = spark.range(20000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 2469 THEN 'a' WHEN id < 2471 THEN 'b' ELSE 'c' END AS source", "'x' AS text")
    rows = mixing_order(docs, weights, block_chars=1).collect()
    assert len({r.slot for r in rows}) == 20000
    assert all(-1 < r.block - r.slot * weights[r.source] < 1 for r in rows)


def test_schedule_of_300000_blocks():
    shares = np.array([0.12345, 0.0001, 0.5, 0.37645])
    blocks = np.ceil(shares * 300_000).astype(int).tolist()
    slots, _ = schedule(shares.tolist(), blocks)
    block = np.concatenate([np.arange(n) for n in blocks])
    assert len(set(slots.tolist())) == len(slots)
    assert (np.abs(block - slots * np.repeat(shares, blocks)) < 1).all()
