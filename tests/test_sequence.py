"""Bucketed predecessor search against a plain sort, on made-up event series."""

import datetime as dt
import random

from climatrail.operators.sequence import bucket_edges, consecutive_pairs


def series(seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 2, 1)
    rows = []
    for dev in range(4):
        t = base
        for _ in range(300 if dev == 0 else 40):
            # Irregular steps: repeats (0 s), sub-second, bucket-crossing and long silences.
            t += dt.timedelta(seconds=rnd.choice([0, 0.5, 7, 59, 61, 120, 1900, 7200]))
            rows.append((dev, t, rnd.randint(0, 5000)))
    return rows


def test_consecutive_pairs_equal_sorted_lag(spark):
    rows = series()
    df = spark.createDataFrame(rows, "dev int, ts timestamp_ntz, up int")
    got = sorted(
        (r.dev, r.ts, r.up, r.prev_up)
        for r in consecutive_pairs(df, key="dev", order=["ts", "up"], values=["up"], bucket_seconds=60).collect()
    )
    want = []
    for dev in {r[0] for r in rows}:
        seq = sorted((r[1], r[2]) for r in rows if r[0] == dev)
        want += [(dev, seq[i][0], seq[i][1], seq[i - 1][1]) for i in range(1, len(seq))]
    assert got == sorted(want)


def test_pairs_of_repeated_rows_and_rows_without_device(spark):
    at = lambda *clock: dt.datetime(2025, 2, 1, *clock)
    # Made-up events: equal rows at the start and end of an hour, equal times, a silence of hours, no device.
    rows = [(1, at(0, 5), 9), (1, at(0, 5), 9), (1, at(0, 50), 4), (1, at(0, 50), 4), (1, at(7, 0), 3), (1, at(7, 0), 2),
            (None, at(1, 0), 8), (None, at(2, 0), 1), (2, at(3, 0), 5)]
    df = spark.createDataFrame(rows, "dev int, ts timestamp_ntz, up int")
    pairs = consecutive_pairs(df, key="dev", order=["ts", "up"], values=["up"])
    assert sorted((r.dev or 0, r.ts, r.up, r.prev_up) for r in pairs.collect()) == [
        (0, at(2, 0), 1, 8), (1, at(0, 5), 9, 9), (1, at(0, 50), 4, 4), (1, at(0, 50), 4, 9), (1, at(7, 0), 2, 4),
        (1, at(7, 0), 3, 2)]


def test_consecutive_pairs_shuffle_the_events_once(spark):
    df = spark.createDataFrame(series(), "dev int, ts timestamp_ntz, up int")
    pairs = consecutive_pairs(df, key="dev", order=["ts", "up"], values=["up"])
    pairs.collect()
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_bucket_edges_find_every_long_gap(spark):
    rows = series(11)
    df = spark.createDataFrame(rows, "dev int, ts timestamp_ntz, up int")
    threshold = dt.timedelta(minutes=30)
    edges = bucket_edges(df, key="dev", ts="ts", seconds=threshold.total_seconds())
    got = sorted((r.dev, r.prev_last_ts, r.first_ts) for r in edges.collect()
                 if r.prev_last_ts is not None and r.first_ts - r.prev_last_ts > threshold)
    want = []
    for dev in {r[0] for r in rows}:
        times = sorted({r[1] for r in rows if r[0] == dev})
        want += [(dev, a, b) for a, b in zip(times, times[1:]) if b - a > threshold]
    assert got == sorted(want)
