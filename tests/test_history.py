"""Type-2 histories against a brute-force model.

The model applies change rows one at a time to a Python list, exactly as
the upsert describes, and runs the snapshot step after every change (or on
a weekly schedule).  The Spark replay must produce the same versions.
All rows here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climatrail.operators import history
from climatrail.plans.warehouse import WEEKLY_FIRST_RUN, WEEKLY_RUNS, Warehouse
from climatrail.sources.schemas import RAW_DEVICES, RAW_SITES


def ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.replace("T", " ").split("+")[0])


def stage_sites(table):
    out = []
    for r in table:
        if r["id"] is None or r["site_ref"] is None or r["created_at"] is None:
            continue
        out.append({
            "key": int(r["id"]), "site_ref": r["site_ref"][:8],
            "site_name": None if r["site_name"] is None else r["site_name"][:30],
            "site_description": None if r["description"] is None else r["description"][:255],
            "updated_ts": ts(r["updated_at"]),
        })
    return out


def brute_history(base, changes, match, update_cols, stage, runs=None):
    table = [dict(r) for r in base]
    marks = [ts(r["updated_at"]) for r in table if r["updated_at"] is not None]
    mark = max(marks) if marks else dt.datetime(1900, 1, 1)
    taken = sorted((c for c in changes if ts(c["updated_at"]) > mark), key=lambda c: ts(c["updated_at"]))
    history = {}

    def snapshot():
        for row in stage(table):
            versions = history.setdefault(row["key"], [])
            if not versions or row["updated_ts"] > versions[-1]["valid_from_ts"]:
                if versions:
                    versions[-1]["valid_to_ts"] = row["updated_ts"]
                versions.append({**row, "valid_from_ts": row["updated_ts"], "valid_to_ts": None})

    def apply(c):
        hit = [r for r in table if c[match] is not None and r[match] == c[match]]
        for r in hit:
            for col in update_cols:
                r[col] = c[col]
        if not hit:
            table.append(dict(c))

    if runs is None:
        snapshot()
        for c in taken:
            apply(c)
            snapshot()
    else:
        pending = list(taken)
        for run in runs:
            while pending and ts(pending[0]["updated_at"]) <= run:
                apply(pending.pop(0))
            snapshot()
    return history


def nsort(rows):
    """Sort tuples that may hold NULLs."""
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def flatten(history, cols):
    return nsort(tuple(v[c] for c in cols) for versions in history.values() for v in versions)


SITES = [
    {"id": "1", "site_ref": "ST000000", "site_name": "North Office", "description": None,
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-10 00:00:00"},
    {"id": "2", "site_ref": "ST000001", "site_name": "Cold Room", "description": "d2",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-11 00:00:00"},
    # Never staged: no creation time.
    {"id": "3", "site_ref": "ST000002", "site_name": "Dock", "description": "d3",
     "created_at": None, "updated_at": "2025-01-12T00:00:00"},
    # Reference longer than 8 characters is cut.
    {"id": "4", "site_ref": "ST000003X", "site_name": "Annex", "description": "d4",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-12 00:00:00+00:00"},
]
SITE_CHANGES = [
    {"id": "1", "site_ref": "ST000000", "site_name": "North Office", "description": "client's loft",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-01 10:00:00"},
    # Same attributes, later time: a new version.
    {"id": "1", "site_ref": "ST000000", "site_name": "North Office", "description": "client's loft",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-03 10:00:00"},
    # A different id and creation time in the change do not replace the landed ones.
    {"id": "99", "site_ref": "ST000001", "site_name": "Entrepôt réfrigéré", "description": None,
     "created_at": "2020-01-01 00:00:00", "updated_at": "2025-02-02 12:00:00"},
    # A new site, then an edit of it.
    {"id": "5", "site_ref": "ST000004", "site_name": "New Lab", "description": "x",
     "created_at": "2025-02-04 00:00:00", "updated_at": "2025-02-04 00:00:00"},
    {"id": "55", "site_ref": "ST000004", "site_name": "New Lab 2", "description": "y" * 300,
     "created_at": "2025-02-05 00:00:00", "updated_at": "2025-02-15 00:00:00"},
    # A NULL reference never matches: inserted, then dropped by staging.
    {"id": "6", "site_ref": None, "site_name": "Ghost", "description": None,
     "created_at": "2025-02-01 00:00:00", "updated_at": "2025-02-20 00:00:00"},
    # Not later than the mark: not taken.
    {"id": "1", "site_ref": "ST000000", "site_name": "Old", "description": None,
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-12 00:00:00"},
]

DEVICES = [
    {"id": "10", "device_mac_addr": "02:00:00:00:00:0A", "site_ref": "ST000000",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-05 00:00:00"},
    {"id": "11", "device_mac_addr": "02:00:00:00:00:0B", "site_ref": "ST000001",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-06 00:00:00"},
    {"id": "12", "device_mac_addr": "02:00:00:00:00:0C", "site_ref": "ST999999",
     "created_at": None, "updated_at": "2025-01-07 00:00:00"},
    {"id": "13", "device_mac_addr": "02:00:00:00:00:0D", "site_ref": "ST000003",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-08 00:00:00"},
]
DEVICE_CHANGES = [
    {"id": "10", "device_mac_addr": "02:00:00:00:00:0A", "site_ref": "ST000001",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-05 12:00:00"},
    {"id": "10", "device_mac_addr": "02:00:00:00:00:0A", "site_ref": "ST000000",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-06 12:00:00"},
    # Moved to NULL: absent from staging, keeps its open version; then back.
    {"id": "11", "device_mac_addr": "02:00:00:00:00:0B", "site_ref": None,
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-07 00:00:00"},
    {"id": "11", "device_mac_addr": "02:00:00:00:00:0B", "site_ref": "ST000004",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-03-01 00:00:00"},
    # Registered during the span, then moved.
    {"id": "14", "device_mac_addr": "02:00:00:00:00:0E", "site_ref": "ST000000",
     "created_at": "2025-02-10 00:00:00", "updated_at": "2025-02-10 00:10:00"},
    {"id": "14", "device_mac_addr": "02:00:00:00:00:0E", "site_ref": "ST000001",
     "created_at": "2025-01-01 00:00:00", "updated_at": "2025-02-11 00:10:00"},
    # The same unit again under a new id, MAC in lower case.
    {"id": "15", "device_mac_addr": "02:00:00:00:00:0d", "site_ref": "ST000003",
     "created_at": "2025-02-12 00:00:00", "updated_at": "2025-02-12 00:00:00"},
    # Only the time changes.
    {"id": "13", "device_mac_addr": "02:00:00:00:00:0D", "site_ref": "ST000003",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-03-20 00:00:00"},
    # After the last weekly run.
    {"id": "13", "device_mac_addr": "02:00:00:00:00:0D", "site_ref": "ST000000",
     "created_at": "2024-01-01 00:00:00", "updated_at": "2025-04-20 00:00:00"},
]


@pytest.fixture(scope="module")
def wh(spark):
    def df(rows, schema):
        return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)

    return Warehouse(spark, "unused", tables={
        "raw_sites": df(SITES, RAW_SITES),
        "site_changes": df(SITE_CHANGES, RAW_SITES),
        "raw_devices": df(DEVICES, RAW_DEVICES),
        "device_changes": df(DEVICE_CHANGES, RAW_DEVICES),
    })


def site_model():
    return brute_history(SITES, SITE_CHANGES, "site_ref", ["site_name", "description", "updated_at"],
                         stage_sites)


def device_stage(site_pairs):
    def stage(table):
        out = []
        for r in table:
            if r["id"] is None or r["device_mac_addr"] is None or r["site_ref"] is None:
                continue
            ref = r["site_ref"][:8]
            ids = sorted(i for (s, i) in site_pairs if s == ref) or [None]
            for i in ids:
                out.append({"key": int(r["id"]), "device_mac_addr": r["device_mac_addr"][:17],
                            "site_source_id": i, "updated_ts": ts(r["updated_at"])})
        return out
    return stage


def test_site_history_matches_model(wh):
    cols = ["site_source_id", "site_ref", "site_name", "site_description", "valid_from_ts", "valid_to_ts"]
    got = nsort(tuple(r[c] for c in cols) for r in wh.snapshot_sites.collect())
    model = site_model()
    for versions in model.values():
        for v in versions:
            v["site_source_id"] = v["key"]
    assert got == flatten(model, cols)


def test_site_history_details(wh):
    rows = {(r.site_source_id, r.valid_from_ts): r for r in wh.snapshot_sites.collect()}
    # The change with another id updated site 2 in place; id 99 never appears.
    assert all(k[0] != 99 for k in rows)
    assert rows[(2, dt.datetime(2025, 2, 2, 12))].site_name == "Entrepôt réfrigéré"
    assert rows[(2, dt.datetime(2025, 2, 2, 12))].site_description is None
    # Site 3 has no creation time and is never versioned; site 4's reference is cut.
    assert all(k[0] != 3 for k in rows)
    assert rows[(4, dt.datetime(2025, 1, 12))].site_ref == "ST000003"
    # Exactly one open version per site.
    open_per_site = {}
    for (sid, _), r in rows.items():
        open_per_site[sid] = open_per_site.get(sid, 0) + (r.valid_to_ts is None)
    assert set(open_per_site.values()) == {1}


def test_device_history_matches_model(wh):
    site_pairs = {(r.site_ref, r.site_source_id) for r in wh.site_pairs.collect()}
    model = brute_history(DEVICES, DEVICE_CHANGES, "device_mac_addr", ["site_ref", "updated_at"],
                          device_stage(site_pairs))
    cols = ["device_source_id", "device_mac_addr", "site_source_id", "valid_from_ts", "valid_to_ts"]
    for versions in model.values():
        for v in versions:
            v["device_source_id"] = v["key"]
    got = nsort(tuple(r[c] for c in cols) for r in wh.snapshot_devices.collect())
    assert got == flatten(model, cols)


def test_weekly_device_history_matches_model(wh):
    site_pairs = {(r.site_ref, r.site_source_id) for r in wh.site_pairs.collect()}
    runs = [WEEKLY_FIRST_RUN + dt.timedelta(days=7 * i) for i in range(WEEKLY_RUNS)]
    model = brute_history(DEVICES, DEVICE_CHANGES, "device_mac_addr", ["site_ref", "updated_at"],
                          device_stage(site_pairs), runs=runs)
    cols = ["device_source_id", "device_mac_addr", "site_source_id", "valid_from_ts", "valid_to_ts"]
    for versions in model.values():
        for v in versions:
            v["device_source_id"] = v["key"]
    got = nsort(tuple(r[c] for c in cols) for r in wh.weekly_snapshot_devices.collect())
    assert got == flatten(model, cols)


def test_surrogate_key_format(wh):
    import hashlib

    for r in wh.snapshot_sites.collect():
        text = f"{r.site_source_id}|{r.updated_ts.isoformat(sep=' ')}"
        assert r.site_sk == hashlib.md5(text.encode()).hexdigest()


def test_equal_time_changes_pick_one(spark):
    base = [{"id": "1", "site_ref": "A", "site_name": "n0", "description": None,
             "created_at": "2024-01-01 00:00:00", "updated_at": "2025-01-01 00:00:00"}]
    changes = [
        {"id": "1", "site_ref": "A", "site_name": "n1", "description": None,
         "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-01 00:00:00"},
        {"id": "1", "site_ref": "A", "site_name": "n2", "description": None,
         "created_at": "2024-01-01 00:00:00", "updated_at": "2025-02-01 00:00:00"},
    ]

    def df(rows):
        return spark.createDataFrame([tuple(r[f] for f in RAW_SITES.fieldNames()) for r in rows], RAW_SITES)

    w = Warehouse(spark, "unused", tables={"raw_sites": df(base), "site_changes": df(changes)})
    rows = sorted(w.snapshot_sites.collect(), key=lambda r: r.valid_from_ts)
    assert len(rows) == 2
    assert rows[1].site_name in ("n1", "n2")


def random_case(seed):
    """Random made-up sites and changes: repeated references, NULLs, equal and older times."""
    import random

    rnd = random.Random(seed)
    refs = ["R1", "R2", "R3", "R4", None]
    base = []
    for i in range(rnd.randint(1, 4)):
        base.append({
            "id": str(i + 1), "site_ref": rnd.choice(refs[:3]), "site_name": rnd.choice(["a", "b", None]),
            "description": rnd.choice(["x", None]),
            "created_at": rnd.choice(["2024-01-01 00:00:00", None]),
            "updated_at": f"2025-01-0{rnd.randint(1, 5)} 00:00:00",
        })
    changes = []
    for _ in range(rnd.randint(0, 8)):
        changes.append({
            "id": str(rnd.randint(1, 9)), "site_ref": rnd.choice(refs), "site_name": rnd.choice(["c", "d", None]),
            "description": rnd.choice(["y", None]), "created_at": "2024-06-01 00:00:00",
            "updated_at": f"2025-0{rnd.randint(1, 3)}-0{rnd.randint(1, 9)} 0{rnd.randint(0, 2)}:00:00",
        })
    return base, changes


@pytest.mark.parametrize("seed", range(12))
def test_random_site_histories_match_model(spark, seed):
    base, changes = random_case(seed)
    # Equal change times of one reference may be applied in either order; keep cases unambiguous.
    seen = {}
    changes = [c for c in changes if seen.setdefault((c["site_ref"], c["updated_at"]), id(c)) == id(c)]

    def df(rows):
        return spark.createDataFrame([tuple(r[f] for f in RAW_SITES.fieldNames()) for r in rows], RAW_SITES)

    w = Warehouse(spark, "unused", tables={"raw_sites": df(base), "site_changes": df(changes)})
    cols = ["site_source_id", "site_name", "site_description", "valid_from_ts", "valid_to_ts"]
    got = nsort(tuple(r[c] for c in cols) for r in w.snapshot_sites.collect())
    model = brute_history(base, changes, "site_ref", ["site_name", "description", "updated_at"], stage_sites)
    for versions in model.values():
        for v in versions:
            v["site_source_id"] = v["key"]
    keys_with_one_row = {}
    for r in stage_sites(base):
        keys_with_one_row[r["key"]] = keys_with_one_row.get(r["key"], 0) + 1
    # A key on several landed rows at once has no single sequence to model; compare the others.
    ambiguous = {k for k, n in keys_with_one_row.items() if n > 1}
    want = [t for t in flatten(model, cols) if t[0] not in ambiguous]
    got = [t for t in got if t[0] not in ambiguous]
    assert got == want


def test_a_change_just_after_a_run_belongs_to_the_next_one(spark):
    first = dt.datetime(2025, 2, 2, 1)
    half = dt.timedelta(milliseconds=500)
    week = dt.timedelta(days=7)
    times = [None, first - half, first, first + half, first + week, first + week + half]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    found = rows.select("i", history.weekly_run_index(F.col("t"), first, 9)).orderBy("i").collect()
    assert [r[1] for r in found] == [0, 0, 0, 1, 1, 2]
