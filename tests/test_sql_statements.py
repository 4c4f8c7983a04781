"""Spark queries against their plain-SQL statements run in DuckDB.

Both run over the same landed tables (the sf0.01 folder and the small
folder of odd rows: NULLs, repeats, repeated keys).  Rows are compared as
multisets; doubles to 9 significant digits, NaN equal to NaN.
"""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from climatrail.plans import queries as q
from climatrail.plans.statements import query_sql_texts
from climatrail.sources.schemas import ALL_SCHEMAS

STATEMENTS = query_sql_texts()
SPARK = {name: getattr(q, name) for name in STATEMENTS if hasattr(q, name)}
JOB_STATEMENTS = {"ingest_high_watermark", "ingest_incremental_extract"}
ORDERED = {"monthly_compliance_report", "site_risk_ranking"}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    return v


def key(t):
    return tuple((x is None, str(x)) for x in t)


def duck(folder, sql):
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(set(SPARK) | JOB_STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    if name in JOB_STATEMENTS:
        from climatrail.plans import job_queries

        df = getattr(job_queries, name)(spark, folder)
    else:
        df = SPARK[name](spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    want = [tuple(norm(v) for v in r) for r in duck(folder, STATEMENTS[name])]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=key) == sorted(want, key=key)
