"""Helpers shared by the tests: a test session and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd

from leadlake.session import build_session

# Raw tables the CRM queries read.
CRM_TABLES = (
    "lead_feed", "contact_feed", "task_feed", "crm_events", "api_responses",
    "crm_users", "crm_pipelines", "field_defs",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def local_session():
    """Local session with few shuffle partitions and a scratch shared root."""
    session = build_session(
        master="local[4]",
        app_name="leadlake-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="leadlake-tests-"))
    return session


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in CRM_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Spark result equals the DuckDB result as a multiset of rows."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
