"""Staging models: current raw versions, renamed and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import epoch_to_ts
from leadlake.operators.versions import LEAD_SCALARS, latest_per_key, live_rows, version_order_sql
from leadlake.sources.tables import read_raw

# Current version of every lead in the raw feed (reference SQL, DuckDB).
CURRENT_LEADS_SQL = f"""
select * from lead_feed
qualify row_number() over (partition by id order by {version_order_sql("lead_feed")}) = 1
"""

# Current version of every lead, scalar fields only.
CURRENT_LEAD_SCALARS_SQL = f"""
select {", ".join(LEAD_SCALARS)} from lead_feed
qualify row_number() over (partition by id order by {version_order_sql("lead_feed", LEAD_SCALARS)}) = 1
"""

# Staged leads: current versions, renamed, typed, deleted and null flags removed.
STG_LEADS_SQL = f"""
with cur as ({CURRENT_LEAD_SCALARS_SQL})
select id as lead_id, name as lead_name, price, responsible_user_id as manager_id,
       status_id, pipeline_id,
       make_timestamp(created_at * 1000000) as created_at,
       make_timestamp(updated_at * 1000000) as updated_at,
       is_deleted
from cur
where is_deleted = false
"""

# Staged users: the latest snapshot row of each user.
STG_USERS_SQL = """
select id as user_id, name as manager_name, email
from crm_users
qualify row_number() over (partition by id order by extract_id desc) = 1
"""

# Staged stages: the status list of each pipeline's latest snapshot.
STG_STATUSES_SQL = """
with p as (
    select * from crm_pipelines
    qualify row_number() over (partition by id order by extract_id desc) = 1
), s as (
    select unnest(_embedded.statuses) as st from p
)
select st.id as status_id, st.name as status_name, st.sort as status_sort,
       st.pipeline_id as pipeline_id, st.type as status_type
from s
"""


def current_versions(feed: DataFrame, key: str = "id") -> DataFrame:
    """Current version of each record: greatest updated_at, then poll, page, position."""
    return latest_per_key(feed, key)


def stg_leads(lead_feed: DataFrame) -> DataFrame:
    """Current live leads with the staging column names and types."""
    cur = live_rows(current_versions(lead_feed.select(*LEAD_SCALARS)))
    return cur.select(
        F.col("id").alias("lead_id"),
        F.col("name").alias("lead_name"),
        "price",
        F.col("responsible_user_id").alias("manager_id"),
        "status_id",
        "pipeline_id",
        epoch_to_ts("created_at").alias("created_at"),
        epoch_to_ts("updated_at").alias("updated_at"),
        "is_deleted",
    )


def stg_users(crm_users: DataFrame) -> DataFrame:
    """Latest snapshot row of each user as user_id, manager_name, email."""
    latest = latest_per_key(crm_users, "id", order=("extract_id",))
    return latest.select(
        F.col("id").alias("user_id"),
        F.col("name").alias("manager_name"),
        "email",
    )


def latest_pipelines(crm_pipelines: DataFrame) -> DataFrame:
    """Each pipeline's row from its latest snapshot."""
    return latest_per_key(crm_pipelines, "id", order=("extract_id",))


def stg_statuses(crm_pipelines: DataFrame) -> DataFrame:
    """One row per stage in the latest snapshot of each pipeline."""
    st = latest_pipelines(crm_pipelines).select(
        F.explode("_embedded.statuses").alias("st")
    )
    return st.select(
        F.col("st.id").alias("status_id"),
        F.col("st.name").alias("status_name"),
        F.col("st.sort").alias("status_sort"),
        F.col("st.pipeline_id").alias("pipeline_id"),
        F.col("st.type").alias("status_type"),
    )


def run_stg_leads(spark: SparkSession, root: str) -> DataFrame:
    """Staged leads of the raw lead feed in ``root``."""
    return stg_leads(read_raw(spark, root, "lead_feed"))


def run_stg_users(spark: SparkSession, root: str) -> DataFrame:
    """Staged users of the raw user snapshots in ``root``."""
    return stg_users(read_raw(spark, root, "crm_users"))


def run_stg_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Staged pipeline stages of the raw pipeline snapshots in ``root``."""
    return stg_statuses(read_raw(spark, root, "crm_pipelines"))
