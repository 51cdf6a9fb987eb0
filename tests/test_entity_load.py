"""The entity load over several runs: stops, odd answers, changing types and reports.

Every response body below is made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadlake.operators.sinks import PART, hash_part, merge_rows, new_schema
from leadlake.plans import build
from test_reloads import polls


def test_a_merge_rewrites_only_the_part_of_its_key(spark):
    table = f"{new_schema(spark)}.things"
    rows = spark.range(100).select("id", F.lit("old").alias("name"), hash_part("id"))
    merge_rows(spark, table, rows)

    def files():
        return {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}

    before = files()
    merge_rows(spark, table, rows.where("id = 5").withColumn("name", F.lit("new")))
    assert len(before - files()) == 1
    assert [tuple(r) for r in spark.table(table).groupBy("name").count().orderBy("name").collect()] == [("new", 1), ("old", 99)]
    # A key that lost its rows disappears, and with the last key its part.
    part = rows.where("id = 5").first()[PART]
    merge_rows(spark, table, rows.where("false"), rows.where(F.col(PART) == part))
    assert spark.table(table).where(F.col(PART) == part).count() == 0


def test_split_and_repeated_loads_give_one_report(spark):
    def leads(*rows):
        return [{"id": i, "updated_at": i, "created_at": 5, "responsible_user_id": u, "pipeline_id": 1, "status_id": s,
                 "is_deleted": gone} for i, u, s, gone in rows]

    first = polls(spark, "leads", leads((1, 1, 10, False), (2, 9, 10, False))).union(
        polls(spark, "users", [{"id": 1, "name": "Ann"}])).union(
        polls(spark, "pipelines", [{"id": 1, "_embedded": {"statuses": [{"id": 10, "name": "New", "sort": 1}]}}]))
    second = polls(spark, "leads", leads((3, 1, 11, False), (4, 1, 10, None), (5, 1, 10, False)), first=2)
    want = [("Ann", "New", 1, 2), ("Ann", None, None, 1), ("Noma'lum", "New", 1, 1)]
    for batches in ([first.union(second)], [first, second, second], [first, first, second]):
        schema = new_schema(spark)
        for batch in batches:
            report = build.responses_to_reports(spark, batch, schema)
        assert [tuple(r) for r in report.orderBy("manager_name", "stage_sort", ascending=[True, False]).collect()] == want


def test_readers_keep_the_last_good_version(spark):
    views = {
        "stg_leads": "SELECT 1L AS lead_id, 'a' AS lead_name, 5L AS price, 1L AS manager_id, 2L AS status_id, 3L AS pipeline_id, "
                     "timestamp_seconds(0) AS created_at, timestamp_seconds(0) AS updated_at, false AS is_deleted",
        "stg_users": "SELECT 1L AS user_id, 'Ann' AS manager_name, 'a@x' AS email",
        "stg_statuses": "SELECT 2L AS status_id, 'New' AS status_name, 1L AS status_sort, 3L AS pipeline_id, 0L AS status_type"}
    from leadlake.session import fresh_dir

    def statuses(**changed):
        return {r.status for r in build.build_models(spark, {**views, **changed}, fresh_dir(spark, "marts")).collect()}

    assert statuses() == {"pass"}
    assert "fail" in statuses(stg_users="SELECT 1L AS user_id, CAST(NULL AS STRING) AS manager_name, 'a@x' AS email")
    assert spark.table("marts.dim_managers").first().manager_name == "Ann"
    assert spark.table("marts.mart_leads_by_stage").count() == 1
