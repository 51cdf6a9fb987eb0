"""Loads repeated, split and refreshed, on response bodies made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from leadlake.operators.sinks import new_schema
from leadlake.streaming import merges

SCHEMA = ("extract_id bigint, entity string, page int, url string, attempt int, status int, body string, "
          "fetched_at timestamp")


def polls(spark, entity, *records, status=200, attempt=1, first=1):
    rows = [
        (first + k, entity, 1, f"/{entity}?poll={first + k}", attempt, status,
         json.dumps({"_embedded": {entity: r}}) if status == 200 else None, dt.datetime(2025, 1, 1))
        for k, r in enumerate(records)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, target, table, *columns):
    return sorted(tuple(r) for r in spark.table(f"{target}.{table}").select(*columns).collect())


def test_a_failed_poll_stops_the_stream_until_it_is_retried(spark):
    good = polls(spark, "leads", [{"id": 1, "updated_at": 1, "is_deleted": False}])
    failed = polls(spark, "leads", [], status=500, first=2)
    after = polls(spark, "leads", [{"id": 3, "updated_at": 3, "is_deleted": False}], first=3)
    retry = polls(spark, "leads", [{"id": 2, "updated_at": 2, "is_deleted": False}], attempt=2, first=2)
    target = new_schema(spark)
    for batch, ids in [(good.union(failed), [1]), (after, [1]), (retry, [1, 2, 3])]:
        merges.merge_changes_batch(spark, target, batch)
        assert stored(spark, target, "leads", "id") == [(i,) for i in ids]
