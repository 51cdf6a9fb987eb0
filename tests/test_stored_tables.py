"""Load summaries, drift reports, feed profiles and stored tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from leadlake.plans.profiling import feed_quality
from leadlake.plans.staging import run_stg_users


def test_profile_tells_rows_apart_by_microseconds(spark):
    at = dt.datetime(2025, 1, 1, 12, 0, 0, 100)
    rows = [(1, 5, 1, at), (1, 5, 1, at), (1, 5, 1, at.replace(microsecond=101)), (None, None, 2, at), (2, 4, 2, at)]
    feed = spark.createDataFrame(rows, "id long, updated_at long, extract_id long, extracted_at timestamp")
    want = ("feed", 5, 2, 1, 1, 1)
    assert tuple(feed_quality(feed, "feed", "updated_at").first()) == want
    assert tuple(feed_quality(feed.where("false"), "feed", "updated_at").first()) == ("feed", 0, 0, 0, 0, 0)
