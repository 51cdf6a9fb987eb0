"""Landed API responses: settling, missing pages, records, loads of nested data.

Every response body below is made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from leadlake.sources.responses import missing_pages, page_records, settle_responses
from oracle import data_dir, duck_over

SCHEMA = (
    "extract_id bigint, entity string, page int, url string, attempt int, status int, body string, "
    "fetched_at timestamp"
)


def _body(key, records, next_href=None):
    doc = {"_links": {"self": {"href": "x"}}, "_embedded": {key: records}}
    if next_href:
        doc["_links"]["next"] = {"href": next_href}
    return json.dumps(doc)


def _rows(spark, rows):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(*r, t) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def pages(spark):
    lead_v1 = {"id": 1, "updated_at": 100, "price": 5, "is_deleted": False}
    lead_v2 = {"id": 2, "updated_at": 110, "price": "n/a", "is_deleted": False, "loss_reason_id": 7}
    return _rows(spark, [
        (1, "leads", 1, "/leads?page=1", 1, 429, '{"title":"Too Many Requests"}'),
        (1, "leads", 1, "/leads?page=1", 2, 200, _body("leads", [lead_v1])),
        (1, "leads", 1, "/leads?page=1", 2, 200, _body("leads", [lead_v1])),
        (2, "leads", 1, "/leads?from=100&page=1", 1, 200, _body("leads", [lead_v2])),
        (1, "contacts", 1, "/contacts?page=1", 1, 204, None),
        (1, "companies", 1, "/companies?page=1", 1, 200, "{}"),
        (1, "tasks", 1, "/tasks?page=1", 1, 200, _body("tasks", [{"id": 9, "updated_at": 5}], "/tasks?page=2")),
        (1, "events", 1, "/events?page=1", 1, 500, None),
        (1, "pipelines", 1, "/pipelines", 1, 200, _body("pipelines", [
            {"id": 7, "_embedded": {"statuses": [{"id": 1}, {"id": 2}, {"id": 3}]}}])),
        (2, "pipelines", 1, "/pipelines", 1, 200, _body("pipelines", [
            {"id": 7, "_embedded": {"statuses": [{"id": 1}, {"id": 2}]}}])),
    ])


def test_settle_and_missing_pages(pages):
    settled = {(r.extract_id, r.entity): (r.outcome, r.attempt, r.has_body) for r in settle_responses(pages).collect()}
    assert settled[(1, "leads")] == ("ok", 2, True)
    assert settled[(1, "contacts")] == ("empty", 1, False)
    assert settled[(1, "companies")] == ("ok", 1, False)
    assert settled[(1, "events")] == ("failed", 1, False)
    assert [tuple(r) for r in missing_pages(pages).collect()] == [(1, "tasks", "/tasks?page=2")]


def test_page_records_keep_repeats(pages):
    recs = page_records(pages, "leads", "_embedded.leads").collect()
    assert len(recs) == 3
    assert page_records(pages, "companies", "_embedded.companies").count() == 0


def test_page_records_match_reference_json(spark):
    from leadlake.sources.responses import PAGE_RECORDS_SQL
    from leadlake.sources.tables import read_raw

    root = data_dir("sf0.01")
    got = sorted(
        (r.extract_id, r.url, r.attempt, r.position, json.dumps(json.loads(r.record), sort_keys=True))
        for r in page_records(read_raw(spark, root, "api_responses"), "leads", "_embedded.leads").collect()
    )
    want = sorted(
        (e, u, a, p, json.dumps(json.loads(rec), sort_keys=True))
        for e, u, a, p, rec in duck_over(root).execute(PAGE_RECORDS_SQL).fetchall()
    )
    assert got == want and os.path.isdir(root)


def test_fetch_outcome_summary(spark, pages):
    from leadlake.plans.profiling import api_error_summary

    got = {r.entity: (r.attempts, r.throttled, r.failed, r.empty) for r in api_error_summary(pages).collect()}
    assert got == {
        "leads": (3, 1, 0, 0),
        "contacts": (1, 0, 0, 1),
        "companies": (1, 0, 0, 0),
        "tasks": (1, 0, 0, 0),
        "events": (1, 0, 1, 0),
        "pipelines": (2, 0, 0, 0),
    }


def test_account_scan_reads_both_body_shapes(spark):
    from leadlake.sources.responses import scan_account

    wrapped = json.dumps({"_embedded": {"account": [{"id": 5, "name": "Old", "currency": "UZS",
                                                     "is_api_filter_enabled": False}]}})
    bare = json.dumps({"id": 5, "name": "New", "currency": "USD", "is_api_filter_enabled": True})
    responses = _rows(spark, [
        (1, "account", 1, "/account", 1, 200, wrapped),
        (2, "account", 1, "/account", 1, 200, bare),
        (3, "account", 1, "/account", 1, 500, None),
    ])
    assert [tuple(r) for r in scan_account(responses).collect()] == [(5, "New", "USD", True, 2)]
    assert [tuple(r) for r in scan_account(responses.where("extract_id = 1")).collect()] == [
        (5, "Old", "UZS", False, 1)
    ]


def test_pipeline_scan_keeps_latest_stage_list(pages):
    from leadlake.sources.responses import scan_pipelines

    got = sorted((r.pipeline_id, r.status_id, r.position) for r in scan_pipelines(pages).collect())
    assert got == [(7, 1, 0), (7, 2, 1)]
