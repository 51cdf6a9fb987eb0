"""Profiles, erasure and first calls on hand-sized tables; names and numbers are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import lead, leads_df
from leadlake.operators.sinks import new_schema
from leadlake.plans.activity import speed_to_first_call
from leadlake.plans.customers import customer_360, erase_deleted_contacts, mark_erased

CONTACT = ("id bigint, name string, is_deleted boolean, updated_at bigint, extract_id bigint, page int, position int, "
           "custom_fields_values array<struct<field_code:string,values:array<struct<value:string>>>>")
TASK = ("id bigint, entity_id bigint, entity_type string, is_completed boolean, updated_at bigint, extract_id bigint, "
        "page int, position int")


def contact(id_, name, phone, deleted=False, at=1):
    return id_, name, deleted, at, at, 1, 0, [("PHONE", [(phone,)])]


@pytest.fixture(scope="module")
def feeds(spark):
    contacts = [contact(1, "Ann", "901234567"), contact(2, "ANN", "+998 90 123 45 67"), contact(3, "Bo", "12"),
                contact(4, "Old", "7"), contact(4, "Cy", "7", True, at=2), contact(5, "Di", "8", None)]
    tasks = [(1, 1, "contacts", False, 1, 1, 1, 0), (2, 10, "leads", False, 1, 1, 1, 0), (2, 10, "leads", False, 1, 1, 1, 0),
             (3, 10, "leads", True, 1, 1, 1, 0), (4, 4, "contacts", False, 1, 1, 1, 0), (5, 4, "leads", False, 1, 1, 1, 0),
             (6, None, None, False, 1, 1, 1, 0)]
    leads = [lead(10, 1, 1, 142, 5, price=7, contacts=[1, 2, 3]), lead(11, 1, 1, 142, 5, contacts=[2, 4, None, 4]),
             lead(12, 1, 1, 142, 5, True, contacts=[1]), lead(13, 1, 1, 10, 5, contacts=[])]
    return {"contact_feed": spark.createDataFrame(contacts, CONTACT), "task_feed": spark.createDataFrame(tasks, TASK),
            "lead_feed": leads_df(spark, leads + leads[1:2])}


def test_a_lead_of_two_contacts_counts_once_per_person(spark, feeds):
    events = spark.createDataFrame([(10, 50), (10, 90), (11, 70)], "entity_id bigint, created_at bigint")
    got = {r.cluster_id: tuple(r)[1:] for r in customer_360(
        spark, feeds["contact_feed"], feeds["lead_feed"], feeds["task_feed"], events).collect()}
    assert got == {
        1: ("Ann", 2, 2, 2, 7, 2, 90), 3: ("Bo", 1, 1, 1, 7, 1, 90),
        4: ("Cy", 1, 1, 1, 0, 1, 70), 5: ("Di", 1, 0, 0, 0, 0, None)}


def test_erased_contacts_stay_away(spark, feeds):
    schema = new_schema(spark)
    want = [("contact_feed", 6, 4, 0), ("task_feed", 7, 6, 0), ("lead_feed", 5, 5, 2)]
    for _ in range(2):
        # A load that is repeated reports and leaves the same.
        assert [tuple(r) for r in erase_deleted_contacts(spark, schema, feeds, 1).collect()] == want
        lists = sorted(str(r.contact_ids) for r in spark.table(f"{schema}.lead_feed").collect())
        assert lists == ["[1, 2, 3]", "[1]", "[2, None]", "[2, None]", "[]"]
    # The next load brings the erased contact back, and the news that another one was deleted.
    later = {"contact_feed": spark.createDataFrame([contact(4, "Cy", "7", at=9), contact(1, "Ann", "9", True, at=9)], CONTACT),
             "task_feed": feeds["task_feed"].where("id = 4"), "lead_feed": leads_df(spark, [lead(14, 1, 1, 10, 5, contacts=[4, 3])])}
    assert [tuple(r) for r in erase_deleted_contacts(spark, schema, later, 2).collect()] == [
        ("contact_feed", 6, 3, 0), ("task_feed", 7, 5, 0), ("lead_feed", 6, 6, 3)]
    assert sorted(r.id for r in spark.table(f"{schema}.contact_feed").collect()) == [2, 3, 5]
    assert sorted(str(r.contact_ids) for r in spark.table(f"{schema}.lead_feed").collect()) == [
        "[2, 3]", "[2, None]", "[2, None]", "[3]", "[]", "[]"]


def test_leads_without_contacts_are_spread_over_tasks(spark, feeds):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {name: spark.conf.get(name) for name in settings}
    many = spark.range(0, 20_000, 1, 8).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("name"), F.expr("if(id % 10 = 0, array(id), array())").alias("contact_ids"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        leads = mark_erased({**feeds, "lead_feed": many}, spark.createDataFrame([(10,)], "id bigint"))["lead_feed"]
        tasks = leads.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.count_if("_changed").alias("changed"), F.max("name")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.rows for r in tasks) == 20_000 and sum(r.changed for r in tasks) == 1
    assert max(r.rows for r in tasks) < 10_000


def test_first_call_of_a_busy_lead(spark):
    leads = leads_df(spark, [lead(1, 7, 1, 10, 100), lead(2, 7, 1, 10, 100), lead(3, 7, 1, 10, 100), lead(4, 8, 1, 10, 100),
                             lead(5, 8, 1, 10, None), lead(6, 7, 1, 10, 100, True)])
    calls = [(1, "outgoing_call", at) for at in range(0, 5000, 3)] + [
        (2, "outgoing_call", 100), (2, "outgoing_call", 90), (3, "incoming_call", 101), (6, "outgoing_call", 200)]
    events = spark.createDataFrame(calls + calls[:50], "entity_id bigint, type string, created_at bigint")
    got = sorted(tuple(r) for r in speed_to_first_call(leads, events).collect())
    assert got == [(7, 3, 2, 1.0), (8, 1, 0, None)]
