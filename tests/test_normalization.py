"""Key normalization and schema inference on odd inputs.

The phone numbers, e-mail addresses and JSON records below are made up for
the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from leadlake.functions import email_key, fold_text, phone_key
from leadlake.operators.nested import infer_schema, whole_or_text


def test_phone_and_email_keys(spark):
    df = spark.createDataFrame(
        [
            ("+998 (90) 123-45-67", " Ann@Example.COM "),
            ("901234567", "ann@example.com"),
            ("12-34", "n/a"),
            ("", None),
            (None, "\tBO@x.uz\n"),
        ],
        "phone string, email string",
    )
    got = [tuple(r) for r in df.select(phone_key("phone"), email_key("email")).collect()]
    assert got == [
        ("901234567", "ann@example.com"),
        ("901234567", "ann@example.com"),
        (None, None),
        (None, None),
        (None, "bo@x.uz"),
    ]


def test_fold_text_trims_and_lowercases(spark):
    df = spark.createDataFrame([("  VIP\t",), ("Café ",), ("",)], "t string")
    assert [r[0] for r in df.select(fold_text("t")).collect()] == ["vip", "café", ""]


def test_infer_schema_types_and_nullability(spark):
    records = [
        {"id": 1, "price": 5, "rate": 1.5, "name": "a", "ok": True, "tags": [], "meta": {"x": 1}},
        {"id": 2, "price": "n/a", "rate": 2, "name": None, "ok": False, "tags": [1], "meta": {}},
        {"id": 3, "price": 7, "rate": 3.25, "ok": True, "tags": None, "meta": {"x": 2}},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "record string").select(
        F.parse_json("record").alias("v")
    )
    got = {r.field: (r.type, r.nullable) for r in infer_schema(spark, df).collect()}
    assert got == {
        "id": ("bigint", False),
        "price": ("string", False),
        "rate": ("string", False),
        "name": ("string", True),
        "ok": ("boolean", False),
        "tags": ("array", True),
        "meta": ("struct", False),
    }


def test_whole_numbers_and_text_are_kept_apart(spark):
    df = spark.createDataFrame(
        [('{"price": 12}',), ('{"price": "n/a"}',), ('{"price": 1.5}',), ('{"price": null}',), ("{}",)],
        "record string",
    ).select(F.parse_json("record").alias("v"))
    got = [tuple(r) for r in df.select(*whole_or_text(F.col("v"), "$.price", "price")).collect()]
    assert got == [(12, None), (None, "n/a"), (None, "1.5"), (None, None), (None, None)]


def test_split_children_paths_and_names(spark):
    from leadlake.operators.nested import flatten_structs, split_children

    schema = (
        "id bigint, info struct<a:bigint, b:struct<c:string>>, "
        "items array<struct<k:string, vals:array<struct<v:bigint>>>>, ids array<bigint>"
    )
    df = spark.createDataFrame(
        [
            (1, (10, ("x",)), [("p", [(1,), (2,)]), ("q", [])], [7, 8]),
            (2, None, None, []),
            (3, (30, None), [("r", None)], None),
        ],
        schema,
    )
    assert flatten_structs(df).columns == ["id", "info__a", "info__b__c"]
    children = split_children(df, "t", "id")
    assert sorted(children) == ["t__ids", "t__items", "t__items__vals"]
    items = sorted(tuple(r) for r in children["t__items"].collect())
    assert items == [(1, "0", "p"), (1, "1", "q"), (3, "0", "r")]
    vals = sorted(tuple(r) for r in children["t__items__vals"].collect())
    assert vals == [(1, "0.0", 1), (1, "0.1", 2)]
    ids = sorted(tuple(r) for r in children["t__ids"].collect())
    assert ids == [(1, "0", 7), (1, "1", 8)]
    assert "t__ids" not in split_children(df, "t", "id", scalar_arrays=False)
