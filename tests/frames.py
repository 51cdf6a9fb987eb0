"""Builders of small raw tables in the shapes the CRM feeds land in."""

from __future__ import annotations

from pyspark.sql import SparkSession

LEAD_SCHEMA = (
    "id bigint, name string, price bigint, responsible_user_id bigint, group_id bigint, "
    "status_id bigint, pipeline_id bigint, created_by bigint, updated_by bigint, created_at bigint, "
    "updated_at bigint, closed_at bigint, is_deleted boolean, account_id bigint, "
    "custom_fields_values array<struct<field_id:bigint,field_name:string,field_code:string,field_type:string,"
    "values:array<struct<value:string,enum_id:bigint,enum_code:string>>>>, "
    "tags array<struct<id:bigint,name:string>>, contact_ids array<bigint>, "
    "extract_id bigint, page int, position int"
)

USER_SCHEMA = "id bigint, name string, email string, extract_id bigint"

PIPELINE_SCHEMA = (
    "id bigint, name string, extract_id bigint, "
    "_embedded struct<statuses:array<struct<id:bigint,name:string,sort:bigint,pipeline_id:bigint,type:bigint>>>"
)


def lead(id_, manager, pipeline, status, created_at, is_deleted=False, *, updated_at=None,
         name=None, price=None, extract_id=1, page=1, position=0, tags=None, contacts=None, cfv=None):
    return (
        id_, name if name is not None else f"Deal {id_}", price, manager, 0, status, pipeline, 0, 0,
        created_at, updated_at if updated_at is not None else (created_at or 1_700_000_000), None,
        is_deleted, 1, cfv, tags, contacts or [], extract_id, page, position,
    )


def leads_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LEAD_SCHEMA)


def users_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, USER_SCHEMA)


def pipelines_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, PIPELINE_SCHEMA)


def stage(id_, name, sort, pipeline):
    return (id_, name, sort, pipeline, 0)
