"""Streaming merges: current-lead stage counts, and the continuous entity load.

Both keep their state in stored tables. A micro-batch that is repeated after a restart
merges the same rows again, which changes nothing, so no batch needs to be remembered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.sinks import PART, hash_part, new_schema, overwrite_parts, stored, upsert_versions
from leadlake.operators.versions import LEAD_SCALARS
from leadlake.plans import staging as S
from leadlake.plans.build import build_stored
from leadlake.plans.pipeline import load_entities
from leadlake.session import fresh_dir
from leadlake.streaming.sources import drain, read_stream

# Live current leads per pipeline stage.
STREAM_STAGE_COUNTS_SQL = f"""
select pipeline_id, status_id, count(*) as leads
from ({S.CURRENT_LEAD_SCALARS_SQL}) where is_deleted = false
group by all
"""

# Entities whose changes the continuous load merges.
CHANGE_ENTITIES = ("leads", "contacts", "companies", "tasks")


def stage_counts(current: DataFrame) -> DataFrame:
    """Live leads per (pipeline_id, status_id) of a current-lead table."""
    return (
        current.where(F.col("is_deleted") == F.lit(False))
        .groupBy("pipeline_id", "status_id")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def merge_lead_batch(spark: SparkSession, schema: str, batch: DataFrame) -> None:
    """Upserts one micro-batch of lead versions and counts the stages of the parts it touched."""
    rows = batch.select(*LEAD_SCALARS, hash_part("id"))
    leads = f"{schema}.current_leads"
    upsert_versions(spark, leads, rows)
    touched = [r[0] for r in rows.select(PART).distinct().collect()]
    live = stored(spark, leads).where(F.col(PART).isin(touched) & ~F.col("is_deleted"))
    counts = live.groupBy("pipeline_id", "status_id", PART).agg(F.count(F.lit(1)).alias("leads"))
    overwrite_parts(spark, f"{schema}.stage_counts", counts, touched)


def stream_stage_counts(spark: SparkSession, leads: DataFrame, schema: str, checkpoint: str) -> DataFrame:
    """Runs the stream of lead versions until it is drained; returns the live leads per stage."""
    query = (
        leads.writeStream.foreachBatch(lambda df, _: merge_lead_batch(spark, schema, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return stored(spark, f"{schema}.stage_counts").groupBy("pipeline_id", "status_id").agg(F.sum("leads").alias("leads"))


def run_stream_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_stage_counts(spark, read_stream(spark, root, "lead_feed"), new_schema(spark), fresh_dir(spark, "stage-counts"))


# ---------------------------------------------------------------- continuous load


def merge_changes_batch(spark: SparkSession, schema: str, batch: DataFrame) -> None:
    """Loads one micro-batch of landed responses, then builds and checks the marts.

    Responses of polls that are not complete wait in ``schema``; nothing else is read
    again. An error other than an incomplete poll is raised, and the batch is then
    loaded again.
    """
    for result in load_entities(spark, batch, schema, raise_errors=False):
        if result.cause:
            raise result.cause
    build_stored(spark, schema, fresh_dir(spark, "marts"))


def stream_merge_changes(spark: SparkSession, responses: DataFrame, schema: str, checkpoint: str) -> None:
    """Runs the stream of landed responses until it is drained."""
    query = (
        responses.writeStream.foreachBatch(lambda df, _: merge_changes_batch(spark, schema, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)


def entity_state(spark: SparkSession, schema: str, entities=CHANGE_ENTITIES) -> DataFrame:
    """Row count and cursor (greatest stored updated_at) of each raw entity."""
    parts = [spark.createDataFrame([], "entity string, row_count bigint, cursor bigint")]
    for e in entities:
        df = stored(spark, f"{schema}.{e}")
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.max("updated_at").alias("cursor")).select(
                F.lit(e).alias("entity"), "row_count", "cursor"))
    return reduce(DataFrame.unionByName, parts)


def run_stream_merge_changes(spark: SparkSession, root: str) -> DataFrame:
    schema = new_schema(spark)
    stream_merge_changes(spark, read_stream(spark, root, "api_responses"), schema, fresh_dir(spark, "stream-merge"))
    return entity_state(spark, schema)
