"""Streaming append of activity events: each id once, rows behind the cursor dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.incremental import accept_polls
from leadlake.operators.sinks import PART_SECONDS, PART, append_rows, time_part, new_schema, progress, save_progress, stored
from leadlake.operators.versions import first_delivery
from leadlake.session import fresh_dir
from leadlake.streaming.sources import drain, read_stream

EVENT_COLUMNS = ("id", "type", "entity_id", "created_by", "created_at", "extract_id", "page", "position")

# Events kept by the append stream: first deliveries at or after the cursor.
STREAM_APPEND_EVENTS_SQL = """
with polls as (select extract_id, max(created_at) as m from crm_events group by 1),
cb as (
    select extract_id,
           max(m) over (order by extract_id rows between unbounded preceding and 1 preceding) as c
    from polls
),
acc as (
    select e.* from crm_events e join cb using (extract_id)
    where cb.c is null or e.created_at >= cb.c
)
select id, type, entity_id, created_by, created_at from acc
qualify row_number() over (partition by id order by extract_id, page, position) = 1
"""


def append_batch(spark: SparkSession, schema: str, batch: DataFrame) -> None:
    """Appends one micro-batch of events to ``<schema>.events``, each event once.

    The cursor is written after the data. A batch that is repeated after a
    restart finds its events stored already, whether or not the cursor was written.
    """
    state = progress(spark, schema).get("events")
    cursor = state.cursor if state else None
    fresh = first_delivery(accept_polls(batch.select(*EVENT_COLUMNS), "created_at", cursor), "id")
    # An event's created_at never changes, so a stored copy lies in the cursor's part or a later one.
    append_rows(spark, f"{schema}.events", fresh.withColumn(PART, time_part("created_at")),
                first_part=None if cursor is None else cursor // PART_SECONDS)
    latest = batch.agg(F.max("created_at")).first()[0]
    cursors = [c for c in (cursor, latest) if c is not None]
    save_progress(spark, schema, [{"entity": "events", "load": state.load + 1 if state else 1,
                                   "cursor": max(cursors, default=None)}])


def stream_append_events(spark: SparkSession, events: DataFrame, schema: str, checkpoint: str) -> DataFrame:
    """Runs the append stream over ``events`` until it is drained; returns the stored events."""
    query = (
        events.writeStream.foreachBatch(lambda df, _: append_batch(spark, schema, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return stored(spark, f"{schema}.events")


def run_stream_append_events(spark: SparkSession, root: str) -> DataFrame:
    events = read_stream(spark, root, "crm_events")
    return stream_append_events(spark, events, new_schema(spark), fresh_dir(spark, "stream-append")).select(
        "id", "type", "entity_id", "created_by", "created_at")
