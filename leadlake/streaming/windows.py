"""Windowed activity counts over the event stream.

Each event id counts once. Events may land many polls late and must still
count in their own window, so no watermark drops them: the id
de-duplication state grows with the number of distinct ids (kept in the
state store of the checkpoint, spread over the shuffle partitions), while
the aggregates themselves are bounded by time windows times keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.session import fresh_dir
from leadlake.streaming.sources import drain, read_stream

HOUR = 3600
DAY_HOURS = 24

# Distinct events per UTC hour of creation and type.
EVENTS_PER_TYPE_HOURLY_SQL = """
select make_timestamp((created_at // 3600) * 3600 * 1000000) as hour, type,
       count(distinct id) as events
from crm_events group by all
"""

# Distinct leads per user in 24-hour windows starting on every UTC hour.
MANAGER_ACTIVITY_SLIDING_SQL = """
with t as (select distinct created_by, entity_id, created_at // 3600 as h from crm_events),
w as (select created_by, entity_id, unnest(range(h - 23, h + 1)) as ws from t)
select make_timestamp(ws * 3600 * 1000000) as window_start, created_by,
       count(distinct entity_id) as leads
from w group by all
"""


def unique_events(events: DataFrame) -> DataFrame:
    """Each event id once, however late its copies land.

    Every id seen stays in the state store, which keeps it on disk.
    """
    return events.dropDuplicates(["id"])


def hourly_counts_stream(events: DataFrame) -> DataFrame:
    """Streaming count of distinct events per (hour, type)."""
    once = unique_events(events)
    ts = F.timestamp_seconds("created_at")
    return (
        once.groupBy(F.window(ts, "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("hour"), "type", "events")
    )


def run_events_per_type_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Drains the event stream into a result table rewritten by each batch."""
    base = fresh_dir(spark, "hourly")
    out = f"{base}/result"

    def write(df: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) aggregate each batch.
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id:09d}")
        df.sparkSession.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{base}/latest/batch={batch_id:09d}"
        )

    query = (
        hourly_counts_stream(read_stream(spark, root, "crm_events"))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    last = spark.read.parquet(f"{base}/latest").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out}/batch={last:09d}")


def touches_stream(events: DataFrame) -> DataFrame:
    """First touch of each (user, lead, hour): the input of the sliding report."""
    once = unique_events(events)
    return once.select(
        "created_by", "entity_id", F.floor(F.col("created_at") / HOUR).alias("hour")
    ).dropDuplicates(["created_by", "entity_id", "hour"])


def sliding_leads(touches: DataFrame, hours: int = DAY_HOURS) -> DataFrame:
    """Distinct leads per user in windows of ``hours`` hours starting every hour.

    A touch in hour h lies in the windows starting at h-hours+1 .. h; each
    touch is expanded to those starts and counted distinct per window and
    user, so a busy user is spread over as many groups as there are hours.
    """
    starts = F.sequence(F.col("hour") - F.lit(hours - 1), F.col("hour"))
    expanded = touches.select("created_by", "entity_id", F.explode(starts).alias("ws"))
    return expanded.groupBy("ws", "created_by").agg(
        F.countDistinct("entity_id").alias("leads")
    ).select(
        F.timestamp_seconds(F.col("ws") * HOUR).alias("window_start"), "created_by", "leads"
    )


def run_manager_activity_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Streams first touches into a Parquet sink (exactly once), then windows them."""
    base = fresh_dir(spark, "sliding")
    query = (
        touches_stream(read_stream(spark, root, "crm_events"))
        .writeStream.format("parquet")
        .option("path", f"{base}/touches")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return sliding_leads(spark.read.parquet(f"{base}/touches"))
