"""Gap-based sessions of timestamped activity, safe for very busy keys.

A plain ``Window.partitionBy(user).orderBy(ts)`` puts all of one user's
events into one task; a user owning a third of all rows would then be one
enormous task. Here events are first cut into (user, day) buckets. Within a
bucket the rows are bounded by the number of distinct seconds in a day
(86,400), whatever the data volume. Sessions are found inside buckets, and
only one summary row per bucket and one per session piece are ordered per
user to stitch sessions that cross midnight; those counts grow with the time
span, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86_400


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap: int,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Sessions per ``key``: a new one starts when the gap to the previous
    event is ``gap`` seconds or more. Returns (key, session_start,
    session_end, events); ``ts`` is epoch seconds."""
    per_second = events.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    rows = per_second.withColumn("_bucket", F.floor(F.col(ts) / bucket_seconds))

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    rows = rows.withColumn("_prev", prev)

    # First and last second of each bucket, and whether the bucket's first
    # event starts a session (gap from the previous non-empty bucket).
    buckets = rows.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket)).select(
        key, "_bucket",
        (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= gap)).alias("_opens"),
    )
    rows = rows.join(buckets, [key, "_bucket"], "inner")
    is_start = F.when(F.col("_prev").isNull(), F.col("_opens")).otherwise(F.col(ts) - F.col("_prev") >= gap)
    rows = rows.withColumn("_start", is_start.cast("int"))
    cum = Window.partitionBy(key, "_bucket").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_seg", F.sum("_start").over(cum))

    # Pieces of sessions inside one bucket; piece 0 continues the session
    # open at the end of the previous bucket.
    pieces = rows.groupBy(key, "_bucket", "_seg").agg(
        F.min(ts).alias("_p_start"),
        F.max(ts).alias("_p_end"),
        F.sum("_n").alias("_p_events"),
        F.max("_start").alias("_p_opens"),
    )
    upto = Window.partitionBy(key).orderBy("_p_start").rowsBetween(Window.unboundedPreceding, 0)
    session_start = F.last(F.when(F.col("_p_opens") == 1, F.col("_p_start")), ignorenulls=True).over(upto)
    pieces = pieces.withColumn("session_start", session_start)
    return pieces.groupBy(key, "session_start").agg(
        F.max("_p_end").alias("session_end"),
        F.sum("_p_events").cast("bigint").alias("events"),
    )
