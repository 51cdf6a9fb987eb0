"""Profiles of the raw feeds: repeats, nulls, late rows and landing delay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.operators.joins import join_small
from leadlake.sources.responses import FAILED, SETTLED_SQL, settle_responses
from leadlake.sources.tables import read_raw

# Raw feeds and the cursor column of each.
FEED_CURSORS = {
    "lead_feed": "updated_at",
    "contact_feed": "updated_at",
    "task_feed": "updated_at",
    "crm_events": "created_at",
}

# Delay, in seconds, beyond which a landed row counts as late.
LATE_LAG_SECONDS = 3600


def _quality_sql(table: str, cursor: str) -> str:
    return f"""
    select '{table}' as table_name, count(*) as rows, count(distinct id) as distinct_ids,
           count(*) - (select count(*) from (select distinct * from {table})) as repeated_rows,
           count(*) filter (where {cursor} is null) as null_cursor,
           (select count(*) from {table} t join (
                select extract_id, max(m) over (order by extract_id
                       rows between unbounded preceding and 1 preceding) as prev_max
                from (select extract_id, max({cursor}) as m from {table} group by 1)
            ) p using (extract_id) where t.{cursor} < p.prev_max) as late_rows
    from {table}
    """


def _lag_sql(table: str, cursor: str) -> str:
    return f"""
    select '{table}' as table_name, count(*) as rows,
           max(epoch(extracted_at)::bigint - {cursor}) as max_lag,
           count(*) filter (where epoch(extracted_at)::bigint - {cursor} > {LATE_LAG_SECONDS}) as late_rows
    from {table}
    """


# Rows, distinct ids, exact repeats, null cursors and late rows per feed.
RAW_FEED_QUALITY_SQL = "\nunion all\n".join(_quality_sql(t, c) for t, c in FEED_CURSORS.items())

# Landing delay per feed.
INGEST_LAG_SQL = "\nunion all\n".join(_lag_sql(t, c) for t, c in FEED_CURSORS.items())


# Fetch outcomes per entity and UTC day.
API_ERROR_SUMMARY_SQL = f"""
with d as (select distinct * from api_responses),
a as (
    select entity, cast(fetched_at as date) as day, count(*) as attempts,
           count(*) filter (where status = 429) as throttled,
           count(*) filter (where status = 204) as empty
    from d group by all
),
f as (
    select entity, cast(fetched_at as date) as day, count(*) as failed
    from ({SETTLED_SQL}) where status not in (200, 204) group by all
)
select a.entity, a.day, a.attempts, a.throttled, coalesce(f.failed, 0) as failed, a.empty
from a left join f on a.entity = f.entity and a.day = f.day
"""


def api_error_summary(responses: DataFrame) -> DataFrame:
    """Attempts, throttled answers, final failures and empty pages per entity and day.

    Attempts and the settled failures are counted in one aggregate over a
    union rather than joined; a failure counts on the day of its counted
    attempt.
    """
    rows = responses.dropDuplicates(["extract_id", "entity", "url", "attempt"])
    day = F.to_date("fetched_at")
    per_row = rows.select(
        "entity", day.alias("day"),
        F.lit(1).alias("attempts"),
        (F.col("status") == 429).cast("int").alias("throttled"),
        F.lit(0).alias("failed"),
        (F.col("status") == 204).cast("int").alias("empty"),
    )
    failed = settle_responses(responses).where(F.col("outcome") == FAILED).select(
        "entity", day.alias("day"),
        F.lit(0).alias("attempts"), F.lit(0).alias("throttled"),
        F.lit(1).alias("failed"), F.lit(0).alias("empty"),
    )
    return per_row.unionByName(failed).groupBy("entity", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("attempts", "throttled", "failed", "empty")]
    )


def late_rows(feed: DataFrame, cursor: str) -> DataFrame:
    """Rows whose cursor is below the greatest cursor of any earlier poll.

    Rows are reduced to one maximum per poll first; the running maximum over
    polls is a single small window (one row per poll), joined back to the
    rows after a size check.
    """
    per_poll = feed.groupBy("extract_id").agg(F.max(cursor).alias("poll_max"))
    w = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_poll.select("extract_id", F.max("poll_max").over(w).alias("prev_max"))
    joined = join_small(feed.select("extract_id", cursor), prev, "extract_id", "inner")
    return joined.where(F.col(cursor) < F.col("prev_max"))


# Timestamps in JSON text keep their microseconds.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON text: equal rows give equal digests.

    Counting distinct digests shuffles 32 bytes per row instead of whole rows
    with their nested arrays; a false match needs a SHA-256 collision.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), EXACT_TIMES), 256)


def feed_quality(feed: DataFrame, table_name: str, cursor: str) -> DataFrame:
    """One profile row for a raw feed.

    Copies of a row are counted first, so that only one distinct count is left
    and no row is multiplied for it; late rows come from a second, small pass.
    """
    copies = feed.groupBy("id", row_digest(feed).alias("digest")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(cursor).isNull(), 1)).alias("null_cursor"))
    basic = copies.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("null_cursor"), F.lit(0)).alias("null_cursor"),
    )
    late = late_rows(feed, cursor).agg(F.count(F.lit(1)).alias("late_rows"))
    # Two one-row aggregates side by side, combined by one more aggregate
    # over their union rather than a join.
    nulls = F.lit(None).cast("bigint")
    parts = [
        basic.select(*[F.col(c).cast("bigint").alias(c) for c in ("rows", "distinct_ids", "null_cursor", "distinct_rows")],
                     nulls.alias("late_rows")),
        late.select(*[nulls.alias(c) for c in ("rows", "distinct_ids", "null_cursor", "distinct_rows")],
                    F.col("late_rows").cast("bigint")),
    ]
    one = reduce(DataFrame.unionByName, parts).agg(
        *[F.max(c).alias(c) for c in ("rows", "distinct_ids", "null_cursor", "distinct_rows", "late_rows")]
    )
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_cursor").cast("bigint").alias("null_cursor"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def ingest_lag(feed: DataFrame, table_name: str, cursor: str) -> DataFrame:
    """Rows, greatest landing delay and rows landed over an hour late."""
    lag = F.unix_seconds(F.col("extracted_at").cast("timestamp")) - F.col(cursor)
    return feed.select(lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > LATE_LAG_SECONDS, 1)).alias("late_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "max_lag", "late_rows")


def run_api_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per entity and UTC day."""
    return api_error_summary(read_raw(spark, root, "api_responses"))


def run_raw_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per raw feed."""
    parts = [feed_quality(read_raw(spark, root, t), t, c) for t, c in FEED_CURSORS.items()]
    return reduce(DataFrame.unionByName, parts)


def run_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay per raw feed."""
    parts = [ingest_lag(read_raw(spark, root, t), t, c) for t, c in FEED_CURSORS.items()]
    return reduce(DataFrame.unionByName, parts)
