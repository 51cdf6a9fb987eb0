"""Activity from the event log: work sessions of users, and how fast new leads are called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.operators.sessions import gap_sessions
from leadlake.operators.versions import first_delivery
from leadlake.plans.staging import CURRENT_LEAD_SCALARS_SQL, stg_leads
from leadlake.sources.tables import read_raw

# Gap, in seconds, that ends a work session.
SESSION_GAP_SECONDS = 1800

# Sessions per user: a gap of 30 minutes or more starts a new one.
USER_WORK_SESSIONS_SQL = f"""
with d as (
    select created_by, created_at from crm_events
    qualify row_number() over (partition by id order by extract_id, page, position) = 1
), e as (
    select * from d where created_by <> 0
), g as (
    select *, lag(created_at) over (partition by created_by order by created_at) as prev from e
), s as (
    select *, sum(case when prev is null or created_at - prev >= {SESSION_GAP_SECONDS} then 1 else 0 end)
                over (partition by created_by order by created_at, prev rows between unbounded preceding and current row) as sid
    from g
)
select created_by, min(created_at) as session_start, max(created_at) as session_end, count(*) as events
from s group by created_by, sid
"""


def user_work_sessions(crm_events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Work sessions of users (automation, user 0, left out), each event id once.

    An event id counts in the form it was first delivered in.
    """
    events = first_delivery(
        crm_events.select("id", "created_by", "created_at", "extract_id", "page", "position")
    ).where(F.col("created_by") != 0)
    return gap_sessions(events, "created_by", "created_at", gap).select(
        "created_by", "session_start", "session_end", "events"
    )


def run_user_work_sessions(spark: SparkSession, root: str) -> DataFrame:
    return user_work_sessions(read_raw(spark, root, "crm_events"))


# ---------------------------------------------------------------- first calls

CALL = "outgoing_call"

# Live leads per manager, how many were called, and the median seconds to the first call.
SPEED_TO_FIRST_CALL_SQL = f"""
with l as (select * from ({CURRENT_LEAD_SCALARS_SQL}) where is_deleted = false and created_at is not null),
c as (
    select l.id, l.responsible_user_id as manager_id, min(e.created_at) - any_value(l.created_at) as seconds
    from l left join crm_events e on e.entity_id = l.id and e.type = '{CALL}' and e.created_at >= l.created_at
    group by all
)
select manager_id, count(*) as leads, count(seconds) as called, cast(median(seconds) as double) as median_seconds
from c group by manager_id
"""


def first_after(starts: DataFrame, events: DataFrame, key: str, time: str) -> DataFrame:
    """``starts`` with ``first``, the time of the first event of the same key at or after it.

    Both sides are sorted together by key and time, and each event looks back to the
    start before it, so no start meets all events of a busy key. A key has one start.
    """
    both = starts.select(key, time, F.col(time).alias("_start")).unionByName(
        events.select(key, time, F.lit(None).cast(starts.schema[time].dataType).alias("_start")))
    so_far = Window.partitionBy(key).orderBy(F.col(time), F.col("_start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_begun", F.last("_start", ignorenulls=True).over(so_far)).where(
        F.col("_start").isNull() & F.col("_begun").isNotNull()).groupBy(key).agg(F.min(time).alias("first"))
    return starts.join(found, key, "left")


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """The median of ``value`` per ``group``, the mean of the middle two for an even count.

    Equal values are counted before they are put in order, so a large group is a list of its distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count("*").alias("n"))
    order = Window.partitionBy(group).orderBy(value)
    upto = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto).withColumn("total", F.sum("n").over(Window.partitionBy(group)))

    def at(place):
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(value)))

    return ranked.groupBy(group).agg(((at(F.floor((F.col("total") + 1) / 2)) + at(F.ceil((F.col("total") + 1) / 2))) / 2).alias("median"))


def speed_to_first_call(lead_feed: DataFrame, crm_events: DataFrame) -> DataFrame:
    """Per manager, live leads, those that were ever called, and the median seconds until the first call."""
    leads = stg_leads(lead_feed).where("created_at is not null").select(
        "lead_id", "manager_id", F.unix_seconds("created_at").alias("at"))
    calls = crm_events.where(F.col("type") == CALL).select(F.col("entity_id").alias("lead_id"), F.col("created_at").alias("at"))
    waits = first_after(leads, calls, "lead_id", "at").select("manager_id", (F.col("first") - F.col("at")).alias("seconds"))
    medians = exact_median(waits.where("seconds is not null"), "manager_id", "seconds")
    return waits.groupBy("manager_id").agg(F.count("*").alias("leads"), F.count("seconds").alias("called")).join(
        medians, "manager_id", "left").select("manager_id", "leads", "called", F.col("median").cast("double").alias("median_seconds"))


def run_speed_to_first_call(spark: SparkSession, root: str) -> DataFrame:
    return speed_to_first_call(read_raw(spark, root, "lead_feed"), read_raw(spark, root, "crm_events"))
