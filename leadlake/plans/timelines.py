"""Reports that follow the leads through time: the monthly balance of open deals per
pipeline, and the data checks as they stood after every load.

Both count only changes: a lead adds a row for a month or load in which it changed, and
running sums over the small per-month or per-load totals carry the rest forward. So the
work grows with the versions of the leads, not with leads times months or loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions import LOST_STATUS, WON_STATUS, epoch_to_ts, month_of
from leadlake.operators.incremental import winner_struct
from leadlake.operators.versions import LEAD_SCALARS, latest_per_key, version_order_sql
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw

_LEAD_ORDER = version_order_sql("lead_feed", LEAD_SCALARS)

# Every version laid over every month that it touches.
PIPELINE_BALANCE_MONTHLY_SQL = f"""
with versions as (
    select id, pipeline_id, status_id, is_deleted, price, updated_at,
           coalesce(lead(updated_at) over (partition by id order by updated_at), 1e12::bigint) as until
    from (select * from lead_feed
          qualify row_number() over (partition by id, updated_at order by {_LEAD_ORDER}) = 1)
), months as (
    select month, epoch(month)::bigint as first, epoch(month + interval 1 month)::bigint as next
    from (select unnest(generate_series(date_trunc('month', make_timestamp(min(updated_at) * 1000000)),
                                        date_trunc('month', make_timestamp(max(updated_at) * 1000000)),
                                        interval 1 month)) as month from lead_feed)
), opened as (
    select month, id, pipeline_id, bool_or(updated_at < first) as at_start, bool_or(until > first) as inside
    from versions join months on updated_at < next and until >= first
    where is_deleted = false and status_id not in (142, 143)
    group by all
), ending as (
    select month, id, pipeline_id, status_id, price, coalesce(not is_deleted, false) as live
    from versions join months on updated_at < next and until >= next
), joined as (
    select o.*, e.price, case when e.live and e.pipeline_id = o.pipeline_id then e.status_id end as status
    from opened o join ending e on o.month = e.month and o.id = e.id
)
select pipeline_id, month,
       count(*) filter (where at_start) as open_start,
       count(*) filter (where not at_start) as came,
       count(*) filter (where status = 142) as won,
       count(*) filter (where status = 143) as lost,
       count(*) filter (where status is null) as gone,
       count(*) filter (where status not in (142, 143)) as open_end,
       coalesce(sum(price) filter (where status not in (142, 143)), 0)::bigint as open_value
from joined group by all having bool_or(inside)
"""

# The checks on all rows delivered so far, made anew for every load.
CHECKS_AFTER_EACH_LOAD_SQL = f"""
with loads as (
    select extract_id from lead_feed union select extract_id from crm_users union select extract_id from crm_pipelines
), leads as (
    select l.extract_id as load, f.* from loads l join lead_feed f on f.extract_id <= l.extract_id
    qualify row_number() over (partition by l.extract_id, f.id order by {", ".join(
        "f." + term for term in _LEAD_ORDER.split(", "))}) = 1
), managers as (
    select l.extract_id as load, u.id, u.name from loads l join crm_users u on u.extract_id <= l.extract_id
    qualify row_number() over (partition by l.extract_id, u.id order by u.extract_id desc) = 1
), pipelines as (
    select l.extract_id as load, p._embedded from loads l join crm_pipelines p on p.extract_id <= l.extract_id
    qualify row_number() over (partition by l.extract_id, p.id order by p.extract_id desc) = 1
), stages as (
    select distinct load, s.pipeline_id, s.id from (select load, unnest(_embedded.statuses) as s from pipelines)
), checked as (
    select f.load, count(*) as live_leads, count(*) filter (where m.id is null) as no_manager,
           count(*) filter (where s.id is null) as no_stage, count(*) filter (where f.created_at is null) as no_created_at
    from leads f left join managers m on m.load = f.load and m.id = f.responsible_user_id
    left join stages s on s.load = f.load and s.pipeline_id = f.pipeline_id and s.id = f.status_id
    where f.is_deleted = false group by f.load
)
select extract_id, coalesce(live_leads, 0) as live_leads, coalesce(no_manager, 0) as no_manager,
       coalesce(no_stage, 0) as no_stage, coalesce(no_created_at, 0) as no_created_at,
       (select count(*) from managers m where m.load = extract_id and m.name is null) as nameless_managers
from loads left join checked on load = extract_id
"""


def _is(condition: Column) -> Column:
    """1 where the condition holds, 0 where it does not or is null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def pipeline_balance_monthly(lead_feed: DataFrame) -> DataFrame:
    """Per pipeline and month: open deals at its start and end, and what became of them.

    A deal is open in a pipeline while it is neither deleted, won nor lost. One that was
    open there at the start or at any time of the month is open, won, lost or gone (deleted
    or moved to another pipeline) at its end.
    """
    one_per_second = latest_per_key(lead_feed.select(*LEAD_SCALARS).repartition("id"), ["id", "updated_at"])
    live = F.col("is_deleted") == F.lit(False)
    is_open = live & ~F.col("status_id").isin(WON_STATUS, LOST_STATUS)
    by_time = Window.partitionBy("id").orderBy("updated_at")
    versions = one_per_second.select(
        "id", "updated_at", month_of(epoch_to_ts("updated_at")).alias("month"),
        F.when(is_open, F.col("pipeline_id")).alias("open_in"), F.coalesce("price", F.lit(0)).alias("price"),
        F.when(live, F.struct("pipeline_id", "status_id")).alias("place"),
    ).withColumn("before", F.lag(F.struct("open_in", "price")).over(by_time))
    months = versions.groupBy("id", "month").agg(
        F.min_by("before", "updated_at").alias("old"), F.collect_set("open_in").alias("opened"),
        F.max_by(F.struct("open_in", "price", "place"), "updated_at").alias("new"), F.min("updated_at").alias("first"))
    was_in = F.array_compact(F.array("old.open_in"))
    here = months.withColumn("pipeline_id", F.explode(F.array_union("opened", was_in)))

    started = F.coalesce(F.col("old.open_in") == F.col("pipeline_id"), F.lit(False))
    ended = F.coalesce(F.col("new.open_in") == F.col("pipeline_id"), F.lit(False))
    stays = F.col("new.place.pipeline_id") == F.col("pipeline_id")
    # A deal that closes in the very first second of a month is not open in that month any more.
    at_once = started & (epoch_to_ts("first") == F.col("month")) & ~F.array_contains("opened", F.col("pipeline_id"))
    changes = here.groupBy("pipeline_id", "month").agg(
        F.sum(_is(started)).alias("started"), F.sum(_is(~started)).alias("came"), F.sum(_is(ended)).alias("ended"),
        F.sum(_is(stays & (F.col("new.place.status_id") == WON_STATUS))).alias("won"),
        F.sum(_is(stays & (F.col("new.place.status_id") == LOST_STATUS))).alias("lost"), F.sum(_is(at_once)).alias("at_once"),
        F.sum(F.when(ended, F.col("new.price")).otherwise(0) - F.when(started, F.col("old.price")).otherwise(0)).alias("value"))

    # Months without changes have rows too: a few per pipeline.
    last = lead_feed.agg(month_of(epoch_to_ts(F.max("updated_at"))).alias("last"))
    every = changes.groupBy("pipeline_id").agg(F.min("month").alias("first")).join(F.broadcast(last)).select(
        "pipeline_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = every.join(changes, ["pipeline_id", "month"], "left").fillna(0)
    so_far = Window.partitionBy("pipeline_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    open_end = F.sum(F.col("ended") - F.col("started")).over(so_far)
    balance = filled.withColumn("open_end", open_end).withColumn("open_value", F.sum("value").over(so_far)).withColumn(
        "open_start", F.col("open_end") - F.col("ended") + F.col("started"))
    return balance.where(F.col("open_start") - F.col("at_once") + F.col("came") > 0).select(
        "pipeline_id", "month", "open_start", "came", "won", "lost",
        (F.col("started") + F.col("came") - F.col("ended") - F.col("won") - F.col("lost")).alias("gone"), "open_end", "open_value")


def _lead_changes(lead_feed: DataFrame) -> DataFrame:
    """How many live leads of a manager, stage and creation state each load added or took away (``n``)."""
    best = lead_feed.select(*LEAD_SCALARS).repartition("id").groupBy("id", "extract_id").agg(
        F.max(winner_struct(lead_feed.select(*LEAD_SCALARS), LEAD_SCALARS)).alias("best"))
    by_load = Window.partitionBy("id").orderBy("extract_id")
    current = best.withColumn("now", F.max("best").over(by_load)).withColumn("old", F.lag("now").over(by_load))

    def state(version: str, n: int) -> Column:
        return F.when(F.col(f"{version}.is_deleted") == F.lit(False), F.struct(
            F.col(f"{version}.responsible_user_id").alias("manager_id"), F.col(f"{version}.pipeline_id").alias("pipeline_id"),
            F.col(f"{version}.status_id").alias("status_id"), _is(F.col(f"{version}.created_at").isNull()).alias("undated"),
            F.lit(n).alias("n")))

    return current.where(~F.col("now").eqNullSafe(F.col("old"))).select(
        "extract_id", F.explode(F.array_compact(F.array(state("now", 1), state("old", -1)))).alias("s")).groupBy(
        "extract_id", "s.manager_id", "s.pipeline_id", "s.status_id", "s.undated").agg(F.sum("s.n").alias("n"))


def _change_of_missing(changes: DataFrame, known: DataFrame, key: list[str], name: str) -> DataFrame:
    """By how much each load changed the number of leads whose ``key`` names nothing.

    ``known`` says with ``known`` 1 or -1 at which load a key appeared or vanished.
    """
    zero = F.lit(0).cast("long")
    both = changes.select(*key, "extract_id", "n", zero.alias("known")).unionByName(
        known.select(*key, "extract_id", zero.alias("n"), F.col("known").cast("long").alias("known")))
    by_load = Window.partitionBy(*key).orderBy("extract_id")
    missing = both.groupBy(*key, "extract_id").agg(F.sum("n").alias("n"), F.sum("known").alias("known")).select(
        *key, "extract_id", F.when(F.sum("known").over(by_load) > 0, 0).otherwise(F.sum("n").over(by_load)).alias("missing"))
    return missing.select("extract_id", (F.col("missing") - F.lag("missing", 1, 0).over(by_load)).alias(name))


def checks_after_each_load(spark: SparkSession, lead_feed: DataFrame, crm_users: DataFrame, crm_pipelines: DataFrame) -> DataFrame:
    """One row per load: live leads, those without manager, stage or creation time, and managers without a name.

    Every check sees only what had been delivered by then.
    """
    path = fresh_dir(spark, "lead-changes")
    _lead_changes(lead_feed).write.parquet(path)
    changes = spark.read.parquet(path)

    users = crm_users.select("id", "extract_id", _is(F.col("name").isNull()).alias("nameless")).distinct()
    by_load = Window.partitionBy("id").orderBy("extract_id")
    managers = users.groupBy(F.col("id").alias("manager_id")).agg(F.min("extract_id").alias("extract_id")).withColumn("known", F.lit(1))
    snapshots = crm_pipelines.select("id", "extract_id", "_embedded.statuses").dropDuplicates(["id", "extract_id"]).withColumn(
        "next", F.lead("extract_id").over(by_load))
    listed = snapshots.select("extract_id", "next", F.explode("statuses").alias("s")).select(
        F.col("s.pipeline_id").alias("pipeline_id"), F.col("s.id").alias("status_id"),
        F.explode(F.array(F.struct("extract_id", F.lit(1).alias("known")), F.struct(F.col("next").alias("extract_id"), F.lit(-1).alias("known")))).alias("e"))
    stages = listed.select("pipeline_id", "status_id", "e.*").where("extract_id is not null")

    parts = [
        *[feed.select("extract_id").distinct() for feed in (lead_feed, crm_users, crm_pipelines)],
        changes.select("extract_id", F.col("n").alias("live_leads"), (F.col("n") * F.col("undated")).alias("no_created_at")),
        _change_of_missing(changes, managers, ["manager_id"], "no_manager"),
        _change_of_missing(changes, stages, ["pipeline_id", "status_id"], "no_stage"),
        users.select("extract_id", (F.col("nameless") - F.lag("nameless", 1, 0).over(by_load)).alias("nameless_managers")),
    ]
    names = ["live_leads", "no_manager", "no_stage", "no_created_at", "nameless_managers"]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("extract_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
    # One row per load is left here, whatever the size of the tables.
    so_far = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("extract_id", *[F.sum(name).over(so_far).alias(name) for name in names])


def run_pipeline_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return pipeline_balance_monthly(read_raw(spark, root, "lead_feed"))


def run_checks_after_each_load(spark: SparkSession, root: str) -> DataFrame:
    return checks_after_each_load(spark, *[read_raw(spark, root, name) for name in ("lead_feed", "crm_users", "crm_pipelines")])
