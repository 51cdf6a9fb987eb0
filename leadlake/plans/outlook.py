"""Sales outlook: how cohorts of leads ripen, what open deals are worth, and which field options win."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions import LOST_STATUS, WON_STATUS, epoch_to_ts, month_of
from leadlake.operators.joins import join_small
from leadlake.operators.versions import latest_per_key
from leadlake.plans.build import run_materialize_layers
from leadlake.plans.marts import DIM_STAGES_SQL
from leadlake.plans.reports import current_live_leads
from leadlake.plans.staging import CURRENT_LEAD_SCALARS_SQL, CURRENT_LEADS_SQL, STG_LEADS_SQL
from leadlake.sources.tables import read_raw, read_table

# Leads won by months since creation, per month of creation.
CREATION_COHORTS_SQL = f"""
with live as (
    select date_trunc('month', make_timestamp(created_at * 1000000)) as cohort,
           case when status_id = 142 then date_trunc('month', make_timestamp(closed_at * 1000000)) end as won_in
    from ({CURRENT_LEAD_SCALARS_SQL}) where is_deleted = false and created_at is not null
), won as (
    select cohort, datediff('month', cohort, won_in)::int as months, count(*) as won
    from live where won_in is not null group by all
)
select cohort, months, size.leads, won, sum(won) over w::bigint as won_so_far, sum(won) over w / size.leads as share
from won join (select cohort, count(*) as leads from live group by all) size using (cohort)
window w as (partition by cohort order by months)
"""

# Open deals per stage, with the share of closed deals that passed through it and were won.
REVENUE_FORECAST_SQL = f"""
with leads as ({STG_LEADS_SQL}), chances as (
    select v.pipeline_id, v.status_id, avg(case when l.status_id = 142 then 1.0 else 0.0 end) as win_chance
    from (select distinct id, pipeline_id, status_id from lead_feed) v join leads l on l.lead_id = v.id
    where l.status_id in (142, 143) group by all
), deals as (
    select pipeline_id, status_id, count(*) as open_deals, coalesce(sum(price), 0)::bigint as open_value
    from leads where status_id not in (142, 143) group by all
)
select d.pipeline_id, d.status_id, s.stage_name, open_deals, open_value, win_chance, open_value * win_chance as expected_revenue
from deals d left join chances c on c.pipeline_id = d.pipeline_id and c.status_id = d.status_id
left join ({DIM_STAGES_SQL}) s on s.pipeline_id = d.pipeline_id and s.status_id = d.status_id
"""

# Live leads and won revenue per option of the custom fields.
DEALS_BY_FIELD_OPTION_SQL = f"""
with fields as (
    select id, status_id, price, unnest(custom_fields_values) as f from ({CURRENT_LEADS_SQL}) where is_deleted = false
), carried as (
    select distinct id, status_id, price, field_id, v.enum_id as enum_id
    from (select id, status_id, price, f.field_id as field_id, unnest(f."values") as v from fields) where v.enum_id is not null
), definitions as (
    select id, name, enums from field_defs where entity_type = 'leads'
    qualify row_number() over (partition by id order by extract_id desc) = 1
)
select field_id, enum_id, any_value(d.name) as field_name,
       any_value(list_filter(d.enums, lambda e: e.id = enum_id)[1].value) as option,
       count(*) as leads, count(*) filter (where status_id = 142) as won,
       coalesce(sum(price) filter (where status_id = 142), 0)::bigint as won_revenue
from carried left join definitions d on d.id = field_id group by field_id, enum_id
"""


def creation_cohorts(live_leads: DataFrame) -> DataFrame:
    """Per month of creation and months until closing: leads won then and so far, and their share of the cohort."""
    cohort, closed = month_of(epoch_to_ts("created_at")), month_of(epoch_to_ts("closed_at"))
    months = F.when(F.col("status_id") == WON_STATUS, F.months_between(closed, cohort).cast("int"))
    counts = live_leads.where("created_at is not null").groupBy(cohort.alias("cohort"), months.alias("months")).agg(
        F.count("*").alias("won"))
    whole = Window.partitionBy("cohort")
    sized = counts.withColumn("leads", F.sum("won").over(whole)).where("months is not null")
    so_far = F.sum("won").over(whole.orderBy("months"))
    return sized.select("cohort", "months", "leads", "won", so_far.alias("won_so_far"), (so_far / F.col("leads")).alias("share"))


def revenue_forecast(leads: DataFrame, stages: DataFrame, lead_feed: DataFrame) -> DataFrame:
    """Open deals per stage and the revenue to expect from them.

    The chance to win is the share won of the closed deals that were ever in the stage.
    """
    stage = ["pipeline_id", "status_id"]
    closed = leads.where(F.col("status_id").isin(WON_STATUS, LOST_STATUS)).select(
        F.col("lead_id").alias("id"), (F.col("status_id") == WON_STATUS).cast("double").alias("won"))
    chances = lead_feed.select("id", *stage).distinct().join(closed, "id").groupBy(*stage).agg(F.avg("won").alias("win_chance"))
    deals = leads.where(~F.col("status_id").isin(WON_STATUS, LOST_STATUS)).groupBy(*stage).agg(
        F.count("*").alias("open_deals"), F.coalesce(F.sum("price"), F.lit(0)).alias("open_value"))
    # One row per stage on every side.
    return deals.join(chances, stage, "left").join(stages.select(*stage, "stage_name"), stage, "left").select(
        *stage, "stage_name", "open_deals", "open_value", "win_chance", (F.col("open_value") * F.col("win_chance")).alias("expected_revenue"))


def deals_by_field_option(live_leads: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Live leads, won leads and won revenue per option chosen in a custom field, under its current label."""
    carried = live_leads.select("id", "status_id", "price", F.explode("custom_fields_values").alias("f")).select(
        "id", "status_id", "price", F.col("f.field_id").alias("field_id"), F.explode("f.values.enum_id").alias("enum_id"))
    # A lead that carries an option twice counts once.
    won = F.col("status_id") == WON_STATUS
    counts = carried.where("enum_id is not null").dropDuplicates(["id", "field_id", "enum_id"]).groupBy("field_id", "enum_id").agg(
        F.count("*").alias("leads"), F.count_if(won).alias("won"),
        F.coalesce(F.sum(F.when(won, F.col("price"))), F.lit(0)).alias("won_revenue"))
    current = latest_per_key(field_defs.where("entity_type = 'leads'"), "id", order=("extract_id",)).select(
        F.col("id").alias("field_id"), F.col("name").alias("field_name"), "enums")
    option = F.filter("enums", lambda e: e["id"] == F.col("enum_id"))
    return join_small(counts, current, "field_id").select(
        "field_id", "enum_id", "field_name", F.get(option, F.lit(0))["value"].alias("option"), "leads", "won", "won_revenue")


def run_creation_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return creation_cohorts(current_live_leads(read_raw(spark, root, "lead_feed"), nested=False))


def run_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stores all models, then reads the staged leads and the stages back for the forecast."""
    run_materialize_layers(spark, root)
    return revenue_forecast(read_table(spark, root, "staging", "stg_leads"), read_table(spark, root, "marts", "dim_stages"),
                            read_raw(spark, root, "lead_feed"))


def run_deals_by_field_option(spark: SparkSession, root: str) -> DataFrame:
    return deals_by_field_option(current_live_leads(read_raw(spark, root, "lead_feed")), read_raw(spark, root, "field_defs"))
