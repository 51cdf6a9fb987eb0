"""Identity graphs: duplicate contacts and groups of linked leads and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import email_key, phone_key
from leadlake.operators.graph import connected_components, star_edges
from leadlake.operators.versions import latest_per_key, version_order_sql
from leadlake.plans.staging import CURRENT_LEADS_SQL
from leadlake.sources.tables import read_raw

# Custom field codes that hold phone numbers and e-mail addresses.
PHONE_CODE = "PHONE"
EMAIL_CODE = "EMAIL"

# Contacts clustered by shared normalized phone or e-mail (reference SQL).
CONTACT_DEDUP_CLUSTERS_SQL = f"""
with recursive cur as (
    select * from contact_feed
    qualify row_number() over (partition by id order by {version_order_sql("contact_feed")}) = 1
), f as (select id, unnest(custom_fields_values) as cf from cur),
v as (select id, cf.field_code as code, unnest(cf."values") as val from f),
k as (
    select id,
           case when code = '{PHONE_CODE}'
                     and length(regexp_replace(val."value", '[^0-9]', '', 'g')) >= 9
                then 'p' || right(regexp_replace(val."value", '[^0-9]', '', 'g'), 9)
                when code = '{EMAIL_CODE}'
                     and lower(regexp_replace(val."value", '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g')) like '%@%'
                then 'e' || lower(regexp_replace(val."value", '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g'))
           end as key
    from v
),
edges as (
    select distinct a.id as src, b.id as dst from k a join k b on a.key = b.key
    where a.key is not null and a.id <> b.id
),
walk(node, comp) as (
    select id, id from cur
    union
    select e.dst, w.comp from walk w join edges e on e.src = w.node
)
select node as id, min(comp) as cluster_id from walk group by node
"""

# Leads grouped through shared contacts (reference SQL).
LEAD_CONTACT_COMPONENTS_SQL = f"""
with recursive cur as ({CURRENT_LEADS_SQL}), lc as (select id, unnest(contact_ids) as contact_id from cur),
edges as (
    select distinct a.id as src, b.id as dst from lc a join lc b on a.contact_id = b.contact_id
    where a.id <> b.id
),
walk(node, comp) as (
    select id, id from cur
    union
    select e.dst, w.comp from walk w join edges e on e.src = w.node
)
select node as id, min(comp) as component from walk group by node
"""


def contact_keys(current: DataFrame) -> DataFrame:
    """(id, key) for every normalized phone and e-mail of each contact."""
    vals = current.select("id", F.explode("custom_fields_values").alias("cf")).select(
        "id", F.col("cf.field_code").alias("code"), F.explode("cf.values").alias("v")
    )
    key = (
        F.when(F.col("code") == PHONE_CODE, F.concat(F.lit("p"), phone_key("v.value")))
        .when(F.col("code") == EMAIL_CODE, F.concat(F.lit("e"), email_key("v.value")))
    )
    return vals.select("id", key.alias("key")).where(F.col("key").isNotNull()).distinct()


def contact_dedup_clusters(spark: SparkSession, contact_feed: DataFrame) -> DataFrame:
    """Cluster id (smallest contact id) of every current contact."""
    current = latest_per_key(contact_feed, "id")
    edges = star_edges(contact_keys(current), "id", "key")
    comps = connected_components(spark, current.select(F.col("id").alias("node")), edges)
    return comps.select(F.col("node").alias("id"), F.col("component").alias("cluster_id"))


def lead_contact_components(spark: SparkSession, lead_feed: DataFrame) -> DataFrame:
    """Component (smallest lead id reachable through shared contacts) of every current lead."""
    current = latest_per_key(lead_feed, "id")
    links = current.select("id", F.explode("contact_ids").alias("contact_id"))
    edges = star_edges(links, "id", "contact_id")
    comps = connected_components(spark, current.select(F.col("id").alias("node")), edges)
    return comps.select(F.col("node").alias("id"), "component")


def run_contact_dedup_clusters(spark: SparkSession, root: str) -> DataFrame:
    return contact_dedup_clusters(spark, read_raw(spark, root, "contact_feed"))


def run_lead_contact_components(spark: SparkSession, root: str) -> DataFrame:
    return lead_contact_components(spark, read_raw(spark, root, "lead_feed"))
