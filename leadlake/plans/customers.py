"""What is known of each real person, and erasing those whose contact was deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import WON_STATUS
from leadlake.operators.sinks import PART, new_schema, overwrite_parts, stored
from leadlake.operators.versions import LEAD_SCALARS, latest_per_key, live_rows
from leadlake.plans.identity import contact_dedup_clusters
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw


def customer_360(spark: SparkSession, contact_feed: DataFrame, lead_feed: DataFrame, task_feed: DataFrame,
                 crm_events: DataFrame) -> DataFrame:
    """One profile per person, who may have been entered as several contacts.

    A lead or task counts once for each person it concerns, however many of the
    person's contacts it names. People without leads appear with zeros.
    """
    contacts = contact_dedup_clusters(spark, contact_feed)
    names = latest_per_key(contact_feed.drop("custom_fields_values"), "id").select(F.col("id").alias("cluster_id"), "name")
    people = contacts.groupBy("cluster_id").agg(F.count("*").alias("contacts"))

    leads = live_rows(latest_per_key(lead_feed.select(*LEAD_SCALARS, "contact_ids"), "id"))
    of_person = leads.select("id", "status_id", "price", F.explode(F.array_distinct("contact_ids")).alias("contact_id")).join(
        contacts.withColumnRenamed("id", "contact_id"), "contact_id").select("id", "status_id", "price", "cluster_id").distinct()
    won = F.col("status_id") == WON_STATUS
    # Events are reduced to one row per lead before they meet the people.
    activity = crm_events.groupBy(F.col("entity_id").alias("id")).agg(F.max("created_at").alias("last"))
    deals = of_person.join(activity, "id", "left").groupBy("cluster_id").agg(
        F.count("*").alias("leads"), F.count_if(won).alias("won_leads"),
        F.sum(F.when(won, F.col("price"))).alias("won_revenue"), F.max("last").alias("last_activity"))

    tasks = latest_per_key(task_feed.select("id", "entity_id", "entity_type", "is_completed", "updated_at", "extract_id",
                                            "page", "position"), "id").where(~F.col("is_completed"))
    concerned = contacts.select(F.lit("contacts").alias("entity_type"), F.col("id").alias("entity_id"), "cluster_id").unionByName(
        of_person.select(F.lit("leads").alias("entity_type"), F.col("id").alias("entity_id"), "cluster_id"))
    todo = tasks.join(concerned, ["entity_type", "entity_id"]).groupBy("cluster_id").agg(F.count("*").alias("open_tasks"))

    return people.join(names, "cluster_id", "left").join(deals, "cluster_id", "left").join(todo, "cluster_id", "left").select(
        "cluster_id", "name", "contacts",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leads", "won_leads", "won_revenue", "open_tasks")], "last_activity")


def run_customer_360(spark: SparkSession, root: str) -> DataFrame:
    return customer_360(spark, *[read_raw(spark, root, t) for t in ("contact_feed", "lead_feed", "task_feed", "crm_events")])


# ---------------------------------------------------------------- erasure

ERASED = "_erased_contacts"


def deleted_contacts(contact_feed: DataFrame) -> DataFrame:
    """Ids of contacts whose current version is deleted; of equal versions one is enough."""
    version = F.struct("updated_at", "extract_id", "page", "position", F.coalesce("is_deleted", F.lit(False)).alias("gone"))
    return contact_feed.groupBy("id").agg(F.max(version).alias("current")).where("current.gone").select("id")


def mark_erased(feeds: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The rows of each feed with ``_gone`` (belongs to an erased contact) and ``_changed``.

    An erased id is taken out of every lead's ``contact_ids``, which keeps its other
    elements, also null and repeated ones. ``_changed`` tells which leads had one.
    """
    ids, flag = erased.select(F.col("id").alias("_erased")), F.col("_erased").isNotNull()
    contacts = feeds["contact_feed"].join(ids, F.col("id") == F.col("_erased"), "left")
    about = (F.col("entity_type") == "contacts") & (F.col("entity_id") == F.col("_erased"))
    tasks = feeds["task_feed"].join(ids, about, "left")
    # Each distinct list that names an erased contact is looked up once. They are few, and stored: so Spark knows their size,
    # and can split the leads that share a list, as most have none or the same one.
    lists = feeds["lead_feed"].select("contact_ids").distinct().select("contact_ids", F.explode("contact_ids").alias("_erased"))
    spark, path = erased.sparkSession, fresh_dir(erased.sparkSession, "erased-lists")
    lists.join(ids, "_erased").groupBy(F.col("contact_ids").alias("_list")).agg(
        F.collect_set("_erased").alias("_ids")).write.parquet(path)
    named = spark.read.parquet(path)
    leads = feeds["lead_feed"].join(named, F.col("contact_ids") == F.col("_list"), "left")
    left = F.filter("contact_ids", lambda x: ~F.coalesce(F.array_contains("_ids", x), F.lit(False)))
    return {
        "contact_feed": contacts.withColumns({"_gone": flag, "_changed": F.lit(False)}).drop("_erased"),
        "task_feed": tasks.withColumns({"_gone": flag, "_changed": F.lit(False)}).drop("_erased"),
        "lead_feed": leads.withColumns({
            "_gone": F.lit(False), "_changed": F.col("_ids").isNotNull(),
            "contact_ids": F.when(F.col("_ids").isNotNull(), left).otherwise(F.col("contact_ids"))}).drop("_list", "_ids")}


def erase_deleted_contacts(spark: SparkSession, schema: str, delivered: dict[str, DataFrame], load: int) -> DataFrame:
    """Stores delivered contact, task and lead rows without any trace of deleted contacts.

    Every load is a part of its own in the stored tables. Earlier parts are rewritten
    where they hold a contact that was deleted since. Only the ids of erased contacts are
    kept, and later loads obey them. Repeating a load gives the same tables. Returns per
    table the rows before and after, and the rows kept with an id taken out.
    """
    known = stored(spark, f"{schema}.{ERASED}")
    old = {name: stored(spark, f"{schema}.{name}") for name in delivered}
    feeds = {}
    for name, rows in delivered.items():
        feeds[name] = rows.withColumn(PART, F.lit(load))
        if old[name] is not None:
            feeds[name] = old[name].where(F.col(PART) != load).unionByName(feeds[name], allowMissingColumns=True)
    erased = deleted_contacts(feeds["contact_feed"])
    if known is not None:
        erased = erased.unionByName(known.where(F.col(PART) != load).select("id")).distinct()
    # The ids are written first, so that whatever happens next, they are not forgotten.
    fresh = erased if known is None else erased.join(known.where(F.col(PART) != load), "id", "left_anti")
    overwrite_parts(spark, f"{schema}.{ERASED}", fresh.select("id", F.lit(load).alias(PART)), [load])
    erased = stored(spark, f"{schema}.{ERASED}").select("id")
    reports = []
    for name, rows in mark_erased(feeds, erased).items():
        counts = rows.groupBy(PART).agg(F.count("*").alias("before"), F.count_if(~F.col("_gone")).alias("after"),
                                        F.count_if("_changed").alias("changed")).collect()
        touched = sorted({load} | {r[PART] for r in counts if r.before != r.after or r.changed})
        reports.append((name, *(sum(r[c] for r in counts) for c in ("before", "after", "changed"))))
        overwrite_parts(spark, f"{schema}.{name}", rows.where(F.col(PART).isin(touched) & ~F.col("_gone")).drop("_gone", "_changed"), touched)
    return spark.createDataFrame(reports, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


def run_erase_deleted_contacts(spark: SparkSession, root: str) -> DataFrame:
    feeds = {name: read_raw(spark, root, name) for name in ("contact_feed", "task_feed", "lead_feed")}
    return erase_deleted_contacts(spark, new_schema(spark), feeds, load=1)
