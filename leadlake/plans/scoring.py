"""Win probability of open leads, learned from closed ones.

Every feature of a lead is computed from what was known before its last
version: earlier versions, events and tasks strictly before that instant.
The final status and the closing time are never features. Features are
per-lead aggregates (map-side combined, one shuffle per source on the lead
id); the model is Spark ML logistic regression, trained in a distributed
pass over the closed leads. A fifth of these is held out from learning and
scored like the open ones, so that the scores can be checked against what happened.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import LOST_STATUS, WON_STATUS
from leadlake.operators.versions import LEAD_SCALARS, latest_per_key
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw

# Event types counted as separate features.
EVENT_TYPES = (
    "lead_status_changed", "incoming_call", "outgoing_call", "common_note_added",
    "incoming_chat_message", "entity_tag_added", "task_completed", "entity_responsible_changed",
)

# Categories known from a lead's first version: manager and pipeline. They share a
# fixed number of columns, however many managers there are.
CATEGORIES = ("first_manager", "first_pipeline")
CATEGORY_COLUMNS = 256

# Closed leads whose id is divisible by this take no part in learning.
HELD_OUT = 5

FEATURES = (
    "prev_versions", "prev_statuses", "prev_managers", "prev_pipelines", "prev_price",
    "has_prev_price", "events", *[f"ev_{t}" for t in EVENT_TYPES], "tasks", "has_name",
)


def lead_features(lead_feed: DataFrame, crm_events: DataFrame, task_feed: DataFrame) -> DataFrame:
    """One row per live lead: id, label (1 won, 0 lost, null open), is_open, features."""
    leads = lead_feed.select(*LEAD_SCALARS)
    current = latest_per_key(leads, "id").select(
        "id", F.col("updated_at").alias("_t"), F.col("status_id").alias("_status"),
        F.col("is_deleted").alias("_deleted"),
    )
    label = (
        F.when(F.col("_status") == WON_STATUS, F.lit(1.0))
        .when(F.col("_status") == LOST_STATUS, F.lit(0.0))
    )
    cutoff = current.select("id", "_t")

    earlier = leads.join(cutoff, "id").where(F.col("updated_at") < F.col("_t"))
    versions = earlier.groupBy("id").agg(
        F.count(F.lit(1)).alias("prev_versions"),
        F.countDistinct("status_id").alias("prev_statuses"),
        F.countDistinct("responsible_user_id").alias("prev_managers"),
        F.countDistinct("pipeline_id").alias("prev_pipelines"),
        F.max("price").alias("prev_price"),
        F.max(F.col("name").isNotNull().cast("double")).alias("has_name"),
        F.min(F.struct("updated_at", "extract_id", "page", "position", "responsible_user_id", "pipeline_id")).alias("_first"),
    ).select(
        "*", F.col("_first.responsible_user_id").cast("string").alias("first_manager"),
        F.col("_first.pipeline_id").cast("string").alias("first_pipeline"),
    ).drop("_first")

    ev = crm_events.select("id", F.col("entity_id").alias("lead"), "type", "created_at").dropDuplicates(["id"])
    ev = ev.join(cutoff.withColumnRenamed("id", "lead"), "lead").where(F.col("created_at") < F.col("_t"))
    events = ev.groupBy(F.col("lead").alias("id")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("type") == t, 1)).alias(f"ev_{t}") for t in EVENT_TYPES],
    )

    tk = latest_per_key(task_feed.select("id", "entity_id", "entity_type", "created_at", "updated_at",
                                         "extract_id", "page", "position"), "id")
    tk = tk.where(F.col("entity_type") == "leads").join(
        cutoff.withColumnRenamed("id", "entity_id"), "entity_id"
    ).where(F.col("created_at") < F.col("_t"))
    tasks = tk.groupBy(F.col("entity_id").alias("id")).agg(F.count(F.lit(1)).alias("tasks"))

    out = (
        current.join(versions, "id", "left")
        .join(events, "id", "left")
        .join(tasks, "id", "left")
    )
    filled = {c: 0 for c in FEATURES if c != "has_prev_price"}
    out = out.withColumn("has_prev_price", F.col("prev_price").isNotNull().cast("double"))
    out = out.fillna(filled).fillna({c: "unknown" for c in CATEGORIES})
    for c in FEATURES:
        out = out.withColumn(c, F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    return out.where(~F.col("_deleted")).select(
        "id", label.alias("label"), label.isNull().alias("is_open"), *FEATURES, *CATEGORIES)


def fit_win_model(train: DataFrame) -> PipelineModel:
    """Hashed categories, standardized counts, L2-regularized logistic regression."""
    stages = [
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=CATEGORY_COLUMNS),
        VectorAssembler(inputCols=list(FEATURES), outputCol="counts"),
        StandardScaler(inputCol="counts", outputCol="counts_std", withMean=True, withStd=True),
        VectorAssembler(inputCols=["counts_std", "categories"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.05),
    ]
    return Pipeline(stages=stages).fit(train)


def lead_win_probability(lead_feed: DataFrame, crm_events: DataFrame, task_feed: DataFrame) -> DataFrame:
    """``(id, held_out, p_won)`` of every open live lead and of the closed ones held out from learning."""
    leads = lead_features(lead_feed, crm_events, task_feed).withColumn(
        "held_out", ~F.col("is_open") & (F.col("id") % HELD_OUT == 0)).persist()
    # The stored model holds what it learned and nothing of the session that trained it.
    path = fresh_dir(lead_feed.sparkSession, "win-model")
    fit_win_model(leads.where("not is_open and not held_out")).save(path)
    model = PipelineModel.load(path)
    return model.transform(leads.where("is_open or held_out")).select(
        "id", "held_out", vector_to_array("probability")[1].alias("p_won"))


def run_lead_win_probability(spark: SparkSession, root: str) -> DataFrame:
    return lead_win_probability(
        read_raw(spark, root, "lead_feed"), read_raw(spark, root, "crm_events"), read_raw(spark, root, "task_feed")
    )
