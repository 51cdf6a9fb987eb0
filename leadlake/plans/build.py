"""Checked build of the star schema: staging views, mart tables, data checks.

Models are built in dependency order. Each model's declared checks run right
after it; a model whose check fails stays visible, but every model downstream
of it is withheld (not built) and its checks are reported as skipped.
Staging models are stored as catalog views in the ``staging`` schema and
marts as rebuilt Parquet tables in the ``marts`` schema, named without any
prefix. A new version of a table is written beside the old one, checked, and
then put in its place by one change of the catalog, so readers always find a
whole table. Only check counts come back to the driver.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.operators.quality import (
    check_count_preserved,
    check_relationship,
    check_unique,
    null_counts,
)
from leadlake.operators.sinks import new_schema, stored
from leadlake.operators.versions import LEAD_SCALARS, version_order
from leadlake.plans import marts as M
from leadlake.plans import staging as S
from leadlake.plans.pipeline import load_entities
from leadlake.session import fresh_dir, shared_root
from leadlake.sources.tables import read_raw, read_table

# Declared not-null columns of each model.
NOT_NULL = {
    "stg_leads": ("lead_id",),
    "stg_users": ("user_id",),
    "stg_statuses": ("status_id",),
    "fct_leads": ("lead_id", "manager_id", "pipeline_id", "status_id", "created_at"),
    "dim_managers": ("manager_id", "manager_name"),
    "dim_stages": ("stage_key", "pipeline_id", "status_id", "stage_name", "is_won", "is_lost"),
    "mart_leads_monthly": ("created_month", "lead_count", "cumulative_count"),
    "mart_leads_by_stage": ("manager_name", "stage_name", "stage_sort", "lead_count"),
}

# Declared unique keys of each model.
UNIQUE = {
    "stg_leads": ("lead_id",),
    "stg_users": ("user_id",),
    "stg_statuses": ("pipeline_id", "status_id"),
    "fct_leads": ("lead_id",),
    "dim_managers": ("manager_id",),
    "dim_stages": ("stage_key",),
    "mart_leads_monthly": ("created_month",),
}

# Models each model is built from.
UPSTREAM = {
    "stg_leads": (),
    "stg_users": (),
    "stg_statuses": (),
    "dim_managers": ("stg_users",),
    "dim_stages": ("stg_statuses",),
    "fct_leads": ("stg_leads",),
    "mart_leads_monthly": ("fct_leads",),
    "mart_leads_by_stage": ("fct_leads", "dim_managers", "dim_stages"),
}

BUILD_ORDER = tuple(UPSTREAM)
STAGING = ("stg_leads", "stg_users", "stg_statuses")
LAYER_OF = {m: ("staging" if m in STAGING else "marts") for m in BUILD_ORDER}

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# ---------------------------------------------------------------- reference SQL

_MODEL_SQL = {
    "stg_leads": S.STG_LEADS_SQL,
    "stg_users": S.STG_USERS_SQL,
    "stg_statuses": S.STG_STATUSES_SQL,
    "fct_leads": M.FCT_LEADS_SQL,
    "dim_managers": M.DIM_MANAGERS_SQL,
    "dim_stages": M.DIM_STAGES_SQL,
    "mart_leads_monthly": M.MONTHLY_CUMULATIVE_LEADS_SQL,
}

# Null count of every declared not-null column but those of the stage report.
CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as \"column\", count(*) filter (where {c} is null) as nulls from ({_MODEL_SQL[m]})"
    for m, cols in NOT_NULL.items() if m in _MODEL_SQL
    for c in cols
)


def _key_text_sql(cols) -> str:
    return " || '-' || ".join(f"cast({c} as varchar)" for c in cols)


# Values of declared unique keys that occur more than once.
CHECK_UNIQUE_SQL = "\nunion all\n".join(
    f"select '{m}' as model, v as value, count(*) as occurrences from ("
    f"select {_key_text_sql(cols)} as v from ({_MODEL_SQL[m]})"
    f") where v is not null group by v having count(*) > 1"
    for m, cols in UNIQUE.items()
)

# Live leads whose manager is missing from the manager dimension.
CHECK_RELATIONSHIP_SQL = f"""
select f.lead_id, f.manager_id from ({M.FCT_LEADS_SQL}) f
where f.manager_id is not null
  and not exists (select 1 from ({M.DIM_MANAGERS_SQL}) m where m.manager_id = f.manager_id)
"""

# The totals of the stage report and the fact, when they differ.
CHECK_COUNT_PRESERVED_SQL = f"""
select * from ({M.LEAD_TOTALS_SQL}) where mart_total <> fact_total
"""

# Stored objects after a build: staging views and mart tables, unprefixed.
MATERIALIZE_LAYERS_SQL = """
select * from (values
    ('staging', 'stg_leads', 'view'), ('staging', 'stg_users', 'view'),
    ('staging', 'stg_statuses', 'view'), ('marts', 'fct_leads', 'table'),
    ('marts', 'dim_managers', 'table'), ('marts', 'dim_stages', 'table'),
    ('marts', 'mart_leads_by_stage', 'table'), ('marts', 'mart_leads_monthly', 'table')
) as t(layer, name, kind)
"""

# Staging views in Spark SQL over the raw tables registered in raw_data.
_LEAD_ORDER_SPARK = ", ".join(f"{c} DESC NULLS LAST" for c in version_order(LEAD_SCALARS))
STAGING_VIEW_SQL = {
    "stg_leads": f"""
        SELECT id AS lead_id, name AS lead_name, price, responsible_user_id AS manager_id,
               status_id, pipeline_id, timestamp_seconds(created_at) AS created_at,
               timestamp_seconds(updated_at) AS updated_at, is_deleted
        FROM (SELECT {", ".join(LEAD_SCALARS)},
                     row_number() OVER (PARTITION BY id ORDER BY {_LEAD_ORDER_SPARK}) AS rn
              FROM raw_data.lead_feed)
        WHERE rn = 1 AND is_deleted = false
    """,
    "stg_users": """
        SELECT id AS user_id, name AS manager_name, email
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_id DESC) AS rn
              FROM raw_data.crm_users)
        WHERE rn = 1
    """,
    "stg_statuses": """
        SELECT st.id AS status_id, st.name AS status_name, st.sort AS status_sort,
               st.pipeline_id AS pipeline_id, st.type AS status_type
        FROM (SELECT explode(_embedded.statuses) AS st
              FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_id DESC) AS rn
                    FROM raw_data.crm_pipelines)
              WHERE rn = 1)
    """,
}

RAW_TABLES = ("lead_feed", "crm_users", "crm_pipelines")


# ---------------------------------------------------------------- catalog


def ensure_schema(spark: SparkSession, name: str, base: str) -> None:
    """Creates a schema once; its own folder lies below ``base``."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{base.rstrip('/')}/_{name}.db'")


def register_raw(spark: SparkSession, root: str, names=RAW_TABLES) -> None:
    """Registers raw Parquet tables as external tables in the ``raw_data`` schema."""
    ensure_schema(spark, "raw_data", shared_root(spark))
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS raw_data.{name}")
        spark.sql(
            f"CREATE TABLE raw_data.{name} USING parquet LOCATION '{root.rstrip('/')}/{name}.parquet'"
        )


def build_model(spark: SparkSession, df: DataFrame, name: str, target: str) -> tuple[DataFrame, str | None]:
    """A model as its readers will see it, and the folder of its new version.

    Staging models stay queries and have none. Marts are written whole and read
    back, so later models start from the stored data rather than from the whole lineage.
    """
    if LAYER_OF[name] == "staging":
        return df, None
    path = f"{target.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path), path


def publish(spark: SparkSession, name: str, path: str | None, views: dict[str, str]) -> None:
    """Makes the new version of a model the one that its layer's schema shows."""
    layer = LAYER_OF[name]
    ensure_schema(spark, layer, shared_root(spark))
    if path is None:
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {views[name]}")
    elif spark.catalog.tableExists(f"{layer}.{name}"):
        spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{path}'")


def stored_objects(spark: SparkSession) -> DataFrame:
    """Models stored by a build: layer, name and kind (view or table)."""
    rows = []
    for layer in ("staging", "marts"):
        if not spark.catalog.databaseExists(layer):
            continue
        for t in spark.catalog.listTables(layer):
            if t.name in LAYER_OF and LAYER_OF[t.name] == layer:
                rows.append((layer, t.name, "view" if t.tableType == "VIEW" else "table"))
    return spark.createDataFrame(rows, "layer string, name string, kind string")


# ---------------------------------------------------------------- checks


def model_checks(model: str, df: DataFrame, built: dict[str, DataFrame]) -> list[tuple[str, str | None, int | None]]:
    """(check, column, violations) of every declared check of one model."""
    out: list[tuple[str, str | None, int]] = []
    cols = NOT_NULL.get(model, ())
    if cols:
        counts = null_counts(df, cols).first()
        out.extend(("not_null", c, int(counts[c])) for c in cols)
    if model in UNIQUE:
        key = UNIQUE[model]
        dup = check_unique(df, key).count()
        out.append(("unique", ",".join(key), int(dup)))
    if model == "fct_leads":
        # The fact does not read the managers; without them this check is skipped.
        managers = built.get("dim_managers")
        n = managers and check_relationship(df, "manager_id", managers, "manager_id").count()
        out.append(("relationships", "manager_id", n))
    if model == "mart_leads_by_stage":
        n = check_count_preserved(df, "lead_count", built["fct_leads"]).count()
        out.append(("count_preserved", None, int(n)))
    return out


def _planned_checks(model: str) -> list[tuple[str, str | None]]:
    out: list[tuple[str, str | None]] = [("not_null", c) for c in NOT_NULL.get(model, ())]
    if model in UNIQUE:
        out.append(("unique", ",".join(UNIQUE[model])))
    if model == "fct_leads":
        out.append(("relationships", "manager_id"))
    if model == "mart_leads_by_stage":
        out.append(("count_preserved", None))
    return out


BUILDERS = {
    "dim_managers": lambda b: M.dim_managers(b["stg_users"]),
    "dim_stages": lambda b: M.dim_stages(b["stg_statuses"]),
    "fct_leads": lambda b: M.fct_leads(b["stg_leads"]),
    "mart_leads_monthly": lambda b: M.mart_leads_monthly(b["fct_leads"]),
    "mart_leads_by_stage": lambda b: M.mart_leads_by_stage(b["fct_leads"], b["dim_managers"], b["dim_stages"]),
}


def build_models(spark: SparkSession, views: dict[str, str], target: str, withhold: bool = True) -> DataFrame:
    """Builds, checks and publishes the eight models; ``views`` holds the SQL of the staging models.

    Returns ``(model, check, column, violations, status)``; status is pass, fail or
    skipped (violations null). A model that fails a check is published only if it has
    no earlier version, and models downstream of it are withheld. Without ``withhold``
    failures are reported, but every model is built and published.
    """
    built: dict[str, DataFrame] = {}
    stopped: set[str] = set()
    rows: list[tuple] = []
    for model in BUILD_ORDER:
        if stopped.intersection(UPSTREAM[model]):
            stopped.add(model)
            rows.extend((model, chk, col, None, "skipped") for chk, col in _planned_checks(model))
            continue
        df = spark.sql(views[model]) if model in STAGING else BUILDERS[model](built)
        built[model], path = build_model(spark, df, model, target)
        results = model_checks(model, built[model], built)
        for chk, col, n in results:
            rows.append((model, chk, col, n, "skipped" if n is None else "fail" if n else "pass"))
        failed = withhold and any(n for _, _, n in results)
        if failed:
            stopped.add(model)
        if not failed or not spark.catalog.tableExists(f"{LAYER_OF[model]}.{model}"):
            publish(spark, model, path, views)
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def build_checked(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Builds, checks and publishes the models from the raw feeds in ``root``."""
    register_raw(spark, root)
    return build_models(spark, STAGING_VIEW_SQL, target)


# Fields of the stored raw tables that the staging models read: table, then name, type and source.
STORED_FIELDS = {
    "stg_leads": ("leads", (
        ("lead_id", "BIGINT", "id"), ("lead_name", "STRING", "name"), ("price", "BIGINT", "price"),
        ("manager_id", "BIGINT", "responsible_user_id"), ("status_id", "BIGINT", "status_id"),
        ("pipeline_id", "BIGINT", "pipeline_id"), ("created_at", "TIMESTAMP", "created_at"),
        ("updated_at", "TIMESTAMP", "updated_at"), ("is_deleted", "BOOLEAN", "is_deleted"))),
    "stg_users": ("users", (("user_id", "BIGINT", "id"), ("manager_name", "STRING", "name"), ("email", "STRING", "email"))),
    "stg_statuses": ("pipelines___embedded__statuses", (
        ("status_id", "BIGINT", "id"), ("status_name", "STRING", "name"), ("status_sort", "BIGINT", "sort"),
        ("pipeline_id", "BIGINT", "_root_id"), ("status_type", "BIGINT", "type"))),
}


def stored_views(spark: SparkSession, schema: str) -> dict[str, str]:
    """SQL of the staging models over the raw tables that the entity load keeps in ``schema``.

    These hold one row per record already. A field or table that no record has had yet is null or empty.
    """
    views = {}
    for model, (name, fields) in STORED_FIELDS.items():
        table = stored(spark, f"{schema}.{name}")
        known = table.columns if table is not None else ()
        columns = ", ".join(f"CAST({source if source in known else 'NULL'} AS {kind}) AS {column}" for column, kind, source in fields)
        live = " WHERE is_deleted = false" if "is_deleted" in known else " WHERE false" if model == "stg_leads" else ""
        views[model] = f"SELECT {columns} FROM {schema}.{name}{live}" if known else f"SELECT {columns} WHERE false"
    return views


def build_stored(spark: SparkSession, schema: str, target: str, withhold: bool = True) -> DataFrame:
    """Builds, checks and publishes the models from the raw tables of ``schema``."""
    return build_models(spark, stored_views(spark, schema), target, withhold)


# ---------------------------------------------------------------- jobs


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    s = M.StarSchema(spark, root)
    models = {
        "stg_leads": s.stg_leads, "stg_users": s.stg_users, "stg_statuses": s.stg_statuses,
        "fct_leads": s.fct_leads, "dim_managers": s.dim_managers, "dim_stages": s.dim_stages,
        "mart_leads_monthly": s.leads_monthly(), "mart_leads_by_stage": s.leads_by_stage(),
    }
    parts = []
    for model, cols in NOT_NULL.items():
        counts = null_counts(models[model], cols)
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("nulls")) for c in cols
            ])).alias("x")
        )
        parts.append(stacked.select(F.lit(model).alias("model"), "x.column", "x.nulls"))
    return reduce(DataFrame.unionByName, parts)


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    s = M.StarSchema(spark, root)
    models = {
        "stg_leads": s.stg_leads, "stg_users": s.stg_users, "stg_statuses": s.stg_statuses,
        "fct_leads": s.fct_leads, "dim_managers": s.dim_managers, "dim_stages": s.dim_stages,
        "mart_leads_monthly": s.leads_monthly(),
    }
    parts = [
        check_unique(models[m], cols).select(F.lit(m).alias("model"), "value", "occurrences")
        for m, cols in UNIQUE.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_check_relationship(spark: SparkSession, root: str) -> DataFrame:
    s = M.StarSchema(spark, root)
    return check_relationship(s.fct_leads, "manager_id", s.dim_managers, "manager_id").select(
        "lead_id", "manager_id"
    )


def run_check_count_preserved(spark: SparkSession, root: str) -> DataFrame:
    s = M.StarSchema(spark, root)
    return check_count_preserved(s.leads_by_stage(), "lead_count", s.fct_leads)


def run_build_checked_marts(spark: SparkSession, root: str) -> DataFrame:
    return build_checked(spark, root, fresh_dir(spark, "build"))


def run_materialize_layers(spark: SparkSession, root: str) -> DataFrame:
    """Stores every model in its layer (no checks) and lists the stored objects."""
    target = fresh_dir(spark, "layers")
    register_raw(spark, root)
    s = M.StarSchema(spark, root)
    frames = {
        "stg_leads": s.stg_leads, "stg_users": s.stg_users, "stg_statuses": s.stg_statuses,
        "fct_leads": s.fct_leads, "dim_managers": s.dim_managers, "dim_stages": s.dim_stages,
        "mart_leads_by_stage": s.leads_by_stage(), "mart_leads_monthly": s.leads_monthly(),
    }
    for model, df in frames.items():
        publish(spark, model, build_model(spark, df, model, target)[1], STAGING_VIEW_SQL)
    return stored_objects(spark)


def run_read_stored_table(spark: SparkSession, root: str, layer: str = "marts",
                          name: str = "mart_leads_by_stage") -> DataFrame:
    """Stores every layer, then reads one stored table back by layer and name."""
    run_materialize_layers(spark, root)
    return read_table(spark, root, layer, name)


def responses_to_reports(spark: SparkSession, responses: DataFrame, schema: str) -> DataFrame:
    """The scheduled job: loads landed responses into ``schema`` and returns the report by manager and stage.

    Failed checks are part of the build's result and hold nothing back here: a lead whose
    manager or stage is unknown belongs into the report.
    """
    load_entities(spark, responses, schema, raise_errors=False)
    build_stored(spark, schema, fresh_dir(spark, "marts"), withhold=False)
    return spark.table("marts.mart_leads_by_stage")


def run_responses_to_reports(spark: SparkSession, root: str) -> DataFrame:
    return responses_to_reports(spark, read_raw(spark, root, "api_responses"), new_schema(spark))
