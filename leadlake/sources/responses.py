"""Landed API responses as a table: one row per HTTP fetch attempt.

``api_responses(extract_id, entity, page, url, attempt, status, body,
fetched_at)``. A 200 body holds records under ``_embedded.<name>`` and the
next page's link under ``_links.next.href``. Everything here is a Spark job
over that table: which attempt counts, which pages are missing, and the
records found in the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.joins import join_small
from leadlake.operators.versions import latest_per_key
from leadlake.sources.tables import read_raw

# Where the records of each entity sit in a response body.
ENTITY_SELECTORS = {
    "account": "_embedded.account",
    "users": "_embedded.users",
    "pipelines": "_embedded.pipelines",
    "leads_custom_fields": "_embedded.custom_fields",
    "contacts_custom_fields": "_embedded.custom_fields",
    "companies_custom_fields": "_embedded.custom_fields",
    "leads": "_embedded.leads",
    "contacts": "_embedded.contacts",
    "companies": "_embedded.companies",
    "tasks": "_embedded.tasks",
    "events": "_embedded.events",
}

OK, EMPTY, FAILED = "ok", "empty", "failed"

# Counted attempt of each URL of each poll: exact repeats once, highest attempt.
SETTLED_SQL = """
select * from (select distinct extract_id, entity, page, url, attempt, status, body, fetched_at
               from api_responses)
qualify row_number() over (partition by extract_id, entity, url order by attempt desc) = 1
"""

# Fetch outcome of each URL of each poll.
SETTLE_RESPONSES_SQL = f"""
select extract_id, entity, url, attempt, status,
       case when status = 200 then 'ok' when status = 204 then 'empty' else 'failed' end as outcome,
       body is not null and body <> '{{}}' as has_body
from ({SETTLED_SQL})
"""

# Next-page links of settled pages whose page never landed.
MISSING_PAGES_SQL = f"""
with links as (
    select distinct extract_id, entity, json_extract_string(body, '$._links.next.href') as next_url
    from ({SETTLED_SQL}) where status = 200
)
select l.extract_id, l.entity, l.next_url from links l
where l.next_url is not null
  and not exists (select 1 from api_responses a where a.extract_id = l.extract_id and a.url = l.next_url)
"""


def _records_sql(entity: str, selector: str, settled: bool = True) -> str:
    """Records of an entity's responses as (extract_id, url, attempt, page, position, rec)."""
    path = "$." + selector
    src = f"({SETTLED_SQL})" if settled else "api_responses"
    return f"""
    select extract_id, url, attempt, page,
           cast(generate_subscripts(json_extract(body, '{path}')::json[], 1) - 1 as integer) as position,
           unnest(json_extract(body, '{path}')::json[]) as rec
    from {src}
    where entity = '{entity}' and status = 200 and body is not null
    """


# Records of 200 lead responses, one row per element under _embedded.leads.
PAGE_RECORDS_SQL = f"""
select extract_id, url, attempt, position, rec::varchar as record
from ({_records_sql("leads", "_embedded.leads", settled=False)})
"""

# The account of the latest settled extraction.
SCAN_ACCOUNT_SQL = f"""
with r as ({_records_sql("account", "_embedded.account")})
select (rec->>'$.id')::bigint as id, rec->>'$.name' as name, rec->>'$.currency' as currency,
       (rec->>'$.is_api_filter_enabled')::boolean as is_api_filter_enabled, extract_id
from r where extract_id = (select max(extract_id) from r)
qualify row_number() over (partition by (rec->>'$.id')::bigint order by page desc, position desc) = 1
"""

# Users merged by id from settled responses.
SCAN_USERS_SQL = f"""
with r as ({_records_sql("users", "_embedded.users")})
select (rec->>'$.id')::bigint as id, rec->>'$.name' as name, rec->>'$.email' as email,
       rec->>'$.lang' as lang,
       cast(coalesce(json_array_length(rec, '$._embedded.groups'), 0) as integer) as group_count
from r
qualify row_number() over (partition by (rec->>'$.id')::bigint
                           order by extract_id desc, page desc, position desc) = 1
"""

# Stages of each pipeline's latest record.
SCAN_PIPELINES_SQL = f"""
with r as ({_records_sql("pipelines", "_embedded.pipelines")}),
w as (
    select (rec->>'$.id')::bigint as pipeline_id, rec from r
    qualify row_number() over (partition by (rec->>'$.id')::bigint
                               order by extract_id desc, page desc, position desc) = 1
), s as (
    select pipeline_id,
           cast(generate_subscripts(json_extract(rec, '$._embedded.statuses')::json[], 1) - 1 as integer) as position,
           unnest(json_extract(rec, '$._embedded.statuses')::json[]) as st
    from w
)
select pipeline_id, (st->>'$.id')::bigint as status_id, st->>'$.name' as name,
       (st->>'$.sort')::bigint as sort, (st->>'$.type')::bigint as type, position
from s
"""

# Lead custom field definitions from responses and the stored definitions.
SCAN_CUSTOM_FIELDS_SQL = f"""
with r as ({_records_sql("leads_custom_fields", "_embedded.custom_fields")}),
u as (
    select (rec->>'$.id')::bigint as id, rec->>'$.name' as name, rec->>'$.type' as type,
           rec->>'$.code' as code,
           cast(coalesce(json_array_length(rec, '$.enums'), 0) as integer) as enum_count,
           extract_id, page, position
    from r
    union all
    select id, name, type, code, cast(coalesce(len(enums), 0) as integer), extract_id, 0, 0
    from field_defs where entity_type = 'leads'
)
select id, name, type, code, enum_count from u
qualify row_number() over (partition by id order by extract_id desc, page desc, position desc,
    name desc nulls last, type desc nulls last, code desc nulls last, enum_count desc) = 1
"""


def json_path(selector: str) -> str:
    """``_embedded.leads`` -> ``$._embedded.leads``."""
    return "$." + selector if not selector.startswith("$") else selector


def settle_responses(responses: DataFrame) -> DataFrame:
    """Which attempt counts for each (extract_id, entity, url).

    Exact repeated rows count once; the highest attempt wins. ``outcome`` is
    ok for 200, empty for 204 and failed for anything else; ``body`` is kept
    for the readers of records.
    """
    # A fetch attempt is identified by (extract_id, entity, url, attempt);
    # rows landed twice are copies, so de-duplicating on that key avoids
    # hashing whole bodies.
    distinct = responses.select(
        "extract_id", "entity", "page", "url", "attempt", "status", "body", "fetched_at"
    ).dropDuplicates(["extract_id", "entity", "url", "attempt"])
    last = latest_per_key(distinct, ["extract_id", "entity", "url"], order=("attempt", "fetched_at"))
    outcome = (
        F.when(F.col("status") == 200, F.lit(OK))
        .when(F.col("status") == 204, F.lit(EMPTY))
        .otherwise(F.lit(FAILED))
    )
    has_body = F.col("body").isNotNull() & (F.col("body") != F.lit("{}"))
    return last.select(
        "extract_id", "entity", "url", "attempt", "status",
        outcome.alias("outcome"), has_body.alias("has_body"), "page", "body", "fetched_at",
    )


def next_link(body: str | Column = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.get_json_object(b, "$._links.next.href")


def missing_pages(responses: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """Next-page links of settled ok pages for which no response row exists."""
    settled = (settled if settled is not None else settle_responses(responses)).where(F.col("outcome") == OK)
    links = settled.select(
        "extract_id", "entity", next_link().alias("next_url")
    ).where(F.col("next_url").isNotNull()).distinct()
    landed = responses.select("extract_id", F.col("url").alias("next_url")).distinct()
    return links.join(landed, ["extract_id", "next_url"], "left_anti").select(
        "extract_id", "entity", "next_url"
    )


def record_texts(bodies: DataFrame, selector: str) -> DataFrame:
    """One row per element of the array at ``selector``, as JSON text.

    Adds ``position`` (from 0) and ``record``; a missing selector, a null
    body or ``{}`` gives no rows.
    """
    arr = F.from_json(F.get_json_object("body", json_path(selector)), "array<string>")
    return bodies.select("*", F.posexplode(arr).alias("position", "record")).drop("body")


def page_records(responses: DataFrame, entity: str, selector: str | None = None) -> DataFrame:
    """Records of every 200 response of ``entity`` with a body, one row each.

    Repeated response rows give repeated records; settling is left to the
    loaders.
    """
    sel = selector or ENTITY_SELECTORS[entity]
    pages = responses.where(
        (F.col("entity") == entity) & (F.col("status") == 200) & F.col("body").isNotNull()
    ).select("extract_id", "url", "attempt", "body")
    out = record_texts(pages, sel)
    return out.select("extract_id", "url", "attempt", F.col("position").cast("int"), "record")


def settled_records(responses: DataFrame, entity: str) -> DataFrame:
    """Records of the settled ok responses of ``entity``, parsed as variants.

    Columns: extract_id, entity, url, page, position, record (JSON text) and
    ``v`` (the parsed record). The account body is itself the record unless
    it wraps the account under ``_embedded.account``.
    """
    pages = responses.where(F.col("entity") == entity)
    return records_of_settled(settle_responses(pages).where(F.col("outcome") == OK), entity)


def records_of_settled(settled: DataFrame, entity: str) -> DataFrame:
    """Records of already settled ok responses of ``entity`` (see ``settled_records``)."""
    settled = settled.where(F.col("entity") == entity)
    sel = ENTITY_SELECTORS[entity]
    recs = record_texts(settled.select("extract_id", "entity", "url", "page", "body"), sel)
    if entity == "account":
        whole = settled.where(F.get_json_object("body", json_path(sel)).isNull()).select(
            "extract_id", "entity", "url", "page",
            F.lit(0).alias("position"), F.col("body").alias("record"),
        ).where(F.col("record").isNotNull() & (F.col("record") != "{}"))
        recs = recs.unionByName(whole)
    return recs.withColumn("position", F.col("position").cast("int")).withColumn(
        "v", F.parse_json("record")
    )


def _get(path: str, type_: str) -> Column:
    return F.try_variant_get("v", "$." + path, type_)


def scan_account(responses: DataFrame) -> DataFrame:
    """The account from its latest settled extraction (replace semantics)."""
    recs = settled_records(responses, "account")
    top = recs.agg(F.max("extract_id").alias("extract_id"))
    latest = join_small(recs, top, "extract_id", "left_semi")
    rows = latest.select(
        _get("id", "bigint").alias("id"),
        _get("name", "string").alias("name"),
        _get("currency", "string").alias("currency"),
        _get("is_api_filter_enabled", "boolean").alias("is_api_filter_enabled"),
        "extract_id", "page", "position",
    )
    return latest_per_key(rows, "id", order=("extract_id", "page", "position")).drop(
        "page", "position"
    )


def scan_users(responses: DataFrame) -> DataFrame:
    """Users merged by id: the row from the greatest extraction, page, position."""
    recs = settled_records(responses, "users").select(
        _get("id", "bigint").alias("id"),
        _get("name", "string").alias("name"),
        _get("email", "string").alias("email"),
        _get("lang", "string").alias("lang"),
        F.coalesce(
            F.size(_get("_embedded.groups", "array<variant>")), F.lit(0)
        ).cast("int").alias("group_count"),
        "extract_id", "page", "position",
    )
    latest = latest_per_key(recs, "id", order=("extract_id", "page", "position"))
    return latest.select("id", "name", "email", "lang", "group_count")


# Shape of a stage inside a pipeline record.
STATUS_TYPE = "array<struct<id:bigint,name:string,sort:bigint,pipeline_id:bigint,type:bigint>>"


def scan_pipelines(responses: DataFrame) -> DataFrame:
    """Stages of each pipeline's latest record, with their array position."""
    recs = settled_records(responses, "pipelines").select(
        _get("id", "bigint").alias("pipeline_id"),
        F.col("v"),
        "extract_id", "page", "position",
    )
    latest = latest_per_key(recs, "pipeline_id", order=("extract_id", "page", "position"))
    stages = latest.select(
        "pipeline_id",
        F.posexplode(_get("_embedded.statuses", STATUS_TYPE)).alias("pos", "s"),
    )
    return stages.select(
        "pipeline_id",
        F.col("s.id").alias("status_id"),
        F.col("s.name").alias("name"),
        F.col("s.sort").alias("sort"),
        F.col("s.type").alias("type"),
        F.col("pos").cast("int").alias("position"),
    )


def scan_custom_fields(
    responses: DataFrame, owner: str, field_defs: DataFrame | None = None
) -> DataFrame:
    """Custom field definitions of ``owner`` (leads, contacts or companies).

    Definitions come from the ``<owner>_custom_fields`` responses and, when
    given, from a stored ``field_defs`` table; each field id keeps its row
    from the greatest extraction.
    """
    recs = settled_records(responses, f"{owner}_custom_fields").select(
        _get("id", "bigint").alias("id"),
        _get("name", "string").alias("name"),
        _get("type", "string").alias("type"),
        _get("code", "string").alias("code"),
        F.coalesce(F.size(_get("enums", "array<variant>")), F.lit(0)).cast("int").alias("enum_count"),
        "extract_id", "page", "position",
    )
    if field_defs is not None:
        stored = field_defs.where(F.col("entity_type") == owner).select(
            "id", "name", "type", "code",
            F.coalesce(F.size("enums"), F.lit(0)).cast("int").alias("enum_count"),
            "extract_id",
            F.lit(0).alias("page"),
            F.lit(0).alias("position"),
        )
        recs = recs.unionByName(stored)
    latest = latest_per_key(
        recs, "id", order=("extract_id", "page", "position", "name", "type", "code", "enum_count")
    )
    return latest.select("id", "name", "type", "code", "enum_count")


def run_settle_responses(spark: SparkSession, root: str) -> DataFrame:
    return settle_responses(read_raw(spark, root, "api_responses")).drop("page", "body", "fetched_at")


def run_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    return missing_pages(read_raw(spark, root, "api_responses"))


def run_page_records(
    spark: SparkSession, root: str, entity: str = "leads", selector: str = "_embedded.leads"
) -> DataFrame:
    return page_records(read_raw(spark, root, "api_responses"), entity, selector)


def run_scan_account(spark: SparkSession, root: str) -> DataFrame:
    return scan_account(read_raw(spark, root, "api_responses"))


def run_scan_users(spark: SparkSession, root: str) -> DataFrame:
    return scan_users(read_raw(spark, root, "api_responses"))


def run_scan_pipelines(spark: SparkSession, root: str) -> DataFrame:
    return scan_pipelines(read_raw(spark, root, "api_responses"))


def run_scan_custom_fields(spark: SparkSession, root: str, owner: str = "leads") -> DataFrame:
    return scan_custom_fields(
        read_raw(spark, root, "api_responses"), owner, read_raw(spark, root, "field_defs")
    )
