"""Sinks: replace, merge and append loads into ordinary Spark tables.

A table is a Parquet table of a catalog schema, partitioned by ``_part``: a hash of the
key for tables that are merged, the time for tables that only grow. A merge rewrites the
parts that hold a key of its batch and leaves the others alone, so its cost follows the
batch, not the table. Spark puts the new files of a part in place when the write has
ended, and a load that is repeated leaves the same rows, so one that was cut short is
simply run again.

How far each entity's load has come stands in one small table, ``_progress``, to which
every load appends a row per entity after its data are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.nested import fit_columns
from leadlake.operators.versions import latest_per_key
from leadlake.session import shared_root

PART = "_part"
# Parts of a merged table. Choose it so that a part of the full table is some tens of
# gigabytes; it is fixed once a table exists.
PARTS = 8
# Time that a part of a growing table covers: 30 days.
PART_SECONDS = 30 * 86_400

PROGRESS = "_progress"
PROGRESS_SCHEMA = ("entity string, load bigint, load_id string, cursor bigint, polls bigint, loaded_polls bigint, "
                   "last_poll bigint, stopped_at bigint, reason string")


def hash_part(key: str, parts: int = PARTS) -> Column:
    """The part of a merged table that holds ``key``."""
    return F.pmod(F.hash(F.col(key).cast("string")), F.lit(parts)).alias(PART)


def time_part(seconds: str) -> Column:
    """The part of a growing table for a time in epoch seconds."""
    return F.floor(F.col(seconds) / PART_SECONDS).cast("int").alias(PART)


def new_schema(spark: SparkSession, name: str | None = None) -> str:
    """Creates a schema of the catalog below the shared folder; without a name, one of its own."""
    name = name or f"raw_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{shared_root(spark)}/{name}.db'")
    return name


@contextmanager
def only_touched_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, an overwrite replaces the parts it has rows for and no others."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored table, or None if nothing was ever loaded into it.

    Its list of files is read anew, as another session, such as that of a stream's
    micro-batch, may have written to it.
    """
    if not spark.catalog.tableExists(table):
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_names(spark: SparkSession, schema: str) -> list[str]:
    """Stored tables of a schema, without those that only keep books (``_...``)."""
    rows = spark.sql(f"SHOW TABLES IN {schema}").where("not isTemporary").collect()
    return sorted(r.tableName for r in rows if not r.tableName.startswith("_"))


def fitted(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, which is created or gets new columns first.

    A value that a column's type cannot hold goes to ``<column>__text``.
    """
    def ddl(fields) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    if not spark.catalog.tableExists(table):
        others = ddl(f for f in rows.schema if f.name != PART)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({others}, {PART} int) USING parquet PARTITIONED BY ({PART})")
    columns = spark.table(table).schema
    rows = fit_columns(rows, columns)
    new = [f for f in rows.schema if f.name not in columns.names]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl(new)})")
        columns = spark.table(table).schema
    return rows.select(*[
        F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])


def overwrite_parts(spark: SparkSession, table: str, rows: DataFrame, touched: list[int]) -> None:
    """Makes ``rows`` the whole content of the ``touched`` parts of ``table``."""
    written = Observation()
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(F.col(PART) + 1)).alias("parts")
    out = fitted(spark, table, rows).hint("rebalance", PART).observe(written, bits)
    with only_touched_parts(spark):
        out.write.mode("overwrite").insertInto(table)
    found = written.get["parts"] or b""
    empty = [p for p in touched if not (len(found) > p // 8 and found[p // 8] >> (p % 8) & 1)]
    if empty:
        gone = ", ".join(f"PARTITION ({PART} = {p})" for p in empty)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {gone}")


def table_parts(spark: SparkSession, table: str) -> list[int]:
    """The parts that a stored table has."""
    if stored(spark, table) is None:
        return []
    return [int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace: ``rows`` become the whole table."""
    overwrite_parts(spark, table, rows, table_parts(spark, table))


def merge_rows(spark: SparkSession, table: str, rows: DataFrame, replaced: DataFrame | None = None,
               key: str = "id") -> None:
    """Merge: ``rows`` take the place of all stored rows of the ``replaced`` keys.

    ``rows`` carry their part. ``replaced`` has the columns ``key`` and ``_part`` and
    is the keys of ``rows`` by default; give it where a key may have lost all its rows,
    as a pipeline whose list of stages is now empty. Other stored rows stay.
    """
    keys = (rows if replaced is None else replaced).select(key, PART).distinct()
    touched = [r[0] for r in keys.select(PART).distinct().collect()]
    if not touched:
        fitted(spark, table, rows)
        return
    new = fitted(spark, table, rows)
    kept = stored(spark, table).where(F.col(PART).isin(touched)).join(keys.select(key), key, "left_anti")
    overwrite_parts(spark, table, kept.unionByName(new), touched)


def upsert_versions(spark: SparkSession, table: str, batch: DataFrame, key: str = "id") -> None:
    """Merge of versions: the latest of a key's stored and new rows stays."""
    old, keys = stored(spark, table), batch.select(key, PART).distinct()
    if old is not None:
        batch = batch.unionByName(old.join(keys, [key, PART], "left_semi"), allowMissingColumns=True)
    merge_rows(spark, table, latest_per_key(batch, key), keys, key)


def append_rows(spark: SparkSession, table: str, rows: DataFrame, key: str = "id", first_part: int | None = None) -> int:
    """Append: adds the rows whose key is not stored yet in ``first_part`` or a later one; returns their number."""
    new, added = fitted(spark, table, rows), Observation()
    known = stored(spark, table)
    if first_part is not None:
        known = known.where(F.col(PART) >= first_part)
    out = new.join(known.select(key).distinct(), key, "left_anti").select(*new.columns)
    out.hint("rebalance", PART).observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(table)
    return added.get["rows"]


# ---------------------------------------------------------------- progress


def save_progress(spark: SparkSession, schema: str, rows: list[dict]) -> None:
    """Appends one row per entity that a load has served; fields that are left out are null."""
    names = [field.split()[0] for field in PROGRESS_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], PROGRESS_SCHEMA)
    df.coalesce(1).write.mode("append").saveAsTable(f"{schema}.{PROGRESS}")


def progress(spark: SparkSession, schema: str) -> dict[str, Row]:
    """The latest progress row of each entity."""
    log = stored(spark, f"{schema}.{PROGRESS}")
    if log is None:
        return {}
    last = log.groupBy("entity").agg(F.max_by(F.struct(*log.columns), "load").alias("row"))
    return {r.entity: r.row for r in last.collect()}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Writes a table to a relational database over JDBC.

    Partitions write in parallel, each in batches of ``batch_size`` rows;
    the driver class and credentials go in ``properties``.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def write_layers_jdbc(spark: SparkSession, url: str, tables: dict[str, DataFrame],
                      properties: dict[str, str] | None = None) -> None:
    """Writes raw, staging and mart tables (``"schema.name" -> frame``), each replaced whole."""
    for name, df in tables.items():
        write_jdbc(df, url, name, "overwrite", properties)
