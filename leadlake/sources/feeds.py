"""Change scans of the raw feeds: mutable entities by updated_at, events by created_at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.versions import first_delivery
from leadlake.sources.tables import read_raw

# Default cursor for the change scans: 2025-06-15 14:13:20 UTC.
SINCE_DEFAULT = 1_750_000_000

# Lead rows changed at or after the default cursor, exact repeats once.
SCAN_CHANGES_SQL = f"""
select distinct id, updated_at, extract_id, page, position
from lead_feed where updated_at >= {SINCE_DEFAULT}
"""

# Events created at or after the default cursor, each id from its first delivery.
SCAN_EVENTS_SQL = f"""
select id, type, entity_id, created_at from crm_events
where created_at >= {SINCE_DEFAULT}
qualify row_number() over (partition by id order by extract_id, page, position) = 1
"""


def scan_changes(feed: DataFrame, since: int | None, cursor: str = "updated_at") -> DataFrame:
    """Rows of a mutable feed changed at or after ``since`` (all when None).

    Returns one row per (id, cursor, extract_id, page, position); a row
    landed twice counts once. The cursor filter is pushed into the Parquet
    scan.
    """
    rows = feed if since is None else feed.where(F.col(cursor) >= F.lit(since))
    return rows.select("id", cursor, "extract_id", "page", "position").distinct()


def scan_events(events: DataFrame, since: int | None) -> DataFrame:
    """Events created at or after ``since``, each id once from its first delivery."""
    rows = events if since is None else events.where(F.col("created_at") >= F.lit(since))
    return first_delivery(rows.select("id", "type", "entity_id", "created_at", "extract_id", "page", "position")).select(
        "id", "type", "entity_id", "created_at"
    )


def run_scan_changes(
    spark: SparkSession, root: str, table: str = "lead_feed", since: int | None = SINCE_DEFAULT
) -> DataFrame:
    return scan_changes(read_raw(spark, root, table), since)


def run_scan_events(spark: SparkSession, root: str, since: int | None = SINCE_DEFAULT) -> DataFrame:
    return scan_events(read_raw(spark, root, "crm_events"), since)
