"""Picking versions of records out of change feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Load columns that place a delivered row in the extractor's output; they are
# not part of the record itself.
LOAD_COLUMNS = ("extract_id", "page", "position", "extracted_at")

# Version order of mutable CRM records: newest change first, then the latest
# poll, page and array position.
VERSION_ORDER = ("updated_at", "extract_id", "page", "position")

# A row landed twice at the same poll, page and position can still differ in
# its fields. Such full ties are broken by these record fields (greatest
# first, nulls last), so every run and every engine picks the same row. Only
# fields present in the frame take part: models that need scalar fields only
# project them first, so the scan never reads nested fields just to break
# rare ties.
TIEBREAK_ORDER = (
    "is_deleted", "is_completed", "name", "first_name", "last_name", "text",
    "price", "created_at", "closed_at", "complete_till", "duration",
    "responsible_user_id", "status_id", "pipeline_id", "group_id", "company_id",
    "entity_id", "contact_ids", "tags", "custom_fields_values", "result",
)

# Scalar fields of a lead, enough for every model that reads no nested field.
LEAD_SCALARS = (
    "id", "name", "price", "responsible_user_id", "group_id", "status_id",
    "pipeline_id", "created_by", "updated_by", "created_at", "updated_at",
    "closed_at", "is_deleted", "account_id", "extract_id", "page", "position",
)

# Columns of each raw feed (used to state the same order in reference SQL).
FEED_COLUMNS = {
    "lead_feed": (
        "id", "name", "price", "responsible_user_id", "group_id", "status_id",
        "pipeline_id", "created_by", "updated_by", "created_at", "updated_at",
        "closed_at", "is_deleted", "account_id", "custom_fields_values", "tags",
        "contact_ids", "extract_id", "page", "position", "extracted_at",
    ),
    "contact_feed": (
        "id", "name", "first_name", "last_name", "responsible_user_id", "created_by",
        "updated_by", "created_at", "updated_at", "is_deleted", "company_id",
        "account_id", "custom_fields_values", "extract_id", "page", "position",
        "extracted_at",
    ),
    "task_feed": (
        "id", "entity_id", "entity_type", "responsible_user_id", "task_type_id",
        "text", "duration", "complete_till", "is_completed", "result", "created_by",
        "updated_by", "created_at", "updated_at", "account_id", "extract_id", "page",
        "position", "extracted_at",
    ),
}


def version_order(columns) -> tuple[str, ...]:
    """Full version order for a feed with these columns."""
    return tuple(c for c in VERSION_ORDER if c in columns) + tuple(
        c for c in TIEBREAK_ORDER if c in columns
    )


def version_order_sql(feed: str, columns=None) -> str:
    """The same order as a SQL ORDER BY list, for all or some of a feed's columns."""
    cols = FEED_COLUMNS[feed] if columns is None else columns
    return ", ".join(f"{c} desc nulls last" for c in version_order(cols))


def _desc(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per key: the greatest by ``order`` (string names sort descending).

    Planned as ``row_number() == 1``, which Spark turns into a group limit that
    already runs before the shuffle on the key, so only candidate winners
    cross the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if order is None:
        order = version_order(df.columns)
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def live_rows(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose soft-delete flag is false; a null flag is dropped too."""
    return df.where(F.col(flag) == F.lit(False))


def record_columns(df: DataFrame, exclude: Sequence[str] = LOAD_COLUMNS) -> list[str]:
    """Columns of the record itself, without the extractor's load columns."""
    return [c for c in df.columns if c not in exclude]


def first_delivery(
    df: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("extract_id", "page", "position"),
) -> DataFrame:
    """One row per key: its earliest delivery (lowest poll, page, position).

    Two copies landed at the same place can differ when one lost its event
    payload; the copy that still has ``value_after`` is taken then.
    """
    cols = [F.col(c).asc_nulls_last() for c in order]
    if "value_after" in df.columns:
        cols.append(F.col("value_after").isNull().asc())
    w = Window.partitionBy(key).orderBy(*cols)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
