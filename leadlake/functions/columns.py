"""Scalar column functions. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status ids the CRM uses for closed deals in every pipeline.
WON_STATUS = 142
LOST_STATUS = 143

# White space at either end of a text: tab, line feed, vertical tab, form
# feed, carriage return and space.
EDGE_SPACE = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"

# Label shown for a lead whose manager is unknown ("unknown" in Uzbek).
UNKNOWN_MANAGER = "Noma'lum"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ts(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; null stays null."""
    return F.timestamp_seconds(_col(c))


def month_of(c: str | Column) -> Column:
    """First instant of the calendar month (session zone, UTC)."""
    return F.date_trunc("month", _col(c))


def surrogate_key(*cols: str | Column) -> Column:
    """Parts cast to text and joined by '-'; null if any part is null.

    ``concat`` (not ``concat_ws``) keeps the null-if-any-null rule.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def or_unknown(c: str | Column, label: str = UNKNOWN_MANAGER) -> Column:
    """Replaces a null with the unknown label."""
    return F.coalesce(_col(c), F.lit(label))


def outcome_flags(
    status: str | Column = "status_id", won: int = WON_STATUS, lost: int = LOST_STATUS
) -> list[Column]:
    """``is_won`` and ``is_lost`` flags of a status id."""
    s = _col(status)
    return [(s == F.lit(won)).alias("is_won"), (s == F.lit(lost)).alias("is_lost")]


def fold_text(c: str | Column) -> Column:
    """Trims white space at both ends and lower-cases (Unicode aware)."""
    return F.lower(F.regexp_replace(_col(c), EDGE_SPACE, ""))


def phone_key(c: str | Column, digits: int = 9) -> Column:
    """Last ``digits`` digits of a phone number; null if it has fewer."""
    only = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(only) >= digits, F.substring(only, -digits, digits))


def email_key(c: str | Column) -> Column:
    """Trimmed, lower-cased e-mail; null unless it contains '@'."""
    e = fold_text(c)
    return F.when(e.contains("@"), e)
