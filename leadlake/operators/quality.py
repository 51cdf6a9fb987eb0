"""Data-quality checks. Each returns its violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import join_small


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, one ``<column>`` count of null rows per column, in a single pass."""
    return df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def key_text(columns: Sequence[str]) -> Column:
    """Key parts as text joined by '-'; null if any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-null key values occurring more than once, as ``value`` text and ``occurrences``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    keyed = df.select(key_text(cols).alias("value")).where(F.col("value").isNotNull())
    return (
        keyed.groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return join_small(child.where(F.col(column).isNotNull()), keys, column, "left_anti")


def compare_totals(left: DataFrame, left_measure: str, right: DataFrame) -> DataFrame:
    """One row: ``left_total`` (sum of a measure, null as 0) and ``right_total`` (rows).

    Both totals come from one aggregate over a union, so no join of the two
    one-row results is needed.
    """
    zero = F.lit(0).cast("bigint")
    both = left.select(F.col(left_measure).cast("bigint").alias("m"), zero.alias("f")).unionByName(
        right.select(zero.alias("m"), F.lit(1).cast("bigint").alias("f"))
    )
    return both.agg(
        F.coalesce(F.sum("m"), zero).cast("bigint").alias("left_total"),
        F.coalesce(F.sum("f"), zero).cast("bigint").alias("right_total"),
    )


def check_count_preserved(mart: DataFrame, measure: str, fct: DataFrame) -> DataFrame:
    """One row (mart_total, fact_total) when the mart's summed ``measure`` differs
    from the fact's row count; a null sum counts as 0."""
    totals = compare_totals(mart, measure, fct).select(
        F.col("left_total").alias("mart_total"), F.col("right_total").alias("fact_total")
    )
    return totals.where(F.col("mart_total") != F.col("fact_total"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
