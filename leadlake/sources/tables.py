"""Reading stored tables: raw feeds in a folder, or a layer of a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Layers of stored tables and the name of each layer's folder or schema.
LAYERS = ("raw_data", "staging", "marts")


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table landed by the extractor as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A stored raw, staging or mart table, by layer and name.

    ``raw_data`` reads ``<root>/<name>.parquet``; staging views and mart
    tables are read from the catalog schema of their layer.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    if layer == "raw_data":
        return read_raw(spark, root, name)
    return spark.table(f"{layer}.{name}")
