"""Benchmark decontamination: test items inside documents, by MinHash containment.

An item is found in a document when the document holds at least ``MIN_SHARE`` of
the item's five-word runs. A similarity sketch of a long document says nothing
about a short item, so the sketch is taken of the item alone: the runs that come
first under several hash functions. A document that holds most of an item
holds most of its sketch. Items are partitioned by size; each partition has its own
number of hash functions and of matches that make a candidate. A document with
all the item is always found, one with four fifths with a probability over 0.99999.

Documents are looked up in bit maps of fixed size, so the benchmark may grow.
Candidates are verified by exact counts of the item's runs.

Defined results for odd rows: null, empty and repeated documents or items yield no row
of their own or one each; items under five words are one run, which only an equal
text holds; empty tables give no rows; extra columns pass through ``drop_contaminated``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.words import WordHasher, bit_map, distinct_sets, in_map, mix, shingles, text_slices
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw

RUN_WORDS = 5
MIN_SHARE = 0.8
# (largest number of runs, hash functions, matches that make a candidate)
PARTITIONS = ((16, 12, 1), (64, 16, 2), (1 << 40, 32, 8))


def sketch_weights(runs: np.ndarray) -> tuple[np.ndarray, int]:
    """How many hash functions each run of an item is the first of, and the matches asked for."""
    _, functions, least = next(p for p in PARTITIONS if len(runs) <= p[0])
    weights = np.zeros(len(runs), dtype=np.int32)
    for k in range(functions):
        weights[np.argmin(mix(runs ^ np.uint64(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1)))] += 1
    return weights, least


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for start, texts in text_slices(batch.column(1)):
            sets = distinct_sets(shingles(hasher(texts), RUN_WORDS))
            for item, a, b in zip(batch.column(0)[start:start + len(texts)], sets.first[:-1], sets.first[1:]):
                if a < b:
                    runs = sets.hashes[a:b]
                    weights, least = sketch_weights(runs)
                    n = len(runs)
                    yield pa.RecordBatch.from_pydict({
                        "item_id": pa.array([item.as_py()] * n, pa.int64()), "run": runs.view(np.int64),
                        "weight": weights, "least": np.full(n, least, np.int32), "n_item": np.full(n, n, np.int64)})


def _document_runs(batches: Iterator[pa.RecordBatch], sketches: np.ndarray, items: np.ndarray):
    hasher = WordHasher()
    for batch in batches:
        for start, texts in text_slices(batch.column(1)):
            runs = shingles(hasher(texts), RUN_WORDS)
            of = np.repeat(np.arange(len(texts)), np.diff(runs.first))
            searched = np.zeros(len(texts), dtype=bool)
            searched[of[in_map(runs.hashes, sketches)]] = True
            # Only documents that hold part of a sketch are looked at further.
            at = np.flatnonzero(searched[of])
            at = at[in_map(runs.hashes[at], items)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[start:start + len(texts)].take(pa.array(of[at])),
                "run": runs.hashes[at].view(np.int64)})


def find_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item) for every benchmark item that a document holds."""
    path = fresh_dir(spark, "benchmark-runs")
    benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_runs, "item_id long, run long, weight int, least int, n_item long").distinct().write.parquet(path)
    items = spark.read.parquet(path)
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_document_runs, sketches=bit_map(items.where("weight > 0"), "run"), items=bit_map(items, "run")),
        "doc_id long, run long").distinct()
    held = found.join(items, "run").groupBy("doc_id", "item_id", "n_item", "least").agg(
        F.sum("weight").alias("matches"), F.count("*").alias("n_shared"))
    return held.where((F.col("matches") >= F.col("least")) & (F.col("n_shared") >= MIN_SHARE * F.col("n_item"))).select(
        "doc_id", "item_id", "n_shared", "n_item")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = find_items(spark, docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("found_id"), "left_anti")


def run_find_items(spark: SparkSession, root: str) -> DataFrame:
    return find_items(spark, read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
