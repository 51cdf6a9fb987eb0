"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from leadlake.session import BATCH_BYTES


def test_near_copies_with_a_few_changed_words_are_reduced_to_one(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    near = list(words)
    for k in range(20, 400, 50):
        near[k] = "changed"
    other = [f"v{draw.randrange(10**6)}" for _ in range(400)]
    rows = [(k, " ".join(w)) for k, w in enumerate((words, near, other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Of five-word runs 82 percent agree, of three-word runs 89.
    assert {r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([batch.nbytes], pa.int64())})

    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat('x', 10000) AS text")
    corpus_pipeline.near_duplicates(spark, docs, "")
    assert max(r["bytes"] for r in docs.mapInArrow(sizes, "bytes long").collect()) < 2 * BATCH_BYTES
