"""Exact join of documents whose word n-gram sets overlap, by a token-group matrix.

Two documents are linked when the Jaccard similarity of their sets of word runs
reaches a bound. The join goes from cheap to exact:

1. Documents with equal sets form one class, kept once.
2. Classes whose smallest run hash agrees, as it mostly does for near copies, form
   groups of bounded size. A group is stored as the union of its members' probe runs.
3. Sets above the bound must share ``SHARED_PROBES`` of their probe runs: the first
   runs of a set, so many that sharing fewer of them would break the bound. Two groups
   can hold a link only if their unions overlap in as many runs, and a group within
   itself only if members overlap.
4. Only such pairs of groups are opened, and their full sets are compared.

"First" is an order that puts runs found in many documents last, so texts that
share a common passage and nothing else do not meet. The order affects only
speed; any order gives the same links.

Defined results for odd rows: a null or empty text has no runs, links to nothing
and is its own component; a text shorter than a run counts as one run; rows
that share a ``doc_id`` are one document with the links of each; an empty table stays empty; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.words import (
    MAP_BITS, Words, WordHasher, bit_map, distinct_sets, in_map, mix, shingles, text_slices,
)
from leadlake.operators.graph import connected_components
from leadlake.session import fresh_dir, limit_batches
from leadlake.sources.tables import read_raw

RUN_WORDS = 3
MIN_PERCENT = 90
# Probe runs that two linked sets share at least, if they are not smaller than that.
# Each one more lengthens the probes by one run and opens fewer groups.
SHARED_PROBES = 8
# Members and runs of a group; larger crowds are split over several groups.
GROUP_DOCS = 64
GROUP_RUNS = 1 << 18
# Runs that the map of repeated runs may hold, so that few others fall on a set bit.
MAP_RUNS = MAP_BITS >> 3
# Texts whose sets are made together, in bytes: less memory than with the usual slices, and no more time.
SET_BYTES = 1 << 18


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _sets(texts: pa.Array, hasher: WordHasher, size: int) -> Words:
    return distinct_sets(shingles(hasher(texts), size))


def _repeated_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            runs, counts = np.unique(_sets(texts, hasher, size).hashes, return_counts=True)
            again = counts > 1
            yield pa.RecordBatch.from_pydict({"run": runs[again].view(np.int64), "n": counts[again].astype(np.int64)})


def repeated_run_map(spark: SparkSession, docs: DataFrame, size: int) -> np.ndarray:
    """A bit map of the runs that recur most, of fixed size however many documents there are.

    Counts are taken over slices of all texts. The least count that enters the map
    is set so that at most ``MAP_RUNS`` runs do.
    """
    counted = _stored(spark, docs.select("text").mapInArrow(
        partial(_repeated_runs, size=size), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")), "repeated-runs")
    sizes = counted.groupBy(F.least("n", F.lit(1 << 16)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, held = 1 << 62, 0
    for row in sizes:
        held += row["count"]
        if held > MAP_RUNS:
            break
        least = row["n"]
    return bit_map(counted.where(F.col("n") >= least), "run")


def least_overlap(n, percent: int):
    """The runs that a set of ``n`` has in common with any set it is linked to, at least."""
    return -(-percent * n // 100)


def _describe(batches: Iterator[pa.RecordBatch], repeated: np.ndarray, size: int, percent: int):
    hasher = WordHasher()
    for batch in batches:
        for start, texts in text_slices(batch.column(1), SET_BYTES):
            sets = _sets(texts, hasher, size)
            n = np.diff(sets.first)
            texts_of = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((sets.hashes, in_map(sets.hashes, repeated), texts_of))
            rank = np.arange(len(order)) - np.repeat(sets.first[:-1], n)
            probes = n - least_overlap(n, percent) + np.minimum(least_overlap(n, percent), SHARED_PROBES)
            chosen = rank < np.repeat(probes, n)
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, probes, 0))]).astype(np.int32)
            # Two sums over the set tell equal sets; each has 64 bits.
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in
                    (sets.hashes, (sets.hashes ^ np.uint64(0x5851F42D4C957F2D)) * (sets.hashes | np.uint64(1)))]
            a, b = ((s[sets.first[1:]] - s[sets.first[:-1]]).view(np.int64) for s in sums)
            smallest = np.append(sets.hashes, np.uint64(0))[sets.first[:-1]].view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[start:start + len(texts)], "n_runs": n.astype(np.int64), "sum_a": a, "sum_b": b,
                "smallest": smallest,
                "probes": pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.hashes[order][chosen].view(np.int64)))})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"hash": mix(batch.column(0).to_numpy().view(np.uint64)).view(np.int64)})


def _group_sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        batch = batch.filter(pa.array(in_map(mix(ids), wanted)))
        for start, texts in text_slices(batch.column(1), SET_BYTES):
            sets = _sets(texts, hasher, size)
            data = sets.hashes.tobytes()
            rows = [data[8 * a:8 * b] for a, b in zip(sets.first[:-1], sets.first[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[start:start + len(texts)], "runs": pa.array(rows, pa.binary())})


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every left and right set, as products of 0/1 matrices."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for k in range(0, len(shared), 1 << 14):
        part = shared[k:k + (1 << 14)]
        out += _matrix(left, part) @ _matrix(right, part).T
    return out.astype(np.int64)


def _matrix(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(columns)), dtype=np.float32)
    for row, values in zip(out, sets):
        at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        row[at[columns[at] == values]] = 1
    return out


def forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect whatever a 0/1 matrix connects, without cycles."""
    root = list(range(sum(links.shape)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for i, j in zip(*np.nonzero(links)):
        a, b = top(int(i)), top(len(links) + int(j))
        if a != b:
            root[b] = a
            kept.append((int(i), int(j)))
    return kept


def _open_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src, dst = [], []
        for row in range(batch.num_rows):
            ids, sets = [], []
            for column in (0, 1):
                members = batch.column(column)[row].values
                ids.append(members.field("doc_id").to_numpy())
                sets.append([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in members.field("runs")])
            both = _overlaps(*sets)
            sizes = [np.array([len(x) for x in side]) for side in sets]
            union = sizes[0][:, None] + sizes[1][None, :] - both
            linked = (100 * both >= percent * union) & (ids[0][:, None] != ids[1][None, :])
            for i, j in forest(linked):
                src.append(ids[0][i])
                dst.append(ids[1][j])
        yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def similar_components(spark: SparkSession, docs: DataFrame, size: int = RUN_WORDS,
                       percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: n_shingles, and component_id, the smallest doc_id that links lead to."""
    limit_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeated = repeated_run_map(spark, docs, size)
    sets = _stored(spark, docs.mapInArrow(
        partial(_describe, repeated=repeated, size=size, percent=percent),
        "doc_id long, n_runs long, sum_a long, sum_b long, smallest long, probes array<long>"), "run-sets")

    same_set = ["n_runs", "sum_a", "sum_b"]
    classes = sets.where("n_runs > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    heads = sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    # Groups: the classes of one smallest run and of like size, split at the limits.
    # Linked sets are of the same or neighbouring size steps.
    heads = heads.withColumn("step", F.floor(F.log("n_runs") / math.log(100 / percent)))
    crowd = Window.partitionBy("smallest", "step").orderBy("n_runs", "doc_id")
    runs_before = F.sum("n_runs").over(crowd.rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.row_number().over(crowd) / GROUP_DOCS, F.coalesce(runs_before, F.lit(0)) / GROUP_RUNS)
    members = _stored(spark, heads.select(
        "doc_id", "n_runs", "step", "probes", F.xxhash64("smallest", "step", F.floor(part)).alias("group_id")), "run-groups")
    unions = members.select("group_id", "step", "n_runs", F.explode("probes").alias("run")).groupBy(
        "group_id", "step", "run").agg(F.count("*").alias("n_docs"), F.min("n_runs").alias("least"))

    # Pairs of groups that share enough runs, a group whose members share one paired with itself.
    left, right = unions.alias("a"), unions.alias("b")
    meeting = left.join(right, (F.col("a.run") == F.col("b.run")) & (F.col("a.group_id") < F.col("b.group_id"))
                        & (F.abs(F.col("a.step") - F.col("b.step")) <= 1))
    close = meeting.groupBy(F.col("a.group_id").alias("left_id"), F.col("b.group_id").alias("right_id")).agg(
        F.count("*").alias("shared"), F.min(F.least("a.least", "b.least")).alias("least")).where(
        F.col("shared") >= F.least(F.lit(SHARED_PROBES), F.ceil(percent * F.col("least") / 100)))
    alone = unions.where("n_docs > 1").select(
        F.col("group_id").alias("left_id"), F.col("group_id").alias("right_id")).distinct()
    pairs = _stored(spark, close.select("left_id", "right_id").unionByName(alone), "group-pairs")

    opened = pairs.select(F.explode(F.array("left_id", "right_id")).alias("group_id")).distinct()
    wanted = members.join(opened, "group_id", "left_semi").select("doc_id", "group_id")
    # A bit map picks the documents of opened groups, so no other text leaves its task.
    picked = bit_map(wanted.select("doc_id").mapInArrow(_hash_ids, "hash long"), "hash")
    full = docs.mapInArrow(partial(_group_sets, wanted=picked, size=size), "doc_id long, runs binary").join(wanted, "doc_id")
    full = _stored(spark, full.groupBy("group_id").agg(F.collect_list(F.struct("doc_id", "runs")).alias("docs")), "opened")
    a = full.select(F.col("group_id").alias("left_id"), F.col("docs").alias("left_docs"))
    b = full.select(F.col("group_id").alias("right_id"), F.col("docs").alias("right_docs"))
    links = pairs.join(a, "left_id").join(b, "right_id").select("left_docs", "right_docs").mapInArrow(
        partial(_open_groups, percent=percent), "src long, dst long")

    found = connected_components(spark, heads.select(F.col("doc_id").alias("node")), links)
    of_class = classes.join(found, F.col("class_id") == F.col("node")).select(*same_set, "component")
    return sets.select("doc_id", *same_set).join(of_class, same_set, "left").select(
        "doc_id", F.col("n_runs").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, size: int = RUN_WORDS,
                     percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its component, with all their columns."""
    firsts = similar_components(spark, docs, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi")


def run_similar_components(spark: SparkSession, root: str) -> DataFrame:
    return similar_components(spark, read_raw(spark, root, "documents"))
