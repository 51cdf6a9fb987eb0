"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed pseudo-random order, played
up to ``MAX_REPEATS`` times. A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target. The mix is
all queues merged by that time and cut where the total budget is spent, so any
prefix of it, and not only the whole, holds the sources in their target shares.

Running totals never put a whole source, or the whole mix, into one task: rows
fall into many buckets along the order, and only bucket sums are added up globally.

Defined results for odd rows: a null or empty text has size 0 and takes nothing; a null
source is a source of its own and comes last; ties in the shuffled order go by
``doc_id``; rows that share a ``doc_id`` count each, and ``mix_documents`` takes
them together; an empty table gives an empty mix; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and how often a source may repeat.
BUDGET = 1.5
MAX_REPEATS = 2
# Buckets a running total is cut into; one holds a small part of any source.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at spaces and the controls 9 to 13; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """(source, source_size, target, total_budget) with the budget shared by weight.

    A target stops at ``MAX_REPEATS`` times its source; what is cut there goes to
    the others by weight. That ends at one level of target per weight, found by
    taking the sources in the order in which they fill up.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(MAX_REPEATS))
    shares = totals.withColumn("weight", weight).withColumn("most", most)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.lit(budget) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    levels = shares.withColumn("level", rest / F.sum("weight").over(onward))
    # The first source that does not fill up fixes the level of all after it;
    # counting it as full would only lower the level.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    budget = F.lit(budget) * F.sum("source_size").over(everything)
    return levels.select("source", "source_size", target.alias("target"), budget.alias("total_budget"))


def running_total(rows: DataFrame, value: str, bucket: Column, order: list[Column], keys: list[str]) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to each row, in ``order`` within ``keys``.

    ``bucket`` must grow along the order. Only the sums of the buckets are added
    up over a whole group.
    """
    rows = rows.withColumn("bucket", bucket)
    sums = rows.groupBy(*keys, "bucket").agg(F.sum(value).alias("bucket_sum"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("bucket").alias("of_bucket"),
                       F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("before"))
    same = F.col("bucket") == F.col("of_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    within = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("inner_total", F.sum(value).over(within))
    return inner.join(sums, same).withColumn("total", F.col("before") + F.col("inner_total")).drop(
        "bucket", "inner_total", "before", "of_bucket", *[f"of_{k}" for k in keys])


def document_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) of every document, stored so that the text is read once."""
    path = fresh_dir(spark, "document-sizes")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.col("source").cast("string").alias("source"),
                word_count(F.col("text")).alias("size")).write.parquet(path)
    return spark.read.parquet(path)


def fair_queue(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as one row per copy taken: row, doc_id, source, size, copy and ``finish`` time."""
    targets = targets.withColumnRenamed("source", "of_source")
    shuffled = sizes.where(F.col("size") > 0).withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    # The upper bits of the draw: neighbours in the shuffled order share a bucket.
    part = F.shiftright("draw", 64 - BUCKETS.bit_length() + 1)
    queued = running_total(shuffled, "size", part, [F.col("draw"), F.col("doc_id"), F.col("row")], ["source"])
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    copies = queued.withColumn("copy", F.explode(F.array(*[F.lit(k) for k in range(MAX_REPEATS)])))
    finish = (F.col("copy") * F.col("source_size") + F.col("total")) / F.col("target")
    # All targets are met at time 1; the budget is spent soon after.
    timed = copies.withColumn("finish", finish).drop("total").where(F.col("finish") <= 2)
    merged = running_total(timed, "size", F.floor(F.col("finish") * BUCKETS),
                           [F.col("finish"), F.col("source").asc_nulls_last(), F.col("row")], [])
    return merged.where(F.col("total") <= F.col("total_budget")).select(
        "row", "doc_id", "source", "size", "copy", "finish")


def mix_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    sizes = document_sizes(spark, docs)
    targets = source_targets(sizes)
    taken = fair_queue(sizes, targets).groupBy("row").agg(F.sum("size").alias("taken"))
    per_source = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    return sizes.join(per_source, F.col("source").eqNullSafe(F.col("of_source"))).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    sizes = document_sizes(spark, docs)
    copies = fair_queue(sizes, source_targets(sizes)).select("doc_id", "copy").distinct()
    return docs.alias("docs").join(copies.alias("taken"), F.col("docs.doc_id") == F.col("taken.doc_id")).select("docs.*")


def run_mix_report(spark: SparkSession, root: str) -> DataFrame:
    return mix_report(spark, read_raw(spark, root, "documents"))
