"""Document quality learned from preference pairs (Bradley-Terry).

A document labelled good is preferred to one labelled bad. The probability of a
preference is the logistic function of the difference of two linear scores, so
the weights come from a logistic loss on feature differences. The threshold is
the quantile of the learned scores at the share of bad documents, and scores
are shifted so that it lies at ``THRESHOLD``.

Every labelled document takes part in training and in the threshold. As all pairs
of a large corpus are too many, documents are dealt to groups of about ``GROUP``,
and every good document of a group is compared with every bad one of it. Each step
of the fit adds up the groups' sums in Spark. Features see nothing but the text.

Defined results for odd rows: a null or empty text has the features of an empty
text and a score like any other; labels other than 0 and 1 are ignored; without
documents of both labels every score is 1; extra columns pass through ``keep_good``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.words import WordHasher, distinct_sets, shingles, text_slices
from leadlake.session import fresh_dir, limit_batches
from leadlake.sources.tables import read_raw

GROUP = 256
# Documents of the rarer label that each group gets, on average, if need be by dealing them repeatedly.
RARE = 32
STEPS = 25
PENALTY = 1e-3
THRESHOLD = 0.3

# Single characters whose share of a text is a feature.
MARKS = " \n.,;:!?|#*$%&<>_=/-\"'()"
_BYTE_CLASSES = [np.array([ord(c)]) for c in MARKS] + [
    np.arange(ord("0"), ord("9") + 1), np.arange(ord("A"), ord("Z") + 1), np.arange(ord("a"), ord("z") + 1),
    np.arange(128, 256),
]
N_FEATURES = len(_BYTE_CLASSES) + 5


def text_features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of features per text: character shares, word length and repetition."""
    n = len(texts)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    size = np.maximum(np.diff(at), 1)
    counts = np.stack([np.bincount(raw[a:b], minlength=256) for a, b in zip(at[:-1], at[1:])])
    shares = np.stack([counts[:, c].sum(axis=1) / size for c in _BYTE_CLASSES], axis=1)
    words = hasher(texts)
    runs = shingles(words, 3)
    n_words, n_runs = np.diff(words.first), np.diff(runs.first)
    spaces = counts[:, [9, 10, 11, 12, 13, 32]].sum(axis=1)
    more = np.stack([
        np.log1p(n_words) / 10,
        (np.diff(at) - spaces) / np.maximum(n_words, 1) / 10,
        1 - np.diff(distinct_sets(runs).first) / np.maximum(n_runs, 1),
        # Distinct words against the square root that running text follows.
        np.diff(distinct_sets(words).first) / np.maximum(n_words, 1),
        n_words < 5,
    ], axis=1)
    return np.concatenate([np.sqrt(shares), more], axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            rows = text_features(texts, hasher).astype(np.float32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[first:first + len(texts)], "features": pa.array(list(rows), pa.list_(pa.float32()))})


def feature_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document, stored so that each text is read once."""
    limit_batches(spark)
    path = fresh_dir(spark, "quality-features")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _features, "doc_id long, features array<float>").write.parquet(path)
    return spark.read.parquet(path)


class Ranking:
    """Weights of a Bradley-Terry model and the shift that puts its threshold at ``THRESHOLD``."""

    def __init__(self, weights: np.ndarray, shift: float) -> None:
        self.weights, self.shift = weights, shift

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.shift, -500, 500)))


def deal_groups(labelled: DataFrame, counts: dict[int, int]) -> DataFrame:
    """(good, bad): the features of the documents of each group that has both."""
    groups = -(-sum(counts.values()) // GROUP)
    dealt = [labelled.where(F.col("quality") == label).select(
        "quality", "features", F.explode(F.sequence(F.lit(1), F.lit(max(1, -(-RARE * groups // n))))).alias("copy"), "doc_id").select(
        F.pmod(F.xxhash64("doc_id", "copy"), F.lit(groups)).alias("group"), "quality", "features") for label, n in counts.items()]
    # In a fixed order, as sums of fractions depend on it.
    side = [F.sort_array(F.collect_list(F.when(F.col("quality") == label, F.col("features")))).alias(name)
            for label, name in ((1, "good"), (0, "bad"))]
    return dealt[0].unionByName(dealt[1]).groupBy("group").agg(*side).where("size(good) > 0 and size(bad) > 0").drop("group")


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES).astype(float)


def pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of (good, bad) pairs, then slope and curvature of their logistic loss, in one row."""
    p = 1 / (1 + np.exp(-np.clip(np.subtract.outer(good @ weights, bad @ weights), -500, 500)))
    slope = (1 - p).sum(axis=1) @ good - (1 - p).sum(axis=0) @ bad
    q = p * (1 - p)
    cross = good.T @ q @ bad
    curve = (good.T * q.sum(axis=1)) @ good + (bad.T * q.sum(axis=0)) @ bad - cross - cross.T
    return np.concatenate([[p.size], slope, curve.ravel()])


def fit_weights(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Fits the pairwise logistic loss by Newton steps over all groups."""
    weights = np.zeros(N_FEATURES)
    for _ in range(STEPS):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + N_FEATURES + N_FEATURES ** 2)
            for batch in batches:
                for good, bad in zip(batch.column(0), batch.column(1)):
                    total += pair_sums(_matrix(good.values) / scale, _matrix(bad.values) / scale, weights)
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": total})

        found = groups.mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        n, *rest = (value for _, value in sorted(found))
        slope = np.array(rest[:N_FEATURES]) / n - PENALTY * weights
        curve = np.array(rest[N_FEATURES:]).reshape(N_FEATURES, N_FEATURES) / n + PENALTY * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _scores(features: DataFrame, ranking: Ranking, raw: bool = False) -> DataFrame:
    """(doc_id, score) of each row; ``raw`` scores are the linear ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "score": rows @ ranking.weights if raw else ranking.score(rows)})

    return features.select("doc_id", "features").mapInArrow(score, "doc_id long, score double")


def learn(spark: SparkSession, features: DataFrame, labels: DataFrame) -> Ranking:
    """Trains on all labelled documents outside the held-out fifth."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where(
        F.col("quality").isin(0, 1) & ~is_held_out()).distinct()
    path = fresh_dir(spark, "quality-labelled")
    known.join(features, "doc_id").write.parquet(path)
    labelled = spark.read.parquet(path)
    counts = {r["quality"]: r["n"] for r in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(N_FEATURES), 500.0)
    spread = labelled.select(*[F.stddev_pop(F.col("features")[k]) for k in range(N_FEATURES)]).first()
    path = fresh_dir(spark, "quality-groups")
    deal_groups(labelled, counts).write.parquet(path)
    weights = fit_weights(spark.read.parquet(path), np.array(spread) + 1e-6)
    # Half way between the last score that counts as bad and the next one.
    n = sum(counts.values())
    limits = _scores(labelled, Ranking(weights, 0.0), raw=True).agg(F.percentile_approx(
        "score", [(counts[0] - 0.5) / n, (counts[0] + 0.5) / n], 100_000)).first()[0]
    return Ranking(weights, np.log(THRESHOLD / (1 - THRESHOLD)) - np.mean(limits))


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held_out, score (0 to 1, higher is better) and predicted."""
    features = feature_table(spark, docs)
    scored = _scores(features, learn(spark, features, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` at or above the threshold, with all their columns and without a shuffle."""
    ranking = learn(spark, feature_table(spark, docs), labels)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, texts in text_slices(batch.column(place)):
                good = ranking.score(text_features(texts, hasher)) >= THRESHOLD
                yield batch.slice(first, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_ranking(spark: SparkSession, root: str) -> DataFrame:
    return score_documents(spark, read_raw(spark, root, "documents"), read_raw(spark, root, "labels"))
