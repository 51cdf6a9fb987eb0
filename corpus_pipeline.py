"""From raw documents to training tokens, in five stages over one corpus.

Documents of poor quality go, near copies are reduced to one, documents that hold
benchmark items go, sources are mixed to their target weights, and what remains is
written as a table of token ids. Every stage reads what the one before it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.decontamination import drop_contaminated
from leadlake.llm.jaccard_groups import keep_one_of_each
from leadlake.llm.quality_ranking import keep_good
from leadlake.llm.simple8b import encode_documents
from leadlake.llm.source_mixing import mix_documents
from leadlake.session import fresh_dir
from leadlake.sources.tables import read_raw


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the learned ranking puts above its threshold."""
    return keep_good(spark, docs, read_raw(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group whose sets of five-word runs are 80 percent alike."""
    return keep_one_of_each(spark, docs, size=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(spark, docs, read_raw(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the sources in their target shares; a document may come twice."""
    return mix_documents(spark, docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token table and returns its document index."""
    return encode_documents(spark, docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``, storing the result of each."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
