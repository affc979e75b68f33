"""Prepare a document collection for training, in five stages.

Each stage takes the documents that the one before it kept, as a table with
the same columns, and is written as Parquet before the next one starts, so a
failed run loses one stage at most. The last stage adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.contamination import remove_contaminated
from atelier.llm.jobs import read
from atelier.llm.mixture import mix_documents, smoothed_targets
from atelier.llm.near_duplicates import drop_near_duplicates
from atelier.llm.quality import keep_good
from atelier.llm.shards import shard_documents
from atelier.session import run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read(spark, base_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return remove_contaminated(docs, read(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, and keep every document at least once."""
    return mix_documents(docs, F.array("source"), smoothed_targets, repeats=2)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of equal bytes."""
    return shard_documents(docs, 16)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, base_dir, "documents")
    path = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
