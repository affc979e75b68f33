"""Jobs over a folder of tables, one function per operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.contamination import contamination_report
from atelier.llm.language_model import language_model_scores
from atelier.llm.mixture import capped_targets, mixture_report
from atelier.llm.near_duplicates import near_duplicate_groups
from atelier.llm.packing import pack, token_pieces
from atelier.llm.quality import quality_scores
from atelier.llm.repeated_passages import passage_report
from atelier.llm.secrets import credential_report
from atelier.llm.shards import shard_plan
from atelier.llm.urls import judge_urls
from atelier.llm.vectors import scaled_to_integers, top_k
from atelier.llm.whitening import column_totals, identity_error, whiten
from atelier.session import written
from atelier.sources.tables import table_path

#: Weights of the sources in a mix, in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one fold of ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items verbatim, and which ones."""
    return contamination_report(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credential_report(read(spark, base_dir, "documents"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    scored = quality_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), ~held_out(3))
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with each source repeated three times at most."""

    def targets(sizes: dict) -> dict:
        names = sorted(sizes, key=lambda s: (s is None, s))
        weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}
        return capped_targets(sizes, weights, 3)

    return mixture_report(read(spark, base_dir, "documents"), "source", targets, repeats=3)


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(read(spark, base_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth vector."""
    return top_k(scaled_to_integers(read(spark, base_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)


def assign_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, and its place there, with equal bytes in all 16 shards."""
    return shard_plan(read(spark, base_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document among those that share four fifths of their runs of four words."""
    return near_duplicate_groups(read(spark, base_dir, "documents"), width=4, percent=80)


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passage_report(read(spark, base_dir, "documents"))


def score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document, under a model learnt from four fifths of them."""
    scored = language_model_scores(read(spark, base_dir, "documents"), ~held_out(5))
    return scored.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, with a checksum of each piece.

    ``tokenizer`` is the path of a tokenizer file; without it, the word
    tokenizer in the folder that TOKENIZER_DIR names is used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read(spark, base_dir, "documents"), ["doc_id"], tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whiten_embeddings(spark: SparkSession, base_dir: str, components: int = 8) -> DataFrame:
    """The leading whitened components of every embedding, one row for each.

    Vectors that are null or hold null or non-finite entries are left out.
    Entries become whole numbers of 1/1024, so that sums are exact; one whose
    number doesn't fit 64 bits is an error. ``deviation``, the squared distance
    from the mean times the squared number of vectors, is null beyond 64 bits.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = written(read(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("x")), "whole-embeddings")
    totals = column_totals(rows, "x")
    squares = F.transform(
        F.arrays_zip("x", F.lit(totals.sums).cast("array<bigint>").alias("sums")),
        lambda c: F.try_subtract(F.try_multiply(c["x"], F.lit(totals.count).cast("bigint")), c["sums"]),
    )
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    result = whiten(rows.withColumn("deviation", deviation), "x", components, totals)
    explained = F.lit([v / result.total for v in result.variances]).cast("array<double>")
    error = F.lit(identity_error(result.rows, len(result.variances))).cast("double")
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(totals.count).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, "at").alias("explained"), error.alias("identity_error"),
    )
