"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns their token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.languages import fit_languages, language_of
from vigil.llm.leaks import find_leaks
from vigil.llm.lines import remove_repeated_lines
from vigil.llm.overlap import similar_documents
from vigil.llm.pieces import encode_pieces, vocabulary_file
from vigil.session import work_dir

#: Documents that a task passes to Python at a time: some megabytes of text, held on both sides.
BATCH_ROWS = 2000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage with at most ``BATCH_ROWS`` documents in a batch.

    Spark reads the setting when the result is computed, so it stays in the session.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        rows = int(spark.conf.get(_BATCH_SETTING))
        spark.conf.set(_BATCH_SETTING, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or far from every language of the labelled ones."""
    return docs.filter(language_of(F.col("text"), fit_languages(docs))["accepted"])


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents that lose all their words.

    ``n_chars`` follows the text.  Documents that had no words before stay.
    """
    kept = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    others = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return (kept.select("doc_id", "text").join(others, "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the least id."""
    first = similar_documents(docs).filter("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


@in_small_batches
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return encode_pieces(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    batch_rows = spark.conf.get(_BATCH_SETTING)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(_BATCH_SETTING, batch_rows)
    return docs
