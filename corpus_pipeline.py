"""A training corpus from raw documents: identify languages, drop exact and near copies, pack into sequences.

Each stage takes (spark, docs, folder).  Its result is written as Parquet and read again as the next stage's
``docs``.  All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import exact_dedup, language_id, packing, simhash
from sensorflow.llm.queries import vocabulary
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents of which no row was judged to stay (``stays``) are left out; rows without ``doc_id`` remain."""
    gone = judged.where("doc_id is not null").groupBy("doc_id").agg(F.max("stays").alias("stays")).where("not stays")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in an identifiable language; those without any letter go."""
    return language_id.keep_identified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set with equal text."""
    return _without(docs, exact_dedup.exact_duplicates(docs).select("doc_id", F.col("kept").alias("stays")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    stays = F.col("doc_id") == F.col("component_id")
    return _without(docs, simhash.near_duplicates(docs).select("doc_id", stays.alias("stays")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language ID", identified),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs, root = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{root}/{number}")
        docs = spark.read.parquet(path)
    return docs
