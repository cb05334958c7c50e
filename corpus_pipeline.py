"""Prepare a corpus for training: five stages, each written before the next one starts.

    python corpus_pipeline.py /data/tables /data/out/packed

Every stage is a function of ``(spark, docs, sf_dir)`` that works on all the
documents its predecessor kept and returns a DataFrame.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language, lines, packing, personal, simhash
from eventide.llm.store import bound_batches, saved
from eventide.session import ship_package


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and those where no language has half of the words."""
    found = language.language_column(language.train_language_model(docs))
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return judged.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= 0.5)).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each group of equal or similar lines only where it first occurs."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group (three words, two bits)."""
    return simhash.without_near_duplicates(docs, words=3, radius=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by tags."""
    return personal.without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1024 ids."""
    return packing.pack_documents(docs, size=1024)


STAGES = [
    ("language", keep_known_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    ship_package(spark)
    bound_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    from eventide.session import build_session

    run(build_session(app="corpus_pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
