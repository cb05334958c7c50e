"""Ready-made corpus jobs over a folder of tables, each ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (archives, audit, language, lines, negatives, packing, personal, pieces, quality, search, simhash, toxicity,
                          vectors)
from eventide.llm.blocks import usable
from eventide.llm.store import bound_batches
from eventide.session import ship_package


def held_out() -> Column:
    """A fifth of the documents, chosen by their id, from whose labels nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _steps(per_unit: int) -> Column:
    """Embeddings as whole numbers of steps."""
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * per_unit))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of three-word shingles, at most two bits apart."""
    return simhash.simhash_groups(_table(spark, base_dir, "documents"), words=3, radius=2)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of all documents with the group of equal or similar lines it belongs to."""
    return lines.line_groups(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 1024 ids."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), size=1024)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt on four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    return (language.identify_languages(docs, ~held_out())
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt on four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    scored = toxicity.score_toxicity(docs, _table(spark, base_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings, by inner product in steps of 1/1024, of every hundredth one."""
    rows = _table(spark, base_dir, "embeddings").where(usable("embedding")).select("vec_id", _steps(1024).alias("vector"))
    return search.nearest_by_product(rows, rows.where("vec_id % 100 = 0"), k=10)


def hard_negative_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, by inner product in steps of 1/256; each seventh row's label is the next one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, base_dir, "embeddings").where(usable("embedding")).select("vec_id", label.alias("label"), _steps(256).alias("vector"))
    return negatives.hard_negatives(rows, rows.where("vec_id % 50 = 0"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, and the number of links of each one."""
    return vectors.linked_vectors(_table(spark, base_dir, "embeddings").withColumnRenamed("embedding", "vector"), cosine=0.9)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return audit.audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All web pages written to ZIP-packaged archives, and the records read back from them."""
    return archives.archive_pages(_table(spark, base_dir, "pages"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether weighted quality rules keep it."""
    return quality.judge_quality(_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the plain finds, and all spans."""
    found = personal.find_personal_data(_table(spark, base_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(personal.span_list("base").cast("binary"), 256).alias("base_sha256"),
                        personal.span_list("spans").alias("spans"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and a checksum of the text decoded from them."""
    back = pieces.decode_documents(pieces.encode_documents(_table(spark, base_dir, "documents")))
    return back.select("doc_id", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


JOBS = {f.__name__: f for f in (
    near_duplicate_documents, document_quality, document_languages, repeated_lines, page_archives,
    document_toxicity, nearest_vectors, personal_data, packed_sequences, piece_ids, filter_interactions, hard_negative_vectors,
    near_duplicate_vectors)}
