"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` are (name, function) pairs. Each function takes the session, what the stage
before it kept and the folder of the tables; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import read_table
from tessera.llm import exact_dedup, ngram_join, quality_model, queries, substring_dedup
from tessera.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from all labels, rates 0.5 or more."""
    source = read_table(spark, base_dir, "documents")
    model = quality_model.learn(source, read_table(spark, base_dir, "labels"))
    return quality_model.score(docs, model).where("score >= 0.5").drop("score")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``, which differs even between equal rows and sorts them by
    ``doc_id``, null last. Written first, so that every later read sees the same numbers."""
    row_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    return staged(docs.withColumn("row_id", row_id), "numbered-documents")


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    docs = numbered(docs)
    copies = exact_dedup.mark_copies(docs, id="row_id").where("not kept").select("row_id")
    return docs.join(copies, "row_id", "left_anti").drop("row_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The row with the smallest id of each group of similar texts."""
    docs = numbered(docs)
    copies = ngram_join.similar_documents(docs, id="row_id").where("row_id != component_id").select("row_id")
    return docs.join(copies, "row_id", "left_anti").drop("row_id")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without passages that other documents share; those with nothing left go."""
    out = substring_dedup.remove_repeated_passages(docs)
    return out.where("n_removed = 0 or n_removed < n_words").select(*docs.columns).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return queries.pack_documents(docs, queries.SEQUENCE_WORDS)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate dedup", without_near_copies),
    ("passage dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before has written."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
