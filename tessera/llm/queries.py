"""Each operator applied to a folder of tables, with the columns a reader can compare."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import read_table
from tessera.llm import (
    bpe,
    exact_dedup,
    html_text,
    merkle,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    token_files,
    url_trust,
    vector_codes,
)
from tessera.llm.staging import staged
from tessera.session import fresh_dir

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]
SEQUENCE_WORDS = 2048


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against texts of which half lost their line feeds."""
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.prove(read_table(spark, base_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words found elsewhere are cut."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = substring_dedup.remove_repeated_passages(docs, size=35)
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, base_dir, "documents"), size=5, percent=75)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(read_table(spark, base_dir, "documents"))


def _token_digests(encoded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text they decode to.

    ``tokenizers`` is the folder of the vocabulary files, TOKENIZER_DIR by default.
    """
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return _token_digests(bpe.encode_texts(docs, ranks, decode=True))


def sentence_piece_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to.

    ``tokenizers`` is the folder of the vocabulary files, TOKENIZER_DIR by default.
    """
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return _token_digests(sentence_pieces.encode_texts(docs, model, decode=True))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = quality_model.score(docs, quality_model.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge_measured(quality_rules.measure(docs).drop("text")).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def token_file_contents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to files, and say what is read back from them.

    ``tokenizers`` is the folder of the vocabulary files, TOKENIZER_DIR by default.
    """
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=1)
    return token_files.list_documents(spark, path)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 words."""
    docs = read_table(spark, base_dir, "documents")
    return pack_documents(docs, SEQUENCE_WORDS)


def pack_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """``docs`` in sequences of ``capacity`` words; copies of a text never meet in one."""
    docs = docs.select("doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
                       F.xxhash64(F.lower("text")).alias("copies"))
    return packing.pack(docs, F.col("n_words"), capacity, source="source", cluster="copies")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by their URL."""
    return url_trust.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def vector_code_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A four-byte code for every embedding, and how much its label loses by the compression."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    coded = staged(vector_codes.compress(vectors), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
