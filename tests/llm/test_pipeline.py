"""Stages of the corpus pipeline on small, invented tables."""

from collections import Counter

import corpus_pipeline


def kept(stage, spark, rows) -> Counter:
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def row(doc_id, text):
    return doc_id, text, "en", "s", len(text)


def test_stages_keep_one_of_repeated_rows(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    near = f"{a} end"
    rows = [row(1, a), row(1, a), row(1, b), row(0, b), row(2, c), row(None, c), row(None, d), row(None, d), row(3, near)]
    one_each = {(1, a): 1, (0, b): 1, (2, c): 1, (None, d): 1}
    assert kept(corpus_pipeline.without_copies, spark, rows) == one_each | {(3, near): 1}
    assert kept(corpus_pipeline.without_near_copies, spark, rows) == one_each


def test_tables_between_steps_are_packed_tightly(spark):
    from tessera.llm.staging import staged

    files = staged(spark.range(3), "packed").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
