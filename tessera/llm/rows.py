"""Documents as rows of (row, key, text), so that any other column passes through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes


def packed(docs: DataFrame, text: str) -> DataFrame:
    """``row`` holds every column but the text, ``key`` tells unequal rows apart (equal
    rows share it), ``text`` is the text in UTF-8, empty for null."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(0).alias("none")]
    return docs.select(
        F.struct(*others).alias("row"),
        F.struct(F.xxhash64(F.struct(*others), F.col(text)).alias("a"),
                 F.hash(F.col(text), F.struct(*others)).alias("b")).alias("key"),
        text_bytes(text).alias("text"))


def unpacked(out: DataFrame, like: DataFrame, text: str, new: list[str]) -> DataFrame:
    """The columns of ``like`` in their order, then ``new``; these replace columns of the
    same name."""
    kept = [F.col("text").cast("string").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
            for c in like.columns if c not in new]
    return out.select(*kept, *new)
