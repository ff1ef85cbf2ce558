"""Word counts over text lines.

Counting is a ``groupBy(word)``: Spark pre-aggregates inside every task before the
shuffle, so a word that makes up a third of the corpus crosses the network as one
partial count per task, never as one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import INITIAL_LETTERS, SEPARATORS, initial_shard, tokens


def words(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token of every line (``word``), plus the ``keep`` columns.

    Splitting leaves empty strings next to leading and trailing separators; they are
    dropped by a plain filter after the explode, which stays in generated code.
    """
    return (lines.select(*(keep or []), F.explode(F.split(F.col(col), SEPARATORS)).alias("word"))
            .where(F.col("word") != ""))


def count_words(words_df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(by..., word, count)``: case-sensitive occurrences of each token."""
    return (words_df.groupBy(*(by or []), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` over all lines."""
    return count_words(words(lines, col))


def with_initials(words_df: DataFrame, letters: str = INITIAL_LETTERS) -> DataFrame:
    """Tokens whose first character, lower-cased on its own, is one of ``letters``; adds
    ``shard``, the letter's position. A character beyond U+FFFF is one character here,
    so it never passes as a letter."""
    return (words_df.withColumn("shard", initial_shard("word", letters))
            .where(F.col("shard").isNotNull()))


def word_count_by_initial(lines: DataFrame, letters: str = INITIAL_LETTERS,
                          col: str = "value") -> DataFrame:
    """``(shard, word, count)`` for tokens starting with one of ``letters``. The filter
    runs before the shuffle, so only kept tokens are counted."""
    kept = with_initials(words(lines, col), letters)
    return (kept.groupBy("shard", "word").agg(F.count(F.lit(1)).alias("count"))
            .select("shard", "word", "count"))


def shard_totals(by_initial: DataFrame) -> DataFrame:
    """Distinct words and tokens per shard of ``word_count_by_initial``."""
    return (by_initial.groupBy("shard")
            .agg(F.count(F.lit(1)).alias("n_words"), F.sum("count").cast("bigint").alias("n_tokens")))


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word's UTF-8 bytes.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition; the rank is then numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def case_folded_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` with every token lower-cased character by character: a capital
    sigma becomes ``σ`` at the end of a word too."""
    w = words(lines, col).select(F.lower(F.translate("word", "Σ", "σ")).alias("word"))
    return count_words(w)


def token_summary(lines: DataFrame, col: str = "value", file_col: str = "file_name") -> DataFrame:
    """One row: lines, blank lines, tokens, distinct tokens and distinct files.

    Line totals come from one pass over the lines; the distinct-token count from the
    word aggregate. The two one-row results are joined on a constant key.
    """
    n_tok = F.size(tokens(col))
    per_line = lines.select(n_tok.alias("n_tok"), file_col)
    line_stats = per_line.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("n_tok") == 0, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_blank"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.countDistinct(file_col).alias("n_files"),
    ).withColumn("_one", F.lit(1))
    word_stats = (word_count(lines, col).agg(F.count(F.lit(1)).alias("n_words"))
                  .withColumn("_one", F.lit(1)))
    return (line_stats.join(F.broadcast(word_stats), "_one")
            .select("n_lines", "n_blank", "n_tokens", "n_words", "n_files"))


def distinct_words_estimate(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct tokens.

    Each task builds a fixed-size sketch and the sketches are merged, so no word is
    shuffled; the merge is order-independent.
    """
    return (words(lines, col)
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_estimate")))


def frequent_words(lines: DataFrame, share: float = 0.001, col: str = "value") -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    The counts come from the map-side-combined word aggregate, so they carry no error;
    the token total is summed from those counts (the shuffle is shared, the text is
    scanned once) and joined back as a one-row table on a constant key.
    """
    counts = count_words(words(lines, col))
    total = counts.agg(F.sum("count").alias("n_total")).withColumn("_one", F.lit(1))
    counts = counts.withColumn("_one", F.lit(1))
    return (counts.join(F.broadcast(total), "_one")
            .where(F.col("count") >= F.lit(share) * F.col("n_total"))
            .select("word", F.col("count").alias("count_estimate")))


def distinctive_words(lines: DataFrame, k: int = 10, col: str = "value", file_col: str = "file_name") -> DataFrame:
    """``(file, rank, word, count, score)``: the ``k`` words that set each file apart.

    The score is the word's count in the file times ln(files / files that hold the word); words
    of every file are left out. Each task first keeps its own best ``k`` words of a file, so a
    file's vocabulary is never sorted as a whole.
    """
    counts = count_words(words(lines, col, [file_col]), [file_col])
    n_files = counts.agg(F.count_distinct(file_col)).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("n_holding"))
    scored = (counts.join(spread, "word").where(F.col("n_holding") < n_files)
              .withColumn("score", F.round(F.col("count") * F.log(n_files / F.col("n_holding")), 6)))
    rank = F.row_number().over(Window.partitionBy(file_col).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(file_col, "rank", "word", "count", "score")
