"""Quality rules whose limits follow the data instead of being fixed.

Each document gets a few measures of its whole text. For every language and source, KLL
sketches hold the distribution of the measures that differ between kinds of text. Sketches
are merged into those of the language and of the whole corpus, towards which the quantiles of
small groups are drawn. A document fails when a measure lies far outside the middle half of
its group, by more than the length of its text explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import packed, unpacked
from tessera.llm.staging import staged
from tessera.llm.words import words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A document needs so many words, and fails if more than so many percent of its words
#: are in repeated windows of WINDOW words.
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 20, 30, 8
#: Limits lie this many interquartile ranges outside the middle half (of logarithms).
REACH = 2.0
#: A group's quantiles count by its number of documents, those of the next larger group as so many.
PRIOR_DOCUMENTS = 20
#: Counts are given a leeway of so many standard errors, as short texts vary by chance.
STANDARD_ERRORS = 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WHITE = b" \t\n\v\f\r"


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def _in_repeated_windows(windows: np.ndarray) -> int:
    order = np.sort(windows)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    first = np.flatnonzero(np.isin(windows, again))
    return int(np.minimum(np.diff(first), WINDOW).sum()) + WINDOW


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for w in words(batch.column("text")):
            inside = np.zeros(len(w.data) + 1, np.int64)
            inside[w.starts] += 1
            np.subtract.at(inside, w.ends, 1)
            chars = (np.cumsum(inside)[:-1] > 0) & ((w.data & 0xC0) != 0x80)
            chars, symbols = (np.concatenate([[0], np.cumsum(x)])[w.bounds] for x in (chars, _SYMBOL[w.data]))
            windows, before = w.windows(WINDOW)
            for k, (_, a, b) in enumerate(w.texts()):
                text = w.data[w.bounds[k]:w.bounds[k + 1]].tobytes()
                out.append((b - a, int(chars[k + 1] - chars[k]), int(symbols[k + 1] - symbols[k]),
                            _repeated_lines(text), _in_repeated_windows(windows[before[k]:before[k + 1]])))
        columns = zip(*out) if out else [[]] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), *(pa.array(c, pa.int64()) for c in columns)],
            ["row", "text", *MEASURES])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text (all 0 for null, which comes back empty).

    ``word_chars``: code points in words. ``n_symbols``: characters ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words
    in windows of eight words that occur more than once in the text.
    """
    rows = packed(docs, text).select("row", "text")
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_measured, f"row {kind}, text binary, " + ", ".join(f"{m} bigint" for m in MEASURES))
    return unpacked(out, docs, text, MEASURES)


def _shares() -> dict[str, tuple[Column, Column, Column]]:
    """For each measure its logarithm, and the least and greatest value that the text may stand for."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def share(count: str, of: Column) -> tuple[Column, Column, Column]:
        least = F.col(count) - STANDARD_ERRORS * F.sqrt(F.col(count) + 1)
        # Only a large share is a fault.
        return F.ln((F.col(count) + 1) / of), F.when(least > 0, F.ln(least / of)), F.lit(None).cast("double")

    length, leeway = F.ln(chars / words), STANDARD_ERRORS / F.sqrt(words)
    return {"symbols": share("n_symbols", chars), "repeated_lines": share("n_dup_lines", words),
            "word_length": (length, length - leeway, length + leeway)}


def limits(measured: DataFrame) -> DataFrame:
    """``(lang, source, symbols, repeated_lines, word_length)``: the lowest and highest usual
    logarithm of each measure, for every group of the table ``(lang, source, MEASURES)``.

    Documents with equal measures, such as copies, count once in their group.
    """
    shares = {name: usual for name, (usual, _, _) in _shares().items()}
    fine = measured.distinct().groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(share).alias(name) for name, share in shares.items()))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in shares)]

    def quartiles(wider: str | None = None) -> list[Column]:
        out = []
        for name in shares:
            own = [F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75)]
            if wider:
                drawn = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
                own = [drawn * x + (1 - drawn) * F.col(f"{wider}.{name}")[i] for i, x in enumerate(own)]
            out.append(F.array(*own).alias(name))
        return out

    corpus = fine.agg(*merged).select(F.struct(*quartiles()).alias("corpus"))
    languages = fine.groupBy("lang").agg(*merged).join(F.broadcast(corpus))
    languages = languages.select("lang", F.struct(*quartiles("corpus")).alias("language"))
    groups = fine.join(languages, "lang")
    groups = groups.select("lang", "source", *quartiles("language"))
    reach = {name: REACH * (F.col(name)[1] - F.col(name)[0]) for name in shares}
    return groups.select("lang", "source", *(
        F.struct((F.col(name)[0] - reach[name]).alias("low"), (F.col(name)[1] + reach[name]).alias("high")).alias(name)
        for name in shares))


def judge_measured(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """What ``measure`` returns, with or without its texts, with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows; such
    documents neither stay nor shape the limits. Null languages and sources are groups like
    any other. Sketches are approximate: a document right at a limit may pass in one run and
    fail in the next.
    """
    measured = staged(measured, "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    others = [F.col(f"`{c}`") for c in measured.columns if c not in (*MEASURES, "base_failed", "kept")]
    group = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit(""))
    rows = measured.select(F.struct(*others).alias("row"), group(lang).alias("lang"), group(source).alias("source"),
                           *MEASURES, failed.alias("base_failed"))
    usual = limits(rows.where(~F.col("base_failed")).select("lang", "source", *MEASURES))
    kept = ~F.col("base_failed")
    for name, (_, least, greatest) in _shares().items():
        for outside in (least > F.col(f"{name}.high"), greatest < F.col(f"{name}.low")):
            kept = kept & ~F.coalesce(outside, F.lit(False))
    return rows.join(usual, ["lang", "source"], "left").select("row.*", *MEASURES, "base_failed", kept.alias("kept"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``; see ``judge_measured``.

    Other columns of the same names are replaced.
    """
    return judge_measured(measure(docs, text), lang, source)
