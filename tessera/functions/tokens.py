"""Tokenising text lines and classifying tokens by their first character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed (the characters
# java.util.StringTokenizer splits on by default). Vertical tab, no-break space and every
# other character stay inside tokens.
SEPARATORS = r"[ \t\n\r\f]+"

# Letters of the initial-letter word count, in shard order: m -> 0, n -> 1, ... q -> 4.
INITIAL_LETTERS = "mnopq"


def tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``, case, punctuation and code points kept.

    Splitting leaves an empty string before a leading or after a trailing separator;
    those are dropped, so blank lines give an empty array.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(col, SEPARATORS), lambda t: t != F.lit(""))


def initial(word: Column | str) -> Column:
    """The first character (code point) of ``word``, lower-cased on its own."""
    col = F.col(word) if isinstance(word, str) else word
    return F.lower(F.substring(col, 1, 1))


def initial_shard(word: Column | str, letters: str = INITIAL_LETTERS) -> Column:
    """0-based position of the word's lower-cased initial in ``letters``, else null."""
    first = initial(word)
    return F.when(first.isin(*letters), (F.instr(F.lit(letters), first) - 1).cast("int"))
