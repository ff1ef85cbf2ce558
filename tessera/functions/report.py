"""Text rendering of monthly delay series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_series(month: str = "month", value: str = "avg_delay") -> Column:
    """Aggregate: the (month, value) pairs of a group, ascending by month.

    Groups are one airline (and year), so a series holds at most twelve entries.
    """
    return F.array_sort(F.collect_list(F.struct(F.col(month).alias("month"),
                                                F.col(value).alias("avg_delay"))))


def report_line(airline_id: Column | str, series: Column | str) -> Column:
    """``'<id>,<TAB>(1, 11), (2, 0)'``: the id, a comma and a tab, then the pairs."""
    aid = F.col(airline_id) if isinstance(airline_id, str) else airline_id
    ser = F.col(series) if isinstance(series, str) else series
    items = F.transform(ser, lambda e: F.format_string("(%d, %d)", e["month"], e["avg_delay"]))
    return F.concat(aid.cast("string"), F.lit(",\t"), F.array_join(items, ", "))
