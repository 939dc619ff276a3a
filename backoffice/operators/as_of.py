"""Joins every row with the record that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, records: DataFrame, keys: Sequence[str], time: str,
               start: str) -> DataFrame:
    """All ``rows``, each with the columns of the latest record of its keys not after ``time``.

    ``records`` has one row per keys and ``start``; a record holds from its
    start until the next one of the same keys.  The columns stay NULL when no
    record had started, or when a key or ``time`` is NULL.

    Each record gets its end first, so a row meets its record in an ordinary
    equi-join with a range test: there is no window over ``rows``, and adaptive
    execution can split a key that holds most of them.
    """
    following = F.lead(start).over(Window.partitionBy(*keys).orderBy(start))
    spans = records.where(F.col(start).isNotNull()).withColumn("__until", following)
    spans = spans.withColumnsRenamed({k: f"__{k}" for k in keys})
    in_force = (F.col(time) >= F.col(start)) & (F.col("__until").isNull() | (F.col(time) < F.col("__until")))
    for k in keys:
        in_force = in_force & (F.col(k) == F.col(f"__{k}"))
    return rows.join(spans, in_force, "left").drop("__until", *[f"__{k}" for k in keys])
