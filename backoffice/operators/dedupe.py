"""Latest-record selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column],
                   rank_name: str = "rn", keep_rank: bool = True) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``.

    ``order`` must end in a tie-break that makes the choice deterministic.
    Spark plans the ``rn = 1`` filter as a window group limit on both sides
    of the exchange, so only one candidate per key and partition is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_name, F.row_number().over(w).cast("bigint")).where(F.col(rank_name) == 1)
    return out if keep_rank else out.drop(rank_name)
