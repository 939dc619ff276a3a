"""Keyed tables kept as a log of changed rows.

Every batch adds the rows it changed in an ordinary Spark write; nothing written
before is touched.  Readers take the newest row of each key, so a batch that is
written again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from backoffice.operators.dedupe import latest_per_key


def read_changes(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All logged rows; none if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # any other failure must not look like an empty table
            raise
        return spark.createDataFrame([], schema)


def newest_rows(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                newest_first: Sequence[Column]) -> DataFrame:
    """The current content of the table: one row per key, NULL being a value."""
    return latest_per_key(read_changes(spark, root, schema), keys, newest_first, keep_rank=False)
