"""Turns independent tests of a record into one row per test that applies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def findings(records: DataFrame, tests: Mapping[str, Column], name: str) -> DataFrame:
    """``records`` repeated for every test that is true, with the test's name in column ``name``.

    Records that no test applies to are left out; a test that gives NULL does not apply.
    """
    found = F.array_compact(F.array(*[F.when(test, F.lit(label)) for label, test in tests.items()]))
    return records.select("*", F.explode(found).alias(name))
