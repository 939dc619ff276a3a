"""Stores: the year-partitioned ledger and named reporting tables.

The ledger store is partitioned by fiscal year so that year-filtered readers
touch only their folders.  Rewrites use dynamic partition overwrite, so
rewriting one year replaces that year's folder and leaves the others alone.

Reporting tables are written to a fresh folder per run and only then pointed
to by name, so a reader sees either the previous or the new content of each
table, never a half-written one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backoffice.sources.tables import schema_of

# Partition column of the ledger store; the row's own yr column is kept as data.
YEAR_PARTITION = "fiscal_year"
# Partition value used for an empty year, which would otherwise share NULL's folder.
EMPTY_YEAR = "__empty__"


def _year_partition(yr: str = "yr"):
    c = F.col(yr)
    return F.when(c == "", F.lit(EMPTY_YEAR)).otherwise(c)


def write_ledger_store(ledger: DataFrame, path: str, years: Iterable[str | None] | None = None) -> None:
    """Write ledger rows into ``path`` partitioned by fiscal year.

    Without ``years`` the whole store is replaced.  With them only those years are
    rewritten (``None`` in the list means the NULL-year partition), also to nothing
    if the ledger has no row of them; other partitions stay as they are.
    """
    rows, mode = ledger.withColumn(YEAR_PARTITION, _year_partition()), "static"
    wanted = None if years is None else {EMPTY_YEAR if y == "" else y for y in years}
    if wanted is not None:
        part, mode = F.col(YEAR_PARTITION), "dynamic"
        rows = rows.where(part.isin(list(wanted - {None})) | (part.isNull() if None in wanted else F.lit(False)))
        found = {r[0] for r in rows.select(YEAR_PARTITION).distinct().collect()}
        for year in wanted - found:
            folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
            rows.drop(YEAR_PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{YEAR_PARTITION}={folder}")
    (rows.hint("rebalance", F.col(YEAR_PARTITION))
     .write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(YEAR_PARTITION).parquet(path))


def _store_schema() -> T.StructType:
    """Ledger columns plus the text partition column (never inferred, so '05' stays '05')."""
    return T.StructType(schema_of("transact").fields + [T.StructField(YEAR_PARTITION, T.StringType())])


def read_ledger_store(spark: SparkSession, path: str,
                      years: Iterable[str] | None = None) -> DataFrame:
    """Read the store back, optionally only some years (pruned to their folders)."""
    df = spark.read.schema(_store_schema()).parquet(path)
    if years is not None:
        wanted = [EMPTY_YEAR if y == "" else y for y in years]
        df = df.where(F.col(YEAR_PARTITION).isin(wanted))
    return df.drop(YEAR_PARTITION)


def store_partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per partition of the store, keyed by the year value (NULL for the NULL partition)."""
    df = spark.read.schema(_store_schema()).parquet(path)
    part = F.col(YEAR_PARTITION)
    yr = F.when(part == EMPTY_YEAR, F.lit("")).otherwise(part)
    return df.groupBy(yr.alias("yr")).agg(F.count(F.lit(1)).alias("rows"))


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   run_id: str) -> dict[str, str]:
    """Write every table to ``<root>/<name>/<run_id>``, then point each name at its new folder.

    All writes finish before any name moves, so a failed run changes no table.
    Names are catalog tables, queryable with ``spark.table(name)`` or SQL.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}/{run_id}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    for name, path in paths.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE `{name}`")
        else:
            spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
    return paths


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a product under a name for SQL users (a session view, computed on read)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
