"""Source-level audits and the entry load of the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backoffice.sources.tables import (
    SCHEMAS, TABLES, SchemaMismatch, Sources, conform, read_raw, schema_of,
)
from backoffice.session import new_run_id, shared_dir


def padding_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and leading/trailing spaces of every text column, in one pass over the table."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in text_cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(F.col(c).endswith(" ")).alias(f"{c}__trailing"),
                 F.count_if(F.col(c).startswith(" ")).alias(f"{c}__leading")]
    stats = df.agg(*aggs)
    per_column = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                           F.col(f"{c}__trailing").alias("trailing"),
                           F.col(f"{c}__leading").alias("leading")) for c in text_cols]
    return (stats.select("rows", F.explode(F.array(*per_column)).alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.column_name", "rows",
                    F.col("s.nulls").cast("bigint").alias("nulls"),
                    F.col("s.trailing").cast("bigint").alias("trailing"),
                    F.col("s.leading").cast("bigint").alias("leading")))


def padded_value_audit(src: Sources, tables=TABLES) -> DataFrame:
    """Blank padding of every text column of the source tables, as stored."""
    return reduce(DataFrame.unionByName, [padding_profile(src.raw(t), t) for t in tables])


def run_padded_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return padded_value_audit(Sources(spark, source_dir))


def _padding_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} LIKE '% ') AS trailing, "
            f"count(*) FILTER (WHERE {c} LIKE ' %') AS leading FROM {table}")
    return "\nUNION ALL\n".join(parts)


PADDED_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    _padding_sql(t, [f.split()[0] for f in SCHEMAS[t].split(", ") if f.split()[1] == "string"])
    for t in TABLES)


# --------------------------------------------------------------------------- entry load
def quarantine_rule(df: DataFrame):
    """A row is unusable when its first column is NULL, or empty text after trimming."""
    first = df.schema.fields[0]
    c = F.col(first.name)
    if isinstance(first.dataType, T.StringType):
        return c.isNull() | (F.rtrim(c) == "")
    return c.isNull()


def load_and_validate(spark: SparkSession, source_dir: str, out_dir: str,
                      tables=TABLES) -> DataFrame:
    """Load each table under its fixed schema, conform it and split off unusable rows.

    The conformed rows (``<out>/conformed/<table>/quarantined=false``) and the
    quarantined ones are written one after the other: a single write partitioned by
    the flag would sort every task's rows in memory.  The quarantined rows
    are then copied, with their table name, to ``<out>/quarantine``.  A table
    whose file lacks a fixed column or has changed a type is not loaded; the
    problem is written to ``<out>/schema_errors`` and the job raises
    :class:`SchemaMismatch` after the other tables are done.
    """
    counts = []
    errors = []
    for name in tables:
        try:
            raw = read_raw(spark, source_dir, name)
        except SchemaMismatch as exc:
            errors.append((name, str(exc)))
            continue
        target = f"{out_dir}/conformed/{name}"
        for flag, rows in (("false", raw.where(~quarantine_rule(raw))), ("true", raw.where(quarantine_rule(raw)))):
            conform(rows).write.mode("overwrite").parquet(f"{target}/quarantined={flag}")
        written = spark.read.schema(
            T.StructType(schema_of(name).fields + [T.StructField("quarantined", T.BooleanType())])
        ).parquet(target)
        bad = written.where(F.col("quarantined"))
        (bad.drop("quarantined").select(F.to_json(F.struct(*schema_of(name).fieldNames())).alias("row"))
         .withColumn("table_name", F.lit(name))
         .write.mode("overwrite").partitionBy("table_name").parquet(f"{out_dir}/quarantine/{name}"))
        tally = written.groupBy("quarantined").count().collect()
        by_flag = {r["quarantined"]: r["count"] for r in tally}
        kept, dropped = by_flag.get(False, 0), by_flag.get(True, 0)
        counts.append((name, kept + dropped, kept, dropped))
    if errors:
        spark.createDataFrame(errors, "table_name string, problem string") \
            .write.mode("overwrite").parquet(f"{out_dir}/schema_errors")
        raise SchemaMismatch("; ".join(e for _, e in errors))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint")


def conformed_sources(spark: SparkSession, out_dir: str, tables=TABLES) -> Sources:
    """Sources that read the kept rows written by :func:`load_and_validate` under ``out_dir``."""
    return Sources(spark, out_dir, {
        t: {"format": "parquet", "path": f"{out_dir}/conformed/{t}/quarantined=false"} for t in tables})


def run_source_load_validate(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    target = out_dir or shared_dir(spark, "loads", new_run_id())
    return load_and_validate(spark, source_dir, target)


def _load_sql(table: str) -> str:
    first, kind = SCHEMAS[table].split(", ")[0].split()
    bad = f"{first} IS NULL" + (f" OR rtrim({first}, ' ') = ''" if kind == "string" else "")
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
            f"count(*) FILTER (WHERE NOT ({bad})) AS rows_kept, "
            f"count(*) FILTER (WHERE {bad}) AS rows_quarantined FROM {table}")


SOURCE_LOAD_VALIDATE_SQL = "\nUNION ALL\n".join(_load_sql(t) for t in TABLES)
