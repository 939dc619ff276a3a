"""Check totals kept current while ledger lines or pay lines arrive as a stream.

The stream is read under the fixed source schema and conformed like a batch
read.  A stateful aggregation without a watermark keeps every group, so a
line counts no matter how late it arrives.  Each micro-batch adds the totals it
changed (update mode) to the output folder, with the number of lines they cover.

That number only grows, so the total with the most lines is the newest.  A
micro-batch replayed after a failure adds the same totals again, and a stream that
starts over with a new checkpoint, while the landed files are still there, adds
totals that count once they have caught up; neither changes the result.  Large
state belongs in RocksDB, which the jobs select unless the session already chose a
state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backoffice.functions.dates import ntz
from backoffice.plans.common import CHECK_CUTOFF, REGULAR_PAY, is_paid
from backoffice.sources.changes import newest_rows
from backoffice.sources.tables import conform, ddl_schema, schema_of

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CHECK_TOTAL_KEY = ["CheckNum", "CheckDate", "VendorNumber", "VendorName", "FY"]
CHECK_TOTAL_SCHEMA = ddl_schema(
    "CheckNum string, CheckAmt decimal(28,2), CheckDate timestamp_ntz, VendorNumber string, "
    "VendorName string, FY string, lines bigint")
PAY_TOTAL_KEY = ["empl_no", "check_no"]
PAY_TOTAL_SCHEMA = ddl_schema(
    "empl_no bigint, check_no string, amount decimal(28,2), lines bigint")


def _prefer_rocksdb(spark: SparkSession) -> None:
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def read_table_stream(spark: SparkSession, landing_dir: str, table: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``landing_dir`` (or its subfolders) as rows of a source table.

    Subfolders are walked as plain folders: their names are not read as partition values.
    """
    reader = spark.readStream.schema(schema_of(table)).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(landing_dir))


def _log_changes(totals: DataFrame, out_dir: str, checkpoint_dir: str, every: str | None) -> StreamingQuery | None:
    """Run the stream: with ``every`` (such as ``"1 minute"``) it keeps running on that interval
    and the caller manages the returned query; without it, it processes what has landed and stops."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out_dir)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def stream_ledger_check_totals(spark: SparkSession, landing_dir: str, vendor: DataFrame,
                               checkpoint_dir: str, out_dir: str,
                               cutoff: dt.datetime = CHECK_CUTOFF,
                               files_per_trigger: int | None = None,
                               every: str | None = None) -> StreamingQuery | None:
    """Process every ledger file that has landed, then stop; call again for later files.

    With ``every`` the stream keeps running on that interval instead and its query
    is returned.  Paid lines after the cutoff are joined to the static vendor table and
    summed per check, date, vendor number and name, and fiscal year.
    """
    _prefer_rocksdb(spark)
    lines = read_table_stream(spark, landing_dir, "transact", files_per_trigger)
    paid = (lines.where(is_paid() & (F.col("ck_date") > ntz(cutoff)))
            .join(vendor.select("vend_no", "ven_name"), "vend_no"))
    totals = (paid.groupBy("check_no", "ck_date", "vend_no", "ven_name", "yr")
              .agg(F.sum("trans_amt").cast("decimal(28,2)").alias("CheckAmt"), F.count(F.lit(1)).alias("lines"))
              .select(F.col("check_no").alias("CheckNum"), "CheckAmt",
                      F.col("ck_date").alias("CheckDate"), F.col("vend_no").alias("VendorNumber"),
                      F.col("ven_name").alias("VendorName"), F.col("yr").alias("FY"), "lines"))
    return _log_changes(totals, out_dir, checkpoint_dir, every)


def read_ledger_check_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals written by :func:`stream_ledger_check_totals`."""
    return newest_rows(spark, out_dir, CHECK_TOTAL_SCHEMA, CHECK_TOTAL_KEY, [F.desc("lines")]).drop("lines")


def stream_pay_check_totals(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                            out_dir: str, code: str = REGULAR_PAY,
                            files_per_trigger: int | None = None,
                            every: str | None = None) -> StreamingQuery | None:
    """Running totals of one pay code per (employee, check) over pay lines as they land.

    Runs like :func:`stream_ledger_check_totals`, including ``every``."""
    _prefer_rocksdb(spark)
    lines = read_table_stream(spark, landing_dir, "checkhi2", files_per_trigger)
    totals = (lines.where(F.col("code") == F.lit(code))
              .groupBy("empl_no", "check_no")
              .agg(F.sum("amt").cast("decimal(28,2)").alias("amount"),
                   F.count(F.lit(1)).alias("lines")))
    return _log_changes(totals, out_dir, checkpoint_dir, every)


def read_pay_check_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals written by :func:`stream_pay_check_totals`."""
    return newest_rows(spark, out_dir, PAY_TOTAL_SCHEMA, PAY_TOTAL_KEY, [F.desc("lines")])
