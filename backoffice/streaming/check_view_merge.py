"""Keeps a stored check view current as ledger batches arrive.

Every batch's paid lines are kept in a folder of the batch.  The check view of a
vendor check depends only on that check's lines (its totals and both of its lists),
so the vendor checks that a batch touches are recomputed from their stored lines and
added to the view's log of changes under the batch number; the newest row of each
key counts.  Lines are only ever added, so no row has to disappear.  A batch that
is applied again writes the same rows to the same folders, and a restart continues
after the last batch in the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.operators.rollups import ListSpec, totals_with_lists
from backoffice.plans.common import CHECK_CUTOFF
from backoffice.plans.purchasing import paid_ledger_lines
from backoffice.sources.changes import newest_rows, read_changes
from backoffice.sources.tables import conform, ddl_schema

VIEW_KEY = ["CheckNum", "CheckDate", "VendorNumber", "VendorName", "FY"]
VIEW_SCHEMA = ddl_schema(
    "CheckNum string, CheckAmt decimal(28,2), CheckDate timestamp_ntz, VendorNumber string, "
    "VendorName string, FY string, InvoiceNum string, PONum string, batch bigint")
LINE_SCHEMA = ddl_schema(
    "vend_no string, ven_name string, check_no string, ck_date timestamp_ntz, yr string, "
    "invoice string, enc_no string, trans_amt decimal(18,2), batch bigint")


def check_view_from_lines(lines: DataFrame) -> DataFrame:
    """The check view over paid lines that already carry vendor names."""
    out = totals_with_lists(
        lines, ["check_no", "ck_date", "vend_no", "ven_name", "yr"], "trans_amt", "CheckAmt",
        ["vend_no", "check_no"],
        {"InvoiceNum": ListSpec("invoice", F.col("enc_no").isNotNull()),
         "PONum": ListSpec("enc_no")})
    return out.select(F.col("check_no").alias("CheckNum"), F.col("CheckAmt").cast("decimal(28,2)"),
                      F.col("ck_date").alias("CheckDate"), F.col("vend_no").alias("VendorNumber"),
                      F.col("ven_name").alias("VendorName"), F.col("yr").alias("FY"),
                      "InvoiceNum", "PONum")


class CheckViewMaintainer:
    """Stored check view under ``root``, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str, vendor: DataFrame, cutoff: dt.datetime = CHECK_CUTOFF):
        self.spark = spark
        self.vendor = vendor
        self.cutoff = cutoff
        self.lines_path = f"{root.rstrip('/')}/lines"
        self.view_path = f"{root.rstrip('/')}/view"

    def last_batch(self) -> int:
        """The newest batch that changed the view, or -1."""
        newest = read_changes(self.spark, self.view_path, VIEW_SCHEMA).agg(F.max("batch")).first()[0]
        return -1 if newest is None else newest

    def apply(self, batch_id: int, ledger_rows: DataFrame) -> None:
        """Merge one batch of raw ledger rows; batches are applied in the order of their numbers."""
        paid = paid_ledger_lines(conform(ledger_rows), self.vendor, self.cutoff)
        paid.write.mode("overwrite").parquet(f"{self.lines_path}/batch={batch_id}")
        stored = read_changes(self.spark, self.lines_path, LINE_SCHEMA)
        touched = stored.where(F.col("batch") == batch_id).select("vend_no", "check_no").distinct()
        lines = stored.where(F.col("batch") <= batch_id).join(touched, ["vend_no", "check_no"], "left_semi")
        check_view_from_lines(lines).write.mode("overwrite").parquet(f"{self.view_path}/batch={batch_id}")

    def apply_all(self, batches: Iterable[tuple[int, DataFrame]]) -> None:
        for batch_id, rows in batches:
            self.apply(batch_id, rows)

    def read(self) -> DataFrame:
        return newest_rows(self.spark, self.view_path, VIEW_SCHEMA, VIEW_KEY, [F.desc("batch")]).drop("batch")
