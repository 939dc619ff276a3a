"""Follows purchase orders from order through posting to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.plans.common import is_settled
from backoffice.session import new_run_id, shared_dir
from backoffice.sources.tables import Sources

STAGES: tuple[str, ...] = ("not_posted", "unpaid", "part_paid", "paid")


def purchase_order_trail(purchase: DataFrame, transact: DataFrame) -> DataFrame:
    """One row per order (number, year and department): its dates and how far it got.

    Columns: ``po_no, yr, location, ordered, first_posted, last_paid, stage``.
    The ledger is reduced to one row per order number and year before it meets
    the orders, so repeated lines and orders change nothing.
    """
    orders = purchase.groupBy("po_no", "yr", "location").agg(F.min("po_date").alias("ordered"))
    settled = F.coalesce(is_settled(), F.lit(False))
    lines = (transact.where(F.col("enc_no").isNotNull() & F.col("yr").isNotNull())
             .groupBy(F.col("enc_no").alias("po_no"), "yr")
             .agg(F.min("trans_date").alias("first_posted"), F.max(F.when(settled, F.col("ck_date"))).alias("last_paid"),
                  F.bool_or(settled).alias("some_paid"), F.bool_and(settled).alias("all_paid")))
    stage = (F.when(F.col("all_paid").isNull(), "not_posted").when(F.col("all_paid"), "paid")
             .when(F.col("some_paid"), "part_paid").otherwise("unpaid"))
    return (orders.join(lines, ["po_no", "yr"], "left")
            .select("po_no", "yr", "location", "ordered", "first_posted", "last_paid", stage.alias("stage")))


def purchase_cycle_by_department(trail: DataFrame) -> DataFrame:
    """Orders per department, fiscal year and stage, and the mean days from order to last payment."""
    days = F.datediff(F.to_date("last_paid"), F.to_date("ordered"))
    return (trail.groupBy(F.col("location").alias("dept_number"), "yr")
            .agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("stage") == s).alias(s) for s in STAGES],
                 F.avg(F.when(F.col("stage") == "paid", days)).alias("mean_days_to_pay")))


def run_purchase_cycle_by_department(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trail of every order to ``out_dir`` (a new shared folder by default) and sum it up."""
    src = Sources(spark, source_dir)
    target = out_dir or shared_dir(spark, "purchase-trails", new_run_id())
    purchase_order_trail(src.purchase, src.transact).write.parquet(target)
    return purchase_cycle_by_department(spark.read.parquet(target))


PURCHASE_CYCLE_BY_DEPARTMENT_SQL = """
WITH o AS (
  SELECT rtrim(po_no, ' ') AS po_no, rtrim(yr, ' ') AS yr, rtrim(location, ' ') AS location,
         min(po_date) AS ordered
  FROM purchase GROUP BY 1, 2, 3),
t AS (
  SELECT rtrim(enc_no, ' ') AS po_no, rtrim(yr, ' ') AS yr, ck_date,
         coalesce(rtrim(check_no, ' ') > '0' AND rtrim(check_no, ' ') NOT IN ('000', 'VOID'), false) AS is_paid
  FROM transact),
trail AS (
  SELECT o.po_no, o.yr, o.location, o.ordered, count(t.po_no) AS n,
         count(*) FILTER (WHERE t.is_paid) AS n_paid, max(t.ck_date) AS last_paid
  FROM o LEFT JOIN t ON t.po_no = o.po_no AND t.yr = o.yr
  GROUP BY o.po_no, o.yr, o.location, o.ordered)
SELECT location AS dept_number, yr, count(*) AS orders, count(*) FILTER (WHERE n = 0) AS not_posted,
       count(*) FILTER (WHERE n > 0 AND n_paid = 0) AS unpaid,
       count(*) FILTER (WHERE n_paid > 0 AND n_paid < n) AS part_paid,
       count(*) FILTER (WHERE n > 0 AND n_paid = n) AS paid,
       avg(date_diff('day', CAST(ordered AS DATE), CAST(last_paid AS DATE)))
         FILTER (WHERE n > 0 AND n_paid = n) AS mean_days_to_pay
FROM trail GROUP BY location, yr
"""
