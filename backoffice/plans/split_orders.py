"""Purchase orders that look split to stay below the approval limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.sources.tables import Sources

APPROVAL_LIMIT = 10000
WINDOW_DAYS = 7


def split_purchase_orders(purchase: DataFrame, transact: DataFrame, limit: int = APPROVAL_LIMIT, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Orders below ``limit`` that reach it together with the department's orders from the same vendor of the last days.

    An order's amount is what the ledger posted for it.  Orders without vendor,
    department or date, or with nothing posted, are left out.  Orders are summed up by
    day before the moving total, so that a large vendor's window holds days, not orders.
    """
    orders = purchase.groupBy("po_no", "yr", "vend_no", F.col("location").alias("dept_number")).agg(F.min("po_date").alias("po_date"))
    posted = transact.groupBy(F.col("enc_no").alias("po_no"), "yr").agg(F.sum("trans_amt").cast("decimal(28,2)").alias("amount"))
    small = (orders.dropna(subset=["vend_no", "dept_number", "po_date"]).join(posted, ["po_no", "yr"])
             .where((F.col("amount") > 0) & (F.col("amount") < limit)).withColumn("day", F.unix_date(F.to_date("po_date"))))
    recent = Window.partitionBy("vend_no", "dept_number").orderBy("day").rangeBetween(-window_days, 0)
    reached = (small.groupBy("vend_no", "dept_number", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
               .select("vend_no", "dept_number", "day", F.sum("n").over(recent).alias("orders"),
                       F.sum("total").over(recent).cast("decimal(38,2)").alias("window_amount"))
               .where(F.col("window_amount") >= limit))
    return (small.join(reached, ["vend_no", "dept_number", "day"])
            .select("po_no", "yr", "vend_no", "dept_number", "po_date", "amount", "orders", "window_amount"))


def run_split_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return split_purchase_orders(src.purchase, src.transact)


SPLIT_PURCHASE_ORDERS_SQL = """
WITH o AS (
  SELECT rtrim(po_no, ' ') AS po_no, rtrim(yr, ' ') AS yr, rtrim(vend_no, ' ') AS vend_no,
         rtrim(location, ' ') AS dept_number, min(po_date) AS po_date
  FROM purchase GROUP BY 1, 2, 3, 4),
small AS (
  SELECT * FROM (
    SELECT o.*, (SELECT sum(trans_amt) FROM transact t
                 WHERE rtrim(t.enc_no, ' ') = o.po_no AND rtrim(t.yr, ' ') = o.yr) AS amount FROM o)
  WHERE amount > 0 AND amount < 10000 AND vend_no IS NOT NULL AND dept_number IS NOT NULL AND po_date IS NOT NULL)
SELECT a.po_no, a.yr, a.vend_no, a.dept_number, a.po_date, a.amount, count(*) AS orders, sum(b.amount) AS window_amount
FROM small a JOIN small b ON b.vend_no = a.vend_no AND b.dept_number = a.dept_number
  AND date_diff('day', CAST(b.po_date AS DATE), CAST(a.po_date AS DATE)) BETWEEN 0 AND 7
GROUP BY ALL HAVING sum(b.amount) >= 10000
"""
