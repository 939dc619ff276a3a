"""How the time taken to pay vendors compares with the terms agreed with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.operators.as_of import as_of_join
from backoffice.plans.common import is_settled
from backoffice.plans.purchasing import paid_scan
from backoffice.sources.tables import Sources


def terms_by_date(vendor_terms: DataFrame) -> DataFrame:
    """One row per vendor and start date; the most generous terms win when several start on one day."""
    return (vendor_terms.where(F.col("eff_date").isNotNull() & F.col("net_days").isNotNull())
            .groupBy("vend_no", "eff_date").agg(F.max("net_days").alias("net_days")))


def vendor_payment_terms(transact: DataFrame, vendor_terms: DataFrame) -> DataFrame:
    """Per vendor, the paid ledger lines that were late under the terms in force when they were posted.

    Days over the terms are calendar days from posting to payment minus the
    days allowed; lines posted before the vendor's first terms have none and
    are counted apart.  Repeated ledger lines count repeatedly.
    """
    paid = transact.where(is_settled() & F.col("ck_date").isNotNull() & F.col("trans_date").isNotNull())
    lines = as_of_join(paid.select("vend_no", "trans_date", "ck_date", "trans_amt"),
                       terms_by_date(vendor_terms), ["vend_no"], "trans_date", "eff_date")
    days_over = F.datediff(F.to_date("ck_date"), F.to_date("trans_date")) - F.col("net_days")
    return (lines.select("vend_no", "trans_amt", days_over.alias("over"))
            .groupBy("vend_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("over").isNull()).alias("lines_without_terms"),
                 F.count_if(F.col("over") > 0).alias("late_lines"),
                 F.sum(F.when(F.col("over") > 0, F.col("trans_amt"))).cast("decimal(28,2)").alias("late_amount"),
                 F.avg("over").alias("mean_days_over")))


def run_vendor_payment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return vendor_payment_terms(paid_scan(src), src.vendor_terms)


VENDOR_PAYMENT_TERMS_SQL = """
WITH paid AS (
  SELECT row_number() OVER () AS id, rtrim(vend_no, ' ') AS vend_no, trans_date, ck_date, trans_amt
  FROM transact
  WHERE rtrim(check_no, ' ') > '0' AND rtrim(check_no, ' ') NOT IN ('000', 'VOID')
    AND ck_date IS NOT NULL AND trans_date IS NOT NULL),
terms AS (SELECT rtrim(vend_no, ' ') AS vend_no, eff_date, net_days FROM vendor_terms
          WHERE eff_date IS NOT NULL AND net_days IS NOT NULL),
matched AS (
  SELECT p.id, arg_max(t.net_days, (t.eff_date, t.net_days)) AS net_days
  FROM paid p JOIN terms t ON t.vend_no = p.vend_no AND t.eff_date <= p.trans_date
  GROUP BY p.id),
measured AS (
  SELECT p.vend_no, p.trans_amt,
         date_diff('day', CAST(p.trans_date AS DATE), CAST(p.ck_date AS DATE)) - m.net_days AS days_over
  FROM paid p LEFT JOIN matched m ON m.id = p.id)
SELECT vend_no, count(*) AS lines, count(*) FILTER (WHERE days_over IS NULL) AS lines_without_terms,
       count(*) FILTER (WHERE days_over > 0) AS late_lines,
       CAST(sum(trans_amt) FILTER (WHERE days_over > 0) AS DECIMAL(28,2)) AS late_amount,
       avg(days_over) AS mean_days_over
FROM measured GROUP BY vend_no
"""
