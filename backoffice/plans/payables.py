"""What was owed to vendors at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.plans.common import is_settled
from backoffice.sources.tables import Sources

FIRST_MONTH = dt.date(2014, 7, 1)
LAST_MONTH = dt.date(2022, 12, 1)


def payables_by_month_end(transact: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Lines and amount owed per month and charged organisation key, from posting until payment.

    Lines are summed up by their first and last month owed before they are spread over
    the months, so the number of rows spread doesn't grow with the ledger.  Lines
    without a posting date, and paid ones without a payment date, are left out.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    bound = lambda day: F.lit(day).cast("date")
    until: Column = F.when(F.coalesce(is_settled(), F.lit(False)), F.add_months(month("ck_date"), -1)).otherwise(bound(last))
    spells = (transact.select("key_orgn", "trans_amt", F.greatest(month("trans_date"), bound(first)).alias("since"), until.alias("until"), "trans_date")
              .where(F.col("trans_date").isNotNull() & F.col("until").isNotNull())
              .withColumn("until", F.least("until", bound(last))).where(F.col("since") <= F.col("until"))
              .groupBy("key_orgn", "since", "until").agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount")))
    return (spells.select(F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month"), "key_orgn", "lines", "amount")
            .groupBy("month", "key_orgn").agg(F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


def run_payables_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return payables_by_month_end(Sources(spark, source_dir).transact)


PAYABLES_BY_MONTH_END_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month, range + INTERVAL 1 MONTH AS next
           FROM range(TIMESTAMP '2014-07-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH)),
t AS (SELECT rtrim(key_orgn, ' ') AS key_orgn, trans_amt, trans_date, ck_date,
             coalesce(rtrim(check_no, ' ') > '0' AND rtrim(check_no, ' ') NOT IN ('000', 'VOID'), false) AS paid
      FROM transact)
SELECT m.month, t.key_orgn, count(*) AS lines, sum(t.trans_amt) AS amount
FROM m JOIN t ON t.trans_date < m.next AND (NOT t.paid OR t.ck_date >= m.next)
GROUP BY 1, 2
"""
