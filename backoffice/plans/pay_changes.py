"""Pay days on which an employee's pay differs sharply from the pay day before."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.plans.common import REGULAR_PAY
from backoffice.sources.tables import Sources


def pay_change_exceptions(headers: DataFrame, lines: DataFrame, code: str = REGULAR_PAY, max_change: str = "0.5") -> DataFrame:
    """Pay days whose pay for ``code`` moved by more than ``max_change`` times the previous pay, up or down.

    Pay lines are summed per check before they meet the headers, so repeated headers
    change nothing.  Days without any amount are no pay days; a previous pay of 0 has
    no exception.
    """
    checks = headers.groupBy("empl_no", "check_no").agg(F.to_date(F.min("iss_date")).alias("pay_day"))
    paid = lines.where(F.col("code") == code).groupBy("empl_no", "check_no").agg(F.sum("amt").alias("amt"))
    days = (paid.join(checks, ["empl_no", "check_no"]).where(F.col("pay_day").isNotNull())
            .groupBy("empl_no", "pay_day").agg(F.sum("amt").cast("decimal(28,2)").alias("pay")).where(F.col("pay").isNotNull()))
    before = Window.partitionBy("empl_no").orderBy("pay_day")
    change = F.abs(F.col("pay") - F.col("previous_pay"))
    return (days.select("empl_no", "pay_day", "pay", F.lag("pay_day").over(before).alias("previous_day"), F.lag("pay").over(before).alias("previous_pay"))
            .where((F.col("previous_pay") != 0) & (change > F.abs("previous_pay") * F.lit(Decimal(max_change)))))


def run_pay_change_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return pay_change_exceptions(src.checkhis, src.checkhi2)


PAY_CHANGE_EXCEPTIONS_SQL = """
WITH h AS (
  SELECT empl_no, rtrim(check_no, ' ') AS check_no, CAST(min(iss_date) AS DATE) AS pay_day FROM checkhis GROUP BY 1, 2),
d AS (
  SELECT h.empl_no, h.pay_day, sum(l.amt) AS pay
  FROM h JOIN checkhi2 l ON l.empl_no = h.empl_no AND rtrim(l.check_no, ' ') = h.check_no AND rtrim(l.code, ' ') = '001'
  GROUP BY 1, 2 HAVING sum(l.amt) IS NOT NULL)
SELECT d.empl_no, d.pay_day, d.pay, p.pay_day AS previous_day, p.pay AS previous_pay
FROM d ASOF JOIN d p ON p.empl_no = d.empl_no AND p.pay_day < d.pay_day
WHERE p.pay <> 0 AND abs(d.pay - p.pay) * 2 > abs(p.pay)
"""
