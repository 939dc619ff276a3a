"""Payroll audits: gross pay against the general ledger, and checks that the records don't justify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.operators.findings import findings
from backoffice.plans.common import REGULAR_PAY, one_per_key
from backoffice.sources.tables import Sources

# Days after termination during which a last check is expected.
GRACE_DAYS = 14


def pay_per_check(checkhi2: DataFrame, code: str) -> DataFrame:
    """The sum of one pay code per check, repeated lines included."""
    return checkhi2.where(F.col("code") == F.lit(code)).groupBy("empl_no", "check_no").agg(F.sum("amt").alias("pay"))


# --------------------------------------------------------------------------- payroll against the ledger
def payroll_gross_to_ledger(checkhi2: DataFrame, checkhis: DataFrame, payroll_journal: DataFrame,
                            code: str = REGULAR_PAY) -> DataFrame:
    """Gross pay of each pay run next to what the general ledger posted for it.

    Both sides are put under each other and summed by pay run, which keeps runs
    found on one side only and treats a missing pay run as a run of its own; a
    join would match neither.  Repeated check headers don't multiply a check,
    and a posting counts once however often its row is repeated.
    """
    runs = checkhis.select("empl_no", "check_no", "pay_run").distinct()
    paid = (pay_per_check(checkhi2, code).join(runs, ["empl_no", "check_no"])
            .select("pay_run", F.col("pay").alias("gross"), F.lit(True).alias("in_payroll")))
    posted = (one_per_key(payroll_journal.where(F.col("code") == F.lit(code)), "jrnl_no")
              .select("pay_run", F.col("amt").alias("posted"), F.lit(True).alias("in_ledger")))
    both = (paid.unionByName(posted, allowMissingColumns=True).groupBy("pay_run")
            .agg(F.sum("gross").cast("decimal(28,2)").alias("gross"), F.sum("posted").cast("decimal(28,2)").alias("posted"),
                 F.max("in_payroll").alias("in_payroll"), F.max("in_ledger").alias("in_ledger")))
    none = F.lit(0).cast("decimal(28,2)")
    difference = (F.coalesce("posted", none) - F.coalesce("gross", none)).cast("decimal(28,2)")
    status = (F.when(F.col("in_ledger").isNull(), "payroll_only").when(F.col("in_payroll").isNull(), "ledger_only")
              .when(difference == 0, "matched").otherwise("differs"))
    return both.select("pay_run", "gross", "posted", difference.alias("difference"), status.alias("status"))


def run_payroll_gross_to_ledger(spark: SparkSession, source_dir: str, code: str = REGULAR_PAY) -> DataFrame:
    src = Sources(spark, source_dir)
    return payroll_gross_to_ledger(src.checkhi2, src.checkhis, src.payroll_journal, code)


PAYROLL_GROSS_TO_LEDGER_SQL = """
WITH h AS (SELECT DISTINCT empl_no, rtrim(check_no, ' ') AS check_no, rtrim(pay_run, ' ') AS pay_run FROM checkhis),
p AS (
  SELECT h.pay_run, sum(l.amt) AS gross
  FROM checkhi2 l JOIN h ON h.empl_no = l.empl_no AND h.check_no = rtrim(l.check_no, ' ')
  WHERE rtrim(l.code, ' ') = '001' GROUP BY h.pay_run),
g AS (
  SELECT pay_run, sum(amt) AS posted
  FROM (SELECT DISTINCT jrnl_no, rtrim(pay_run, ' ') AS pay_run, amt FROM payroll_journal
        WHERE rtrim(code, ' ') = '001') GROUP BY pay_run)
SELECT coalesce(p.pay_run, g.pay_run) AS pay_run, CAST(p.gross AS DECIMAL(28,2)) AS gross,
       CAST(g.posted AS DECIMAL(28,2)) AS posted,
       CAST(coalesce(g.posted, 0) - coalesce(p.gross, 0) AS DECIMAL(28,2)) AS difference,
       CASE WHEN g.found IS NULL THEN 'payroll_only' WHEN p.found IS NULL THEN 'ledger_only'
            WHEN coalesce(g.posted, 0) = coalesce(p.gross, 0) THEN 'matched' ELSE 'differs' END AS status
FROM (SELECT *, 1 AS found FROM p) p
FULL JOIN (SELECT *, 1 AS found FROM g) g ON g.pay_run IS NOT DISTINCT FROM p.pay_run
"""


# --------------------------------------------------------------------------- unjustified checks
def pay_per_period(payrate: DataFrame) -> DataFrame:
    """Per employee, what the distinct pay rates add up to in one pay period.

    The total is NULL when a rate has no salary or no pays per year.  Quotients
    carry enough decimals for their sum to be exact to six places.
    """
    quotient = F.col("annl_sal").cast("decimal(28,12)") / F.when(F.col("no_pays") != 0, F.col("no_pays"))
    return (payrate.distinct().groupBy("empl_no")
            .agg(F.when(F.count_if(quotient.isNull()) == 0, F.round(F.sum(quotient), 6)).alias("expected")))


def unjustified_pay_checks(checkhis: DataFrame, checkhi2: DataFrame, employee: DataFrame, person: DataFrame,
                           payrate: DataFrame, code: str = REGULAR_PAY, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per pay check and reason why the employment records don't justify it.

    ``before_hire``: issued before the hire date; ``after_termination``: issued
    later than ``grace_days`` after termination; ``no_rate``: the employee has no
    pay rate; ``above_rates``: more was paid than all rates together allow.  The
    tests are independent, so a check may appear several times.
    """
    checks = checkhis.groupBy("empl_no", "check_no").agg(F.min("iss_date").alias("issued"))
    rates = pay_per_period(payrate).withColumn("has_rate", F.lit(True))
    records = (checks.join(pay_per_check(checkhi2, code), ["empl_no", "check_no"], "left")
               .join(one_per_key(employee).select("empl_no", "hire_date"), "empl_no", "left")
               .join(one_per_key(person).select("empl_no", "term_date"), "empl_no", "left")
               .join(rates, "empl_no", "left")
               .withColumn("pay", F.coalesce("pay", F.lit(0)).cast("decimal(28,2)")))
    last_day = F.col("term_date") + F.make_dt_interval(F.lit(int(grace_days)))
    tests = {"before_hire": F.col("issued") < F.col("hire_date"),
             "after_termination": F.col("issued") > last_day,
             "no_rate": F.col("has_rate").isNull(),
             "above_rates": F.col("pay") - F.col("expected") > F.lit("0.01").cast("decimal(3,2)")}
    return findings(records, tests, "reason").select("empl_no", "check_no", "reason", "issued", "pay")


def run_unjustified_pay_checks(spark: SparkSession, source_dir: str, code: str = REGULAR_PAY,
                               grace_days: int = GRACE_DAYS) -> DataFrame:
    src = Sources(spark, source_dir)
    return unjustified_pay_checks(src.checkhis, src.checkhi2, src.employee, src.person, src.payrate, code, grace_days)


UNJUSTIFIED_PAY_CHECKS_SQL = """
WITH c AS (SELECT empl_no, rtrim(check_no, ' ') AS check_no, min(iss_date) AS issued FROM checkhis GROUP BY 1, 2),
l AS (SELECT empl_no, rtrim(check_no, ' ') AS check_no, sum(amt) AS pay FROM checkhi2
      WHERE rtrim(code, ' ') = '001' GROUP BY 1, 2),
r AS (SELECT DISTINCT empl_no, rtrim(classify, ' ') AS classify, rtrim(cal_type, ' ') AS cal_type, fte, annl_sal, no_pays
      FROM payrate),
x AS (SELECT empl_no, CASE WHEN count(*) = count(annl_sal / nullif(no_pays, 0))
                           THEN CAST(round(sum(CAST(annl_sal AS DOUBLE) / no_pays), 6) AS DECIMAL(28,6)) END AS expected
      FROM r GROUP BY empl_no),
a AS (
  SELECT c.*, CAST(coalesce(l.pay, 0) AS DECIMAL(28,2)) AS pay, e.hire_date, p.term_date, x.empl_no AS rated, x.expected
  FROM c LEFT JOIN l ON l.empl_no = c.empl_no AND l.check_no = c.check_no
  LEFT JOIN (SELECT DISTINCT empl_no, hire_date FROM employee) e ON e.empl_no = c.empl_no
  LEFT JOIN (SELECT DISTINCT empl_no, term_date FROM person) p ON p.empl_no = c.empl_no
  LEFT JOIN x ON x.empl_no = c.empl_no)
SELECT empl_no, check_no, 'before_hire' AS reason, issued, pay FROM a WHERE issued < hire_date
UNION ALL SELECT empl_no, check_no, 'after_termination', issued, pay FROM a WHERE issued > term_date + INTERVAL 336 HOUR
UNION ALL SELECT empl_no, check_no, 'no_rate', issued, pay FROM a WHERE rated IS NULL
UNION ALL SELECT empl_no, check_no, 'above_rates', issued, pay FROM a WHERE pay - expected > 0.01
"""
