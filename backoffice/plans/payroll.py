"""Payroll products over pay check headers (``checkhis``) and lines (``checkhi2``).

Pay lines outnumber headers several times over, so lines are summed per check
(map-side) before they meet headers or employees wherever the result allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.plans.common import REGULAR_PAY, one_per_key
from backoffice.sources.tables import Sources


# --------------------------------------------------------------------------- pay check view
def payroll_checks(employee: DataFrame, checkhi2: DataFrame, checkhis: DataFrame,
                   code: str = REGULAR_PAY) -> DataFrame:
    """Each employee check's total for one pay code, with check date, pay run and run date.

    Every matching (line, employee row, header row) combination counts, so a
    repeated employee or header row doubles the check's amount, as in the
    view.  Lines are summed per check and identical header and employee rows
    are counted, and the total is the product: one row per output row is
    ever joined, however often a row is repeated.
    """
    per_check = (checkhi2.where(F.col("code") == F.lit(code))
                 .groupBy("empl_no", "check_no").agg(F.sum("amt").alias("amt")))
    headers = (checkhis.groupBy("empl_no", "check_no", "iss_date", "pay_run", "trans_date")
               .agg(F.count(F.lit(1)).alias("header_copies")))
    people = (employee.groupBy("empl_no", "f_name", "l_name")
              .agg(F.count(F.lit(1)).alias("employee_copies")))
    joined = per_check.join(headers, ["empl_no", "check_no"]).join(people, "empl_no")
    amount = F.col("amt") * F.col("header_copies") * F.col("employee_copies")
    return joined.select(F.col("check_no").alias("CheckNum"),
                         amount.cast("decimal(28,2)").alias("CheckAmt"),
                         F.col("iss_date").alias("CheckDate"),
                         F.col("empl_no").cast("string").alias("EmployeeID"),
                         F.col("f_name").alias("EmployeeFirstName"),
                         F.col("l_name").alias("EmployeeLastName"), "pay_run",
                         F.col("trans_date").alias("checkrundate"))


def run_payroll_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return payroll_checks(src.employee, src.checkhi2, src.checkhis)


PAYROLL_CHECKS_SQL = """
SELECT rtrim(l.check_no, ' ') AS CheckNum, CAST(sum(l.amt) AS DECIMAL(28,2)) AS CheckAmt,
       h.iss_date AS CheckDate, CAST(e.empl_no AS VARCHAR) AS EmployeeID,
       rtrim(e.f_name, ' ') AS EmployeeFirstName, rtrim(e.l_name, ' ') AS EmployeeLastName,
       rtrim(h.pay_run, ' ') AS pay_run, h.trans_date AS checkrundate
FROM employee e
JOIN checkhi2 l ON e.empl_no = l.empl_no
JOIN checkhis h ON l.empl_no = h.empl_no AND rtrim(l.check_no, ' ') = rtrim(h.check_no, ' ')
WHERE rtrim(l.code, ' ') = '001'
GROUP BY e.empl_no, rtrim(e.f_name, ' '), rtrim(e.l_name, ' '), rtrim(l.check_no, ' '),
         h.iss_date, rtrim(h.pay_run, ' '), h.trans_date
"""


# --------------------------------------------------------------------------- tax year view
def w2_latest_year(w2employee: DataFrame) -> DataFrame:
    """Latest tax year per employee number and name; a name change gives two rows."""
    return (w2employee.groupBy("empl_no", "fname", "lname")
            .agg(F.max("taxyr").cast("int").alias("taxyr"))
            .select(F.col("empl_no").cast("string").alias("EmployeeID"),
                    F.col("fname").alias("EmployeeFirstName"),
                    F.col("lname").alias("EmployeeLastName"), "taxyr"))


# --------------------------------------------------------------------------- register balancing
def payroll_by_pay_run(checkhi2: DataFrame, checkhis: DataFrame) -> DataFrame:
    """Line counts and amounts per pay run and pay code.

    A line belongs to every distinct pay run of its check's headers, so
    repeated headers do not multiply it; lines without a header drop.
    """
    runs = checkhis.select("empl_no", "check_no", "pay_run").distinct()
    per_check = (checkhi2.groupBy("empl_no", "check_no", "code")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt")))
    return (per_check.join(runs, ["empl_no", "check_no"])
            .groupBy("pay_run", "code")
            .agg(F.sum("n").alias("lines"), F.sum("amt").cast("decimal(28,2)").alias("amount")))


def run_payroll_by_pay_run(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return payroll_by_pay_run(src.checkhi2, src.checkhis)


PAYROLL_BY_PAY_RUN_SQL = """
WITH runs AS (SELECT DISTINCT empl_no, rtrim(check_no, ' ') AS check_no,
                     rtrim(pay_run, ' ') AS pay_run FROM checkhis)
SELECT r.pay_run, rtrim(l.code, ' ') AS code, count(*) AS lines,
       CAST(sum(l.amt) AS DECIMAL(28,2)) AS amount
FROM checkhi2 l JOIN runs r ON r.empl_no = l.empl_no AND r.check_no = rtrim(l.check_no, ' ')
GROUP BY 1, 2
"""


def orphan_check_lines(checkhi2: DataFrame, checkhis: DataFrame) -> DataFrame:
    """Pay lines whose (employee, check) has no header, with their copy counts."""
    grouped = (checkhi2.groupBy("empl_no", "check_no", "code", "amt")
               .agg(F.count(F.lit(1)).alias("copies")))
    return grouped.join(checkhis.select("empl_no", "check_no"), ["empl_no", "check_no"], "left_anti")


def run_orphan_check_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return orphan_check_lines(src.checkhi2, src.checkhis)


ORPHAN_CHECK_LINES_SQL = """
SELECT l.empl_no, rtrim(l.check_no, ' ') AS check_no, rtrim(l.code, ' ') AS code, l.amt,
       count(*) AS copies
FROM checkhi2 l
WHERE NOT EXISTS (SELECT 1 FROM checkhis h WHERE h.empl_no = l.empl_no
                  AND rtrim(h.check_no, ' ') = rtrim(l.check_no, ' '))
GROUP BY 1, 2, 3, 4
"""


def duplicate_check_headers(checkhis: DataFrame) -> DataFrame:
    """Check headers that occur more than once, and whether the copies are identical."""
    variants = checkhis.groupBy(*checkhis.columns).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("empl_no", "check_no")
            .agg(F.sum("n").alias("headers"), (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("headers") >= 2))


def run_duplicate_check_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_check_headers(Sources(spark, source_dir).checkhis)


DUPLICATE_CHECK_HEADERS_SQL = """
WITH h AS (SELECT empl_no, rtrim(check_no, ' ') AS check_no, iss_date,
                  rtrim(pay_run, ' ') AS pay_run, trans_date FROM checkhis)
SELECT empl_no, check_no, count(*) AS headers,
       count(DISTINCT (iss_date, pay_run, trans_date)) = 1 AS identical
FROM h GROUP BY 1, 2 HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- pay per year
def check_dates(checkhis: DataFrame) -> DataFrame:
    """One row per (employee, check) with a header, dated by its earliest issue date."""
    return checkhis.groupBy("empl_no", "check_no").agg(F.min("iss_date").alias("check_date"))


def pay_per_check(checkhi2: DataFrame, checkhis: DataFrame, code: str = REGULAR_PAY) -> DataFrame:
    """Amount of one pay code per (employee, check) with a header, dated by its earliest issue date.

    Lines are summed per check before they meet the headers, so each check
    crosses the join once however many lines it has; the amount is NULL when
    all its lines' amounts are.
    """
    per_check = (checkhi2.where(F.col("code") == F.lit(code))
                 .groupBy("empl_no", "check_no").agg(F.sum("amt").alias("amount")))
    return per_check.join(check_dates(checkhis), ["empl_no", "check_no"])


def employee_pay_by_year(checkhi2: DataFrame, checkhis: DataFrame,
                         code: str = REGULAR_PAY) -> DataFrame:
    """Pay of one code and distinct checks per employee and calendar year."""
    # One row per check, so counting rows counts distinct checks.
    return (pay_per_check(checkhi2, checkhis, code)
            .groupBy("empl_no", F.year("check_date").alias("year"))
            .agg(F.sum("amount").alias("gross"), F.count(F.lit(1)).alias("checks")))


def run_employee_pay_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return employee_pay_by_year(src.checkhi2, src.checkhis)


_CHECKS_CTE = """
WITH c AS (SELECT empl_no, rtrim(check_no, ' ') AS check_no, min(iss_date) AS check_date
           FROM checkhis GROUP BY 1, 2),
l AS (SELECT l.empl_no, rtrim(l.check_no, ' ') AS check_no, l.amt, c.check_date
      FROM checkhi2 l JOIN c ON c.empl_no = l.empl_no AND c.check_no = rtrim(l.check_no, ' ')
      WHERE rtrim(l.code, ' ') = '001')
"""

EMPLOYEE_PAY_BY_YEAR_SQL = _CHECKS_CTE + """
SELECT empl_no, CAST(year(check_date) AS INTEGER) AS year,
       CAST(sum(amt) AS DECIMAL(28,2)) AS gross, count(DISTINCT check_no) AS checks
FROM l GROUP BY 1, 2
"""


def payroll_cost_by_org_unit(checkhi2: DataFrame, checkhis: DataFrame, employee: DataFrame,
                             code: str = REGULAR_PAY) -> DataFrame:
    """Pay of one code per home organisation unit and calendar year."""
    per_employee = (pay_per_check(checkhi2, checkhis, code)
                    .groupBy("empl_no", F.year("check_date").alias("year"))
                    .agg(F.sum("amount").alias("amt")))
    units = one_per_key(employee).select("empl_no", "home_orgn")
    return (per_employee.join(units, "empl_no")
            .groupBy("home_orgn", "year")
            .agg(F.sum("amt").cast("decimal(28,2)").alias("cost"),
                 F.count_distinct("empl_no").alias("employees")))


def run_payroll_cost_by_org_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return payroll_cost_by_org_unit(src.checkhi2, src.checkhis, src.employee)


PAYROLL_COST_BY_ORG_UNIT_SQL = _CHECKS_CTE + """
, e AS (SELECT DISTINCT empl_no, home_orgn FROM employee)
SELECT e.home_orgn, CAST(year(l.check_date) AS INTEGER) AS year,
       CAST(sum(l.amt) AS DECIMAL(28,2)) AS cost, count(DISTINCT l.empl_no) AS employees
FROM l JOIN e ON e.empl_no = l.empl_no GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- approximate trends
def approx_distinct_payees_by_month(checkhis: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees paid per month (HyperLogLog++, about 1% error)."""
    return (checkhis.groupBy(F.trunc("iss_date", "month").alias("month"))
            .agg(F.approx_count_distinct("empl_no", rsd).cast("double").alias("payees")))


def run_approx_distinct_payees_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_payees_by_month(Sources(spark, source_dir).checkhis)


def check_amounts(checkhi2: DataFrame, checkhis: DataFrame, code: str = REGULAR_PAY) -> DataFrame:
    """Amount per check with a header (lines once each), dated by its earliest issue date."""
    return pay_per_check(checkhi2, checkhis, code).where(F.col("amount").isNotNull())


def approx_check_amount_quantiles(checkhi2: DataFrame, checkhis: DataFrame,
                                  code: str = REGULAR_PAY, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of check amounts per year.

    ``percentile_approx`` keeps a mergeable summary per task, so the year's
    amounts are never gathered in one place; ``accuracy`` 10000 bounds the
    rank error to 0.01% of the checks.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (check_amounts(checkhi2, checkhis, code)
            .groupBy(F.year("check_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("checks"), q.alias("q"))
            .select("year", "checks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def run_approx_check_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return approx_check_amount_quantiles(src.checkhi2, src.checkhis)
