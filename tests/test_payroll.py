import pytest
from pyspark.sql import functions as F

from backoffice.plans import payroll as p
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (p.run_payroll_checks, p.PAYROLL_CHECKS_SQL),
    (p.run_payroll_by_pay_run, p.PAYROLL_BY_PAY_RUN_SQL),
    (p.run_orphan_check_lines, p.ORPHAN_CHECK_LINES_SQL),
    (p.run_duplicate_check_headers, p.DUPLICATE_CHECK_HEADERS_SQL),
    (p.run_employee_pay_by_year, p.EMPLOYEE_PAY_BY_YEAR_SQL),
    (p.run_payroll_cost_by_org_unit, p.PAYROLL_COST_BY_ORG_UNIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_payees_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(
        "SELECT CAST(date_trunc('month', iss_date) AS DATE), count(DISTINCT empl_no) "
        "FROM checkhis GROUP BY 1").fetchall())
    got = {r.month: r.payees for r in p.run_approx_distinct_payees_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_quantiles_within_one_percent_of_rank(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    amounts = con.execute(p._CHECKS_CTE + """
        SELECT CAST(year(check_date) AS INTEGER) AS y, sum(amt) AS a FROM l
        GROUP BY empl_no, check_no, check_date HAVING sum(amt) IS NOT NULL""").fetchall()
    by_year = {}
    for y, a in amounts:
        by_year.setdefault(y, []).append(a)
    got = p.run_approx_check_amount_quantiles(spark, base).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.checks == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not one of the year's amounts"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_pre_aggregated_check_view_keeps_duplicate_multiplication(spark):
    # Invented pay rows: one check whose header row is repeated.
    employee = spark.createDataFrame([(1, "Ann", "Lee")], "empl_no bigint, f_name string, l_name string")
    headers = spark.createDataFrame(
        [(1, "10", "2020-01-03 00:00:00", "202001", "2020-01-01 00:00:00")] * 2,
        "empl_no bigint, check_no string, iss_date string, pay_run string, trans_date string",
    ).select("empl_no", "check_no", F.col("iss_date").cast("timestamp_ntz").alias("iss_date"),
             "pay_run", F.col("trans_date").cast("timestamp_ntz").alias("trans_date"))
    lines = spark.createDataFrame(
        [(1, "10", "001", 5), (1, "10", "001", None), (1, "10", "002", 7), (2, "11", "001", 1)],
        "empl_no bigint, check_no string, code string, amt int",
    ).withColumn("amt", F.col("amt").cast("decimal(18,2)"))
    rows = p.payroll_checks(employee, lines, headers).collect()
    assert len(rows) == 1 and str(rows[0].CheckAmt) == "10.00"
