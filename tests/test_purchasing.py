import pytest

from backoffice.plans import purchasing as p
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (p.run_paid_ledger_lines, p.PAID_LEDGER_LINES_SQL),
    (p.run_ap_checks, p.AP_CHECKS_SQL),
    (p.run_invoices, p.INVOICES_SQL),
    (p.run_purchase_orders, p.PURCHASE_ORDERS_SQL),
    (p.run_po_requestors, p.PO_REQUESTORS_SQL),
    (p.run_po_without_activity, p.PO_WITHOUT_ACTIVITY_SQL),
    (p.run_po_activity_summary, p.PO_ACTIVITY_SUMMARY_SQL),
    (p.run_lines_before_po_date, p.LINES_BEFORE_PO_DATE_SQL),
    (p.run_vendor_spend_by_year, p.VENDOR_SPEND_BY_YEAR_SQL),
    (p.run_spend_by_org_unit, p.SPEND_BY_ORG_UNIT_SQL),
    (p.run_unpaid_ledger_lines, p.UNPAID_LEDGER_LINES_SQL),
    (p.run_invoice_aging, p.INVOICE_AGING_SQL),
    (p.run_vendor_monthly_spend_rolling, p.VENDOR_MONTHLY_SPEND_ROLLING_SQL),
    (p.run_unknown_vendor_lines, p.UNKNOWN_VENDOR_LINES_SQL),
    (p.run_duplicate_vendor_numbers, p.DUPLICATE_VENDOR_NUMBERS_SQL),
    (p.run_invoices_paid_by_several_checks, p.INVOICES_PAID_BY_SEVERAL_CHECKS_SQL),
    (p.run_checks_spanning_years, p.CHECKS_SPANNING_YEARS_SQL),
    (p.run_duplicate_invoice_payments, p.DUPLICATE_INVOICE_PAYMENTS_SQL),
    (p.run_duplicate_vendor_names, p.DUPLICATE_VENDOR_NAMES_SQL),
    (p.run_ap_invoice_reconcile, p.AP_INVOICE_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_shared_by_vendors(spark, scale):
    base = data_dir(scale)
    assert_same(p.run_checks_shared_by_vendors(spark, base), duck(base),
                p.CHECKS_SHARED_BY_VENDORS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_lag_against_exact_ranks(spark, scale):
    base = data_dir(scale)
    rows = duck(base).execute(
        "SELECT rtrim(vend_no, ' '), date_diff('day', CAST(trans_date AS DATE), CAST(ck_date AS DATE)) "
        "FROM transact WHERE regexp_matches(check_no, '[1-9]') AND ck_date IS NOT NULL "  # VOID and 000 pay nothing
        "AND trans_date IS NOT NULL").fetchall()
    lags = {}
    for v, d in rows:
        lags.setdefault(v, []).append(d)
    got = {r.vend_no: r for r in p.run_vendor_payment_lag(spark, base).collect()}
    assert set(got) == set(lags)
    for v, values in lags.items():
        values.sort()
        r = got[v]
        n = len(values)
        assert r.lines == n and r.paid_before_posting == sum(1 for x in values if x < 0)
        assert abs(r.avg_days - sum(values) / n) < 1e-6
        for q, est in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_aging_buckets_use_whole_elapsed_days(spark):
    import datetime as dt
    from decimal import Decimal
    from backoffice.functions.dates import DEFAULT_AS_OF
    T = dt.datetime
    as_of = DEFAULT_AS_OF
    # Made-up open ledger lines posted around the bucket edges.
    posts = [as_of, as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=30, seconds=1),
             as_of - dt.timedelta(days=31), as_of - dt.timedelta(days=60, hours=23),
             as_of - dt.timedelta(days=61), T(2021, 3, 16, 15, 4), T(2021, 3, 16, 15, 5),
             as_of + dt.timedelta(seconds=1), T(2001, 1, 1)]
    rows = [("V1", None, None, "21", None, None, Decimal("1.00"), t, None) for t in posts]
    ledger = spark.createDataFrame(rows, p.Sources(spark, data_dir("odd")).transact.schema)
    got = {r.bucket: r.lines for r in p.invoice_aging(ledger, as_of).collect()}
    expected = {}
    for t in posts:
        if t > as_of:
            continue
        age = (as_of - t) // dt.timedelta(days=1)
        b = "0-30" if age <= 30 else "31-60" if age <= 60 else "61-90" if age <= 90 else "over_90"
        expected[b] = expected.get(b, 0) + 1
    assert got == expected
