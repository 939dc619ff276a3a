"""Physical-plan checks: what the products must never do, and what they must do."""

import contextlib
import io
import re

import pytest

from backoffice.plans import benefits, feed, payroll, people, purchasing
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    purchasing.run_ap_checks, purchasing.run_invoices, purchasing.run_purchase_orders,
    purchasing.run_po_requestors, purchasing.run_po_without_activity,
    purchasing.run_po_activity_summary, purchasing.run_lines_before_po_date,
    purchasing.run_unknown_vendor_lines, purchasing.run_ap_invoice_reconcile,
    payroll.run_payroll_checks, payroll.run_employee_pay_by_year, payroll.run_payroll_by_pay_run,
    people.run_employee_detail_latest, people.run_employee_detail_all, people.run_monthly_headcount,
    people.run_annual_turnover, people.run_licence_expiry_watch,
    benefits.run_benefits_eligible_positions, benefits.run_feed_exclusion_reasons,
    benefits.run_benefits_header, benefits.run_benefits_feed_delta, feed.run_benefits_detail,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_work(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan


def _ledger_scans(plan: str) -> int:
    return len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*transact\.parquet", plan))


@pytest.mark.parametrize("job", [purchasing.run_ap_checks, purchasing.run_invoices])
def test_list_views_read_the_ledger_once(spark, job):
    assert _ledger_scans(plan_of(job(spark, data_dir("sf0.01")))) == 1


def test_reconcile_does_not_build_the_lists(spark):
    plan = plan_of(purchasing.run_ap_invoice_reconcile(spark, data_dir("sf0.01")))
    assert "collect_set" not in plan and "Window" not in plan


def test_check_cutoff_reaches_the_scan(spark):
    plan = plan_of(purchasing.run_ap_checks(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ck_date", plan)


def test_latest_employee_limits_rows_before_the_exchange(spark):
    plan = plan_of(people.run_employee_detail_latest(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(purchasing.run_vendor_spend_by_year(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "invoice" not in schema and "key_orgn" not in schema


def test_text_filters_reach_the_scan(spark):
    """Trimmed text can't be pushed down, so the stored text is tested first."""
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(check_no,0\)", plan_of(purchasing.run_ap_checks(spark, data_dir("sf0.01"))))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(yr,19\)", plan_of(purchasing.run_purchase_orders(spark, data_dir("sf0.01"))))


def test_postings_before_the_first_order_date_are_not_read(spark):
    plan = plan_of(purchasing.run_po_requestors(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(trans_date", plan)


@pytest.mark.parametrize("job", [purchasing.run_ap_checks, purchasing.run_invoices])
def test_lists_are_put_together_once_per_group(spark, job):
    """A vendor's markers ``000`` and ``VOID`` share one long list over hundreds of dates."""
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "array_join" in plan
    assert plan.rindex("array_join") < plan.rindex(") Window")  # operators are described from the scan upwards
