"""Payment terms, order trails, payroll audits, feed checks and masking.  All rows are made up for the tests."""

import contextlib
import datetime as dt
import io
import tempfile
from decimal import Decimal as D

import pytest

from backoffice.plans import (feed, feed_checks, masking, pay_audits, pay_changes, payables, payment_terms, purchase_cycle,
                              split_orders)
from backoffice.sources.tables import Sources, schema_of
from tests.compare import assert_same, duck
from tests.conftest import data_dir

T = dt.datetime
CASES = [(payment_terms.run_vendor_payment_terms, payment_terms.VENDOR_PAYMENT_TERMS_SQL),
         (purchase_cycle.run_purchase_cycle_by_department, purchase_cycle.PURCHASE_CYCLE_BY_DEPARTMENT_SQL),
         (split_orders.run_split_purchase_orders, split_orders.SPLIT_PURCHASE_ORDERS_SQL),
         (pay_changes.run_pay_change_exceptions, pay_changes.PAY_CHANGE_EXCEPTIONS_SQL),
         (payables.run_payables_by_month_end, payables.PAYABLES_BY_MONTH_END_SQL),
         (pay_audits.run_payroll_gross_to_ledger, pay_audits.PAYROLL_GROSS_TO_LEDGER_SQL),
         (pay_audits.run_unjustified_pay_checks, pay_audits.UNJUSTIFIED_PAY_CHECKS_SQL),
         (feed_checks.run_benefits_feed_rejects, feed_checks.BENEFITS_FEED_REJECTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def sources(spark, **tables):
    return Sources(spark, "/nonexistent", {name: spark.createDataFrame(rows, schema_of(name)) for name, rows in tables.items()})


def test_payment_terms_in_force(spark):
    def line(vendor, posted, paid, amount, check="7"):
        return (vendor, check, paid, "20", None, None, amount and D(amount), posted, None)

    src = sources(spark, transact=[
        line("A", T(2020, 1, 1), T(2020, 1, 31), "1.00"),  # before the first terms
        line("A ", T(2020, 2, 1), T(2020, 2, 21), "2.00"),  # on their first day: 20 days allowed, the larger of two
        line("A", T(2020, 2, 1), T(2020, 2, 22, 23), "4.00"), line("A", T(2020, 2, 1), T(2020, 2, 22, 23), "4.00"),
        line("A", T(2020, 3, 1, 9), T(2020, 3, 2), None),  # a minute's notice: the new terms start later that day
        line("A", T(2020, 3, 1, 11), T(2020, 3, 2), None),
        line("A", T(2020, 3, 1, 11), T(2020, 3, 2), "9.00", "VOID"), line("A", None, T(2020, 3, 2), "9.00"),
        line("B", T(2020, 3, 1), T(2020, 2, 28), "8.00"), line("C", T(2020, 3, 1), T(2020, 4, 28), "8.00")],
        vendor_terms=[("A", T(2020, 2, 1), 20), ("A  ", T(2020, 2, 1), 10), ("A", T(2020, 3, 1, 10), 0), ("A", T(2020, 1, 1), None),
                      ("A", None, 90), ("B", T(2000, 1, 1), 0), ("B", T(2000, 1, 1), 0)])
    got = {r.vend_no: tuple(r)[1:] for r in payment_terms.vendor_payment_terms(src.transact, src.vendor_terms).collect()}
    assert got == {"A": (6, 1, 3, D("8.00"), (0 + 1 + 1 - 19 + 1) / 5), "B": (1, 0, 0, None, -2.0), "C": (1, 1, 0, None, None)}


def test_order_trail(spark):
    def line(order, check, paid=None, posted=T(2020, 5, 5)):
        return ("V", check, paid, "20", None, order, D(1), posted, None)

    orders = [("1", "20", "V", "05", T(2020, 1, 10), None), ("1 ", "20", "V", "05", T(2020, 1, 9), None), ("2", "20", "V", "05", None, None),
              ("3", "20", "V", None, T(2020, 1, 1), None), ("4", "20", "V", "05", T(2020, 1, 1), None), ("4", "21", "V", "05", T(2020, 1, 1), None)]
    src = sources(spark, purchase=orders, transact=[
        line("1", "9", T(2020, 1, 19, 8)), line("1", "8", T(2020, 1, 11)), line("2", "9", T(2020, 2, 1)), line("3", "VOID", T(2020, 2, 1)),
        line("3", None), line("4", "9", T(2020, 2, 1)), line("4", "000", T(2021, 2, 1)), line(None, "9", T(2020, 2, 1))])
    trail = purchase_cycle.purchase_order_trail(src.purchase, src.transact)
    assert {(r.po_no, r.yr): r.stage for r in trail.collect()} == {
        ("1", "20"): "paid", ("2", "20"): "paid", ("3", "20"): "unpaid", ("4", "20"): "part_paid", ("4", "21"): "not_posted"}
    assert {tuple(r) for r in purchase_cycle.purchase_cycle_by_department(trail).collect()} == {
        ("05", "20", 3, 0, 0, 1, 2, 10.0), ("05", "21", 1, 1, 0, 0, 0, None), (None, "20", 1, 0, 1, 0, 0, None)}


def test_missing_pay_run_is_a_run_of_its_own(spark):
    src = sources(spark, checkhi2=[(1, "5", "001 ", D(10)), (1, "5", "001", D(10)), (1, "5", "1", D(99)), (2, "6", "001", None), (3, "7", "001", D(3))],
                  checkhis=[(1, "5 ", T(2020, 1, 3), None, None), (1, "5", T(2020, 1, 3), None, None), (2, "6", T(2020, 1, 3), "202001", None)],
                  payroll_journal=[(1, None, "001", None, None, D(20)), (1, None, "001", None, None, D(20)), (2, "202001M", "001", None, None, D(-5))])
    got = {tuple(r) for r in pay_audits.payroll_gross_to_ledger(src.checkhi2, src.checkhis, src.payroll_journal).collect()}
    assert got == {(None, D(20), D(20), D(0), "matched"), ("202001", None, None, D(0), "payroll_only"),
                   ("202001M", None, D(-5), D(-5), "ledger_only")}


def test_a_check_can_have_several_reasons(spark):
    def employee(empl_no, hired):
        return (empl_no, *[None] * 12, hired, None)

    src = sources(spark, employee=[employee(1, T(2020, 6, 1)), employee(1, T(2020, 6, 1)), employee(2, None)],
                  person=[(1, None, T(2020, 1, 1, 12), None, None, None, None)],
                  payrate=[(1, "a", "A", None, D("260.00"), D("26.0")), (1, "a ", "A", None, D("260.00"), D("26.0")), (3, "a", "A", None, D(1), D(0))],
                  checkhis=[(1, "1", T(2020, 1, 15, 12), None, None), (1, "2", T(2020, 1, 15, 13), None, None), (1, "2", T(2020, 9, 1), None, None),
                            (2, "3", T(2020, 1, 1), None, None), (3, "4", T(2020, 1, 1), None, None)],
                  checkhi2=[(1, "1", "001", D("10.01")), (1, "2", "001", D("10.00")), (1, "2", "001", D("0.02")), (3, "4", "001", D(999))])
    got = {(r.check_no, r.reason) for r in pay_audits.unjustified_pay_checks(
        src.checkhis, src.checkhi2, src.employee, src.person, src.payrate).collect()}
    assert got == {("1", "before_hire"), ("2", "before_hire"), ("2", "after_termination"), ("2", "above_rates"), ("3", "no_rate")}


def test_feed_run_reports_bad_dates(spark):
    out = tempfile.mkdtemp(prefix="feed-test-")
    written = feed.benefits_feed(Sources(spark, data_dir("odd")), out, as_of=T(2021, 7, 1, 9, 30))
    bad = spark.read.parquet(written["quarantine"])
    assert bad.where("raw_text LIKE 'TBD%'").count() > 0 and bad.where("raw_text IS NULL OR trim(raw_text) = ''").count() == 0
    assert '"0930"' in spark.read.text(written["header"]).first()[0]


# --------------------------------------------------------------------------- masking
def test_masks_are_one_to_one_and_new():
    mask, other = masking.Mask("one"), masking.Mask("two")
    numbers = [*range(-500, 3000), 2 ** 61 - 1, -2 ** 61]
    masked = [mask.number(n) for n in numbers]
    assert len(set(masked)) == len(numbers) and all(2 ** 62 <= m < 2 ** 63 for m in masked)
    assert sum(mask.number(n) == other.number(n) for n in numbers) < 3
    for again in (lambda: mask.number(masked[0]), lambda: mask.text("ssn", mask.text("ssn", "1"))):
        with pytest.raises(ValueError):
            again()


def test_masked_tables_join_and_group_as_before(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="mask-test-")
    src = Sources(spark, folder)
    paths = masking.write_masked_tables(src, "a secret", out)
    new = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert set(new) == {"employee", *masking.KEYED_TABLES}
    for name, table in new.items():
        assert table.count() == src.raw(name).count()
        if name != "employee":
            rest = [c for c in table.columns if c != "empl_no"]
            assert table.columns == src.raw(name).columns
            assert table.select(rest).exceptAll(src.raw(name).select(rest)).count() == 0
    mask = masking.Mask("a secret")

    def plain(kind, value):
        return None if value is None else mask.text(kind, value.rstrip(" ")) if value.strip(" ") else ""

    got = [tuple(r) for r in new["employee"].collect()]
    expected = [(mask.number(r.empl_no), plain("ssn", r.ssn), plain("first name", r.f_name), plain("surname", r.l_name),
                 plain("surname", r.prev_lname), r.hire_date, r.home_orgn) for r in src.raw("employee").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    joined = new["employee"].select("empl_no").join(new["checkhi2"], "empl_no").count()
    assert joined == src.raw("employee").select("empl_no").join(src.raw("checkhi2"), "empl_no").count()


def test_plans_do_not_show_the_secret(spark):
    secret = "correct horse battery"
    masked = masking.masked_employee(Sources(spark, data_dir("odd")).raw("employee"), masking.Mask(secret))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        masked.explain("extended")
    key = masking.Mask(secret)._key
    assert "replaced" in plan.getvalue() and secret not in plan.getvalue() and key.hex() not in plan.getvalue().lower()


def test_split_orders_count_by_calendar_day(spark):
    orders = [("1", "20", "V", "D", T(2020, 1, 1, 23)), ("1", "20", "V", "D", T(2020, 1, 5)),  # repeated: the earliest date counts
              ("2", "20", "V", "D", T(2020, 1, 8, 1)), ("3", "20", "V", "D", T(2020, 1, 9)), ("4", "20", "V", "D", T(2020, 1, 8, 9)),
              ("5", "20", "V", "E", T(2020, 1, 8)), ("6", "20", None, "D", T(2020, 1, 8)), ("7", "20", "V", "D", None)]
    purchase = spark.createDataFrame(orders, "po_no string, yr string, vend_no string, location string, po_date timestamp_ntz")
    lines = [("1", "20", D(40)), ("1", "20", D(20)), ("1", "20", None), ("2", "20", D(40)), ("3", "20", D(50)), ("4", "20", D(100)),
             ("5", "20", D(99)), ("6", "20", D(99)), ("7", "20", D(99)), ("2", "19", D(99))]
    transact = spark.createDataFrame(lines, "enc_no string, yr string, trans_amt decimal(18,2)")
    got = split_orders.split_purchase_orders(purchase, transact, limit=100).collect()
    assert [(r.po_no, r.orders, r.window_amount) for r in got] == [("2", 2, D(100))]
    got = split_orders.split_purchase_orders(purchase, transact, limit=90).collect()
    assert sorted((r.po_no, r.orders, r.window_amount) for r in got) == [("2", 2, D(100)), ("3", 2, D(90))]


def test_pay_changes_compare_with_the_pay_day_before(spark):
    headers = [(1, "a", T(2020, 1, 1)), (1, "a", T(2020, 1, 2)), (1, "b", T(2020, 1, 1, 9)), (1, "c", T(2020, 2, 1)),
               (1, "d", T(2020, 3, 1)), (1, "e", T(2020, 4, 1)), (1, "f", T(2020, 5, 1)), (2, "a", T(2020, 2, 1))]
    lines = [(1, "a", "001", D(60)), (1, "b", "001", D(40)), (1, "c", "001", D(150)),  # up by exactly half
             (1, "d", "001", None), (1, "d", "002", D(9)),  # no pay day
             (1, "e", "001", D(-10)), (1, "f", "001", D(-10)), (1, "f", "001", D(-10)), (2, "a", "001", D(7))]
    got = pay_changes.pay_change_exceptions(spark.createDataFrame(headers, "empl_no long, check_no string, iss_date timestamp_ntz"),
                                            spark.createDataFrame(lines, "empl_no long, check_no string, code string, amt decimal(18,2)"))
    assert sorted((r.pay_day.month, r.pay, r.previous_day.month, r.previous_pay) for r in got.collect()) == [(4, D(-10), 2, D(150)), (5, D(-20), 4, D(-10))]
