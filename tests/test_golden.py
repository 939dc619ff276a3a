"""Small hand-worked cases for the views and the feed.  All rows are made up for the tests."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest

from backoffice.plans import benefits, feed, payroll, people, purchasing
from backoffice.sources.feed_file import render_line
from backoffice.sources.tables import Sources, schema_of

D = Decimal
T = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schema_of(table))


# --------------------------------------------------------------------------- ledger
LEDGER = [
    ("V1", "100", T(2019, 3, 1), "19", "I1", "PO1", D("10.00")),
    ("V1", "100", T(2019, 3, 1), "19", "I1  ", "PO1", D("5.00")),
    ("V1", "100", T(2019, 3, 1), "19", "I2", None, D("7.00")),
    ("V1", "100", T(2019, 3, 1), "18", "A&B", "PO2", D("3.00")),
    ("V1", "101", T(2019, 4, 1), "19", "I1", "PO1", D("20.00")),
    ("V1", "101", T(2019, 4, 1), "19", "I3", "", D("1.00")),
    ("V1", "102", T(2019, 5, 1), "19", "I4", None, D("2.00")),
    ("V1", "0  ", T(2019, 5, 1), "20", None, "PO3", D("50.00")),
    ("V1", "099", T(2015, 12, 31), "15", "I5", "PO4", D("9.00")),
    ("V9", "103", T(2019, 5, 1), "19", "I6", "PO5", D("4.00")),
]


@pytest.fixture()
def ledger(spark):
    rows = [r + (None, None) for r in LEDGER]
    src = Sources(spark, "/nonexistent", {
        "transact": frame(spark, "transact", rows),
        "vendor": frame(spark, "vendor", [("V1", "Acme")]),
    })
    return src.transact, src.vendor


def test_check_view(ledger):
    got = {(r.CheckNum, r.FY): (r.CheckAmt, r.InvoiceNum, r.PONum)
           for r in purchasing.ap_checks(*ledger).collect()}
    assert got == {
        ("100", "19"): (D("22.00"), "A&amp;B,I1", "PO1,PO2"),
        ("100", "18"): (D("3.00"), "A&amp;B,I1", "PO1,PO2"),
        ("101", "19"): (D("21.00"), "I1,I3", ",PO1"),
        ("102", "19"): (D("2.00"), None, None),
    }


def test_a_list_key_with_many_dates(spark):
    rows = [("V1", "VOID", T(2019, 1, 1) + dt.timedelta(days=i), "19", f"I{i % 50:02d}", "P", D(1), None, None) for i in range(2000)]
    rows += [(None, "5", T(2019, 1, 1), "19", "I0", "P", D(1), None, None)]
    got = purchasing.ap_checks(frame(spark, "transact", rows), frame(spark, "vendor", [("V1", "Acme")])).collect()
    assert len(got) == 2000 and {r.InvoiceNum for r in got} == {",".join(f"I{i:02d}" for i in range(50))}


def test_invoice_view(ledger):
    got = {(r.InvoiceNumber, r.FY, r.PONum): (r.CheckNum, r.CheckAmt)
           for r in purchasing.invoices(*ledger).collect()}
    assert got == {
        ("I1", "19", "PO1"): ("100,101", D("35.00")),
        ("I2", "19", None): (None, D("7.00")),
        ("A&B", "18", "PO2"): ("100", D("3.00")),
        ("I3", "19", ""): ("101", D("1.00")),
        ("I4", "19", None): (None, D("2.00")),
    }


def test_purchase_order_view(ledger):
    got = {(r.PONum, r.invoice, r.yr) for r in purchasing.purchase_orders(*ledger).collect()}
    assert got == {("PO1", "I1", "19"), (None, "I2", "19"), ("", "I3", "19"), (None, "I4", "19"),
                   ("PO3", None, "20")}


def test_repeated_vendor_row_doubles_amounts(spark, ledger):
    transact, vendor = ledger
    twice = vendor.unionByName(vendor)
    got = {(r.CheckNum, r.FY): r.CheckAmt for r in purchasing.ap_checks(transact, twice).collect()}
    assert got[("100", "19")] == D("44.00")


# --------------------------------------------------------------------------- feed
BASE = {
    "employee": (1, "900-00-0001", "Ann  ", None, "Lee ", None, "JR", "1 Elm St, Rear", "Apt 2, B",
                 "Town", "ZZ", "00001-0002", T(1980, 2, 3), T(2010, 3, 15), 110),
    "person": (1, "F", None, None, "ACT", "F", "R"),
    "payrate": (1, "C1", "A", D("1.00"), D("52000.00"), D("26.0")),
    "posnhist": (1, "C1", None),
}
CLASSES = [("C1", "Clerk"), ("C2", "Physician"), ("C3", "VP Finance"), ("C4", "Physician Assistant")]


def feed_sources(spark, changes=None, extra=None):
    tables = {k: [v] for k, v in BASE.items()}
    tables["clstable"] = CLASSES
    tables["empuser"] = []
    for table, fields in (changes or {}).items():
        names = schema_of(table).fieldNames()
        row = list(tables[table][0])
        for name, value in fields.items():
            row[names.index(name)] = value
        tables[table] = [tuple(row)]
    for table, rows in (extra or {}).items():
        tables[table] = tables[table] + rows
    return Sources(spark, "/nonexistent",
                   {t: frame(spark, t, rows) for t, rows in tables.items()})


def records(spark, src):
    elig = benefits.eligible_positions(src.payrate, src.employee, src.person, src.posnhist,
                                       src.clstable)
    header = benefits.benefits_header(elig)
    detail = feed.benefits_detail(elig, src.employee, src.person, src.clstable, src.empuser)
    head = header.select(render_line(header)).first()[0]
    lines = [r[0] for r in detail.select(render_line(detail)).collect()]
    return head, [next(csv.reader(io.StringIO(x))) for x in lines], detail.collect()


def test_base_feed_lines(spark):
    head, rows, raw = records(spark, feed_sources(spark))
    assert head == '"DEMO",2021-06-15 15:04:00.000,"0304","FF","1","Y","Y","2","","V8"'
    assert raw[0][:14] == ('"900000001"', '"Lee"', '"Ann"', '""', '""', '"1 Elm St Rear"',
                           '"Apt 2, B"', '"Town"', '"ZZ"', '"00001"', '"USA"', '""', '"19800203"',
                           '"F"')
    r = raw[0]
    assert (r[29], r[30], r[32], r[33], r[34], r[35], r[44], r[52], r[54], r[56]) == (
        '"20100315"', '""', '""', '""', '"N"', '"52000.00"', '"1"', '"Full-Time"', '"EJH"',
        '"GENERAL"')
    assert len(rows[0]) == 81


@pytest.mark.parametrize("changes,kept", [
    ({"payrate": {"fte": D("0.80")}}, True),
    ({"payrate": {"fte": D("0.79")}}, False),
    ({"person": {"term_date": T(2021, 6, 2)}, "posnhist": {"enddate": T(2021, 6, 2)}}, True),
    ({"person": {"term_date": T(2021, 6, 1)}, "posnhist": {"enddate": T(2021, 6, 1)}}, False),
    ({"person": {"term_date": T(2022, 1, 1)}, "posnhist": {"enddate": T(2022, 1, 1)}}, True),
    ({"posnhist": {"enddate": T(2021, 6, 2)}}, False),
    ({"payrate": {"cal_type": "Z"}}, False),
])
def test_eligibility_edges(spark, changes, kept):
    head, rows, _ = records(spark, feed_sources(spark, changes))
    assert len(rows) == (1 if kept else 0)
    assert head.split(",")[4] == ('"1"' if kept else '"0"')


def test_two_salaries_give_two_records_and_one_member(spark):
    second = BASE["payrate"][:4] + (D("60000.00"), D("26.0"))
    head, rows, _ = records(spark, feed_sources(spark, extra={"payrate": [second]}))
    assert len(rows) == 2 and head.split(",")[4] == '"1"'
    head, rows, _ = records(spark, feed_sources(spark, extra={"payrate": [BASE["payrate"]]}))
    assert len(rows) == 1


@pytest.mark.parametrize("changes,field,value", [
    ({"person": {"term_code": "15"}}, 33, "I"), ({"person": {"term_code": "DNS"}}, 33, "V"),
    ({"person": {"term_code": "3"}}, 33, "D"), ({"person": {"term_code": "9"}}, 33, ""),
    ({"person": {"part_time": "P"}}, 52, ""), ({"person": {"part_time": None}}, 52, "Full-Time"),
    ({"person": {"status": "RET"}}, 52, "Retiree"), ({"person": {"status": "RET"}}, 34, "Y"),
    ({"employee": {"home_orgn": 641}}, 54, "LMC"), ({"employee": {"home_orgn": 874}}, 54, "FQHC"),
    ({"employee": {"home_orgn": 875}}, 54, "HCD"), ({"employee": {"home_orgn": None}}, 54, "HCD"),
    ({"employee": {"home_orgn": 153}, "payrate": {"no_pays": D("22.0")}}, 54, "HCD-SCH"),
    ({"payrate": {"classify": "C2"}, "posnhist": {"classify": "C2"}}, 56, "PHYS"),
    ({"payrate": {"classify": "C3"}, "posnhist": {"classify": "C3"}}, 56, "EXEC"),
    ({"payrate": {"classify": "C4"}, "posnhist": {"classify": "C4"}}, 56, "GENERAL"),
    ({"employee": {"ssn": "900123456"}}, 0, "900233456"),
    ({"employee": {"l_name": 'O"Neil'}}, 1, 'O"Neil'),
])
def test_feed_field_rules(spark, changes, field, value):
    _, rows, _ = records(spark, feed_sources(spark, changes))
    assert rows[0][field] == value


def test_retiree_needs_ret_in_the_status_lookup(spark):
    src = feed_sources(spark, {"person": {"status": "RET"}})
    elig = benefits.eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable)
    row = feed.benefits_detail(elig, src.employee, src.person, src.clstable, src.empuser,
                               status_codes=("ACT",)).first()
    assert (row["retired_indicator"], row["custom_cat_value1"]) == ('"Y"', '"Full-Time"')


def test_service_date_and_long_names(spark):
    page4 = [(1, 4, "7/1/2012")]
    _, rows, _ = records(spark, feed_sources(spark, extra={"empuser": page4}))
    assert rows[0][30] == "20120701"
    _, rows, _ = records(spark, feed_sources(spark, extra={"empuser": [(1, 3, "x")]}))
    assert rows[0][30] == ""
    _, rows, raw = records(spark, feed_sources(spark, {"employee": {"l_name": "L" * 129}}))
    assert raw[0]["l_name"] is None and len(rows[0]) == 81
    _, rows, raw = records(spark, feed_sources(spark, {"employee": {"addr1": None}}))
    assert raw[0]["street1"] is None and len(rows[0]) == 81


# --------------------------------------------------------------------------- people
def test_employee_views_with_a_rehire(spark):
    rehire = (2,) + BASE["employee"][1:13] + (T(2018, 1, 1), 999)
    src = feed_sources(spark, extra={
        "employee": [rehire], "person": [(2,) + BASE["person"][1:]],
        "payrate": [(2, "C1", "A", D("1.00"), D("1.00"), D("26.0")),
                    (2, "C2", "A", D("1.00"), D("1.00"), D("26.0"))]})
    latest = people.employee_detail_latest(src.employee, src.person, src.payrate, src.clstable,
                                           dept_names={110: "Admin"}).collect()
    assert len(latest) == 1
    r = latest[0]
    assert (r.EmployeeID, r.FullName, r.department, r.title, r.rn) == ("2", "Ann Lee 2", "999-",
                                                                      "Clerk", 1)
    every = people.employee_detail_all(src.employee, src.person, src.payrate, src.clstable,
                                       dept_names={110: "Admin"}).collect()
    assert len(every) == 3 and {x.FullName for x in every} == {"AnnLee"}
    assert {x.department for x in every if x.EmployeeID == "1"} == {"110-Admin"}
    assert people.employee_basic(src.employee).count() == 2


def test_licences_ignore_padding_and_missing_numbers(spark):
    exp = (T(2019, 1, 1), T(2020, 1, 1))
    certs = frame(spark, "emp_certificate", [(1, "L1 ") + exp, (1, "L1") + exp, (1, "") + exp,
                                             (1, None) + exp])
    src = feed_sources(spark)
    got = Sources(spark, "/nonexistent", {"emp_certificate": certs}).emp_certificate
    rows = people.employee_licenses(src.employee, got).collect()
    assert sorted(r.EmployeeLicense for r in rows) == ["", "L1"]


# --------------------------------------------------------------------------- payroll
def test_pay_check_view_and_duplicate_header(spark):
    src = feed_sources(spark)
    header = frame(spark, "checkhis", [(1, "500", T(2020, 1, 3), "202001", T(2020, 1, 1))])
    lines = frame(spark, "checkhi2", [(1, "500", "001", D("100.00")), (1, "500", "001", D("50.00")),
                                      (1, "500", "002", D("30.00"))])
    once = payroll.payroll_checks(src.employee, lines, header).first().CheckAmt
    twice = payroll.payroll_checks(src.employee, lines, header.unionByName(header)).first().CheckAmt
    assert (once, twice) == (D("150.00"), D("300.00"))


def test_tax_year_view_keeps_name_changes_apart(spark):
    w2 = spark.createDataFrame([(1, "Ann", "Lee", 2016), (1, "Ann", "Lee", 2018), (1, "Ann", "Roe", 2015)],
                               "empl_no bigint, fname string, lname string, taxyr int")
    got = {(r.EmployeeLastName, r.taxyr) for r in payroll.w2_latest_year(w2).collect()}
    assert got == {("Lee", 2018), ("Roe", 2015)}


# --------------------------------------------------------------------------- requestors
def test_requestor_view(spark):
    orders = frame(spark, "purchase", [
        ("PO1", "20", "V1", "01", T(2019, 10, 1), "u1"), ("PO2", "20", "V1", "02", T(2019, 11, 1), "u9"),
        ("PO3", "20", "V1", "03", T(2019, 11, 1), "u1"), ("PO4", "20", "V1", "04", T(2019, 11, 1), "u1"),
        ("PO5", "20", "V1", "05", T(2019, 9, 30), "u1")])
    ledger = frame(spark, "transact", [
        ("V1", None, None, "20", None, "PO1", None, T(2019, 10, 1), "K1"),
        ("V1", None, None, "20", None, "PO1", None, T(2019, 10, 5), "K1"),
        ("V1", None, None, "20", None, "PO1", None, T(2019, 10, 5), "K2"),
        ("V1", None, None, "20", None, "PO2", None, T(2019, 11, 2), "K1"),
        ("V1", None, None, "20", None, "PO3", None, T(2019, 10, 31), "K1"),
        ("V1", None, None, "19", None, "PO3", None, T(2019, 11, 2), "K1"),
        ("V1", None, None, "20", None, "PO5", None, T(2019, 10, 2), "K1")])
    rows = purchasing.po_requestors(orders, ledger).collect()
    assert [r.dept_number for r in rows] == ["01", "01", "02"]
    assert sorted((r.po_no, r.key_orgn, r.requestor) for r in rows) == [
        ("PO1", "K1", "u1"), ("PO1", "K2", "u1"), ("PO2", "K1", "u9")]
    quiet = {r.po_no for r in purchasing.po_without_activity(orders, ledger).collect()}
    assert quiet == {"PO3", "PO4"}


def test_header_can_count_detail_records(spark):
    second = BASE["payrate"][:4] + (D("60000.00"), D("26.0"))
    src = feed_sources(spark, extra={"payrate": [second]})
    elig = benefits.eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable)
    detail = feed.benefits_detail(elig, src.employee, src.person, src.clstable, src.empuser)
    assert benefits.benefits_header(elig).first().record_count == '"1"'
    assert benefits.benefits_header(elig, records=detail).first().record_count == '"2"'


def test_strict_service_dates_stop_on_text_that_is_not_a_date(spark):
    from backoffice.functions.dates import service_date_text
    ok = spark.createDataFrame([("7/1/2012",), ("",), (None,)], "t string")
    assert [r[0] for r in ok.select(service_date_text("t", on_error="raise")).collect()] == [
        "20120701", "19000101", ""]
    bad = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception, match="not a date"):
        bad.select(service_date_text("t", on_error="raise")).collect()


def test_requestor_contacts_and_role_filter(spark):
    # Made-up users and roles: u1 is a buyer only, u9 is unknown.
    orders = frame(spark, "purchase", [("PO1", "20", "V1", "01", T(2019, 10, 1), "u1"),
                                       ("PO2", "20", "V1", "02", T(2019, 11, 1), "u9")])
    ledger = frame(spark, "transact", [
        ("V1", None, None, "20", None, "PO1", None, T(2019, 10, 5), "K1"),
        ("V1", None, None, "20", None, "PO2", None, T(2019, 11, 2), "K1")])
    users = spark.createDataFrame([("u1", "u1@example.com", "Lee", "Ann")],
                                  "uid string, email string, lname string, fname string")
    role_users = spark.createDataFrame([("u1", 2)], "spiuser string, role_id int")
    roles = spark.createDataFrame([(1, "PO RECEIVERS"), (2, "BUYERS")], "role_id int, role_descript string")
    base = purchasing.po_requestors(orders, ledger, sort=False)
    got = {r.po_no: (r.requestor, r.email) for r in purchasing.requestor_contacts(base, users).collect()}
    assert got == {"PO1": ("u1", "u1@example.com"), "PO2": (None, None)}
    buyers = purchasing.requestor_contacts(base, users, role_users, roles, require_role="BUY")
    assert [r.po_no for r in buyers.collect()] == ["PO1"]
    receivers = purchasing.requestor_contacts(base, users, role_users, roles, require_role="RECEIVE")
    assert receivers.count() == 0


def test_department_from_a_lookup_table(spark):
    # Made-up department lookup.
    dept = spark.createDataFrame([(110, "Admin "), (628, "Care")], "code int, desc_x string")
    src = feed_sources(spark, extra={"employee": [(3,) + BASE["employee"][1:14] + (None,)]})
    got = {r.empl_no: r.department for r in people.employee_name_forms(src.employee, dept).collect()}
    assert got == {1: "110-Admin", 3: "-"}
    as_map = {r.empl_no: r.department
              for r in people.employee_name_forms(src.employee, {110: "Admin"}).collect()}
    assert as_map == got


def test_exclusion_reason_of_rate_copies_with_different_calendars(spark):
    other_calendar = BASE["payrate"][:2] + ("Z",) + BASE["payrate"][3:]
    src = feed_sources(spark, extra={"payrate": [other_calendar]})
    rows = benefits.feed_exclusion_reasons(src.payrate, src.employee, src.person, src.posnhist,
                                           src.clstable).collect()
    assert [r.reason for r in rows] == ["eligible"]
    gone = feed_sources(spark, {"payrate": {"cal_type": "Z"}, "person": {"term_date": T(2020, 1, 1)}},
                        extra={"payrate": [BASE["payrate"][:2] + (None,) + BASE["payrate"][3:]]})
    rows = benefits.feed_exclusion_reasons(gone.payrate, gone.employee, gone.person, gone.posnhist,
                                           gone.clstable).collect()
    assert [r.reason for r in rows] == ["invalid_calendar"]
