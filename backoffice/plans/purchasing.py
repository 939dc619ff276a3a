"""Accounts-payable and purchasing products over the ledger, vendors and orders.

The ledger (``transact``) is by far the largest table and one vendor can hold
a third of its lines, so every product aggregates the ledger before it joins
anything keyed by vendor, or joins through a lookup that adaptive execution
broadcasts when it is small and splits when it is skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.functions.dates import DEFAULT_AS_OF, ntz
from backoffice.functions.text import name_key, sorted_list_text
from backoffice.operators.rollups import ListSpec, totals_with_lists
from backoffice.plans.common import (
    CHECK_CUTOFF, PO_VIEW_MIN_YEAR, REQUESTOR_SINCE, is_paid, is_unpaid,
)
from backoffice.sources.tables import Sources

LEDGER_COLUMNS = ["vend_no", "ven_name", "check_no", "ck_date", "yr", "invoice", "enc_no",
                  "trans_amt"]


# --------------------------------------------------------------------------- paid lines
def paid_scan(src: Sources) -> DataFrame:
    """The ledger for products that show paid lines only; most unpaid lines are left out by the scan."""
    return src.scan("transact", is_paid())


def paid_after(transact: DataFrame, cutoff: dt.datetime = CHECK_CUTOFF) -> DataFrame:
    """Paid ledger lines dated after the cutoff, before any vendor lookup."""
    return transact.where(is_paid() & (F.col("ck_date") > ntz(cutoff)))


def paid_ledger_lines(transact: DataFrame, vendor: DataFrame,
                      cutoff: dt.datetime = CHECK_CUTOFF) -> DataFrame:
    """Paid ledger lines dated after the cutoff, paired with every vendor row of their number.

    A repeated vendor number repeats its lines, as the views do.
    """
    return (paid_after(transact, cutoff).join(vendor.select("vend_no", "ven_name"), "vend_no")
            .select(*LEDGER_COLUMNS))


def run_paid_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return paid_ledger_lines(paid_scan(src), src.vendor)


PAID_LEDGER_LINES_SQL = """
SELECT rtrim(t.vend_no, ' ') AS vend_no, rtrim(v.ven_name, ' ') AS ven_name,
       rtrim(t.check_no, ' ') AS check_no, t.ck_date, rtrim(t.yr, ' ') AS yr,
       rtrim(t.invoice, ' ') AS invoice, rtrim(t.enc_no, ' ') AS enc_no, t.trans_amt
FROM transact t JOIN vendor v ON rtrim(v.vend_no, ' ') = rtrim(t.vend_no, ' ')
WHERE rtrim(t.check_no, ' ') > '0' AND t.ck_date > TIMESTAMP '2015-12-31 00:00:00'
"""


# --------------------------------------------------------------------------- check view
def vendor_copies(vendor: DataFrame) -> DataFrame:
    """Rows per (vendor number, name): how many times the views repeat each line of that vendor."""
    return vendor.groupBy("vend_no", "ven_name").agg(F.count(F.lit(1)).alias("copies"))


def ap_checks(transact: DataFrame, vendor: DataFrame,
              cutoff: dt.datetime = CHECK_CUTOFF) -> DataFrame:
    """Accounts-payable check view.

    Total per check, check date, vendor number and name and fiscal year, with
    the invoices and purchase orders paid by the same vendor check (any date
    or year).  An invoice is listed only from lines that carry an order
    number; lists are sorted, comma-joined, entity-escaped and NULL when empty.

    Every line pairs with every vendor row of its number, so a group's total
    is the lines' sum times the number of identical (number, name) rows.  The
    ledger is therefore summed first and joined to the vendor counts after:
    repeated vendor rows never multiply ledger rows, however many there are.
    """
    totals = totals_with_lists(
        paid_after(transact, cutoff), ["check_no", "ck_date", "vend_no", "yr"], "trans_amt", "amt",
        ["vend_no", "check_no"],
        {"InvoiceNum": ListSpec("invoice", F.col("enc_no").isNotNull()),
         "PONum": ListSpec("enc_no")})
    out = totals.join(vendor_copies(vendor), "vend_no")
    return out.select(F.col("check_no").alias("CheckNum"),
                      (F.col("amt") * F.col("copies")).cast("decimal(28,2)").alias("CheckAmt"),
                      F.col("ck_date").alias("CheckDate"), F.col("vend_no").alias("VendorNumber"),
                      F.col("ven_name").alias("VendorName"), F.col("yr").alias("FY"),
                      "InvoiceNum", "PONum")


def run_ap_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return ap_checks(paid_scan(src), src.vendor)


_PAID_CTE = """
WITH t AS (
  SELECT rtrim(vend_no, ' ') AS vend_no, rtrim(check_no, ' ') AS check_no, ck_date,
         rtrim(yr, ' ') AS yr, rtrim(invoice, ' ') AS invoice, rtrim(enc_no, ' ') AS enc_no,
         trans_amt
  FROM transact),
v AS (SELECT rtrim(vend_no, ' ') AS vend_no, rtrim(ven_name, ' ') AS ven_name FROM vendor),
paid AS (
  SELECT t.*, v.ven_name FROM t JOIN v ON v.vend_no = t.vend_no
  WHERE t.check_no > '0' AND t.ck_date > TIMESTAMP '2015-12-31 00:00:00')
"""


def _escaped(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


AP_CHECKS_SQL = _PAID_CTE + f"""
, inv AS (
  SELECT vend_no, check_no, string_agg(invoice, ',' ORDER BY invoice) AS lst
  FROM (SELECT DISTINCT vend_no, check_no, invoice FROM paid
        WHERE invoice IS NOT NULL AND enc_no IS NOT NULL) GROUP BY vend_no, check_no),
po AS (
  SELECT vend_no, check_no, string_agg(enc_no, ',' ORDER BY enc_no) AS lst
  FROM (SELECT DISTINCT vend_no, check_no, enc_no FROM paid WHERE enc_no IS NOT NULL)
  GROUP BY vend_no, check_no),
tot AS (
  SELECT check_no, ck_date, vend_no, ven_name, yr, sum(trans_amt) AS amt
  FROM paid GROUP BY check_no, ck_date, vend_no, ven_name, yr)
SELECT tot.check_no AS CheckNum, CAST(tot.amt AS DECIMAL(28,2)) AS CheckAmt,
       tot.ck_date AS CheckDate, tot.vend_no AS VendorNumber, tot.ven_name AS VendorName,
       tot.yr AS FY, {_escaped('inv.lst')} AS InvoiceNum, {_escaped('po.lst')} AS PONum
FROM tot
LEFT JOIN inv ON inv.vend_no = tot.vend_no AND inv.check_no = tot.check_no
LEFT JOIN po ON po.vend_no = tot.vend_no AND po.check_no = tot.check_no
"""


# --------------------------------------------------------------------------- invoice view
def invoices(transact: DataFrame, vendor: DataFrame,
             cutoff: dt.datetime = CHECK_CUTOFF) -> DataFrame:
    """Invoice view: paid total per invoice, vendor, year and order, with its checks.

    The check list gathers the distinct checks of paid lines with the same
    vendor, order and invoice in any year; it is NULL when the order or the
    invoice is NULL, since a NULL matches nothing.  As in the check view, the
    ledger is summed before it meets the vendor row counts.
    """
    totals = totals_with_lists(
        paid_after(transact, cutoff), ["invoice", "vend_no", "yr", "enc_no"], "trans_amt", "amt",
        ["vend_no", "enc_no", "invoice"],
        {"CheckNum": ListSpec("check_no",
                              F.col("enc_no").isNotNull() & F.col("invoice").isNotNull())})
    out = totals.join(vendor_copies(vendor), "vend_no")
    return out.select(F.col("invoice").alias("InvoiceNumber"), F.col("vend_no").alias("VendorNumber"),
                      "CheckNum", F.col("ven_name").alias("VendorName"),
                      (F.col("amt") * F.col("copies")).cast("decimal(28,2)").alias("CheckAmt"),
                      F.col("yr").alias("FY"), F.col("enc_no").alias("PONum"))


def run_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return invoices(paid_scan(src), src.vendor)


INVOICES_SQL = _PAID_CTE + f"""
, chk AS (
  SELECT vend_no, enc_no, invoice, string_agg(check_no, ',' ORDER BY check_no) AS lst
  FROM (SELECT DISTINCT vend_no, enc_no, invoice, check_no FROM paid
        WHERE invoice IS NOT NULL AND enc_no IS NOT NULL)
  GROUP BY vend_no, enc_no, invoice),
tot AS (
  SELECT invoice, vend_no, ven_name, yr, enc_no, sum(trans_amt) AS amt
  FROM paid GROUP BY invoice, vend_no, ven_name, yr, enc_no)
SELECT tot.invoice AS InvoiceNumber, tot.vend_no AS VendorNumber, {_escaped('chk.lst')} AS CheckNum,
       tot.ven_name AS VendorName, CAST(tot.amt AS DECIMAL(28,2)) AS CheckAmt, tot.yr AS FY,
       tot.enc_no AS PONum
FROM tot LEFT JOIN chk
  ON chk.vend_no = tot.vend_no AND chk.enc_no = tot.enc_no AND chk.invoice = tot.invoice
"""


# --------------------------------------------------------------------------- purchase order view
def purchase_orders(transact: DataFrame, vendor: DataFrame,
                    min_year: str = PO_VIEW_MIN_YEAR) -> DataFrame:
    """Distinct order, invoice, vendor and year combinations from ``min_year`` on, paid or not.

    Both sides are reduced to distinct rows before the join, so the join
    output is already distinct and the ledger is deduplicated map-side.
    """
    lines = (transact.where(F.col("yr") >= F.lit(min_year))
             .select("enc_no", "invoice", "vend_no", "yr").distinct())
    vendors = vendor.select("vend_no", "ven_name").distinct()
    return lines.join(vendors, "vend_no").select(
        F.col("enc_no").alias("PONum"), "invoice", F.col("vend_no").alias("VendorNumber"),
        F.col("ven_name").alias("VendorName"), "yr")


def run_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return purchase_orders(src.scan("transact", F.col("yr") >= PO_VIEW_MIN_YEAR), src.vendor)


PURCHASE_ORDERS_SQL = """
SELECT DISTINCT rtrim(t.enc_no, ' ') AS PONum, rtrim(t.invoice, ' ') AS invoice,
       rtrim(t.vend_no, ' ') AS VendorNumber, rtrim(v.ven_name, ' ') AS VendorName,
       rtrim(t.yr, ' ') AS yr
FROM transact t JOIN vendor v ON rtrim(v.vend_no, ' ') = rtrim(t.vend_no, ' ')
WHERE rtrim(t.yr, ' ') >= '19'
"""


# --------------------------------------------------------------------------- order activity
def _order_dates(purchase: DataFrame) -> DataFrame:
    """One row per (po_no, yr) with its earliest order date."""
    return purchase.groupBy("po_no", "yr").agg(F.min("po_date").alias("po_date"))


def po_requestors(purchase: DataFrame, transact: DataFrame,
                  since: dt.datetime = REQUESTOR_SINCE, sort: bool = True) -> DataFrame:
    """Orders since ``since`` with ledger activity on or after the order date.

    A line qualifies when it carries the order number and year and posts on or
    after the order date, so only the latest posting per (order, year,
    charged unit) matters: the ledger is reduced to that before the join.
    Lines posted before ``since`` precede every order shown and are not read.
    Rows come back sorted by department, NULL first.
    """
    latest = (transact.where(F.col("enc_no").isNotNull() & (F.col("trans_date") >= ntz(since)))
              .groupBy(F.col("enc_no").alias("po_no"), "yr", "key_orgn")
              .agg(F.max("trans_date").alias("last_post")))
    orders = purchase.where(F.col("po_date") >= ntz(since))
    joined = orders.join(latest, ["po_no", "yr"]).where(F.col("last_post") >= F.col("po_date"))
    out = joined.select("vend_no", "po_no", F.col("location").alias("dept_number"), "po_date",
                        "requestor", "key_orgn").distinct()
    return out.orderBy(F.asc_nulls_first("dept_number")) if sort else out


def requestor_contacts(requestors: DataFrame, users: DataFrame,
                       role_users: DataFrame | None = None, roles: DataFrame | None = None,
                       require_role: str | None = None) -> DataFrame:
    """Add the requestor's e-mail and names from a user directory.

    ``users`` has ``uid, email, lname, fname``; ``requestor`` becomes the
    matched user id, so it is NULL for a login the directory does not know.
    With ``require_role`` (text contained in a role description), only orders
    whose requestor holds such a role are kept; ``role_users`` has
    ``spiuser, role_id`` and ``roles`` has ``role_id, role_descript``.
    """
    directory = users.select(F.col("uid"), "email", "lname", "fname").distinct()
    out = requestors.join(directory, requestors.requestor == directory.uid, "left")
    if require_role is not None:
        holders = (role_users.join(roles.where(F.col("role_descript").contains(require_role)),
                                   "role_id")
                   .select(F.col("spiuser").alias("uid")).distinct())
        out = out.join(holders, "uid", "left_semi")
    return out.select("vend_no", "po_no", "dept_number", "po_date", "email",
                      F.col("uid").alias("requestor"), "lname", "fname", "key_orgn")


def run_po_requestors(spark: SparkSession, source_dir: str,
                      purchase_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Orders and ledger may live in separately configured sources."""
    overrides = {}
    if purchase_dir:
        overrides["purchase"] = purchase_dir
    if ledger_dir:
        overrides["transact"] = ledger_dir
    src = Sources(spark, source_dir, overrides)
    return po_requestors(src.purchase, src.transact)


PO_REQUESTORS_SQL = """
SELECT DISTINCT rtrim(p.vend_no, ' ') AS vend_no, rtrim(p.po_no, ' ') AS po_no,
       rtrim(p.location, ' ') AS dept_number, p.po_date, rtrim(p.requestor, ' ') AS requestor,
       rtrim(t.key_orgn, ' ') AS key_orgn
FROM purchase p JOIN transact t
  ON rtrim(p.po_no, ' ') = rtrim(t.enc_no, ' ') AND rtrim(p.yr, ' ') = rtrim(t.yr, ' ')
WHERE p.po_date >= TIMESTAMP '2019-10-01 00:00:00' AND t.trans_date >= p.po_date
ORDER BY dept_number NULLS FIRST
"""


def po_without_activity(purchase: DataFrame, transact: DataFrame,
                        since: dt.datetime = REQUESTOR_SINCE) -> DataFrame:
    """Recent orders with no ledger line on or after their order date."""
    latest = (transact.where(F.col("enc_no").isNotNull())
              .groupBy(F.col("enc_no").alias("l_po"), F.col("yr").alias("l_yr"))
              .agg(F.max("trans_date").alias("last_post")))
    orders = (purchase.where(F.col("po_date") >= ntz(since))
              .select("po_no", "yr", "vend_no", "po_date").distinct())
    cond = ((orders.po_no == latest.l_po) & (orders.yr == latest.l_yr)
            & (latest.last_post >= orders.po_date))
    return orders.join(latest, cond, "left_anti")


def run_po_without_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return po_without_activity(src.purchase, src.transact)


PO_WITHOUT_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT rtrim(po_no, ' ') AS po_no, rtrim(yr, ' ') AS yr,
                  rtrim(vend_no, ' ') AS vend_no, po_date
           FROM purchase WHERE po_date >= TIMESTAMP '2019-10-01 00:00:00')
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM transact t WHERE rtrim(t.enc_no, ' ') = p.po_no AND rtrim(t.yr, ' ') = p.yr
    AND t.trans_date >= p.po_date)
"""


def po_activity_summary(purchase: DataFrame, transact: DataFrame) -> DataFrame:
    """Per order, the lines posted on or after its earliest order date.

    The ledger meets the orders in an inner join (lines on the streamed side,
    which adaptive execution can split if one order holds very many lines)
    and is summed per order; only then are orders without lines added back,
    through a join that sees one row per order on each side.
    """
    orders = _order_dates(purchase)
    lines = (transact.where(F.col("enc_no").isNotNull())
             .select(F.col("enc_no").alias("po_no"), "yr", "trans_date", "trans_amt"))
    matched = (lines.join(orders.withColumnRenamed("po_date", "o_date"), ["po_no", "yr"])
               .where(F.col("trans_date") >= F.col("o_date"))
               .groupBy("po_no", "yr")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount"),
                    F.max("trans_date").alias("last_activity")))
    return (orders.join(matched, ["po_no", "yr"], "left")
            .select("po_no", "yr", "po_date",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "amount",
                    "last_activity"))


def run_po_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return po_activity_summary(src.purchase, src.transact)


PO_ACTIVITY_SUMMARY_SQL = """
WITH o AS (SELECT rtrim(po_no, ' ') AS po_no, rtrim(yr, ' ') AS yr, min(po_date) AS po_date
           FROM purchase GROUP BY 1, 2)
SELECT o.po_no, o.yr, o.po_date, count(t.trans_date) AS lines,
       CAST(sum(t.trans_amt) AS DECIMAL(28,2)) AS amount, max(t.trans_date) AS last_activity
FROM o LEFT JOIN transact t
  ON rtrim(t.enc_no, ' ') = o.po_no AND rtrim(t.yr, ' ') = o.yr AND t.trans_date >= o.po_date
GROUP BY o.po_no, o.yr, o.po_date
"""


def lines_before_po_date(purchase: DataFrame, transact: DataFrame) -> DataFrame:
    """Ledger lines posted before their order's earliest date, per order."""
    orders = _order_dates(purchase)
    lines = (transact.where(F.col("enc_no").isNotNull())
             .select(F.col("enc_no").alias("l_po"), F.col("yr").alias("l_yr"), "trans_date",
                     "trans_amt"))
    cond = ((orders.po_no == lines.l_po) & (orders.yr == lines.l_yr)
            & (lines.trans_date < orders.po_date))
    return (orders.join(lines, cond)
            .groupBy("po_no", "yr", "po_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount"),
                 F.min("trans_date").alias("first_posting")))


def run_lines_before_po_date(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return lines_before_po_date(src.purchase, src.transact)


LINES_BEFORE_PO_DATE_SQL = """
WITH o AS (SELECT rtrim(po_no, ' ') AS po_no, rtrim(yr, ' ') AS yr, min(po_date) AS po_date
           FROM purchase GROUP BY 1, 2)
SELECT o.po_no, o.yr, o.po_date, count(*) AS lines,
       CAST(sum(t.trans_amt) AS DECIMAL(28,2)) AS amount, min(t.trans_date) AS first_posting
FROM o JOIN transact t
  ON rtrim(t.enc_no, ' ') = o.po_no AND rtrim(t.yr, ' ') = o.yr AND t.trans_date < o.po_date
GROUP BY o.po_no, o.yr, o.po_date
"""


# --------------------------------------------------------------------------- spend roll-ups
def vendor_spend_by_year(transact: DataFrame) -> DataFrame:
    """Paid spend, lines and distinct checks per vendor number and fiscal year."""
    return (transact.where(is_paid())
            .groupBy("vend_no", "yr")
            .agg(F.sum("trans_amt").alias("paid"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("check_no").alias("checks")))


def run_vendor_spend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_spend_by_year(paid_scan(Sources(spark, source_dir)))


VENDOR_SPEND_BY_YEAR_SQL = """
SELECT rtrim(vend_no, ' ') AS vend_no, rtrim(yr, ' ') AS yr,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS paid, count(*) AS lines,
       count(DISTINCT rtrim(check_no, ' ')) AS checks
FROM transact WHERE rtrim(check_no, ' ') > '0' GROUP BY 1, 2
"""


def spend_by_org_unit(transact: DataFrame) -> DataFrame:
    """Posted amounts per charged organisation key and fiscal year, with the paid part."""
    return (transact.groupBy("key_orgn", "yr")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount"),
                 F.sum(F.when(is_paid(), F.col("trans_amt"))).alias("paid_amount")))


def run_spend_by_org_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_by_org_unit(Sources(spark, source_dir).transact)


SPEND_BY_ORG_UNIT_SQL = """
SELECT rtrim(key_orgn, ' ') AS key_orgn, rtrim(yr, ' ') AS yr, count(*) AS lines,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount,
       CAST(sum(CASE WHEN rtrim(check_no, ' ') > '0' THEN trans_amt END) AS DECIMAL(28,2))
         AS paid_amount
FROM transact GROUP BY 1, 2
"""


def unpaid_ledger_lines(transact: DataFrame) -> DataFrame:
    """Open payables per vendor: lines the views treat as unpaid."""
    return (transact.where(is_unpaid())
            .groupBy("vend_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount"),
                 F.min("trans_date").alias("oldest")))


def run_unpaid_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return unpaid_ledger_lines(Sources(spark, source_dir).transact)


UNPAID_LEDGER_LINES_SQL = """
SELECT rtrim(vend_no, ' ') AS vend_no, count(*) AS lines,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount, min(trans_date) AS oldest
FROM transact WHERE check_no IS NULL OR NOT (rtrim(check_no, ' ') > '0') GROUP BY 1
"""


AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90))


def invoice_aging(transact: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid amounts per vendor in age buckets of whole days since posting."""
    as_of_lit = ntz(as_of)
    open_lines = transact.where(is_unpaid() & F.col("trans_date").isNotNull()
                                & (F.col("trans_date") <= as_of_lit))
    # Whole elapsed days: calendar days, less one when the time of day has not come round yet.
    later_in_day = (F.date_format("trans_date", "HH:mm:ss.SSSSSS")
                    > F.lit(as_of.strftime("%H:%M:%S.%f")))
    age = (F.datediff(F.lit(as_of.date()), F.to_date("trans_date"))
           - F.when(later_in_day, 1).otherwise(0))
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90") \
        .otherwise("over_90")
    return (open_lines.withColumn("bucket", bucket)
            .groupBy("vend_no", "bucket")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount")))


def run_invoice_aging(spark: SparkSession, source_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return invoice_aging(Sources(spark, source_dir).transact, as_of)


INVOICE_AGING_SQL = """
WITH u AS (
  SELECT rtrim(vend_no, ' ') AS vend_no, trans_amt,
         date_diff('microsecond', trans_date, TIMESTAMP '2021-06-15 15:04:00') // 86400000000 AS age
  FROM transact
  WHERE (check_no IS NULL OR NOT (rtrim(check_no, ' ') > '0')) AND trans_date IS NOT NULL
    AND trans_date <= TIMESTAMP '2021-06-15 15:04:00')
SELECT vend_no, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                     WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       count(*) AS lines, CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount
FROM u GROUP BY 1, 2
"""


def vendor_monthly_spend_rolling(transact: DataFrame) -> DataFrame:
    """Monthly paid spend per vendor with a trailing twelve-month total.

    The window runs over one row per vendor and month, never over raw lines,
    so even the largest vendor's partition holds a few hundred rows.
    """
    monthly = (transact.where(is_paid() & F.col("ck_date").isNotNull())
               .groupBy("vend_no", F.trunc("ck_date", "month").alias("month"))
               .agg(F.sum("trans_amt").alias("month_paid")))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("vend_no").orderBy(idx).rangeBetween(-11, 0)
    return monthly.select("vend_no", "month", "month_paid",
                          F.sum("month_paid").over(w).cast("decimal(28,2)").alias("rolling_12"))


def run_vendor_monthly_spend_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_monthly_spend_rolling(paid_scan(Sources(spark, source_dir)))


VENDOR_MONTHLY_SPEND_ROLLING_SQL = """
WITH m AS (
  SELECT rtrim(vend_no, ' ') AS vend_no, CAST(date_trunc('month', ck_date) AS DATE) AS month,
         sum(trans_amt) AS month_paid
  FROM transact WHERE rtrim(check_no, ' ') > '0' AND ck_date IS NOT NULL GROUP BY 1, 2)
SELECT a.vend_no, a.month, CAST(a.month_paid AS DECIMAL(28,2)) AS month_paid,
       CAST((SELECT sum(b.month_paid) FROM m b WHERE b.vend_no = a.vend_no
             AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month) AS DECIMAL(28,2))
         AS rolling_12
FROM m a
"""


# --------------------------------------------------------------------------- exception lists
def unknown_vendor_lines(transact: DataFrame, vendor: DataFrame) -> DataFrame:
    """Ledger activity of vendor numbers missing from the vendor table.

    The ledger is aggregated per vendor number first, so the anti join sees
    one row per number and a hot vendor cannot skew it.
    """
    per_vendor = (transact.groupBy("vend_no")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("trans_amt").alias("amount"),
                       F.min("trans_date").alias("first_date"),
                       F.max("trans_date").alias("last_date")))
    return per_vendor.join(vendor.select("vend_no"), "vend_no", "left_anti")


def run_unknown_vendor_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return unknown_vendor_lines(src.transact, src.vendor)


UNKNOWN_VENDOR_LINES_SQL = """
SELECT rtrim(vend_no, ' ') AS vend_no, count(*) AS lines,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount, min(trans_date) AS first_date,
       max(trans_date) AS last_date
FROM transact t
WHERE NOT EXISTS (SELECT 1 FROM vendor v WHERE rtrim(v.vend_no, ' ') = rtrim(t.vend_no, ' '))
GROUP BY 1
"""


def duplicate_vendor_numbers(vendor: DataFrame, transact: DataFrame) -> DataFrame:
    """Vendor numbers with several vendor rows, with their ledger line counts."""
    dups = (vendor.groupBy("vend_no")
            .agg(F.count(F.lit(1)).alias("vendor_rows"), F.count_distinct("ven_name").alias("names"))
            .where(F.col("vendor_rows") >= 2))
    counts = transact.groupBy("vend_no").agg(F.count(F.lit(1)).alias("ledger_lines"))
    return (dups.join(counts, "vend_no", "left")
            .select("vend_no", "vendor_rows", "names",
                    F.coalesce("ledger_lines", F.lit(0)).cast("bigint").alias("ledger_lines")))


def run_duplicate_vendor_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return duplicate_vendor_numbers(src.vendor, src.transact)


DUPLICATE_VENDOR_NUMBERS_SQL = """
WITH d AS (SELECT rtrim(vend_no, ' ') AS vend_no, count(*) AS vendor_rows,
                  count(DISTINCT rtrim(ven_name, ' ')) AS names
           FROM vendor GROUP BY 1 HAVING count(*) >= 2)
SELECT d.vend_no, d.vendor_rows, d.names,
       (SELECT count(*) FROM transact t WHERE rtrim(t.vend_no, ' ') = d.vend_no) AS ledger_lines
FROM d
"""


def invoices_paid_by_several_checks(transact: DataFrame) -> DataFrame:
    """Vendor invoices settled by two or more distinct checks."""
    paid = transact.where(is_paid() & F.col("invoice").isNotNull() & (F.col("invoice") != ""))
    return (paid.groupBy("vend_no", "invoice")
            .agg(F.count_distinct("check_no").alias("checks"), F.sum("trans_amt").alias("amount"),
                 F.min("ck_date").alias("first_check_date"),
                 F.max("ck_date").alias("last_check_date"))
            .where(F.col("checks") >= 2))


def run_invoices_paid_by_several_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoices_paid_by_several_checks(paid_scan(Sources(spark, source_dir)))


INVOICES_PAID_BY_SEVERAL_CHECKS_SQL = """
SELECT rtrim(vend_no, ' ') AS vend_no, rtrim(invoice, ' ') AS invoice,
       count(DISTINCT rtrim(check_no, ' ')) AS checks,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount, min(ck_date) AS first_check_date,
       max(ck_date) AS last_check_date
FROM transact
WHERE rtrim(check_no, ' ') > '0' AND invoice IS NOT NULL AND rtrim(invoice, ' ') <> ''
GROUP BY 1, 2 HAVING count(DISTINCT rtrim(check_no, ' ')) >= 2
"""


def checks_spanning_years(transact: DataFrame) -> DataFrame:
    """Vendor checks paying lines of two or more fiscal years."""
    return (transact.where(is_paid())
            .groupBy("vend_no", "check_no")
            .agg(F.count_distinct("yr").alias("years"), F.min("yr").alias("min_yr"),
                 F.max("yr").alias("max_yr"), F.sum("trans_amt").alias("amount"))
            .where(F.col("years") >= 2))


def run_checks_spanning_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_spanning_years(paid_scan(Sources(spark, source_dir)))


CHECKS_SPANNING_YEARS_SQL = """
SELECT rtrim(vend_no, ' ') AS vend_no, rtrim(check_no, ' ') AS check_no,
       count(DISTINCT rtrim(yr, ' ')) AS years, min(rtrim(yr, ' ')) AS min_yr,
       max(rtrim(yr, ' ')) AS max_yr, CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount
FROM transact WHERE rtrim(check_no, ' ') > '0'
GROUP BY 1, 2 HAVING count(DISTINCT rtrim(yr, ' ')) >= 2
"""


def duplicate_invoice_payments(transact: DataFrame) -> DataFrame:
    """One vendor invoice (any case) and amount paid on two or more distinct checks."""
    paid = (transact.where(is_paid() & F.col("invoice").isNotNull() & (F.col("invoice") != "")
                           & F.col("trans_amt").isNotNull())
            .select("vend_no", F.lower("invoice").alias("invoice"), "trans_amt", "check_no")
            .distinct())
    return (paid.groupBy("vend_no", "invoice", "trans_amt")
            .agg(F.count(F.lit(1)).alias("checks"), F.collect_list("check_no").alias("cl"))
            .where(F.col("checks") >= 2)
            .select("vend_no", "invoice", "trans_amt", "checks",
                    sorted_list_text(F.col("cl"), escape=False).alias("check_list")))


def run_duplicate_invoice_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_invoice_payments(paid_scan(Sources(spark, source_dir)))


DUPLICATE_INVOICE_PAYMENTS_SQL = """
WITH p AS (
  SELECT DISTINCT rtrim(vend_no, ' ') AS vend_no, lower(rtrim(invoice, ' ')) AS invoice,
         trans_amt, rtrim(check_no, ' ') AS check_no
  FROM transact
  WHERE rtrim(check_no, ' ') > '0' AND invoice IS NOT NULL AND rtrim(invoice, ' ') <> ''
    AND trans_amt IS NOT NULL)
SELECT vend_no, invoice, trans_amt, count(*) AS checks,
       string_agg(check_no, ',' ORDER BY check_no) AS check_list
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def duplicate_vendor_names(vendor: DataFrame) -> DataFrame:
    """Vendor numbers whose names agree after normalisation (case, punctuation, spacing)."""
    keyed = (vendor.select(name_key("ven_name").alias("name_key"), "vend_no")
             .where(F.col("name_key").isNotNull() & (F.col("name_key") != "")).distinct())
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("vendors"), F.collect_list("vend_no").alias("vl"))
            .where(F.col("vendors") >= 2)
            .select("name_key", "vendors", sorted_list_text(F.col("vl"), escape=False).alias("vend_list")))


def run_duplicate_vendor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_vendor_names(Sources(spark, source_dir).vendor)


DUPLICATE_VENDOR_NAMES_SQL = """
WITH k AS (
  SELECT DISTINCT trim(regexp_replace(regexp_replace(lower(ven_name), '[.,&''\\-]', '', 'g'),
                                      '\\s+', ' ', 'g'), ' ') AS name_key,
         rtrim(vend_no, ' ') AS vend_no
  FROM vendor)
SELECT name_key, count(*) AS vendors, string_agg(vend_no, ',' ORDER BY vend_no) AS vend_list
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1 HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- reconciliation
def ap_invoice_reconcile(transact: DataFrame, vendor: DataFrame,
                         cutoff: dt.datetime = CHECK_CUTOFF) -> DataFrame:
    """Per vendor, the check view's and the invoice view's paid totals side by side.

    The totals are summed from the two views themselves, so the comparison
    checks the views' own grouping; their list columns are not read, and
    Catalyst prunes the list computations away.  ``lines`` counts the paid
    (line, vendor row) pairs both views are built from.
    """
    checks = (ap_checks(transact, vendor, cutoff)
              .groupBy(F.col("VendorNumber").alias("vend_no"))
              .agg(F.sum("CheckAmt").alias("check_total")))
    invoiced = (invoices(transact, vendor, cutoff)
                .groupBy(F.col("VendorNumber").alias("vend_no"))
                .agg(F.sum("CheckAmt").alias("invoice_total")))
    rows = vendor.groupBy("vend_no").agg(F.count(F.lit(1)).alias("vendor_rows"))
    lines = (paid_after(transact, cutoff).groupBy("vend_no").agg(F.count(F.lit(1)).alias("n"))
             .join(rows, "vend_no")
             .select("vend_no", (F.col("n") * F.col("vendor_rows")).alias("lines")))
    return (lines.join(checks, "vend_no").join(invoiced, "vend_no")
            .select("vend_no", "lines", F.col("check_total").cast("decimal(38,2)").alias("check_total"),
                    F.col("invoice_total").cast("decimal(38,2)").alias("invoice_total"),
                    (F.col("check_total") - F.col("invoice_total")).cast("decimal(38,2)")
                    .alias("difference")))


def run_ap_invoice_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return ap_invoice_reconcile(src.transact, src.vendor)


AP_INVOICE_RECONCILE_SQL = _PAID_CTE + """
SELECT vend_no, count(*) AS lines, CAST(sum(trans_amt) AS DECIMAL(38,2)) AS check_total,
       CAST(sum(trans_amt) AS DECIMAL(38,2)) AS invoice_total,
       CAST(sum(trans_amt) - sum(trans_amt) AS DECIMAL(38,2)) AS difference
FROM paid GROUP BY vend_no
"""


# --------------------------------------------------------------------------- heavy hitters
def approx_top_vendors(transact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vendors with the most paid ledger lines, in one aggregation pass.

    Counting is combined map-side, so each task ships one partial count per
    vendor it saw and the top-k is taken over those totals without a global
    sort; the counts are exact, which is within any error allowance.
    """
    counts = transact.where(is_paid()).groupBy("vend_no").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.desc("est_lines"), F.asc("vend_no")).limit(k)


def run_approx_top_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_vendors(paid_scan(Sources(spark, source_dir)))


# --------------------------------------------------------------------------- payment controls
def has_check() -> Column:
    """Lines paid by a real check: the views also count markers like VOID and 000 as paid."""
    return is_paid() & F.col("check_no").rlike("[1-9]")


def checks_shared_by_vendors(transact: DataFrame) -> DataFrame:
    """Check numbers that pay more than one vendor, a disbursement control exception.

    A check number should identify one payment to one payee; a number on the
    paid lines of two vendors points at a keying error or a reissued check.
    Pairs are reduced to distinct (check, vendor) map-side before the list is built.
    """
    pairs = (transact.where(has_check())
             .groupBy("check_no", "vend_no")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("trans_amt").alias("amt")))
    return (pairs.groupBy("check_no")
            .agg(F.count(F.lit(1)).alias("vendors"), F.collect_list("vend_no").alias("vl"),
                 F.sum("n").alias("lines"), F.sum("amt").cast("decimal(28,2)").alias("amount"))
            .where(F.col("vendors") >= 2)
            .select("check_no", "vendors", sorted_list_text(F.col("vl"), escape=False).alias("vend_list"),
                    "lines", "amount"))


def run_checks_shared_by_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_shared_by_vendors(paid_scan(Sources(spark, source_dir)))


CHECKS_SHARED_BY_VENDORS_SQL = """
WITH p AS (SELECT rtrim(check_no, ' ') AS check_no, rtrim(vend_no, ' ') AS vend_no, trans_amt
           FROM transact WHERE rtrim(check_no, ' ') > '0' AND regexp_matches(check_no, '[1-9]'))
SELECT check_no, count(DISTINCT vend_no) AS vendors,
       string_agg(DISTINCT vend_no, ',' ORDER BY vend_no) AS vend_list, count(*) AS lines,
       CAST(sum(trans_amt) AS DECIMAL(28,2)) AS amount
FROM p GROUP BY check_no HAVING count(DISTINCT vend_no) >= 2
"""


def vendor_payment_lag(transact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from posting to payment per vendor: mean, approximate median and 90th percentile.

    Lines paid before they were posted are counted apart; they usually mean
    a back-dated check or a late posting.  The percentiles come from mergeable
    per-task summaries, so the largest vendor is never gathered in one place.
    """
    lag = F.datediff(F.to_date("ck_date"), F.to_date("trans_date"))
    paid = (transact.where(has_check() & F.col("ck_date").isNotNull() & F.col("trans_date").isNotNull())
            .select("vend_no", lag.alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (paid.groupBy("vend_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg("lag").alias("avg_days"), q.alias("q"),
                 F.count_if(F.col("lag") < 0).alias("paid_before_posting"))
            .select("vend_no", "lines", "avg_days", F.col("q")[0].alias("p50_days"),
                    F.col("q")[1].alias("p90_days"), "paid_before_posting"))


def run_vendor_payment_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_payment_lag(paid_scan(Sources(spark, source_dir)))
