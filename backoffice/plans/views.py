"""Materialising the reporting views and the year-partitioned ledger store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.plans import payroll, people, purchasing
from backoffice.sources.store import publish_tables, store_partition_counts, write_ledger_store
from backoffice.sources.tables import Sources
from backoffice.session import new_run_id, shared_dir


def reporting_views(src: Sources, w2employee: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every reporting view with default parameters, by name.

    The tax-year view needs a tax-year table, which the HR sources do not
    include; pass it as ``w2employee`` to publish that view too.
    """
    views = {
        "payroll_checks": payroll.payroll_checks(src.employee, src.checkhi2, src.checkhis),
        "ap_checks": purchasing.ap_checks(src.transact, src.vendor),
        "purchase_orders": purchasing.purchase_orders(src.transact, src.vendor),
        "invoices": purchasing.invoices(src.transact, src.vendor),
        "employee_detail_latest": people.employee_detail_latest(
            src.employee, src.person, src.payrate, src.clstable),
        "employee_detail_all": people.employee_detail_all(
            src.employee, src.person, src.payrate, src.clstable),
        "employee_basic": people.employee_basic(src.employee),
        "po_requestors": purchasing.po_requestors(src.purchase, src.transact, sort=False),
        "employee_licenses": people.employee_licenses(src.employee, src.emp_certificate),
    }
    if w2employee is not None:
        views["w2_latest_year"] = payroll.w2_latest_year(w2employee)
    return views


def refresh_reporting_views(spark: SparkSession, src: Sources, root: str, run_id: str,
                            w2employee: DataFrame | None = None) -> DataFrame:
    """Write every view as a named table, switch the names together, report row counts.

    Counts are read from the published tables, whose Parquet footers carry
    row counts, so the views are not computed twice.
    """
    published = publish_tables(spark, reporting_views(src, w2employee), root, run_id)
    counts = [(name, spark.table(name).count()) for name in published]
    return spark.createDataFrame(counts, "view string, rows bigint")


def run_ledger_store_by_year(spark: SparkSession, source_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Write the conformed ledger to a year-partitioned store and count rows per partition."""
    target = store_dir or shared_dir(spark, "stores", "ledger", new_run_id())
    write_ledger_store(Sources(spark, source_dir).transact, target)
    return store_partition_counts(spark, target)


LEDGER_STORE_BY_YEAR_SQL = """
SELECT rtrim(yr, ' ') AS yr, count(*) AS rows FROM transact GROUP BY 1
"""

