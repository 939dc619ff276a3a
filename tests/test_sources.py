import tempfile

import pytest
from pyspark.sql import functions as F

from backoffice.plans import purchasing
from backoffice.sources.store import publish_view
from backoffice.sources.tables import SchemaMismatch, Sources, read_raw
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_tables_from_another_format_and_the_catalog(spark):
    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="sources-test-")
    read_raw(spark, base, "purchase").write.orc(f"{work}/purchase_orc")
    read_raw(spark, base, "transact").write.parquet(f"{work}/ledger")
    spark.sql(f"CREATE TABLE IF NOT EXISTS ledger_elsewhere USING parquet LOCATION '{work}/ledger'")
    src = Sources(spark, "/nonexistent", {
        "purchase": {"format": "orc", "path": f"{work}/purchase_orc"},
        "transact": {"table": "ledger_elsewhere"},
    })
    assert_same(purchasing.po_requestors(src.purchase, src.transact), duck(base),
                purchasing.PO_REQUESTORS_SQL)


def test_requestor_rows_come_sorted_by_department(spark):
    rows = purchasing.run_po_requestors(spark, data_dir("sf0.01")).collect()
    depts = [r.dept_number for r in rows]
    assert depts == sorted(depts, key=lambda d: (d is not None, d or ""))


def test_source_with_changed_type_is_refused(spark):
    bad = spark.createDataFrame([(1, "x")], "vend_no int, ven_name string")
    with pytest.raises(SchemaMismatch):
        Sources(spark, "/nonexistent", {"vendor": bad}).vendor


def test_loading_trims_only_trailing_spaces(spark):
    # Made-up vendor rows with padding on both sides and a tab.
    df = spark.createDataFrame([(" 01  ", "A\t "), ("02", None)], "vend_no string, ven_name string")
    got = Sources(spark, "/nonexistent", {"vendor": df}).vendor.collect()
    assert [tuple(r) for r in got] == [(" 01", "A\t"), ("02", None)]


def test_published_view_is_queryable_by_name(spark):
    base = data_dir("odd")
    publish_view(purchasing.run_invoices(spark, base), "invoice_view_test")
    n = spark.sql("SELECT count(*) FROM invoice_view_test").first()[0]
    assert n == duck(base).execute(f"SELECT count(*) FROM ({purchasing.INVOICES_SQL})").fetchone()[0]
