import os
import tempfile

import pytest
from pyspark.sql import functions as F

from backoffice.plans import audits, purchasing, views
from backoffice.sources.changes import newest_rows
from backoffice.sources.store import read_ledger_store, store_partition_counts, write_ledger_store
from backoffice.sources.tables import SchemaMismatch, Sources, ddl_schema, read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_store_round_trip_and_partition_rewrite(spark, scale):
    base = data_dir(scale)
    ledger = read_table(spark, base, "transact")
    path = tempfile.mkdtemp(prefix="store-test-") + "/ledger"
    write_ledger_store(ledger, path)
    assert _same_bag(read_ledger_store(spark, path), ledger)
    assert_same(store_partition_counts(spark, path), duck(base), views.LEDGER_STORE_BY_YEAR_SQL)
    # Rewrite one year with only half of its rows: that partition shrinks, the others stay.
    year = ledger.where(F.col("yr").isNotNull()).select("yr").first()[0]
    half = ledger.where((F.col("yr") == year) & (F.col("trans_amt") > 0))
    write_ledger_store(half, path, years=[year])
    assert _same_bag(read_ledger_store(spark, path, years=[year]), half)
    assert _same_bag(read_ledger_store(spark, path).where(~F.col("yr").eqNullSafe(year)),
                     ledger.where(~F.col("yr").eqNullSafe(year)))


def test_ledger_store_keeps_empty_and_null_years_apart(spark):
    rows = [("V1", "1", None, "", None, None, None, None, None),
            ("V1", "1", None, None, None, None, None, None, None),
            ("V1", "1", None, "05", None, None, None, None, None)]
    ledger = spark.createDataFrame(rows, Sources(spark, data_dir("odd")).transact.schema)
    path = tempfile.mkdtemp(prefix="store-test-") + "/ledger"
    write_ledger_store(ledger, path)
    assert _same_bag(read_ledger_store(spark, path), ledger)
    counts = {r.yr: r.rows for r in store_partition_counts(spark, path).collect()}
    assert counts == {"": 1, None: 1, "05": 1}


def test_views_are_published_by_name_and_replaced_whole(spark):
    base = data_dir("odd")
    src = Sources(spark, base)
    root = tempfile.mkdtemp(prefix="views-test-")
    first = {r.view: r.rows for r in views.refresh_reporting_views(spark, src, root, "r1").collect()}
    assert set(first) == {"payroll_checks", "ap_checks", "purchase_orders", "invoices",
                          "employee_detail_latest", "employee_detail_all", "employee_basic",
                          "po_requestors", "employee_licenses"}
    assert_same(spark.table("ap_checks"), duck(base), purchasing.AP_CHECKS_SQL)
    second = {r.view: r.rows for r in views.refresh_reporting_views(spark, src, root, "r2").collect()}
    assert first == second
    assert spark.sql("SELECT count(*) FROM invoices").first()[0] == second["invoices"]


def test_entry_load_quarantines_and_counts(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="load-test-")
    counts = audits.load_and_validate(spark, base, out)
    assert_same(counts, duck(base), audits.SOURCE_LOAD_VALIDATE_SQL)
    kept = spark.read.parquet(f"{out}/conformed/vendor").where(~F.col("quarantined"))
    assert kept.where(F.col("vend_no").endswith(" ")).count() == 0


def test_entry_load_fails_on_changed_type(spark):
    bad_dir = tempfile.mkdtemp(prefix="bad-src-")
    # A made-up vendor file whose vendor number became an integer.
    spark.createDataFrame([(1, "x")], "vend_no int, ven_name string") \
        .write.parquet(os.path.join(bad_dir, "vendor.parquet"))
    with pytest.raises(SchemaMismatch):
        audits.load_and_validate(spark, bad_dir, tempfile.mkdtemp(prefix="load-test-"),
                                 tables=["vendor"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_vendors_within_error_bounds(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(
        "SELECT rtrim(vend_no, ' '), count(*) FROM transact WHERE rtrim(check_no, ' ') > '0' "
        "GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.vend_no: r.est_lines for r in purchasing.run_approx_top_vendors(spark, base).collect()}
    assert len(got) <= 20
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for v, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert v in got


def test_products_run_from_the_validated_load(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="load-test-")
    audits.load_and_validate(spark, base, out)
    loaded = audits.conformed_sources(spark, out)
    direct = Sources(spark, base)
    a = purchasing.ap_checks(loaded.transact, loaded.vendor)
    b = purchasing.ap_checks(direct.transact, direct.vendor)
    assert _same_bag(a, b)


def test_newest_change_of_a_key_counts(spark, tmp_path):
    schema, root = ddl_schema("k string, v bigint, n bigint"), f"{tmp_path}/log"
    read = lambda: sorted(((r.k, r.v) for r in newest_rows(spark, root, schema, ["k"], [F.desc("n")]).collect()), key=str)
    assert read() == []
    for rows in ([("a", 1, 1), ("b", 2, 1), (None, 3, 1)], [("a", 10, 2), (None, 30, 2)], [("a", 10, 2)], []):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(root)
    assert read() == [("a", 10), ("b", 2), (None, 30)]


def test_rewriting_years_to_nothing_and_the_whole_store(spark, tmp_path):
    ledger = Sources(spark, data_dir("sf0.001")).transact
    path = f"{tmp_path}/ledger"
    write_ledger_store(ledger, path)
    others = ledger.where("yr IS NULL OR yr <> '19'")
    write_ledger_store(others, path, years=["19"])
    assert read_ledger_store(spark, path).count() == others.count()
    write_ledger_store(ledger.where("yr = '19'"), path)
    assert read_ledger_store(spark, path).count() == ledger.where("yr = '19'").count()


def test_unreadable_changes_are_no_empty_table(spark, tmp_path, monkeypatch):
    def fails(*args, **kwargs):
        raise OSError("store not reachable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(type(spark.read), "parquet", fails)
        newest_rows(spark, f"{tmp_path}/log", ddl_schema("k string, n bigint"), ["k"], [F.desc("n")])


def test_a_table_without_usable_rows_loads_as_empty(spark, tmp_path):
    """Made-up vendors without a number: all are quarantined, and readers of the load find no row."""
    rows = spark.createDataFrame([(None, "A"), ("  ", "B")], "vend_no string, ven_name string")
    rows.write.parquet(f"{tmp_path}/in/vendor.parquet")
    counts = audits.load_and_validate(spark, f"{tmp_path}/in", f"{tmp_path}/out", tables=["vendor"]).collect()
    assert [tuple(r) for r in counts] == [("vendor", 2, 0, 2)]
    assert audits.conformed_sources(spark, f"{tmp_path}/out", tables=["vendor"]).vendor.count() == 0
