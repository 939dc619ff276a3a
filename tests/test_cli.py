import tempfile

from backoffice.__main__ import main, products
from tests.conftest import data_dir


def test_every_product_is_listed():
    names = products()
    assert {"ap_checks", "benefits_detail", "payroll_checks", "employee_detail_latest"} <= set(names)


def test_run_writes_the_product(spark):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/aging"
    assert main(["run", "invoice_aging", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["vend_no", "bucket", "lines", "amount"]


def test_run_time_reaches_the_product(spark):
    def run(product, as_of):
        out = tempfile.mkdtemp(prefix="cli-test-") + "/out"
        return main(["run", product, data_dir("sf0.001"), out, "--as-of", as_of]), out

    code, out = run("benefits_header", "2021-07-01T09:30")
    assert code == 0 and spark.read.parquet(out).first().time == '"0930"'
    code, out = run("benefits_header", "now")
    assert code == 0 and spark.read.parquet(out).first().creation_date.year > 2021
    assert run("ap_checks", "now")[0] == 2
