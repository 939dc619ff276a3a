import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from backoffice.plans import benefits as b
from backoffice.plans import feed
from backoffice.sources.tables import Sources
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (b.run_benefits_eligible_positions, b.BENEFITS_ELIGIBLE_POSITIONS_SQL),
    (b.run_feed_exclusion_reasons, b.FEED_EXCLUSION_REASONS_SQL),
    (b.run_benefits_header, b.BENEFITS_HEADER_SQL),
    (b.run_feed_control_reconcile, b.FEED_CONTROL_RECONCILE_SQL),
    (b.run_benefits_feed_delta, b.BENEFITS_FEED_DELTA_SQL),
    (b.run_eligible_headcount_by_division, b.ELIGIBLE_HEADCOUNT_BY_DIVISION_SQL),
    (b.run_eligible_salary_by_class, b.ELIGIBLE_SALARY_BY_CLASS_SQL),
    (b.run_term_reason_codes, b.TERM_REASON_CODES_SQL),
    (b.run_employment_status, b.EMPLOYMENT_STATUS_SQL),
    (b.run_division_labels, b.DIVISION_LABELS_SQL),
    (b.run_job_class_labels, b.JOB_CLASS_LABELS_SQL),
    (b.run_feed_demographics, b.FEED_DEMOGRAPHICS_SQL),
    (b.run_feed_name_quoting, b.FEED_NAME_QUOTING_SQL),
    (b.run_adj_service_date, b.ADJ_SERVICE_DATE_SQL),
    (b.run_position_term_mismatch, b.POSITION_TERM_MISMATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_eligible_reason_rows_are_the_eligible_positions(spark, scale):
    base = data_dir(scale)
    reasons = b.run_feed_exclusion_reasons(spark, base).where(F.col("reason") == "eligible")
    elig = b.run_benefits_eligible_positions(spark, base)
    assert reasons.drop("reason").exceptAll(elig).count() == 0
    assert elig.exceptAll(reasons.drop("reason")).count() == 0


def _decimal_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_free_text_dates(spark):
    from backoffice.functions.dates import service_date_text
    cases = [("2012-07-01", "20120701"), ("7/1/2012", "20120701"), ("07/01/12", "20120701"),
             ("05/01/99", "19990501"), ("3/5/49", "20490305"), ("20120701", "20120701"),
             ("  2012-7-1 ", "20120701"), ("", "19000101"), ("   ", "19000101"), (None, ""),
             ("TBD", None), ("n/a", None), ("13/45/2010", None), ("2010-02-30", None),
             ("2/29/2001", None), ("2/29/2000", "20000229")]
    df = spark.createDataFrame(cases, "t string, expected string")
    got = df.select(service_date_text("t").alias("v"), "expected").collect()
    assert [r.v for r in got] == [r.expected for r in got]


def test_name_suffix_is_blank_unless_fixed(spark):
    df = spark.createDataFrame([("JR",), ("sr ",), (None,)], "name_suffix string")
    as_sent = [r[0] for r in df.select(feed.suffix_field()).collect()]
    fixed = [r[0] for r in df.select(feed.suffix_field(fix=True)).collect()]
    assert as_sent == ['""', '""', '""']
    assert fixed == ["Jr.", "Sr.", '""']


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), newline="") as fh:
                out += [x for x in fh.read().split("\r\n") if x]
    return out


def test_feed_reads_back_as_header_then_detail(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="feed-test-")
    written = feed.benefits_feed(Sources(spark, base), out)
    heads = _lines(written["header"])
    body = _lines(written["detail"])
    assert len(heads) == 1
    header_fields = next(csv.reader(io.StringIO(heads[0])))
    assert len(header_fields) == 10 and header_fields[3] == "FF"
    detail = b.run_benefits_eligible_positions(spark, base)
    assert len(body) == feed.run_benefits_detail(spark, base).count()
    members = set()
    for line in body:
        fields = next(csv.reader(io.StringIO(line)))
        assert len(fields) == 81
        members.add(fields[44])
    assert len(members) == int(header_fields[4]) == detail.select("empl_no").distinct().count()
