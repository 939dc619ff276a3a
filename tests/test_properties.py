"""Properties: quoting round-trips, and results ignore partitioning, padding and repeats."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backoffice.functions.text import quote_field
from backoffice.plans import benefits, purchasing
from backoffice.sources.tables import Sources, read_raw
from tests.conftest import data_dir

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"),
               max_size=140)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_quoted_fields_read_back_with_a_csv_reader(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    quoted = [r[0] for r in df.select(quote_field("v")).collect()]
    for value, q in zip(values, quoted):
        if len(value) > 128:
            assert q is None
        else:
            assert next(csv.reader(io.StringIO(q + "," + q))) == [value, value]


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_check_view_ignores_partitioning_and_padding(spark):
    base = data_dir("odd")
    raw_ledger = read_raw(spark, base, "transact")
    raw_vendor = read_raw(spark, base, "vendor")
    padded = raw_ledger.select(*[
        F.concat(F.col(c), F.lit("   ")).alias(c) if t == "string" else F.col(c)
        for c, t in raw_ledger.dtypes]).repartition(7, "trans_date")
    plain = Sources(spark, base)
    shuffled = Sources(spark, base, {"transact": padded, "vendor": raw_vendor.repartition(3)})
    assert _bag_equal(purchasing.ap_checks(plain.transact, plain.vendor),
                      purchasing.ap_checks(shuffled.transact, shuffled.vendor))


def test_repeated_lookup_rows_do_not_change_eligibility(spark):
    base = data_dir("odd")
    src = Sources(spark, base)
    doubled = Sources(spark, base, {
        "posnhist": read_raw(spark, base, "posnhist").unionByName(read_raw(spark, base, "posnhist")),
        "clstable": read_raw(spark, base, "clstable").unionByName(read_raw(spark, base, "clstable")),
        "employee": read_raw(spark, base, "employee").unionByName(read_raw(spark, base, "employee")),
    })
    one = benefits.eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable)
    two = benefits.eligible_positions(doubled.payrate, doubled.employee, doubled.person,
                                      doubled.posnhist, doubled.clstable)
    assert _bag_equal(one, two)


def test_check_and_invoice_views_carry_the_same_total(spark):
    src = Sources(spark, data_dir("sf0.01"))
    a = purchasing.ap_checks(src.transact, src.vendor).agg(F.sum("CheckAmt")).first()[0]
    b = purchasing.invoices(src.transact, src.vendor).agg(F.sum("CheckAmt")).first()[0]
    assert a == b
