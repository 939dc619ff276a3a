"""The 81-field detail records of the benefits feed and the whole feed run.

Each field is a column expression placed by an ordered layout: computed
fields, constants and blanks.  Every non-NULL value carries its own double
quotes, so a blank field is the two characters ``""``; a few computed fields
stay NULL when their input is NULL and are written as empty, unquoted fields.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.functions.dates import DEFAULT_AS_OF, service_date_text, ymd
from backoffice.functions.rules import (
    DIVISION_RULES, EXEC_TITLES, STATUS_CODES, division, employment_status, job_class,
    retired_flag, term_reason,
)
from backoffice.functions.text import (
    quote_field, quote_literal, ssn_digits, trim_spaces, without_commas,
)
from backoffice.plans.benefits import (
    DEFAULT_CLIENT_ID, VALID_CALENDARS, benefits_header, eligible_positions, quarantine_service_dates,
)
from backoffice.plans.common import one_per_key
from backoffice.sources.feed_file import write_feed
from backoffice.sources.tables import Sources
from backoffice.session import ensure_checkpoint_dir, new_run_id, shared_dir



def _blank() -> Column:
    return quote_literal("")


def _q(c: Column) -> Column:
    return quote_field(c)


def _blank_if_null(c: Column) -> Column:
    return F.coalesce(quote_field(c), _blank())


def suffix_field(fix: bool = False) -> Column:
    """Name suffix.  As sent, it is always blank: the suffix is quoted before it
    is compared with the unquoted codes, so it never matches.  ``fix=True``
    gives ``Jr.`` and ``Sr.`` for JR and SR."""
    if not fix:
        return _blank()
    s = F.upper(trim_spaces("name_suffix"))
    return F.when(s == "JR", F.lit("Jr.")).when(s == "SR", F.lit("Sr.")).otherwise(_blank())


def detail_layout(status_codes: Iterable[str], exec_titles: Iterable[str], division_rules,
                  fix_suffix: bool = False) -> list[tuple[str, Column]]:
    """The 81 fields of a detail record, in file order."""
    fields: list[tuple[str, Column]] = [
        ("ssn", _q(ssn_digits("ssn"))),
        ("l_name", _q(trim_spaces("l_name"))),
        ("f_name", _q(trim_spaces("f_name"))),
        ("m_name", _blank_if_null(trim_spaces("m_name"))),
        ("name_suffix", suffix_field(fix_suffix)),
        ("street1", _q(without_commas("addr1"))),
        ("street2", _q(trim_spaces(F.coalesce(F.col("addr2"), F.lit(""))))),
        ("city", _q(without_commas("city"))),
        ("state", _q(without_commas("state_id"))),
        ("zip", _q(F.substring("zip", 1, 5))),
        ("Country", quote_literal("USA")),
        ("name_add_chg_dt", _blank()),
        ("birthdate", _q(ymd("birthdate"))),
        ("gender", _q(F.col("sex"))),
    ]
    fields += [(n, _blank()) for n in (
        "marital_status", "ethnicity", "home_phone", "cell_phone", "personal_email",
        "emergency_contact", "emergency_contact_relationship", "emergency_contact_phone",
        "emergency_contact_alt_phone", "emergency_contact_add1", "emergency_contact_add2",
        "emergency_contact_city", "emergency_contact_state", "emergency_contact_zip",
        "emergency_contact_country")]
    fields += [
        ("hire_date", _q(ymd("hire_date"))),
        ("adj_service_date", _blank_if_null(service_date_text("ftext1"))),
        ("other_date", _blank()),
        ("term_date", _blank_if_null(ymd("term_date"))),
        ("term_reason", _q(term_reason("term_code"))),
        ("retired_indicator", _q(retired_flag("status"))),
        ("annualsalary", _q(F.col("annl_sal").cast("string"))),
        ("earning_unit_of_measure", quote_literal("ANNUAL")),
        ("pay_frequency", quote_literal("BIWEEKLY")),
    ]
    fields += [(n, _blank()) for n in (
        "earn_amount_eff_date", "salary_override_amount", "salary_override_unit",
        "earning_ammount_eff_date_sovr", "eeoc", "occupation")]
    fields.append(("member_id", _q(F.col("empl_no").cast("string"))))
    fields += [(n, _blank()) for n in (
        "work_phone", "work_cell_phone", "work_pager", "work_email", "scheduled_work_hours",
        "custom_cat_eff_date")]
    fields += [
        ("custom_cat_type1", quote_literal("Status")),
        ("custom_cat_value1", _q(employment_status("status", "part_time", status_codes))),
        ("custom_cat_type2", quote_literal("Division")),
        ("custom_cat_value2", _q(division("home_orgn", "no_pays", division_rules))),
        ("custom_cat_type3", quote_literal("Class")),
        ("custom_cat_value3", _q(job_class("title", exec_titles))),
        ("custom_cat_type4", quote_literal("Grandfathered Employees")),
        ("custom_cat_value4", quote_literal("No")),
        ("custom_cat_type5", quote_literal("Wellness")),
        ("custom_cat_value5", quote_literal("Yes")),
    ]
    for n in range(6, 16):
        fields += [(f"custom_cat_type{n}", _blank()), (f"custom_cat_value{n}", _blank())]
    return fields


def benefits_detail(eligible: DataFrame, employee: DataFrame, person: DataFrame,
                    clstable: DataFrame, empuser: DataFrame,
                    status_codes: Iterable[str] = STATUS_CODES,
                    exec_titles: Iterable[str] = EXEC_TITLES, division_rules=DIVISION_RULES,
                    fix_suffix: bool = False) -> DataFrame:
    """Distinct 81-field detail records, one per eligible position and salary.

    An employee with two page-4 service dates gets a record for each.  The
    record is one projection, so the 59 constant fields fold away and the
    final distinct groups on the computed fields only.
    """
    emp = one_per_key(employee)
    per = one_per_key(person).select("empl_no", "sex", "term_date", "term_code", "status",
                                     "part_time")
    titles = clstable.select(F.col("class_cd").alias("classify"), "title")
    service = empuser.where(F.col("page_no") == 4).select("empl_no", "ftext1").distinct()
    rows = (eligible.join(emp, "empl_no").join(per, "empl_no").join(titles, "classify")
            .join(service, "empl_no", "left"))
    layout = detail_layout(status_codes, exec_titles, division_rules, fix_suffix)
    return rows.select(*[c.alias(n) for n, c in layout]).distinct()


def run_benefits_detail(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    elig = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)
    return benefits_detail(elig, src.employee, src.person, src.clstable, src.empuser)


def benefits_feed(src: Sources, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  client_id: str = DEFAULT_CLIENT_ID,
                  valid_calendars: Iterable[str] = VALID_CALENDARS) -> dict:
    """Run the whole feed: eligible positions, header, detail, written as one feed.

    The eligible positions are computed once and checkpointed to the shared
    folder, so header and detail see the same population and the same clock.
    Adjusted service dates that are not dates are sent as blank; they are also
    written to ``<out_dir>/quarantine`` as stored, for correction at the source.
    """
    ensure_checkpoint_dir(src.spark)
    elig = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable,
                              as_of, valid_calendars).checkpoint()
    header = benefits_header(elig, as_of, client_id)
    detail = benefits_detail(elig, src.employee, src.person, src.clstable, src.empuser)
    quarantine_service_dates(src.raw("empuser"), f"{out_dir}/quarantine")
    return write_feed(header, detail, out_dir) | {"quarantine": f"{out_dir}/quarantine"}


def run_benefits_feed_export(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the feed to ``out_dir`` (a fresh folder under the shared folder by default)
    and return its lines as written, with the record type and line number."""
    ensure_checkpoint_dir(spark)
    target = out_dir or shared_dir(spark, "feeds", "benefits", new_run_id())
    written = benefits_feed(Sources(spark, source_dir), target, as_of)
    return (spark.read.text(written["header"]).select(F.lit("header").alias("record"), "value")
            .unionByName(spark.read.text(written["detail"])
                         .select(F.lit("detail").alias("record"), "value")))
