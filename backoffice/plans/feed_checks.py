"""Checks a benefits feed run before it is sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.functions.dates import DEFAULT_AS_OF
from backoffice.functions.text import MAX_QUOTED_LENGTH
from backoffice.operators.findings import findings
from backoffice.plans.benefits import (
    _ELIGIBLE_CTE, ADJ_SERVICE_DATE_SQL, FEED_DEMOGRAPHICS_SQL, adj_service_dates, eligible_positions,
    feed_demographics, quarantine_service_dates,
)
from backoffice.plans.common import one_per_key
from backoffice.session import new_run_id, shared_dir
from backoffice.sources.tables import Sources

WELL_FORMED_SSN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def benefits_feed_rejects(eligible: DataFrame, employee: DataFrame, empuser: DataFrame) -> DataFrame:
    """One row per member of the feed and problem that would damage or repeat the member's record.

    ``bad_service_date``: a service date is not a date; ``several_service_dates``
    and ``several_salaries``: the member gets a record for each; ``bad_ssn``: not
    ``NNN-NN-NNNN``, which the feed cuts by position; ``missing_name``: no first or
    last name; ``long_value``: a value too long to be quoted would be lost.
    """
    members = eligible.groupBy("empl_no").agg(
        (F.count_distinct("annl_sal") + F.max(F.col("annl_sal").isNull().cast("int"))).alias("salaries"))
    dates = adj_service_dates(empuser).groupBy("empl_no").agg(
        F.bool_and("parse_ok").alias("dates_ok"), F.count_distinct("adj_service_date").alias("dates"))
    people = one_per_key(employee).select(
        "empl_no", F.coalesce(F.rtrim("ssn").rlike(WELL_FORMED_SSN), F.lit(False)).alias("ssn_ok"),
        *[F.coalesce(F.trim(c) != "", F.lit(False)).alias(f"has_{c}") for c in ("f_name", "l_name")])
    sent = feed_demographics(employee)
    lengths = sent.select(F.col("member_id").cast("bigint").alias("empl_no"),
                          F.greatest(*[F.char_length(c) for c in sent.columns]).alias("longest"))
    records = members.join(people, "empl_no").join(lengths, "empl_no").join(dates, "empl_no", "left")
    tests = {"bad_service_date": ~F.col("dates_ok"), "several_service_dates": F.col("dates") >= 2,
             "several_salaries": F.col("salaries") >= 2, "bad_ssn": ~F.col("ssn_ok"),
             "missing_name": ~(F.col("has_f_name") & F.col("has_l_name")), "long_value": F.col("longest") > MAX_QUOTED_LENGTH}
    return findings(records, tests, "problem").select("empl_no", "problem")


def run_benefits_feed_rejects(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              quarantine_dir: str | None = None) -> DataFrame:
    """Check the feed of one run time; service dates that are not dates also go to a quarantine folder."""
    src = Sources(spark, source_dir)
    quarantine_service_dates(src.raw("empuser"), quarantine_dir or shared_dir(spark, "quarantine", "feed", new_run_id()))
    eligible = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)
    return benefits_feed_rejects(eligible, src.employee, src.empuser)


BENEFITS_FEED_REJECTS_SQL = _ELIGIBLE_CTE + f"""
, svc AS ({ADJ_SERVICE_DATE_SQL}),
demo AS ({FEED_DEMOGRAPHICS_SQL}),
emp AS (SELECT DISTINCT empl_no, ssn, f_name, l_name FROM employee),
found AS (
  SELECT empl_no, 'bad_service_date' AS problem FROM svc WHERE NOT parse_ok
  UNION SELECT empl_no, 'several_service_dates' FROM svc GROUP BY empl_no HAVING count(DISTINCT adj_service_date) > 1
  UNION SELECT empl_no, 'several_salaries' FROM (SELECT DISTINCT empl_no, annl_sal FROM elig)
        GROUP BY empl_no HAVING count(*) > 1
  UNION SELECT empl_no, 'bad_ssn' FROM emp
        WHERE ssn IS NULL OR NOT regexp_full_match(rtrim(ssn, ' '), '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
  UNION SELECT empl_no, 'missing_name' FROM emp
        WHERE coalesce(trim(f_name, ' '), '') = '' OR coalesce(trim(l_name, ' '), '') = ''
  UNION SELECT CAST(member_id AS BIGINT), 'long_value' FROM demo
        WHERE greatest(length(l_name), length(f_name), length(m_name), length(street1), length(street2), length(city),
                       length(state), length(zip), length(ssn)) > 128)
SELECT empl_no, problem FROM found WHERE empl_no IN (SELECT empl_no FROM elig)
"""
