"""The benefits-enrolment feed and the products that explain and reconcile it.

A pay rate is eligible for the feed when it is full enough, its job class and
work calendar are known, its holder is a current or recently terminated
employee, and a position spell for the class is open or ended on the
termination date.  The feed itself is a control header (run time, constants
and a count of eligible employees) followed by one 81-field record per
distinct eligible position and salary, every field double-quoted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.functions.dates import DEFAULT_AS_OF, ntz, service_date_text, twelve_hour_hhmm, ymd
from backoffice.functions.rules import (
    DIVISION_RULES, EXEC_TITLES, PHYS_TITLES, STATUS_CODES, TERM_REASONS, division, employment_status,
    job_class, retired_flag, term_reason,
)
from backoffice.functions.text import (
    clean_address, quote_field, quote_literal, ssn_digits, trim_spaces,
)
from backoffice.plans.common import one_per_key
from backoffice.sources.tables import Sources
from backoffice.session import new_run_id, shared_dir

# Work calendars that count as valid (the calendar lookup's codes).
VALID_CALENDARS: tuple[str, ...] = ("A", "S", "T")
# Days after termination during which a leaver stays in the feed.
GRACE_DAYS = 14
# Smallest full-time equivalent that carries benefits.
MIN_FTE = Decimal("0.80")
DEFAULT_CLIENT_ID = "DEMO"
# Previous run time of the change file.
DEFAULT_PREVIOUS_AS_OF = dt.datetime(2021, 6, 1, 15, 4, 0)

RATE_KEY = ["empl_no", "classify", "fte", "annl_sal", "no_pays"]


def _term_ok(as_of: dt.datetime, grace_days: int) -> Column:
    """Still employed, or terminated no earlier than ``grace_days`` before ``as_of`` (time kept)."""
    cutoff = as_of - dt.timedelta(days=grace_days)
    return F.col("term_date").isNull() | (F.col("term_date") >= ntz(cutoff))


def placed_classes(person: DataFrame, posnhist: DataFrame) -> DataFrame:
    """Distinct (employee, class) pairs with a spell that is open or ended on the term date.

    The test depends only on the spell and the holder's termination date, so
    it is evaluated once over the spells (deduplicated map-side, then joined
    to one person row per employee) rather than once per pay rate.
    """
    spells = posnhist.select("empl_no", "classify", "enddate").distinct()
    terms = one_per_key(person).select("empl_no", "term_date")
    return (spells.join(terms, "empl_no")
            .where(F.col("enddate").isNull() | (F.col("enddate") == F.col("term_date")))
            .select("empl_no", "classify").distinct())


def position_candidates(payrate: DataFrame, employee: DataFrame, person: DataFrame,
                        posnhist: DataFrame, clstable: DataFrame,
                        valid_calendars: Iterable[str] = VALID_CALENDARS,
                        min_fte: Decimal = MIN_FTE) -> DataFrame:
    """Pay rates that pass every eligibility test except the termination date.

    Returns the rate columns plus the holder's ``term_date``.  The cheap
    row filters run first, the fixed class lookup is broadcast, and the
    employee test is a semi join, so only qualifying rates reach the
    position test.
    """
    rates = payrate.where(F.col("cal_type").isin(list(valid_calendars))
                          & (F.col("fte") >= F.lit(min_fte).cast("decimal(5,2)")))
    rates = rates.join(clstable.select(F.col("class_cd").alias("classify")),
                       "classify", "left_semi")
    rates = rates.join(employee.select("empl_no"), "empl_no", "left_semi")
    rates = rates.join(one_per_key(person).select("empl_no", "term_date"), "empl_no")
    return rates.select(*RATE_KEY, "term_date").join(placed_classes(person, posnhist),
                                                     ["empl_no", "classify"], "left_semi")


def eligible_positions(payrate: DataFrame, employee: DataFrame, person: DataFrame,
                       posnhist: DataFrame, clstable: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF,
                       valid_calendars: Iterable[str] = VALID_CALENDARS,
                       grace_days: int = GRACE_DAYS, min_fte: Decimal = MIN_FTE) -> DataFrame:
    """Distinct eligible pay rates (employee, class, FTE, salary, pays per year)."""
    cand = position_candidates(payrate, employee, person, posnhist, clstable, valid_calendars,
                               min_fte)
    return cand.where(_term_ok(as_of, grace_days)).select(*RATE_KEY).distinct()


def run_benefits_eligible_positions(spark: SparkSession, source_dir: str,
                                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)


_ELIGIBLE_CTE = """
WITH r AS (SELECT empl_no, rtrim(classify, ' ') AS classify, rtrim(cal_type, ' ') AS cal_type,
                  fte, annl_sal, no_pays FROM payrate),
p AS (SELECT DISTINCT empl_no, term_date FROM person),
s AS (SELECT empl_no, rtrim(classify, ' ') AS classify, enddate FROM posnhist),
elig AS (
  SELECT DISTINCT r.empl_no, r.classify, r.fte, r.annl_sal, r.no_pays
  FROM r JOIN p ON p.empl_no = r.empl_no
  WHERE r.empl_no IN (SELECT empl_no FROM employee)
    AND r.classify IN (SELECT rtrim(class_cd, ' ') FROM clstable)
    AND r.cal_type IN ('A', 'S', 'T')
    AND (p.term_date IS NULL OR p.term_date >= TIMESTAMP '2021-06-01 15:04:00')
    AND EXISTS (SELECT 1 FROM s WHERE s.empl_no = r.empl_no AND s.classify = r.classify
                AND (s.enddate IS NULL OR s.enddate = p.term_date))
    AND r.fte >= 0.80)
"""

BENEFITS_ELIGIBLE_POSITIONS_SQL = _ELIGIBLE_CTE + "SELECT * FROM elig"


# --------------------------------------------------------------------------- exclusion reasons
EXCLUSION_REASONS: tuple[str, ...] = (
    "no_employee", "unknown_class", "invalid_calendar", "no_person", "terminated", "no_position",
    "low_fte", "eligible",
)


def feed_exclusion_reasons(payrate: DataFrame, employee: DataFrame, person: DataFrame,
                           posnhist: DataFrame, clstable: DataFrame,
                           as_of: dt.datetime = DEFAULT_AS_OF,
                           valid_calendars: Iterable[str] = VALID_CALENDARS,
                           grace_days: int = GRACE_DAYS, min_fte: Decimal = MIN_FTE) -> DataFrame:
    """For every distinct pay rate, the first eligibility test it fails, or ``eligible``.

    When copies of a rate differ only in columns outside the key (the work
    calendar), the copy that gets furthest through the tests decides, so the
    eligible rows are exactly those of :func:`eligible_positions`.
    """
    emp = employee.select("empl_no").distinct().withColumn("has_employee", F.lit(True))
    cls = (clstable.select(F.col("class_cd").alias("classify"))
           .distinct().withColumn("known_class", F.lit(True)))
    per = one_per_key(person).select("empl_no", "term_date").withColumn("has_person", F.lit(True))
    rates = (payrate.join(emp, "empl_no", "left").join(cls, "classify", "left")
             .join(per, "empl_no", "left"))
    placed = placed_classes(person, posnhist).withColumn("has_position", F.lit(True))
    rates = rates.join(placed, ["empl_no", "classify"], "left")
    cutoff = as_of - dt.timedelta(days=grace_days)
    tests = [
        F.col("has_employee").isNotNull(),
        F.col("known_class").isNotNull(),
        F.coalesce(F.col("cal_type").isin(list(valid_calendars)), F.lit(False)),
        F.col("has_person").isNotNull(),
        F.col("term_date").isNull() | (F.col("term_date") >= ntz(cutoff)),
        F.col("has_position").isNotNull(),
        F.coalesce(F.col("fte") >= F.lit(min_fte).cast("decimal(5,2)"), F.lit(False)),
    ]
    stage = F.lit(len(tests))
    for i in reversed(range(len(tests))):
        stage = F.when(~tests[i], F.lit(i)).otherwise(stage)
    names = F.array(*[F.lit(n) for n in EXCLUSION_REASONS])
    return (rates.groupBy(*RATE_KEY).agg(F.max(stage).alias("stage"))
            .select(*RATE_KEY, F.element_at(names, F.col("stage") + 1).alias("reason")))


def run_feed_exclusion_reasons(spark: SparkSession, source_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return feed_exclusion_reasons(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)


FEED_EXCLUSION_REASONS_SQL = """
WITH r AS (SELECT empl_no, rtrim(classify, ' ') AS classify, rtrim(cal_type, ' ') AS cal_type,
                  fte, annl_sal, no_pays FROM payrate),
p AS (SELECT DISTINCT empl_no, term_date FROM person),
s AS (SELECT empl_no, rtrim(classify, ' ') AS classify, enddate FROM posnhist),
staged AS (
  SELECT r.empl_no, r.classify, r.fte, r.annl_sal, r.no_pays,
    CASE
      WHEN r.empl_no NOT IN (SELECT empl_no FROM employee) THEN 0
      WHEN r.classify IS NULL OR r.classify NOT IN (SELECT rtrim(class_cd, ' ') FROM clstable) THEN 1
      WHEN r.cal_type IS NULL OR r.cal_type NOT IN ('A', 'S', 'T') THEN 2
      WHEN p.empl_no IS NULL THEN 3
      WHEN p.term_date < TIMESTAMP '2021-06-01 15:04:00' THEN 4
      WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.empl_no = r.empl_no AND s.classify = r.classify
                       AND (s.enddate IS NULL OR s.enddate = p.term_date)) THEN 5
      WHEN r.fte IS NULL OR r.fte < 0.80 THEN 6
      ELSE 7 END AS stage
  FROM r LEFT JOIN p ON p.empl_no = r.empl_no)
SELECT empl_no, classify, fte, annl_sal, no_pays,
       ['no_employee', 'unknown_class', 'invalid_calendar', 'no_person', 'terminated',
        'no_position', 'low_fte', 'eligible'][max(stage) + 1] AS reason
FROM staged GROUP BY empl_no, classify, fte, annl_sal, no_pays
"""


# --------------------------------------------------------------------------- header and control
def benefits_header(eligible: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    client_id: str = DEFAULT_CLIENT_ID,
                    records: DataFrame | None = None) -> DataFrame:
    """The feed's single control record; a global aggregate, so one row even when empty.

    The record count is the number of distinct eligible employees, which can
    be lower than the number of detail records (one per salary); pass the
    detail as ``records`` to count its rows instead.
    """
    if records is not None:
        counted = records.agg(F.count(F.lit(1)).alias("n"))
    else:
        counted = eligible.agg(F.count_distinct("empl_no").alias("n"))
    return counted.select(
        quote_literal(client_id).alias("client_id"),
        ntz(as_of).alias("creation_date"),
        quote_literal(twelve_hour_hhmm(as_of)).alias("time"),
        quote_literal("FF").alias("file_type"),
        quote_field(F.col("n").cast("string")).alias("record_count"),
        quote_literal("Y").alias("safeguard_usage"),
        quote_literal("Y").alias("auto_appr_bnfts"),
        quote_literal("2").alias("login_method"),
        quote_literal("").alias("password_method"),
        quote_literal("V8").alias("version"))


def run_benefits_header(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    elig = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)
    return benefits_header(elig, as_of)


BENEFITS_HEADER_SQL = _ELIGIBLE_CTE + """
SELECT '"DEMO"' AS client_id, TIMESTAMP '2021-06-15 15:04:00' AS creation_date,
       '"0304"' AS time, '"FF"' AS file_type,
       '"' || CAST(count(DISTINCT empl_no) AS VARCHAR) || '"' AS record_count,
       '"Y"' AS safeguard_usage, '"Y"' AS auto_appr_bnfts, '"2"' AS login_method,
       '""' AS password_method, '"V8"' AS version
FROM elig
"""


def feed_control_reconcile(eligible: DataFrame) -> DataFrame:
    """Header count against detail records: members, salary records and the excess."""
    per_member = (eligible.select("empl_no", "annl_sal").distinct()
                  .groupBy("empl_no").agg(F.count(F.lit(1)).alias("salaries")))
    totals = per_member.agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("salaries"), F.lit(0)).cast("bigint").alias("salary_records"),
        F.count(F.when(F.col("salaries") >= 2, True)).alias("multi_salary_members"))
    return totals.withColumn("extra_records", F.col("salary_records") - F.col("members"))


def run_feed_control_reconcile(spark: SparkSession, source_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return feed_control_reconcile(
        eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of))


FEED_CONTROL_RECONCILE_SQL = _ELIGIBLE_CTE + """
, pairs AS (SELECT empl_no, count(*) AS salaries
            FROM (SELECT DISTINCT empl_no, annl_sal FROM elig) GROUP BY empl_no)
SELECT count(*) AS members, CAST(coalesce(sum(salaries), 0) AS BIGINT) AS salary_records,
       count(*) FILTER (WHERE salaries >= 2) AS multi_salary_members,
       CAST(coalesce(sum(salaries), 0) AS BIGINT) - count(*) AS extra_records
FROM pairs
"""


def benefits_feed_delta(payrate: DataFrame, employee: DataFrame, person: DataFrame,
                        posnhist: DataFrame, clstable: DataFrame,
                        previous_as_of: dt.datetime = DEFAULT_PREVIOUS_AS_OF,
                        as_of: dt.datetime = DEFAULT_AS_OF,
                        valid_calendars: Iterable[str] = VALID_CALENDARS,
                        grace_days: int = GRACE_DAYS) -> DataFrame:
    """Members entering or leaving the feed between two run times.

    Only the termination test depends on the run time, so the other tests
    are evaluated once and membership at both times is read off the same rows.
    """
    cand = position_candidates(payrate, employee, person, posnhist, clstable, valid_calendars)
    flags = cand.groupBy("empl_no").agg(
        F.max(_term_ok(previous_as_of, grace_days)).alias("before"),
        F.max(_term_ok(as_of, grace_days)).alias("now"))
    return (flags.where(F.col("before") != F.col("now"))
            .select("empl_no", F.when(F.col("now"), "added").otherwise("removed").alias("change")))


def run_benefits_feed_delta(spark: SparkSession, source_dir: str,
                            previous_as_of: dt.datetime = DEFAULT_PREVIOUS_AS_OF,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return benefits_feed_delta(src.payrate, src.employee, src.person, src.posnhist, src.clstable, previous_as_of, as_of)


BENEFITS_FEED_DELTA_SQL = (
    _ELIGIBLE_CTE.replace("elig AS (", "now_e AS (")
    + ", before_e AS (" + _ELIGIBLE_CTE.split("elig AS (")[1]
    .replace("TIMESTAMP '2021-06-01 15:04:00'", "TIMESTAMP '2021-05-18 15:04:00'")
    + """
SELECT empl_no, 'added' AS change FROM (SELECT empl_no FROM now_e EXCEPT SELECT empl_no FROM before_e)
UNION ALL
SELECT empl_no, 'removed' AS change FROM (SELECT empl_no FROM before_e EXCEPT SELECT empl_no FROM now_e)
""")


def eligible_headcount_by_division(eligible: DataFrame, employee: DataFrame,
                                   rules=DIVISION_RULES) -> DataFrame:
    """Distinct eligible employees per feed division (an employee may count in two)."""
    units = one_per_key(employee).select("empl_no", "home_orgn")
    return (eligible.join(units, "empl_no")
            .groupBy(division("home_orgn", "no_pays", rules).alias("division"))
            .agg(F.count_distinct("empl_no").alias("employees")))


def run_eligible_headcount_by_division(spark: SparkSession, source_dir: str,
                                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    elig = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)
    return eligible_headcount_by_division(elig, src.employee)


_DIVISION_CASE = """CASE
  WHEN home_orgn IN (110, 619, 621, 622, 624) OR home_orgn BETWEEN 628 AND 640 THEN 'EJH'
  WHEN home_orgn BETWEEN 870 AND 874 OR home_orgn = 876 OR home_orgn BETWEEN 878 AND 890
       OR home_orgn = 892 THEN 'FQHC'
  WHEN home_orgn IN (135, 601, 608, 612, 617, 641, 643, 701, 704, 707, 730, 736, 806, 809, 818,
                     831, 833, 858)
       OR home_orgn BETWEEN 604 AND 606 OR home_orgn BETWEEN 821 AND 822
       OR home_orgn BETWEEN 839 AND 840 THEN 'LMC'
  WHEN home_orgn = 133 THEN 'HCD-AERO'
  WHEN home_orgn = 145 THEN 'HCD-RX'
  WHEN home_orgn = 153 AND no_pays = 22.0 THEN 'HCD-SCH'
  ELSE 'HCD' END"""

ELIGIBLE_HEADCOUNT_BY_DIVISION_SQL = _ELIGIBLE_CTE + f"""
, x AS (SELECT elig.empl_no, elig.no_pays, e.home_orgn
        FROM elig JOIN (SELECT DISTINCT empl_no, home_orgn FROM employee) e
          ON e.empl_no = elig.empl_no)
SELECT {_DIVISION_CASE} AS division, count(DISTINCT empl_no) AS employees FROM x GROUP BY 1
"""


def eligible_salary_by_class(eligible: DataFrame, clstable: DataFrame,
                             exec_titles: Iterable[str] = EXEC_TITLES) -> DataFrame:
    """Eligible headcount and salary total per feed job class."""
    titles = clstable.select(F.col("class_cd").alias("classify"), "title")
    return (eligible.join(titles, "classify")
            .groupBy(job_class("title", exec_titles).alias("job_class"))
            .agg(F.count_distinct("empl_no").alias("employees"),
                 F.sum("annl_sal").cast("decimal(28,2)").alias("total_salary")))


def run_eligible_salary_by_class(spark: SparkSession, source_dir: str,
                                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    elig = eligible_positions(src.payrate, src.employee, src.person, src.posnhist, src.clstable, as_of)
    return eligible_salary_by_class(elig, src.clstable)


_JOB_CLASS_CASE = """CASE
  WHEN lower(rtrim(title, ' ')) IN ('chief operating officer', 'vp clinical affairs', 'vp finance',
                                    'director plant operations', 'dir lab services') THEN 'EXEC'
  WHEN lower(rtrim(title, ' ')) IN ('physician', 'pediatrician', 'psychiatrist', 'dentist',
                                    'medical director fqhc', 'dir behavioral health') THEN 'PHYS'
  ELSE 'GENERAL' END"""

ELIGIBLE_SALARY_BY_CLASS_SQL = _ELIGIBLE_CTE + f"""
, x AS (SELECT elig.*, c.title FROM elig JOIN clstable c ON rtrim(c.class_cd, ' ') = elig.classify)
SELECT {_JOB_CLASS_CASE} AS job_class, count(DISTINCT empl_no) AS employees,
       CAST(sum(annl_sal) AS DECIMAL(28,2)) AS total_salary
FROM x GROUP BY 1
"""


# --------------------------------------------------------------------------- rule products
def term_reason_codes(person: DataFrame, mapping=TERM_REASONS) -> DataFrame:
    """Termination reason letter and retired indicator per person."""
    return one_per_key(person).select("empl_no", term_reason("term_code", mapping).alias("term_reason"),
                                      retired_flag("status").alias("retired_indicator"))


def run_term_reason_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return term_reason_codes(Sources(spark, source_dir).person)


TERM_REASON_CODES_SQL = """
SELECT DISTINCT empl_no,
  CASE WHEN rtrim(term_code, ' ') IN ('2', '5', '15') THEN 'I'
       WHEN rtrim(term_code, ' ') IN ('1', '4', '14', 'DNS') THEN 'V'
       WHEN rtrim(term_code, ' ') = '3' THEN 'D' ELSE '' END AS term_reason,
  CASE WHEN rtrim(status, ' ') = 'RET' THEN 'Y' ELSE 'N' END AS retired_indicator
FROM person
"""


def employment_status_by_person(person: DataFrame,
                                status_codes: Iterable[str] = STATUS_CODES) -> DataFrame:
    """The feed's Status category per person: Retiree, Full-Time or NULL."""
    return one_per_key(person).select(
        "empl_no", employment_status("status", "part_time", status_codes).alias("status_value"))


def run_employment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_status_by_person(Sources(spark, source_dir).person)


EMPLOYMENT_STATUS_SQL = """
SELECT DISTINCT empl_no,
  CASE WHEN rtrim(status, ' ') = 'RET' THEN 'Retiree'
       WHEN rtrim(part_time, ' ') = 'F' OR part_time IS NULL THEN 'Full-Time' END AS status_value
FROM person
"""


def division_labels(employee: DataFrame, payrate: DataFrame, rules=DIVISION_RULES) -> DataFrame:
    """Division per employee and pays per year."""
    pays = payrate.select("empl_no", "no_pays").distinct()
    units = employee.select("empl_no", "home_orgn").distinct()
    return (units.join(pays, "empl_no")
            .select("empl_no", "home_orgn", "no_pays",
                    division("home_orgn", "no_pays", rules).alias("division")))


def run_division_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return division_labels(src.employee, src.payrate)


DIVISION_LABELS_SQL = f"""
WITH x AS (SELECT DISTINCT e.empl_no, e.home_orgn, r.no_pays
           FROM employee e JOIN payrate r ON r.empl_no = e.empl_no)
SELECT empl_no, home_orgn, no_pays, {_DIVISION_CASE} AS division FROM x
"""


def job_class_labels(clstable: DataFrame, exec_titles: Iterable[str] = EXEC_TITLES,
                     phys_titles: Iterable[str] = PHYS_TITLES) -> DataFrame:
    """The feed's Class category per job class."""
    return clstable.select("class_cd", "title",
                           job_class("title", exec_titles, phys_titles).alias("job_class"))


def run_job_class_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return job_class_labels(Sources(spark, source_dir).clstable)


JOB_CLASS_LABELS_SQL = f"""
SELECT rtrim(class_cd, ' ') AS class_cd, rtrim(title, ' ') AS title, {_JOB_CLASS_CASE} AS job_class
FROM clstable
"""


def feed_demographics(employee: DataFrame) -> DataFrame:
    """Cleaned identity and address fields per employee, unquoted."""
    return one_per_key(employee).select(
        F.col("empl_no").cast("string").alias("member_id"),
        ssn_digits("ssn").alias("ssn"),
        trim_spaces("l_name").alias("l_name"), trim_spaces("f_name").alias("f_name"),
        F.coalesce(trim_spaces("m_name"), F.lit("")).alias("m_name"),
        *clean_address(),
        ymd("birthdate").alias("birthdate"), ymd("hire_date").alias("hire_date"))


def run_feed_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_demographics(Sources(spark, source_dir).employee)


FEED_DEMOGRAPHICS_SQL = """
WITH e AS (SELECT DISTINCT * FROM employee)
SELECT CAST(empl_no AS VARCHAR) AS member_id,
       left(rtrim(ssn, ' '), 3) || substring(rtrim(ssn, ' '), 5, 2) || right(rtrim(ssn, ' '), 4) AS ssn,
       trim(l_name, ' ') AS l_name, trim(f_name, ' ') AS f_name,
       coalesce(trim(m_name, ' '), '') AS m_name,
       trim(replace(addr1, ',', ''), ' ') AS street1, trim(coalesce(addr2, ''), ' ') AS street2,
       trim(replace(city, ',', ''), ' ') AS city, trim(replace(state_id, ',', ''), ' ') AS state,
       substring(zip, 1, 5) AS zip, strftime(birthdate, '%Y%m%d') AS birthdate,
       strftime(hire_date, '%Y%m%d') AS hire_date
FROM e
"""


def feed_name_quoting(employee: DataFrame) -> DataFrame:
    """The feed's quoting applied to first and last names."""
    return one_per_key(employee).select(
        F.col("empl_no").cast("string").alias("member_id"),
        quote_field(trim_spaces("f_name")).alias("f_name_q"),
        quote_field(trim_spaces("l_name")).alias("l_name_q"))


def run_feed_name_quoting(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_name_quoting(Sources(spark, source_dir).employee)


FEED_NAME_QUOTING_SQL = """
WITH e AS (SELECT DISTINCT empl_no, trim(f_name, ' ') AS f, trim(l_name, ' ') AS l FROM employee)
SELECT CAST(empl_no AS VARCHAR) AS member_id,
       CASE WHEN length(f) <= 128 THEN '"' || replace(f, '"', '""') || '"' END AS f_name_q,
       CASE WHEN length(l) <= 128 THEN '"' || replace(l, '"', '""') || '"' END AS l_name_q
FROM e
"""


def adj_service_dates(empuser: DataFrame, page: int = 4) -> DataFrame:
    """The adjusted service date of each page-4 value, and whether it parsed."""
    rows = empuser.where(F.col("page_no") == page).select("empl_no", "ftext1").distinct()
    value = service_date_text("ftext1")
    return rows.select("empl_no", "ftext1", value.alias("adj_service_date"),
                       value.isNotNull().alias("parse_ok"))


def quarantine_service_dates(empuser: DataFrame, target: str, page: int = 4) -> None:
    """Write the service dates that are not dates, as stored, with the employee number and the problem."""
    bad = empuser.where((F.col("page_no") == page) & service_date_text("ftext1").isNull())
    bad.select("empl_no", F.col("ftext1").alias("raw_text"), F.lit("not a date").alias("problem")).write.mode("overwrite").parquet(target)


def run_adj_service_date(spark: SparkSession, source_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Parse the dates and write the values that are not dates to a quarantine folder."""
    src = Sources(spark, source_dir)
    out = adj_service_dates(src.empuser)
    quarantine_service_dates(src.raw("empuser"), quarantine_dir or shared_dir(spark, "quarantine", "adj_service_date", new_run_id()))
    return out


ADJ_SERVICE_DATE_SQL = """
WITH u AS (SELECT DISTINCT empl_no, rtrim(ftext1, ' ') AS ftext1 FROM empuser WHERE page_no = 4),
t AS (SELECT *, trim(ftext1, ' ') AS s FROM u),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '\\d{4}-\\d{1,2}-\\d{1,2}') THEN
           [CAST(split_part(s, '-', 1) AS INT), CAST(split_part(s, '-', 2) AS INT),
            CAST(split_part(s, '-', 3) AS INT)]
         WHEN regexp_full_match(s, '\\d{8}') THEN
           [CAST(s[1:4] AS INT), CAST(s[5:6] AS INT), CAST(s[7:8] AS INT)]
         WHEN regexp_full_match(s, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN
           [CAST(split_part(s, '/', 3) AS INT), CAST(split_part(s, '/', 1) AS INT),
            CAST(split_part(s, '/', 2) AS INT)]
         WHEN regexp_full_match(s, '\\d{1,2}/\\d{1,2}/\\d{2}') THEN
           [CASE WHEN CAST(split_part(s, '/', 3) AS INT) < 50
                 THEN 2000 + CAST(split_part(s, '/', 3) AS INT)
                 ELSE 1900 + CAST(split_part(s, '/', 3) AS INT) END,
            CAST(split_part(s, '/', 1) AS INT), CAST(split_part(s, '/', 2) AS INT)]
    END AS ymd
  FROM t),
d AS (
  SELECT *, CASE WHEN ymd IS NOT NULL AND ymd[2] BETWEEN 1 AND 12 AND ymd[3] >= 1
                   AND ymd[3] <= day(last_day(make_date(ymd[1], ymd[2], 1)))
                 THEN make_date(ymd[1], ymd[2], ymd[3]) END AS dt
  FROM parts)
SELECT empl_no, ftext1,
  CASE WHEN ftext1 IS NULL THEN '' WHEN s = '' THEN '19000101' ELSE strftime(dt, '%Y%m%d') END
    AS adj_service_date,
  CASE WHEN ftext1 IS NULL OR s = '' THEN true ELSE dt IS NOT NULL END AS parse_ok
FROM d
"""


def position_term_mismatch(payrate: DataFrame, person: DataFrame, posnhist: DataFrame) -> DataFrame:
    """Rates whose every position spell for the class ended on a date other than the term date."""
    per = one_per_key(person).select("empl_no", "term_date")
    spells = (posnhist.join(per, "empl_no")
              .groupBy("empl_no", "classify", "term_date")
              .agg(F.max((F.col("enddate").isNull()
                          | (F.col("enddate") == F.col("term_date"))).cast("int")).alias("placed"),
                   F.max("enddate").alias("last_enddate")))
    rates = payrate.select("empl_no", "classify").distinct()
    return (spells.where(F.coalesce(F.col("placed"), F.lit(0)) == 0)
            .join(rates, ["empl_no", "classify"], "left_semi")
            .select("empl_no", "classify", "term_date", "last_enddate"))


def run_position_term_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return position_term_mismatch(src.payrate, src.person, src.posnhist)


POSITION_TERM_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT empl_no, term_date FROM person),
r AS (SELECT DISTINCT empl_no, rtrim(classify, ' ') AS classify FROM payrate),
s AS (SELECT empl_no, rtrim(classify, ' ') AS classify, enddate FROM posnhist)
SELECT r.empl_no, r.classify, p.term_date, max(s.enddate) AS last_enddate
FROM r JOIN p ON p.empl_no = r.empl_no
JOIN s ON s.empl_no = r.empl_no AND s.classify = r.classify
GROUP BY r.empl_no, r.classify, p.term_date
HAVING count(*) FILTER (WHERE s.enddate IS NULL OR s.enddate = p.term_date) = 0
"""
