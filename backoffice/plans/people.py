"""HR products: employee views, licences, identity checks and headcount.

``employee`` and ``person`` hold one row per employee number (repeats are
exact copies), so they are reduced to one row per number before they fan out
through pay rates.  ``clstable`` is a fixed lookup of a few hundred job
classes and is always broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.functions.dates import DEFAULT_AS_OF, ntz
from backoffice.functions.text import (
    compact_name, department_label, full_name, identity_name, trim_spaces,
)
from backoffice.operators.dedupe import latest_per_key
from backoffice.operators.graph import connected_components
from backoffice.plans.common import one_per_key
from backoffice.sources.tables import Sources


def _department(home_orgn: str, dept_names: Mapping[int, str] | None) -> Column:
    """``code-description`` from a small code-to-description map."""
    if dept_names:
        lookup = F.create_map(*[x for k, v in sorted(dept_names.items())
                                for x in (F.lit(int(k)), F.lit(v))])
        return department_label(home_orgn, F.element_at(lookup, F.col(home_orgn)))
    return department_label(home_orgn)


def with_department(df: DataFrame, dept_names) -> DataFrame:
    """Add ``department`` from a code-to-name map, or from a lookup table ``(code, desc_x)``.

    A table is joined; a code
    listed twice in it gives two rows, as a lookup join does.
    """
    if isinstance(dept_names, DataFrame):
        lookup = dept_names.select(F.col("code").alias("_dept_code"), F.col("desc_x").alias("_dept_desc"))
        joined = df.join(lookup, df.home_orgn == lookup._dept_code, "left")
        return (joined.withColumn("department", department_label("home_orgn", F.col("_dept_desc")))
                .drop("_dept_code", "_dept_desc"))
    return df.withColumn("department", _department("home_orgn", dept_names))


def _employee_candidates(employee: DataFrame, person: DataFrame, payrate: DataFrame,
                         clstable: DataFrame, dept_names: Mapping[int, str] | None,
                         name_form) -> DataFrame:
    """Employee joined to person, then to pay rates and job titles (both optional)."""
    emp = one_per_key(employee)
    per = one_per_key(person).select("empl_no", "term_date")
    rates = payrate.select("empl_no", "classify").distinct()
    titles = clstable.select(F.col("class_cd").alias("classify"), "title")
    joined = with_department(emp.join(per, "empl_no")
                             .join(rates, "empl_no", "left")
                             .join(titles, "classify", "left"), dept_names)
    return joined.select(
        F.col("empl_no").cast("string").alias("EmployeeID"),
        F.col("f_name").alias("EmployeeFirstName"), F.col("l_name").alias("EmployeeLastName"),
        F.col("prev_lname").alias("FormerName"),
        name_form().alias("FullName"),
        F.col("ssn").alias("EmployeeSSN"), F.col("hire_date").alias("HireDate"), "term_date",
        "department", "title", F.col("empl_no").alias("_empl_no"))


def employee_detail_latest(employee: DataFrame, person: DataFrame, payrate: DataFrame,
                           clstable: DataFrame,
                           dept_names: Mapping[int, str] | None = None) -> DataFrame:
    """Current employee view: one row per person (SSN and name), from the latest hire.

    Ties on hire date go to the larger employee number, then to the smallest
    title, department and termination date (NULLs last), so the choice is
    deterministic.
    """
    cand = _employee_candidates(employee, person, payrate, clstable, dept_names,
                                lambda: full_name("f_name", "l_name", "empl_no"))
    key = identity_name("EmployeeFirstName", "EmployeeLastName")
    out = latest_per_key(
        cand, [F.col("EmployeeSSN"), key],
        [F.desc_nulls_last("HireDate"), F.desc("_empl_no"), F.asc_nulls_last("title"),
         F.asc_nulls_last("department"), F.asc_nulls_last("term_date")])
    return out.drop("_empl_no")


def run_employee_detail_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return employee_detail_latest(src.employee, src.person, src.payrate, src.clstable)


_CANDIDATES_CTE = """
WITH e AS (SELECT DISTINCT empl_no, rtrim(f_name, ' ') AS f, rtrim(l_name, ' ') AS l,
                  rtrim(prev_lname, ' ') AS prev, rtrim(ssn, ' ') AS ssn, hire_date, home_orgn
           FROM employee),
p AS (SELECT DISTINCT empl_no, term_date FROM person),
c AS (SELECT e.*, p.term_date, rtrim(k.title, ' ') AS title
      FROM e JOIN p ON p.empl_no = e.empl_no
      LEFT JOIN payrate r ON r.empl_no = e.empl_no
      LEFT JOIN clstable k ON rtrim(k.class_cd, ' ') = rtrim(r.classify, ' '))
"""

EMPLOYEE_DETAIL_LATEST_SQL = _CANDIDATES_CTE + """
, ranked AS (
  SELECT CAST(empl_no AS VARCHAR) AS EmployeeID, f AS EmployeeFirstName, l AS EmployeeLastName,
         prev AS FormerName,
         coalesce(f, '') || ' ' || coalesce(l, '') || ' ' || CAST(empl_no AS VARCHAR) AS FullName,
         ssn AS EmployeeSSN, hire_date AS HireDate, term_date,
         coalesce(CAST(home_orgn AS VARCHAR), '') || '-' AS department, title,
         row_number() OVER (PARTITION BY ssn, coalesce(f, '') || ' ' || coalesce(l, '')
                            ORDER BY hire_date DESC NULLS LAST, empl_no DESC,
                                     title ASC NULLS LAST, department ASC NULLS LAST,
                                     term_date ASC NULLS LAST) AS rn
  FROM c)
SELECT * FROM ranked WHERE rn = 1
"""


def employee_detail_all(employee: DataFrame, person: DataFrame, payrate: DataFrame,
                        clstable: DataFrame,
                        dept_names: Mapping[int, str] | None = None) -> DataFrame:
    """Earlier employee view: every employee number and title, one row per distinct combination."""
    cand = _employee_candidates(employee, person, payrate, clstable, dept_names,
                                lambda: compact_name("f_name", "l_name"))
    return cand.drop("_empl_no").distinct()


def run_employee_detail_all(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return employee_detail_all(src.employee, src.person, src.payrate, src.clstable)


EMPLOYEE_DETAIL_ALL_SQL = _CANDIDATES_CTE + """
SELECT DISTINCT CAST(empl_no AS VARCHAR) AS EmployeeID, f AS EmployeeFirstName,
       l AS EmployeeLastName, prev AS FormerName, coalesce(f, '') || coalesce(l, '') AS FullName,
       ssn AS EmployeeSSN, hire_date AS HireDate, term_date,
       coalesce(CAST(home_orgn AS VARCHAR), '') || '-' AS department, title
FROM c
"""


def employee_basic(employee: DataFrame) -> DataFrame:
    """Earliest employee view: identity and hire date per employee number, no joins."""
    return employee.select(F.col("empl_no").cast("string").alias("EmployeeID"),
                           F.col("f_name").alias("EmployeeFirstName"),
                           F.col("l_name").alias("EmployeeLastName"),
                           F.col("ssn").alias("EmployeeSSN"),
                           F.col("hire_date").alias("HireDate")).distinct()


def run_employee_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_basic(Sources(spark, source_dir).employee)


EMPLOYEE_BASIC_SQL = """
SELECT DISTINCT CAST(empl_no AS VARCHAR) AS EmployeeID, rtrim(f_name, ' ') AS EmployeeFirstName,
       rtrim(l_name, ' ') AS EmployeeLastName, rtrim(ssn, ' ') AS EmployeeSSN,
       hire_date AS HireDate
FROM employee
"""


def employee_licenses(employee: DataFrame, emp_certificate: DataFrame) -> DataFrame:
    """Distinct numbered licences per known employee; blank numbers and expired licences stay."""
    certs = emp_certificate.where(F.col("number").isNotNull()).distinct()
    emp = one_per_key(employee).select("empl_no", "f_name", "l_name")
    return (certs.join(emp, "empl_no")
            .select(F.col("number").alias("EmployeeLicense"),
                    F.col("empl_no").cast("string").alias("EmployeeID"),
                    F.col("f_name").alias("EmployeeFirstName"),
                    F.col("l_name").alias("EmployeeLastName"), "iss_date", "exp_date"))


def run_employee_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return employee_licenses(src.employee, src.emp_certificate)


EMPLOYEE_LICENSES_SQL = """
SELECT DISTINCT rtrim(c.number, ' ') AS EmployeeLicense, CAST(e.empl_no AS VARCHAR) AS EmployeeID,
       rtrim(e.f_name, ' ') AS EmployeeFirstName, rtrim(e.l_name, ' ') AS EmployeeLastName,
       c.iss_date, c.exp_date
FROM employee e JOIN emp_certificate c ON c.empl_no = e.empl_no
WHERE c.number IS NOT NULL
"""


def employee_name_forms(employee: DataFrame,
                        dept_names: Mapping[int, str] | None = None) -> DataFrame:
    """The three name keys and the department label of each employee."""
    emp = with_department(one_per_key(employee), dept_names)
    return emp.select("empl_no", full_name("f_name", "l_name", "empl_no").alias("full_name"),
                      identity_name("f_name", "l_name").alias("identity_name"),
                      compact_name("f_name", "l_name").alias("compact_name"), "department")


def run_employee_name_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_name_forms(Sources(spark, source_dir).employee)


EMPLOYEE_NAME_FORMS_SQL = """
WITH e AS (SELECT DISTINCT empl_no, coalesce(rtrim(f_name, ' '), '') AS f,
                  coalesce(rtrim(l_name, ' '), '') AS l, home_orgn FROM employee)
SELECT empl_no, f || ' ' || l || ' ' || CAST(empl_no AS VARCHAR) AS full_name,
       f || ' ' || l AS identity_name, f || l AS compact_name,
       coalesce(CAST(home_orgn AS VARCHAR), '') || '-' AS department
FROM e
"""


# --------------------------------------------------------------------------- identity checks
def rehired_people(employee: DataFrame) -> DataFrame:
    """SSNs held by two or more employee numbers, with first hire and latest number."""
    ssn = trim_spaces("ssn")
    emp = (one_per_key(employee).select("empl_no", ssn.alias("ssn"), "hire_date")
           .where(F.col("ssn").isNotNull() & (F.col("ssn") != "")))
    latest = F.max_by("empl_no", F.struct(F.col("hire_date").isNotNull(), "hire_date", "empl_no"))
    return (emp.groupBy("ssn")
            .agg(F.count(F.lit(1)).alias("employees"), F.min("hire_date").alias("first_hire"),
                 latest.alias("latest_empl_no"))
            .where(F.col("employees") >= 2))


def run_rehired_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return rehired_people(Sources(spark, source_dir).employee)


REHIRED_PEOPLE_SQL = """
WITH e AS (SELECT DISTINCT empl_no, trim(ssn, ' ') AS ssn, hire_date FROM employee
           WHERE ssn IS NOT NULL AND trim(ssn, ' ') <> '')
SELECT ssn, count(*) AS employees, min(hire_date) AS first_hire,
       arg_max(empl_no, (hire_date IS NOT NULL, coalesce(hire_date, TIMESTAMP '1900-01-01'),
                         empl_no)) AS latest_empl_no
FROM e GROUP BY 1 HAVING count(*) >= 2
"""


def ssn_format_audit(employee: DataFrame) -> DataFrame:
    """Employees per SSN format: dashed, digits, empty, missing or other."""
    s = trim_spaces("ssn")
    fmt = (F.when(s.isNull(), "missing").when(s == "", "empty")
           .when(s.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"), "dashed")
           .when(s.rlike(r"^[0-9]{9}\z"), "digits").otherwise("other"))
    return (one_per_key(employee).groupBy(fmt.alias("format"))
            .agg(F.count_distinct("empl_no").alias("employees")))


def run_ssn_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return ssn_format_audit(Sources(spark, source_dir).employee)


SSN_FORMAT_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT empl_no, trim(ssn, ' ') AS s FROM employee)
SELECT CASE WHEN s IS NULL THEN 'missing' WHEN s = '' THEN 'empty'
            WHEN regexp_full_match(s, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN 'dashed'
            WHEN regexp_full_match(s, '[0-9]{9}') THEN 'digits' ELSE 'other' END AS format,
       count(DISTINCT empl_no) AS employees
FROM e GROUP BY 1
"""


def person_identity_clusters(employee: DataFrame) -> DataFrame:
    """Employee numbers grouped into people through shared SSNs or name and birth date.

    Links chain transitively; each number gets the smallest number of its
    cluster and the cluster's size.  Groups are joined through their keys, so
    a very common key costs one aggregate, not all pairs of its members.
    """
    emp = one_per_key(employee)
    ssn = trim_spaces("ssn")
    first = F.lower(trim_spaces("f_name"))
    last = F.lower(trim_spaces("l_name"))
    by_ssn = (emp.where(ssn.isNotNull() & (ssn != ""))
              .select(F.col("empl_no").alias("node"),
                      F.concat(F.lit("s|"), ssn).alias("group_key")))
    by_name = (emp.where(first.isNotNull() & (first != "") & last.isNotNull() & (last != "")
                         & F.col("birthdate").isNotNull())
               .select(F.col("empl_no").alias("node"),
                       F.to_json(F.struct(first.alias("f"), last.alias("l"),
                                          F.col("birthdate").cast("string").alias("b")))
                       .alias("group_key")))
    nodes = emp.select(F.col("empl_no").alias("node"))
    comps = connected_components(nodes, by_ssn.unionByName(by_name))
    return comps.select(F.col("node").alias("empl_no"), F.col("component").alias("cluster_id"),
                        F.col("component_size").alias("cluster_size"))


def run_person_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_identity_clusters(Sources(spark, source_dir).employee)


# --------------------------------------------------------------------------- staff over time
def _on_staff(employee: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct employee numbers in both tables with hire date, home unit and term date."""
    emp = one_per_key(employee).select("empl_no", "hire_date", "home_orgn")
    per = one_per_key(person).select("empl_no", "term_date")
    return emp.join(per, "empl_no")


def monthly_headcount(employee: DataFrame, person: DataFrame,
                      first_month: dt.date = dt.date(2015, 1, 1),
                      last_month: dt.date = dt.date(2022, 12, 1)) -> DataFrame:
    """Employees on staff at the end of each month, by home organisation unit.

    Each employee expands to the months of their stay (an interval explode, not
    a join against a month table), then months are counted per unit.
    """
    staff = _on_staff(employee, person).where(F.col("hire_date").isNotNull())
    lo = F.lit(first_month)
    hi = F.lit(last_month)
    start = F.greatest(F.trunc("hire_date", "month"), lo)
    # On staff through month m when the term date is at or after the start of m + 1.
    end = F.when(F.col("term_date").isNull(), hi).otherwise(
        F.least(F.add_months(F.trunc("term_date", "month"), -1), hi))
    months = (staff.select("empl_no", "home_orgn", start.alias("s"), end.alias("e"))
              .where(F.col("s") <= F.col("e"))
              .select("empl_no", "home_orgn",
                      F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    # One row per employee and month already, so a plain count is the distinct count.
    return months.groupBy("month", "home_orgn").agg(F.count(F.lit(1)).alias("headcount"))


def run_monthly_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return monthly_headcount(src.employee, src.person)


MONTHLY_HEADCOUNT_SQL = """
WITH s AS (SELECT DISTINCT e.empl_no, e.hire_date, e.home_orgn, p.term_date
           FROM employee e JOIN person p ON p.empl_no = e.empl_no),
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2015-01-01', DATE '2022-12-01',
                                                         INTERVAL 1 MONTH) g(d))
SELECT m.month, s.home_orgn, count(DISTINCT s.empl_no) AS headcount
FROM m JOIN s ON s.hire_date IS NOT NULL AND s.hire_date < m.month + INTERVAL 1 MONTH
  AND (s.term_date IS NULL OR s.term_date >= m.month + INTERVAL 1 MONTH)
GROUP BY 1, 2
"""


def annual_turnover(employee: DataFrame, person: DataFrame, first_year: int = 2015,
                    last_year: int = 2022) -> DataFrame:
    """Terminations per year against the headcount at the start of the year.

    One pass: each employee expands to the years they were on staff on
    1 January (after the hire year, up to the termination year) plus the year
    they left, and both counts are summed per year.
    """
    spark = employee.sparkSession
    staff = _on_staff(employee, person)
    lo, hi = F.lit(first_year), F.lit(last_year)
    # Hired before 1 January of y means y > hire year; still there then means y <= term year.
    a = F.greatest(F.year("hire_date") + 1, lo)
    b = F.least(F.coalesce(F.year("term_date"), hi), hi)
    starts = F.when(F.col("hire_date").isNotNull() & (a <= b),
                    F.transform(F.sequence(a, b), lambda y: F.struct(y.alias("year"),
                                                                       F.lit(1).alias("s"),
                                                                       F.lit(0).alias("t"))))
    term_year = F.year("term_date")
    leaves = F.when(term_year.between(first_year, last_year),
                    F.array(F.struct(term_year.alias("year"), F.lit(0).alias("s"), F.lit(1).alias("t"))))
    empty = F.array().cast("array<struct<year:int,s:int,t:int>>")
    events = F.concat(F.coalesce(starts, empty), F.coalesce(leaves, empty))
    counts = (staff.select(F.explode(events).alias("e"))
              .groupBy(F.col("e.year").alias("year"))
              .agg(F.sum("e.s").alias("start_headcount"), F.sum("e.t").alias("terminations")))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    out = (years.join(counts, "year", "left")
           .select("year", F.coalesce("start_headcount", F.lit(0)).cast("bigint").alias("start_headcount"),
                   F.coalesce("terminations", F.lit(0)).cast("bigint").alias("terminations")))
    return out.withColumn("rate", F.when(F.col("start_headcount") > 0,
                                         F.col("terminations") / F.col("start_headcount")))


def run_annual_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return annual_turnover(src.employee, src.person)


ANNUAL_TURNOVER_SQL = """
WITH s AS (SELECT DISTINCT e.empl_no, e.hire_date, p.term_date
           FROM employee e JOIN person p ON p.empl_no = e.empl_no),
y AS (SELECT CAST(g AS INTEGER) AS year FROM range(2015, 2023) t(g)),
c AS (
  SELECT y.year,
    (SELECT count(DISTINCT empl_no) FROM s
      WHERE s.hire_date < make_timestamp(y.year, 1, 1, 0, 0, 0)
        AND (s.term_date IS NULL OR s.term_date >= make_timestamp(y.year, 1, 1, 0, 0, 0)))
      AS start_headcount,
    (SELECT count(DISTINCT empl_no) FROM s WHERE year(s.term_date) = y.year) AS terminations
  FROM y)
SELECT year, start_headcount, terminations,
       CASE WHEN start_headcount > 0 THEN terminations / start_headcount END AS rate
FROM c
"""


def recent_terminations(person: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        grace_days: int = 14) -> DataFrame:
    """People terminated within the grace window before ``as_of``, or in the future."""
    cutoff = as_of - dt.timedelta(days=grace_days)
    return (one_per_key(person).where(F.col("term_date") >= ntz(cutoff))
            .select("empl_no", "term_date", (F.col("term_date") > ntz(as_of)).alias("future")))


def run_recent_terminations(spark: SparkSession, source_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return recent_terminations(Sources(spark, source_dir).person, as_of)


RECENT_TERMINATIONS_SQL = """
SELECT DISTINCT empl_no, term_date, term_date > TIMESTAMP '2021-06-15 15:04:00' AS future
FROM person WHERE term_date >= TIMESTAMP '2021-06-01 15:04:00'
"""


def licence_expiry_watch(emp_certificate: DataFrame, employee: DataFrame, person: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF, window_days: int = 60) -> DataFrame:
    """Licences of current staff that have expired or expire within the window."""
    current = (one_per_key(person).where(F.col("term_date").isNull()
                                         | (F.col("term_date") > ntz(as_of)))
               .select("empl_no").join(employee.select("empl_no").distinct(), "empl_no", "left_semi"))
    horizon = as_of + dt.timedelta(days=window_days)
    certs = (emp_certificate.where(F.col("number").isNotNull() & (F.col("number") != "")
                                   & (F.col("exp_date") < ntz(horizon)))
             .select("empl_no", "number", "iss_date", "exp_date").distinct())
    return (certs.join(current, "empl_no", "left_semi")
            .withColumn("status", F.when(F.col("exp_date") < ntz(as_of), "expired")
                        .otherwise("expiring")))


def run_licence_expiry_watch(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return licence_expiry_watch(src.emp_certificate, src.employee, src.person, as_of)


LICENCE_EXPIRY_WATCH_SQL = """
WITH cur AS (SELECT DISTINCT p.empl_no FROM person p
             WHERE (p.term_date IS NULL OR p.term_date > TIMESTAMP '2021-06-15 15:04:00')
               AND p.empl_no IN (SELECT empl_no FROM employee))
SELECT DISTINCT c.empl_no, rtrim(c.number, ' ') AS number, c.iss_date, c.exp_date,
       CASE WHEN c.exp_date < TIMESTAMP '2021-06-15 15:04:00' THEN 'expired' ELSE 'expiring' END
         AS status
FROM emp_certificate c
WHERE c.empl_no IN (SELECT empl_no FROM cur) AND c.number IS NOT NULL
  AND rtrim(c.number, ' ') <> '' AND c.exp_date < TIMESTAMP '2021-08-14 15:04:00'
"""
