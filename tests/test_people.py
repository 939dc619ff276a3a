import pytest

from backoffice.plans import people as p
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (p.run_employee_detail_latest, p.EMPLOYEE_DETAIL_LATEST_SQL),
    (p.run_employee_detail_all, p.EMPLOYEE_DETAIL_ALL_SQL),
    (p.run_employee_basic, p.EMPLOYEE_BASIC_SQL),
    (p.run_employee_licenses, p.EMPLOYEE_LICENSES_SQL),
    (p.run_employee_name_forms, p.EMPLOYEE_NAME_FORMS_SQL),
    (p.run_rehired_people, p.REHIRED_PEOPLE_SQL),
    (p.run_ssn_format_audit, p.SSN_FORMAT_AUDIT_SQL),
    (p.run_monthly_headcount, p.MONTHLY_HEADCOUNT_SQL),
    (p.run_annual_turnover, p.ANNUAL_TURNOVER_SQL),
    (p.run_recent_terminations, p.RECENT_TERMINATIONS_SQL),
    (p.run_licence_expiry_watch, p.LICENCE_EXPIRY_WATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r[0], r[0])
    keys = {}
    for empl_no, ssn, f, l, b in rows:
        ks = []
        s = ssn.strip(" ") if ssn is not None else None
        if s:
            ks.append(("s", s))
        ff = f.strip(" ").lower() if f is not None else None
        ll = l.strip(" ").lower() if l is not None else None
        if ff and ll and b is not None:
            ks.append(("n", ff, ll, b))
        for k in ks:
            if k in keys:
                a, c = find(empl_no), find(keys[k])
                if a != c:
                    parent[max(a, c)] = min(a, c)
            else:
                keys[k] = empl_no
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    out = {}
    for group in members.values():
        for x in group:
            out[x] = (min(group), len(group))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    base = data_dir(scale)
    rows = duck(base).execute(
        "SELECT DISTINCT empl_no, ssn, f_name, l_name, birthdate FROM employee").fetchall()
    expected = _brute_force_clusters(rows)
    got = {r.empl_no: (r.cluster_id, r.cluster_size)
           for r in p.run_person_identity_clusters(spark, base).collect()}
    assert got == expected


def test_identity_clusters_chain_through_both_links(spark):
    # Invented people: 3 shares an SSN with 1 and a name and birth date with 7.
    rows = [(1, "111-11-1111", "Ann", "Lee", "1980-01-01"),
            (3, " 111-11-1111", "Bo", "Ray", "1970-05-05"),
            (7, None, "bo ", "RAY", "1970-05-05"),
            (9, "", "", "Ray", "1970-05-05"),
            (12, "222-22-2222", None, None, None)]
    df = spark.createDataFrame(rows, "empl_no bigint, ssn string, f_name string, l_name string, b string")
    df = df.selectExpr("*", "CAST(b AS TIMESTAMP_NTZ) AS birthdate").drop("b")
    got = {r.empl_no: (r.cluster_id, r.cluster_size) for r in p.person_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 3: (1, 3), 7: (1, 3), 9: (9, 1), 12: (12, 1)}


def test_headcount_and_turnover_boundaries_match_brute_force(spark):
    import datetime as dt
    T = dt.datetime
    # Made-up staff with hires and terminations on and around month and year boundaries.
    staff = [(1, T(2015, 1, 1), None), (2, T(2015, 1, 31, 23, 59), T(2015, 3, 1)),
             (3, T(2014, 6, 1), T(2015, 3, 1, 0, 0, 1)), (4, None, None),
             (5, T(2016, 12, 31), T(2017, 1, 1)), (6, T(2022, 12, 15), T(2030, 1, 1)),
             (7, T(2015, 5, 5), T(2015, 5, 20))]
    emp = spark.createDataFrame([(n, h, 100) for n, h, _ in staff],
                                "empl_no bigint, hire_date timestamp_ntz, home_orgn int")
    per = spark.createDataFrame([(n, t) for n, _, t in staff], "empl_no bigint, term_date timestamp_ntz")
    got = {(r.month, r.home_orgn): r.headcount for r in p.monthly_headcount(emp, per).collect()}
    expected = {}
    for y in range(2015, 2023):
        for m in range(1, 13):
            nxt = dt.datetime(y + (m == 12), 1 if m == 12 else m + 1, 1)
            n = sum(1 for _, h, t in staff if h is not None and h < nxt and (t is None or t >= nxt))
            if n:
                expected[(dt.date(y, m, 1), 100)] = n
    assert got == expected
    turnover = {r.year: (r.start_headcount, r.terminations) for r in p.annual_turnover(emp, per).collect()}
    for y in range(2015, 2023):
        jan = dt.datetime(y, 1, 1)
        start = sum(1 for _, h, t in staff if h is not None and h < jan and (t is None or t >= jan))
        terms = sum(1 for _, _, t in staff if t is not None and t.year == y)
        assert turnover[y] == (start, terms)
