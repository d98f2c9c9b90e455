import datetime

import pytest

from quarry.jobs import staff as jobs
from quarry.operators import staff

from tests.compare import duck, rows_of, same_rows

CASES = [
    ("salary_by_dept", staff.SALARY_BY_DEPT_SQL),
    ("dept_headcount_avg", staff.DEPT_HEADCOUNT_AVG_SQL),
    ("earliest_hire", staff.EARLIEST_HIRE_SQL),
    ("earliest_hire_text_order", staff.EARLIEST_HIRE_TEXT_ORDER_SQL),
    ("salary_by_location", staff.SALARY_BY_LOCATION_SQL),
    ("paid_above_manager", staff.PAID_ABOVE_MANAGER_SQL),
    ("paid_above_average", staff.PAID_ABOVE_AVERAGE_SQL),
    ("name_pattern_dept", staff.NAME_PATTERN_DEPT_SQL),
    ("top_salaries", staff.TOP_SALARIES_SQL),
    ("total_compensation", staff.TOTAL_COMPENSATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, data_root, scale, name, sql):
    tables = f"{data_root}/{scale}"
    ordered = name in ("total_compensation", "top_salaries")
    same_rows(rows_of(getattr(jobs, name)(spark, tables)), duck(tables, sql), ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_employees_load_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = jobs.employees_load(spark, tables)
    assert [f.name for f in got.schema.fields] == [
        "eid", "ename", "job", "mgr", "hiredate_text", "hiredate", "sal", "bonus", "did"]
    same_rows(rows_of(got), duck(tables, staff.EMPLOYEES_LOAD_SQL))


# Twelve staff rows of the classic demo staff table.
EMP = [
    (7369, "SMITH", "CLERK", 7902, "17-12月-80", 800.0, None, 20),
    (7499, "ALLEN", "SALESMAN", 7698, "20-2月-81", 1600.0, 300.0, 30),
    (7521, "WARD", "SALESMAN", 7698, "22-2月-81", 1250.0, 500.0, 30),
    (7566, "JONES", "MANAGER", 7839, "02-4月-81", 2975.0, None, 20),
    (7654, "MARTIN", "SALESMAN", 7698, "28-9月-81", 1250.0, 1400.0, 30),
    (7698, "BLAKE", "MANAGER", 7839, "01-5月-81", 2850.0, None, 30),
    (7782, "CLARK", "MANAGER", 7839, "09-6月-81", 2450.0, None, 10),
    (7839, "KING", "PRESIDENT", None, "17-11月-81", 5000.0, None, 10),
    (7844, "TURNER", "SALESMAN", 7698, "08-9月-81", 1500.0, 0.0, 30),
    (7900, "JAMES", "CLERK", 7698, "03-12月-81", 950.0, None, 30),
    (7902, "FORD", "ANALYST", 7566, "03-12月-81", 3000.0, None, 20),
    (7934, "MILLER", "CLERK", 7782, "23-1月-82", 1300.0, None, 10),
    (7934, "MILLER", "CLERK", 7782, "23-1月-82", 1300.0, None, 10),
]
DEPT = [(10, "ACCOUNTING", "NEW YORK"), (20, "RESEARCH", "DALLAS"), (30, "SALES", "CHICAGO"),
        (40, "OPERATIONS", "BOSTON")]
EMP_SCHEMA = "eid long, ename string, job string, mgr long, hiredate string, sal double, bonus double, did int"


@pytest.fixture
def emp(spark):
    return spark.createDataFrame(EMP, EMP_SCHEMA)


@pytest.fixture
def dept(spark):
    return spark.createDataFrame(DEPT, "did int, dname string, loc string")


def test_golden_reports(emp, dept):
    assert sorted(rows_of(staff.salary_by_dept(emp))) == [(10, 8750.0), (20, 6775.0), (30, 9400.0)]
    hc = {r[0]: (r[1], round(r[2], 4)) for r in rows_of(staff.dept_headcount_avg(emp))}
    assert hc == {10: (3, 2916.6667), 20: (3, 2258.3333), 30: (6, 1566.6667)}
    assert rows_of(staff.earliest_hire(emp)) == [(7369, "SMITH", datetime.date(1980, 12, 17))]
    assert rows_of(staff.earliest_hire_text_order(emp)) == [(7698, "BLAKE", "01-5月-81")]
    assert sorted(rows_of(staff.salary_by_location(emp, dept))) == [
        ("CHICAGO", 9400.0), ("DALLAS", 6775.0), ("NEW YORK", 8750.0)]
    assert rows_of(staff.paid_above_manager(emp)) == [(7902, "FORD", 2975.0)]
    assert sorted(r[1] for r in rows_of(staff.paid_above_average(emp))) == [
        "BLAKE", "CLARK", "FORD", "JONES", "KING"]
    assert sorted(rows_of(staff.name_pattern_dept(emp, dept))) == [
        (7566, "JONES", "RESEARCH"), (7900, "JAMES", "SALES")]
    assert rows_of(staff.top_salaries(emp)) == [
        (1, 7839, "KING", 5000.0), (2, 7902, "FORD", 3000.0), (3, 7566, "JONES", 2975.0)]
    totals = [(r[1], r[2]) for r in rows_of(staff.total_compensation(emp))]
    assert totals[:5] == [("KING", 5000.0), ("FORD", 3000.0), ("JONES", 2975.0),
                          ("BLAKE", 2850.0), ("MARTIN", 2650.0)]
    assert len(totals) == 12


def test_hire_date_century_and_bad_text(spark):
    # Made-up dates: a 20xx year, an impossible day, empty and malformed text.
    rows = [(1, "A", "J", None, "05-1月-03", 1.0, None, 1),
            (2, "B", "J", None, "31-2月-99", 1.0, None, 1),
            (3, "C", "J", None, "", 1.0, None, 1),
            (4, "D", "J", None, "1981-01-01", 1.0, None, 1)]
    got = staff.load_employees(spark.createDataFrame(rows, EMP_SCHEMA)).orderBy("eid")
    assert [r.hiredate for r in got.collect()] == [datetime.date(2003, 1, 5), None, None, None]
    assert [r.mgr for r in got.collect()] == [0, 0, 0, 0]
