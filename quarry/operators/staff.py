"""Staff and department reports.

Input tables: ``employees(eid, ename, job, mgr, hiredate, sal, bonus, did)`` where
rows sharing an ``eid`` are copies, and the small ``departments(did, dname, loc)``.
Every report first keeps one row per ``eid``.  Joins with departments are left to
the planner: the departments table is small and fixed in size, so its scan
statistics put it under the broadcast threshold, and adaptive execution re-checks
the size at run time; a departments table that grew would fall back to a sort-merge
join instead of being broadcast blindly.

Each report has a DuckDB statement beside it (``*_SQL``) that states the same
result over views named ``employees`` and ``departments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import parse_day_month_yy

DISTINCT_EMPLOYEES_SQL = "(SELECT DISTINCT ON (eid) * FROM employees ORDER BY eid)"


def distinct_employees(employees: DataFrame, already_distinct: bool = False,
                       columns: list[str] | None = None) -> DataFrame:
    """One row per eid, projected to ``columns`` (eid is always kept).

    Rows sharing an eid are whole copies, so a ``distinct`` over any projection that
    keeps eid leaves one row per employee; it runs as a hash aggregate and its
    shuffle carries only the projected columns.  ``already_distinct`` skips the
    shuffle for a caller that loaded the staff once and reuses them.
    """
    if columns:
        employees = employees.select("eid", *[c for c in columns if c != "eid"])
    return employees if already_distinct else employees.distinct()


def load_employees(employees: DataFrame) -> DataFrame:
    """Staff records with defaults: a missing manager or bonus becomes 0, the stored
    hire-date text is kept and also parsed (two-digit years 00-49 are 20xx)."""
    return distinct_employees(employees).select(
        F.col("eid").cast("long").alias("eid"), "ename", "job",
        F.coalesce(F.col("mgr").cast("long"), F.lit(0).cast("long")).alias("mgr"),
        F.col("hiredate").alias("hiredate_text"),
        parse_day_month_yy("hiredate").alias("hiredate"),
        F.col("sal").cast("double").alias("sal"),
        F.coalesce(F.col("bonus").cast("double"), F.lit(0.0)).alias("bonus"),
        F.col("did").cast("int").alias("did"))


EMPLOYEES_LOAD_SQL = f"""
SELECT eid::BIGINT AS eid, ename, job, coalesce(mgr, 0)::BIGINT AS mgr,
       hiredate AS hiredate_text,
       CASE WHEN regexp_matches(hiredate, '^[0-9]{{1,2}}-[0-9]{{1,2}}月-[0-9]{{2}}$') THEN
         CAST(try_strptime(
           (CASE WHEN regexp_extract(hiredate, '([0-9]{{2}})$', 1)::INT < 50 THEN 2000 ELSE 1900 END
            + regexp_extract(hiredate, '([0-9]{{2}})$', 1)::INT)::VARCHAR || '-' ||
           regexp_extract(hiredate, '^[0-9]{{1,2}}-([0-9]{{1,2}})月', 1) || '-' ||
           regexp_extract(hiredate, '^([0-9]{{1,2}})-', 1), '%Y-%m-%d') AS DATE) END AS hiredate,
       sal::DOUBLE AS sal, coalesce(bonus, 0)::DOUBLE AS bonus, did::INT AS did
FROM {DISTINCT_EMPLOYEES_SQL}
"""


def salary_by_dept(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Total salary per department id, whether or not departments lists it."""
    return (distinct_employees(employees, already_distinct, ["did", "sal"]).groupBy("did")
            .agg(F.sum("sal").cast("double").alias("total_sal")))


SALARY_BY_DEPT_SQL = f"""
SELECT did, sum(sal)::DOUBLE AS total_sal FROM {DISTINCT_EMPLOYEES_SQL} GROUP BY did
"""


def dept_headcount_avg(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Headcount and mean salary per department id."""
    return (distinct_employees(employees, already_distinct, ["did", "sal"]).groupBy("did")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("sal").alias("avg_sal")))


DEPT_HEADCOUNT_AVG_SQL = f"""
SELECT did, count(*)::BIGINT AS n, avg(sal)::DOUBLE AS avg_sal
FROM {DISTINCT_EMPLOYEES_SQL} GROUP BY did
"""


def earliest_hire(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """The first employee by parsed hire date, lowest eid on ties; rows whose date
    is empty or unparsable are left out.  Planned as a top-1, not a full sort."""
    dated = distinct_employees(employees, already_distinct, ["ename", "hiredate"]).select(
        F.col("eid").cast("long").alias("eid"), "ename",
        parse_day_month_yy("hiredate").alias("hiredate"))
    return dated.filter(F.col("hiredate").isNotNull()).orderBy("hiredate", "eid").limit(1)


EARLIEST_HIRE_SQL = f"""
SELECT eid, ename, hiredate FROM ({EMPLOYEES_LOAD_SQL}) WHERE hiredate IS NOT NULL
ORDER BY hiredate, eid LIMIT 1
"""


def earliest_hire_text_order(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """The first employee by hire-date text compared as a string (the day-first text
    order, which is not calendar order), lowest eid on ties; empty text is ignored."""
    return (distinct_employees(employees, already_distinct, ["ename", "hiredate"])
            .filter(F.col("hiredate").isNotNull() & (F.col("hiredate") != ""))
            .select(F.col("eid").cast("long").alias("eid"), "ename",
                    F.col("hiredate").alias("hiredate_text"))
            .orderBy("hiredate_text", "eid").limit(1))


EARLIEST_HIRE_TEXT_ORDER_SQL = f"""
SELECT eid, ename, hiredate AS hiredate_text FROM {DISTINCT_EMPLOYEES_SQL}
WHERE hiredate IS NOT NULL AND hiredate <> ''
ORDER BY hiredate, eid LIMIT 1
"""


def salary_by_location(employees: DataFrame, departments: DataFrame,
                       already_distinct: bool = False) -> DataFrame:
    """Total salary per department location (exact text); employees of unknown
    departments are left out and locations without staff are absent."""
    staff = distinct_employees(employees, already_distinct, ["did", "sal"]).select("did", "sal")
    return (staff.join(departments.select("did", "loc"), "did")
            .groupBy("loc").agg(F.sum("sal").cast("double").alias("total_sal")))


SALARY_BY_LOCATION_SQL = f"""
SELECT d.loc, sum(e.sal)::DOUBLE AS total_sal
FROM {DISTINCT_EMPLOYEES_SQL} e JOIN departments d ON e.did = d.did GROUP BY d.loc
"""


def paid_above_manager(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Employees paid strictly more than their manager, with the manager's salary.
    A null or unknown manager id gives no row."""
    staff = distinct_employees(employees, already_distinct, ["ename", "mgr", "sal"])
    worker = staff.select("eid", "ename", "mgr", "sal")
    boss = staff.select(F.col("eid").alias("boss_id"), F.col("sal").alias("manager_sal"))
    return (worker.join(boss, worker["mgr"] == boss["boss_id"])
            .filter(F.col("sal") > F.col("manager_sal"))
            .select(F.col("eid").cast("long").alias("eid"), "ename", "manager_sal"))


PAID_ABOVE_MANAGER_SQL = f"""
SELECT e.eid, e.ename, m.sal AS manager_sal
FROM {DISTINCT_EMPLOYEES_SQL} e JOIN {DISTINCT_EMPLOYEES_SQL} m ON e.mgr = m.eid
WHERE e.sal > m.sal
"""


def paid_above_average(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Employees paid strictly more than the mean salary of all employees.

    The mean is an uncorrelated scalar subquery: Spark computes it once as its own
    small job and compares every row with it, with no join and no single-task window.
    """
    staff = distinct_employees(employees, already_distinct, ["ename", "sal"])
    mean = staff.select(F.avg("sal")).scalar()
    return (staff.filter(F.col("sal") > mean)
            .select(F.col("eid").cast("long").alias("eid"), "ename", "sal"))


PAID_ABOVE_AVERAGE_SQL = f"""
SELECT eid, ename, sal FROM {DISTINCT_EMPLOYEES_SQL}
WHERE sal > (SELECT avg(sal) FROM {DISTINCT_EMPLOYEES_SQL})
"""


def name_pattern_dept(employees: DataFrame, departments: DataFrame,
                      pattern: str = "J%", already_distinct: bool = False) -> DataFrame:
    """Employees whose stored name matches a case-sensitive LIKE pattern, with their
    department name; employees of unknown departments are left out."""
    staff = (distinct_employees(employees, already_distinct, ["ename", "did"])
             .filter(F.col("ename").like(pattern)))
    return (staff.join(departments.select("did", "dname"), "did")
            .select(F.col("eid").cast("long").alias("eid"), "ename", "dname"))


NAME_PATTERN_DEPT_SQL = f"""
SELECT e.eid, e.ename, d.dname
FROM {DISTINCT_EMPLOYEES_SQL} e JOIN departments d ON e.did = d.did
WHERE e.ename LIKE 'J%'
"""


def top_salaries(employees: DataFrame, k: int = 3, already_distinct: bool = False) -> DataFrame:
    """The k best paid, lowest eid first on equal pay; ties never lengthen the list.
    Each task keeps its own k best before a final merge of k rows per task."""
    top = (distinct_employees(employees, already_distinct, ["ename", "sal"])
           .select(F.col("eid").cast("long").alias("eid"), "ename", "sal")
           .orderBy(F.desc("sal"), "eid").limit(k))
    pos = F.row_number().over(Window.orderBy(F.desc("sal"), "eid")).cast("int")
    return top.select(pos.alias("pos"), "eid", "ename", "sal")


TOP_SALARIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY sal DESC, eid))::INT AS pos, eid, ename, sal
FROM {DISTINCT_EMPLOYEES_SQL} ORDER BY sal DESC, eid LIMIT 3
"""


def total_compensation(employees: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Salary plus bonus per employee (a missing bonus counts 0), highest first,
    lowest eid first on ties."""
    total = F.col("sal") + F.coalesce(F.col("bonus"), F.lit(0.0))
    return (distinct_employees(employees, already_distinct, ["ename", "sal", "bonus"])
            .select(F.col("eid").cast("long").alias("eid"), "ename", total.alias("total"))
            .orderBy(F.desc("total"), "eid"))


TOTAL_COMPENSATION_SQL = f"""
SELECT eid, ename, sal + coalesce(bonus, 0) AS total FROM {DISTINCT_EMPLOYEES_SQL}
ORDER BY total DESC, eid
"""
