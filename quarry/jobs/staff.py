"""Staff report jobs over the ``employees`` and ``departments`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs._io import input_run_folder, run_folder, write_table
from quarry.operators import hierarchy, staff
from quarry.sources import read_table


def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def employees_load(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load staff with defaults and parsed hire dates, and write the loaded table."""
    out = run_folder(spark, "employees_load", run_dir)
    return write_table(staff.load_employees(_emp(spark, tables_dir)), f"{out}/employees")


def salary_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department id."""
    return staff.salary_by_dept(_emp(spark, tables_dir))


def dept_headcount_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and mean salary per department id."""
    return staff.dept_headcount_avg(_emp(spark, tables_dir))


def earliest_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first employee hired by calendar date, lowest eid on ties."""
    return staff.earliest_hire(_emp(spark, tables_dir))


def earliest_hire_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first employee by hire-date text order, lowest eid on ties."""
    return staff.earliest_hire_text_order(_emp(spark, tables_dir))


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department location."""
    return staff.salary_by_location(_emp(spark, tables_dir), _dept(spark, tables_dir))


def paid_above_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid more than their manager, with the manager's salary."""
    return staff.paid_above_manager(_emp(spark, tables_dir))


def paid_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid more than the mean salary."""
    return staff.paid_above_average(_emp(spark, tables_dir))


def name_pattern_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose name starts with J, with their department name."""
    return staff.name_pattern_dept(_emp(spark, tables_dir), _dept(spark, tables_dir))


def top_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-paid employees, numbered from 1."""
    return staff.top_salaries(_emp(spark, tables_dir))


def total_compensation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary plus bonus per employee, highest first."""
    return staff.total_compensation(_emp(spark, tables_dir))


def staff_org_chart(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Level of every employee, the head of their chain, and headcount and payroll below them."""
    state = input_run_folder(spark, "staff_org_chart", tables_dir, ["employees"], "chart", run_dir)
    return hierarchy.org_chart(spark, _emp(spark, tables_dir), state)
