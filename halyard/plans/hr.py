"""HR history: departments, managers, titles and salaries over valid-time periods.

Periods are ``[from_date, to_date)``; ``9999-01-01`` marks a period still open.
Two notions of an employee's "current" department coexist, and both are kept
because reports depend on each:

* :func:`current_dept_emp` - the rows matching *both* the employee's greatest
  start date and greatest end date, taken independently (zero, one or several
  rows per employee; open periods are not checked);
* :func:`employee_dept` - the department of the latest-starting assignment,
  ties to the lowest department number (exactly one row per employee).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.text import full_name
from halyard.operators.latest import latest_per_key, rows_at_group_max
from halyard.sources import files, jdbc
from halyard.sources.jdbc import JdbcSettings

OPEN_END = dt.date(9999, 1, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return files.table(spark, root, name)


# ---------------------------------------------------------------- departments

HR_LATEST_DEPT_DATES_SQL = """
SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date FROM dept_emp GROUP BY emp_no
"""

HR_CURRENT_DEPT_EMP_SQL = """
SELECT d.* FROM dept_emp d
JOIN (SELECT emp_no, max(from_date) AS f, max(to_date) AS t FROM dept_emp GROUP BY emp_no) m
  ON d.emp_no = m.emp_no AND d.from_date = m.f AND d.to_date = m.t
"""

HR_EMPLOYEE_DEPT_SQL = """
SELECT l.emp_no, l.dept_no, dp.dept_name
FROM (SELECT emp_no, arg_min(dept_no, (-epoch(from_date), dept_no)) AS dept_no FROM dept_emp GROUP BY emp_no) l
LEFT JOIN (SELECT dept_no, min(dept_name) AS dept_name FROM departments GROUP BY dept_no) dp
  ON l.dept_no = dp.dept_no
"""

HR_EMPLOYEE_NAME_SQL = """
SELECT emp_no, first_name || ' ' || last_name AS full_name FROM employees
"""

_DUCK_NAMES = "(SELECT emp_no, min(first_name || ' ' || last_name) AS full_name FROM employees GROUP BY emp_no)"
_DUCK_MANAGER = f"""
(SELECT m.dept_no, m.emp_no, n.full_name AS manager
 FROM (SELECT dept_no, arg_min(emp_no, (-epoch(from_date), emp_no)) AS emp_no FROM dept_manager GROUP BY dept_no) m
 LEFT JOIN {_DUCK_NAMES} n ON m.emp_no = n.emp_no)
"""

HR_CURRENT_MANAGER_SQL = f"SELECT * FROM {_DUCK_MANAGER}"

HR_FULL_DEPARTMENTS_SQL = f"""
SELECT d.dept_no, d.dept_name, m.manager FROM departments d LEFT JOIN {_DUCK_MANAGER} m ON d.dept_no = m.dept_no
"""

HR_FULL_EMPLOYEES_SQL = f"""
SELECT e.emp_no, e.first_name, e.last_name, e.birth_date, e.gender, e.hire_date, x.dept_name AS department
FROM employees e LEFT JOIN ({HR_EMPLOYEE_DEPT_SQL}) x ON e.emp_no = x.emp_no
"""

HR_DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT d.dept_no, d.dept_name, m.manager, c.headcount
FROM (SELECT dept_no, count(DISTINCT emp_no) AS headcount FROM ({HR_CURRENT_DEPT_EMP_SQL}) GROUP BY dept_no) c
JOIN departments d ON d.dept_no = c.dept_no
LEFT JOIN {_DUCK_MANAGER} m ON m.dept_no = d.dept_no
ORDER BY d.dept_no
"""

HR_DEPARTMENT_HEADCOUNT_ROLLUP_SQL = f"""
WITH h AS ({HR_DEPARTMENT_HEADCOUNT_SQL})
SELECT * FROM h
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(headcount) AS BIGINT) FROM h
"""


def latest_dept_dates(dept_emp: DataFrame) -> DataFrame:
    """Greatest start date and greatest end date per employee, taken independently."""
    return dept_emp.groupBy("emp_no").agg(F.max("from_date").alias("from_date"), F.max("to_date").alias("to_date"))


def current_dept_emp(dept_emp: DataFrame) -> DataFrame:
    """Assignments matching both of the employee's latest dates (see module notes)."""
    return rows_at_group_max(dept_emp, ["emp_no"], ["from_date", "to_date"])


def employee_dept(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Department number and name of each employee's latest-starting assignment.

    Ties on the start date go to the lowest department number; end dates are
    ignored.  The name is NULL for a department number not in ``departments``.
    """
    latest = latest_per_key(
        dept_emp.select("emp_no", "dept_no", "from_date"), ["emp_no"], [F.desc("from_date"), F.asc("dept_no")]
    ).select("emp_no", "dept_no")
    return latest.join(_dept_names(departments), on="dept_no", how="left").select("emp_no", "dept_no", "dept_name")


def _dept_names(departments: DataFrame) -> DataFrame:
    # One name per department number, so a repeated number cannot multiply rows.
    return departments.groupBy("dept_no").agg(F.min("dept_name").alias("dept_name"))


def employee_name(employees: DataFrame) -> DataFrame:
    """emp_no and ``first last`` per employees row (NULL when a part is NULL)."""
    return employees.select("emp_no", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))


def employee_names(employees: DataFrame) -> DataFrame:
    """One display name per emp_no; the smallest when repeated rows disagree."""
    return employee_name(employees).groupBy("emp_no").agg(F.min("full_name").alias("full_name"))


def current_manager(dept_manager: DataFrame, employees: DataFrame) -> DataFrame:
    """Each department's latest-starting manager (ties to the lowest emp_no) and their name."""
    latest = latest_per_key(
        dept_manager.select("dept_no", "emp_no", "from_date"), ["dept_no"], [F.desc("from_date"), F.asc("emp_no")]
    ).select("dept_no", "emp_no")
    # Name only the managers: narrow the employees to their emp_no values
    # before resolving repeated rows, instead of naming every employee.
    managers = employees.join(latest.select("emp_no").distinct(), on="emp_no", how="left_semi")
    return latest.join(employee_names(managers), on="emp_no", how="left").select(
        "dept_no", "emp_no", F.col("full_name").alias("manager")
    )


def department_headcount(
    dept_emp: DataFrame, departments: DataFrame, dept_manager: DataFrame, employees: DataFrame, rollup: bool = False
) -> DataFrame:
    """Per department with current staff: name, current manager and distinct current employees.

    Current staff are :func:`current_dept_emp` rows, so former staff whose
    latest period has ended still count.  Departments without such rows are
    omitted.  ``rollup=True`` appends a total row with NULL labels.
    """
    counts = (
        current_dept_emp(dept_emp)
        .groupBy("dept_no")
        .agg(F.countDistinct("emp_no").alias("headcount"))
    )
    report = (
        counts.join(_dept_names(departments), on="dept_no", how="inner")
        .join(current_manager(dept_manager, employees).select("dept_no", "manager"), on="dept_no", how="left")
        .select("dept_no", "dept_name", "manager", "headcount")
    )
    if rollup:
        total = report.agg(F.sum("headcount").cast("long").alias("headcount")).select(
            F.lit(None).cast("string").alias("dept_no"),
            F.lit(None).cast("string").alias("dept_name"),
            F.lit(None).cast("string").alias("manager"),
            "headcount",
        )
        report = report.unionByName(total)
    return report.orderBy(F.asc_nulls_last("dept_no"))


def full_employees(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employees row with the name of its latest-starting department, or NULL."""
    dept = employee_dept(dept_emp, departments).select("emp_no", F.col("dept_name").alias("department"))
    return employees.join(dept, on="emp_no", how="left").select(
        "emp_no", "first_name", "last_name", "birth_date", "gender", "hire_date", "department"
    )


def full_departments(departments: DataFrame, dept_manager: DataFrame, employees: DataFrame) -> DataFrame:
    """Every departments row with its latest-starting manager's name, or NULL."""
    return departments.join(
        current_manager(dept_manager, employees).select("dept_no", "manager"), on="dept_no", how="left"
    ).select("dept_no", "dept_name", "manager")


def register_name_function(spark: SparkSession, employees: DataFrame) -> None:
    """SQL function ``employee_name(emp_no)`` over a prepared view with one name per emp_no.

    Spark plans each call as a left join to the view.
    """
    employee_names(employees).createOrReplaceTempView("hr_employee_names_v")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION employee_name(e BIGINT) RETURNS STRING "
        "RETURN SELECT max(full_name) FROM hr_employee_names_v WHERE emp_no = e"
    )


def register_dept_functions(spark: SparkSession, dept_emp: DataFrame, departments: DataFrame) -> None:
    """SQL functions ``employee_dept_no(emp_no)`` and ``employee_dept_name(emp_no)``."""
    employee_dept(dept_emp, departments).createOrReplaceTempView("hr_employee_dept_v")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION employee_dept_no(e BIGINT) RETURNS STRING "
        "RETURN SELECT max(dept_no) FROM hr_employee_dept_v WHERE emp_no = e"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION employee_dept_name(e BIGINT) RETURNS STRING "
        "RETURN SELECT max(dept_name) FROM hr_employee_dept_v WHERE emp_no = e"
    )


def register_sql_functions(spark: SparkSession, employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> None:
    """Make the lookups callable from SQL by emp_no: ``employee_name``,
    ``employee_dept_no`` and ``employee_dept_name``."""
    register_name_function(spark, employees)
    register_dept_functions(spark, dept_emp, departments)


# ---------------------------------------------------------------- titles

HR_TITLE_STATUS_SQL = """
SELECT emp_no, title, from_date, to_date,
       CASE WHEN to_date = DATE '9999-01-01' THEN 'current' ELSE 'left' END AS status
FROM titles WHERE lower(title) = lower('Senior Engineer')
"""

HR_TITLE_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS count FROM ({HR_TITLE_STATUS_SQL}) GROUP BY status
"""

HR_TITLE_LEAVERS_SQL = f"""
SELECT * FROM ({HR_TITLE_STATUS_SQL}) WHERE status = 'left'
"""


def title_status(titles: DataFrame, title: str = "Senior Engineer") -> DataFrame:
    """Records of ``title`` (compared without case) marked ``current`` when open, else ``left``.

    A NULL end date counts as ``left``.
    """
    return titles.where(F.lower("title") == F.lit(title.lower())).select(
        "emp_no",
        "title",
        "from_date",
        "to_date",
        F.when(F.col("to_date") == F.lit(OPEN_END), "current").otherwise("left").alias("status"),
    )


def title_status_counts(titles: DataFrame, title: str = "Senior Engineer") -> DataFrame:
    return title_status(titles, title).groupBy("status").count()


def title_leavers(spark: SparkSession, titles: DataFrame, title: str = "Senior Engineer", view: str = "title_status_v") -> DataFrame:
    """The ``left`` records of ``title``, selected in SQL from a named view of the marked rows."""
    title_status(titles, title).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE status = 'left'")


# ---------------------------------------------------------------- salaries

HR_TOP_SALARIES_SQL = """
SELECT emp_no, salary, from_date, to_date FROM salaries
ORDER BY salary DESC NULLS LAST, emp_no, from_date, to_date LIMIT 10000
"""

HR_EMPLOYEE_COUNT_SQL = "SELECT count(*) AS employee_count FROM employees"


def top_salaries(salaries: DataFrame, k: int = 10000) -> DataFrame:
    """The ``k`` highest salary records, ties by emp_no, from_date, to_date.

    Spark keeps a top-``k`` per task and merges them (no full sort).
    """
    return salaries.orderBy(
        F.desc_nulls_last("salary"), F.asc("emp_no"), F.asc("from_date"), F.asc("to_date")
    ).limit(k).select("emp_no", "salary", "from_date", "to_date")


def employee_count(employees: DataFrame, verbose: bool = True) -> DataFrame:
    """One row with the number of employees rows; prints the schema read."""
    if verbose:
        employees.printSchema()
    return employees.agg(F.count(F.lit(1)).alias("employee_count"))


# ---------------------------------------------------------------- (spark, root) jobs


def hr_latest_dept_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_dept_dates(_t(spark, root, "dept_emp"))


def hr_current_dept_emp_job(spark: SparkSession, root: str) -> DataFrame:
    return current_dept_emp(_t(spark, root, "dept_emp"))


def hr_employee_dept_job(spark: SparkSession, root: str) -> DataFrame:
    dept_emp, departments = _t(spark, root, "dept_emp"), _t(spark, root, "departments")
    register_dept_functions(spark, dept_emp, departments)
    return employee_dept(dept_emp, departments)


def hr_employee_name_job(spark: SparkSession, root: str) -> DataFrame:
    employees = _t(spark, root, "employees")
    register_name_function(spark, employees)
    return employee_name(employees)


def hr_current_manager_job(spark: SparkSession, root: str) -> DataFrame:
    return current_manager(_t(spark, root, "dept_manager"), _t(spark, root, "employees"))


def hr_department_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(
        _t(spark, root, "dept_emp"), _t(spark, root, "departments"), _t(spark, root, "dept_manager"),
        _t(spark, root, "employees"),
    )


def hr_department_headcount_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(
        _t(spark, root, "dept_emp"), _t(spark, root, "departments"), _t(spark, root, "dept_manager"),
        _t(spark, root, "employees"), rollup=True,
    )


def hr_full_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return full_employees(_t(spark, root, "employees"), _t(spark, root, "dept_emp"), _t(spark, root, "departments"))


def hr_full_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return full_departments(_t(spark, root, "departments"), _t(spark, root, "dept_manager"), _t(spark, root, "employees"))


def hr_title_status_job(spark: SparkSession, root: str, title: str = "Senior Engineer") -> DataFrame:
    return title_status(_t(spark, root, "titles"), title)


def hr_title_status_counts_job(spark: SparkSession, root: str, title: str = "Senior Engineer") -> DataFrame:
    return title_status_counts(_t(spark, root, "titles"), title)


def hr_title_leavers_job(spark: SparkSession, root: str, title: str = "Senior Engineer") -> DataFrame:
    return title_leavers(spark, _t(spark, root, "titles"), title)


def hr_employee_count_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_count(_t(spark, root, "employees"))


def department_payroll(dept_emp: DataFrame, departments: DataFrame, salaries: DataFrame,
                       years: range = range(1985, 2003)) -> DataFrame:
    """Headcount and payroll per department on 1 January of each year.

    An employee counts once in every department assigned to on that day, with
    the salary that holds then: the latest started, of equal ones the highest.
    """

    def held(periods: DataFrame) -> DataFrame:
        """A row for each first of January that the period holds on."""
        first, last = F.greatest(F.year(F.date_sub("from_date", 1)) + 1, F.lit(years.start)), F.least(F.year(F.date_sub("to_date", 1)), F.lit(years.stop - 1))
        days = F.when(first <= last, F.sequence(first, last))
        return periods.withColumn("year", F.explode(days))

    staff = held(dept_emp.join(departments, "dept_no", "left_semi")).select("year", "dept_no", "emp_no").distinct()
    paid = held(salaries.where(F.col("salary").isNotNull())).groupBy("year", "emp_no").agg(
        F.max_by("salary", F.struct("from_date", "salary")).alias("salary"))
    totals = staff.join(paid, ["year", "emp_no"], "left").groupBy("year", "dept_no").agg(
        F.count("*").alias("headcount"), F.coalesce(F.sum("salary"), F.lit(0)).cast("long").alias("payroll"))
    return totals.join(departments, "dept_no").select(
        F.make_date("year", F.lit(1), F.lit(1)).alias("as_of"), "dept_no", "dept_name", "headcount", "payroll")


def department_payroll_job(spark: SparkSession, root: str) -> DataFrame:
    return department_payroll(_t(spark, root, "dept_emp"), _t(spark, root, "departments"), _t(spark, root, "salaries"))


# ---------------------------------------------------------------- database round trips

def top_salaries_remote(spark: SparkSession, settings: JdbcSettings, k: int = 10000) -> DataFrame:
    """Top salary records read through a derived table, so the database sorts and limits."""
    sql = (
        "SELECT emp_no, salary, from_date, to_date FROM salaries "
        f"ORDER BY salary DESC, emp_no, from_date, to_date LIMIT {int(k)}"
    )
    return jdbc.read_subquery(spark, settings, sql, "top_salaries")


def export_top_salaries(top: DataFrame, csv_path: str, settings: JdbcSettings | None = None,
                        table: str = "aces") -> DataFrame:
    """Save the top salary records as Snappy CSV without header, and to ``table`` when a
    database is configured.  The records are cached so both writes reuse them; the caller
    releases them with ``unpersist``."""
    top = top.cache()
    files.write_csv(top, csv_path, header=False, compression="snappy")
    if settings is not None:
        jdbc.write_table(top, settings, table)
    return top


def title_query(title: str) -> str:
    """SQL for the records of one title, compared without case, so that only they leave the database."""
    quoted = title.lower().replace("'", "''")
    return f"SELECT emp_no, title, from_date, to_date FROM titles WHERE lower(title) = '{quoted}'"


def title_status_remote(spark: SparkSession, settings: JdbcSettings, title: str = "Senior Engineer",
                        save_all_as: str = "left_table", save_left_as: str = "left_df") -> DataFrame:
    """Read a title's records through a remote query, mark their status and save them back.

    All marked rows replace ``save_all_as``; the ended ones, selected in SQL
    through a named view, replace ``save_left_as``.
    """
    raw = jdbc.read_query(spark, settings, title_query(title))
    marked = title_status(raw, title)
    jdbc.write_table(marked, settings, save_all_as)
    jdbc.write_table(title_leavers(spark, raw, title), settings, save_left_as)
    return marked


def employee_count_remote(spark: SparkSession, settings: JdbcSettings, table: str = "employees") -> DataFrame:
    """Count a whole remote table, read in ranges of emp_no, and print its schema."""
    return employee_count(jdbc.read_table(spark, settings, table, "emp_no"))
