"""HR jobs over ``employees`` and ``project_assignments``: pay, ranks, managers, the org tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.expressions import above, label_is, mean_half_up
from siftwork.operators.aggregates import above_mean
from siftwork.operators.hierarchy import cut_off_rows, hierarchy_levels, report_counts
from siftwork.operators.joins import with_parent
from siftwork.operators.ranking import ranks_by_value
from siftwork.plans.sqlbits import mean
from siftwork.sources.tables import read_table

MONEY = "decimal(28,2)"


def _employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def filter_project_sort(spark: SparkSession, base: str) -> DataFrame:
    """Active employees paid over 75,000.00, highest salary first."""
    e = _employees(spark, base).where(label_is("status", "Active") & above("salary", "75000.00"))
    return e.select(F.col("emp_id").alias("employee_id"), "emp_name", "department",
                    "salary").orderBy(F.col("salary").desc(), "employee_id")


FILTER_PROJECT_SORT_SQL = """
SELECT emp_id AS employee_id, emp_name, department, salary FROM employees
WHERE upper(trim(status)) = 'ACTIVE' AND salary > 75000.00 ORDER BY salary DESC, employee_id
"""


def group_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Head count and mean salary (rounded half up) per department, highest mean first."""
    g = _employees(spark, base).groupBy("department").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum("salary").alias("__sum"), F.count("salary").alias("__n"))
    return g.select("department", "total_employees",
                    mean_half_up(F.col("__sum"), F.col("__n")).alias("avg_salary")).orderBy(
        F.col("avg_salary").desc_nulls_last())


GROUP_COUNT_AVG_SQL = f"""
SELECT department, count(*) AS total_employees, {mean('sum(salary)', 'count(salary)')} AS avg_salary
FROM employees GROUP BY department ORDER BY avg_salary DESC NULLS LAST
"""


def group_having_count(spark: SparkSession, base: str, min_size: int = 5) -> DataFrame:
    """Departments of at least ``min_size`` employees with their payroll, largest first."""
    g = _employees(spark, base).groupBy("department").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum("salary").cast(MONEY).alias("total_payroll"))
    return g.where(F.col("total_employees") >= min_size).orderBy(
        F.col("total_payroll").desc_nulls_last())


GROUP_HAVING_COUNT_SQL = """
SELECT department, count(*) AS total_employees, CAST(sum(salary) AS DECIMAL(28,2)) AS total_payroll
FROM employees GROUP BY department HAVING count(*) >= 5 ORDER BY total_payroll DESC NULLS LAST
"""


def above_group_avg(spark: SparkSession, base: str) -> DataFrame:
    """Employees paid more than 1.15 times the mean salary of their exact job title."""
    e = _employees(spark, base).where(F.col("job_title").isNotNull())
    out = above_mean(e, "salary", by=["job_title"], factor_num=115, factor_den=100)
    return out.select("emp_id", "emp_name", "job_title", "salary").orderBy(
        "job_title", F.col("salary").desc(), "emp_id")


ABOVE_GROUP_AVG_SQL = """
SELECT emp_id, emp_name, job_title, salary FROM employees e
WHERE job_title IS NOT NULL AND salary IS NOT NULL
  AND 100 * salary * (SELECT count(salary) FROM employees i WHERE i.job_title = e.job_title)
      > 115 * (SELECT sum(salary) FROM employees i WHERE i.job_title = e.job_title)
ORDER BY job_title, salary DESC, emp_id
"""


def multi_count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct employees and distinct projects staffed per department (exact)."""
    a = read_table(spark, base, "project_assignments")
    return a.groupBy("department_id").agg(
        F.count_distinct("employee_id").alias("total_employees"),
        F.count_distinct("project_id").alias("total_projects"))


MULTI_COUNT_DISTINCT_SQL = """
SELECT department_id, count(DISTINCT employee_id) AS total_employees,
       count(DISTINCT project_id) AS total_projects
FROM project_assignments GROUP BY department_id
"""


def department_status_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Head count per department split by employment status."""
    e = _employees(spark, base)
    st = F.upper(F.trim("status"))
    return e.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count(F.when(st == "ACTIVE", 1)).alias("active_count"),
        F.count(F.when(st == "INACTIVE", 1)).alias("inactive_count"),
        F.count(F.when(st == "TERMINATED", 1)).alias("terminated_count"))


DEPARTMENT_STATUS_PIVOT_SQL = """
SELECT department, count(*) AS total_employees,
       count(*) FILTER (WHERE upper(trim(status)) = 'ACTIVE') AS active_count,
       count(*) FILTER (WHERE upper(trim(status)) = 'INACTIVE') AS inactive_count,
       count(*) FILTER (WHERE upper(trim(status)) = 'TERMINATED') AS terminated_count
FROM employees GROUP BY department
"""


def manager_lookup_titles(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with the manager's name and title, 'Top Level' where none is found."""
    e = with_parent(_employees(spark, base), "emp_id", "manager_id",
                    {"emp_name": "manager_name", "job_title": "manager_title"},
                    {"manager_name": "Top Level", "manager_title": "Top Level"})
    return e.select(F.col("emp_id").alias("employee_id"), "emp_name", "job_title",
                    "manager_name", "manager_title").orderBy("employee_id")


MANAGER_LOOKUP_TITLES_SQL = """
SELECT e.emp_id AS employee_id, e.emp_name, e.job_title,
       coalesce(m.emp_name, 'Top Level') AS manager_name,
       coalesce(m.job_title, 'Top Level') AS manager_title
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id ORDER BY employee_id
"""


def manager_lookup_salary(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with the manager's name ('No Manager' if none) and salary."""
    e = with_parent(_employees(spark, base), "emp_id", "manager_id",
                    {"emp_name": "manager_name", "salary": "manager_salary"},
                    {"manager_name": "No Manager"})
    return e.select("emp_id", "emp_name", "job_title", "manager_name",
                    "manager_salary").orderBy("emp_id")


MANAGER_LOOKUP_SALARY_SQL = """
SELECT e.emp_id, e.emp_name, e.job_title, coalesce(m.emp_name, 'No Manager') AS manager_name,
       m.salary AS manager_salary
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id ORDER BY e.emp_id
"""


def manager_lookup_name(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with title and manager name, 'No Manager' where none is found."""
    e = with_parent(_employees(spark, base), "emp_id", "manager_id",
                    {"emp_name": "manager_name"}, {"manager_name": "No Manager"})
    return e.select("emp_id", "emp_name", F.col("job_title").alias("title"), "manager_name")


MANAGER_LOOKUP_NAME_SQL = """
SELECT e.emp_id, e.emp_name, e.job_title AS title, coalesce(m.emp_name, 'No Manager') AS manager_name
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id
"""


def row_number_dense_rank(spark: SparkSession, base: str) -> DataFrame:
    """Within each department, employees numbered by salary and given dense salary ranks."""
    e = _employees(spark, base).select("department_id", "emp_id", "salary")
    r = ranks_by_value(e, ["department_id"], "salary", "emp_id",
                       kinds=("row_number", "dense_rank"))
    return r.select("department_id", F.col("emp_id").alias("employee_id"), "salary",
                    F.col("row_number").alias("row_num"),
                    F.col("dense_rank").alias("dense_rnk")).orderBy(
        F.col("department_id").asc_nulls_first(), "row_num")


ROW_NUMBER_DENSE_RANK_SQL = """
SELECT department_id, emp_id AS employee_id, salary,
  CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST, emp_id)
       AS INTEGER) AS row_num,
  CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER)
       AS dense_rnk
FROM employees ORDER BY department_id NULLS FIRST, row_num
"""


def rank_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Within each department, salary ranks where ties share a rank and leave a gap."""
    e = _employees(spark, base).select("department_id", "emp_id", "salary")
    r = ranks_by_value(e, ["department_id"], "salary", "emp_id", kinds=("rank",))
    return r.select("department_id", F.col("emp_id").alias("employee_id"), "salary",
                    F.col("rank").alias("salary_rank"))


RANK_WITH_TIES_SQL = """
SELECT department_id, emp_id AS employee_id, salary,
  CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER)
       AS salary_rank
FROM employees
"""


def recursive_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Level of every employee reachable from the top, top executives at level 1."""
    e = _employees(spark, base)
    levels = hierarchy_levels(e, "emp_id", "manager_id")
    out = levels.join(e.select("emp_id", "emp_name"), "emp_id", "inner")
    return out.select("emp_id", "emp_name", F.col("level").alias("hierarchy_level")).orderBy(
        "hierarchy_level", "emp_id")


RECURSIVE_HIERARCHY_SQL = """
WITH RECURSIVE h(emp_id, hierarchy_level) AS (
  SELECT emp_id, CAST(1 AS BIGINT) FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id, h.hierarchy_level + 1 FROM employees e JOIN h ON e.manager_id = h.emp_id)
SELECT h.emp_id, e.emp_name, h.hierarchy_level FROM h JOIN employees e USING (emp_id)
ORDER BY hierarchy_level, emp_id
"""


def reporting_chain(spark: SparkSession, base: str) -> DataFrame:
    """For every employee reachable from the top, the ids from the top down to them."""
    levels = hierarchy_levels(_employees(spark, base), "emp_id", "manager_id", with_chain=True)
    return levels.select("emp_id", F.col("level").alias("depth"), "chain")


REPORTING_CHAIN_SQL = """
WITH RECURSIVE h(emp_id, depth, chain) AS (
  SELECT emp_id, CAST(1 AS BIGINT), [emp_id] FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id, h.depth + 1, list_append(h.chain, e.emp_id)
  FROM employees e JOIN h ON e.manager_id = h.emp_id)
SELECT emp_id, depth, chain FROM h
"""


def span_of_control(spark: SparkSession, base: str) -> DataFrame:
    """Direct and total reports of every employee reachable from the top."""
    e = _employees(spark, base)
    levels = hierarchy_levels(e, "emp_id", "manager_id")
    return report_counts(levels, e, "emp_id", "manager_id")


SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE h(emp_id, chain) AS (
  SELECT emp_id, [emp_id] FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id, list_append(h.chain, e.emp_id) FROM employees e JOIN h ON e.manager_id = h.emp_id)
SELECT h.emp_id,
  (SELECT count(*) FROM employees d WHERE d.manager_id = h.emp_id) AS direct_reports,
  (SELECT count(*) FROM h x WHERE list_contains(x.chain, h.emp_id) AND x.emp_id <> h.emp_id)
      AS total_reports
FROM h
"""


def org_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Employees cut off from the top, each with why: a dangling manager id or a cycle."""
    return cut_off_rows(_employees(spark, base), "emp_id", "manager_id")


ORG_INTEGRITY_CHECK_SQL = """
WITH RECURSIVE walk(start_id, cur_id, steps) AS (
  SELECT emp_id, emp_id, 0 FROM employees
  UNION ALL
  SELECT w.start_id, e.manager_id, w.steps + 1 FROM walk w JOIN employees e ON e.emp_id = w.cur_id
  WHERE e.manager_id IS NOT NULL AND w.steps < (SELECT count(*) FROM employees)),
ends AS (SELECT start_id, cur_id FROM walk w
         WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = w.cur_id
                           AND e.manager_id IS NOT NULL)),
cls AS (SELECT start_id,
          max(CASE WHEN EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = ends.cur_id) THEN 1
                   ELSE 0 END) AS reaches_root
        FROM ends GROUP BY start_id)
SELECT e.emp_id,
  CASE WHEN cls.start_id IS NULL THEN 'cycle' ELSE 'dangling manager' END AS reason
FROM employees e LEFT JOIN cls ON cls.start_id = e.emp_id
WHERE coalesce(cls.reaches_root, 0) = 0
"""
