"""Reports on employees and the loans they process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, try_divide, when

from lendlake.operators.loans import frequent_values
from lendlake.operators.ranking import with_rank_stats
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize


def loans_by_employee(
    spark: SparkSession, source: Source, *, emp_id: str = "E101"
) -> DataFrame:
    """List the loans processed by the given employee."""
    return load(spark, source).loans.filter(col("issued_emp_id") == emp_id)


def employees_with_multiple_loans(
    spark: SparkSession, source: Source, *, more_than: int = 1
) -> DataFrame:
    """Return loan counts for employee IDs whose count exceeds `more_than`."""
    return frequent_values(load(spark, source).loans, "issued_emp_id", more_than)


def top_employees(spark: SparkSession, source: Source, *, count: int = 6) -> DataFrame:
    """Find the employees who processed the most loans.

    Employees with the same name and branch are grouped together. Ties are broken by name, then
    branch, in ascending order.
    """
    tables = load(spark, source)
    return (
        tables.loans.groupBy(col("issued_emp_id").alias("emp_id"))
        .count()
        .join(tables.employees, "emp_id")
        .groupBy("emp_name", "branch_id")
        .agg(F.sum("count").alias("number_of_books_issued"))
        .orderBy(desc("number_of_books_issued"), "emp_name", "branch_id")
        .limit(count)
    )


def employee_branch_managers(spark: SparkSession, source: Source) -> DataFrame:
    """List each employee with their branch and its manager's name, where both exist."""
    tables = load(spark, source)
    managers = tables.employees.select(
        col("emp_id").alias("manager_id"), col("emp_name").alias("manager")
    )
    return tables.employees.join(
        tables.branch.join(managers, "manager_id"), "branch_id"
    ).select(
        "emp_name", "emp_id", "position", "salary", *tables.branch.columns, "manager"
    )


def employee_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's loans, active days, peak daily loans, and branch share and rank."""
    tables = load(spark, source)
    workload = (
        tables.loans.groupBy(col("issued_emp_id").alias("emp_id"), "issued_date")
        .count()
        .groupBy("emp_id")
        .agg(
            F.sum("count").alias("loans"),
            F.count("issued_date").alias("active_days"),
            F.max(when(isnotnull("issued_date"), col("count"))).alias(
                "busiest_day_loans"
            ),
        )
    )
    employee_stats = materialize(
        tables.employees.select("emp_id", "branch_id")
        .join(workload, "emp_id", "left")
        .fillna(0)
    )
    return with_rank_stats(employee_stats, ["branch_id"], "loans").select(
        *employee_stats.columns,
        try_divide("loans", "group_total").alias("branch_share"),
        (col("rows_above") + 1).alias("branch_rank"),
    )
