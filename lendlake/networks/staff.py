"""Employee reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from lendlake.operators.chains import resolve_chains
from lendlake.sources import Source, load


def management_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each employee's chain of branch managers, flagging broken chains and cycles.

    `ending` is `top` if the chain reaches a self-managed employee, `broken` if it reaches one with
    no manager, and `cycle` otherwise. Only managers can be intermediate nodes, so only their chains
    are traversed; other employees inherit their manager's result with the depth increased by one.
    """
    tables = load(spark, source)
    emp_id = col("emp_id")
    boss_id = col("boss_id")
    branch_managers = tables.branch.select(
        "branch_id", col("manager_id").alias("boss_id")
    ).join(tables.employees.select(emp_id.alias("boss_id")), "boss_id")
    terminal_status = when(boss_id.isNull(), "broken").when(boss_id == emp_id, "top")
    staff = tables.employees.join(branch_managers, "branch_id", "left").select(
        emp_id, boss_id
    )
    managers = staff.join(tables.branch, emp_id == col("manager_id"), "left_semi")
    chains = resolve_chains(
        managers.select("*", terminal_status).toDF("node", "next", "ending")
    )
    is_terminal = terminal_status.isNotNull()
    return staff.join(chains, boss_id == col("node"), "left").select(
        emp_id,
        boss_id,
        coalesce(terminal_status, "ending", lit("cycle")).alias("ending"),
        when(is_terminal, emp_id).otherwise(col("last")).alias("last_id"),
        when(is_terminal, 0).otherwise(col("depth") + 1).alias("depth"),
    )
