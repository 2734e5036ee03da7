"""Run user-supplied SELECT queries against the source tables.

In a query, ``{name}`` refers to a source table and ``:name`` to a parameter. To prevent SQL
injection, values are bound or supplied through joins, never interpolated into the query text.
"""

import re
from collections.abc import Callable, Mapping
from string import Formatter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from sluiceway.clock import RunTime

TableReader = Callable[[str], DataFrame]

_TARGET_FILES_VIEW = "due_files"
# Captures named parameters. Comments, quoted text and :: casts are matched first to skip them.
_PARAMETER_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|::|(?<!\w):(\w+)""",
    re.DOTALL,
)


def extract_table_names(sql: str) -> list[str]:
    names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    if not names:
        raise ValueError("The query names no {table}")
    return sorted(names)


def run_query(
    sql: str,
    read: TableReader,
    run: RunTime,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterized query once.

    ``run`` supplies ``:date``, ``:current_month_last_date`` and ``:creation_date_time`` (a string).
    """
    run_parameters = {
        "date": run.day,
        "current_month_last_date": run.month_end,
        "creation_date_time": run.at.isoformat(" "),
    }
    tables = {name: read(name) for name in extract_table_names(sql)}
    # Use the tables' session: temp views are session-scoped, and each stream has its own session.
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(sql, args={**run_parameters, **(parameters or {})}, **tables)


def run_for_each_tenant(
    sql: str,
    read: TableReader,
    files_df: DataFrame,
    run: RunTime,
    parameters: Mapping[str, object],
) -> DataFrame | None:
    """Run a query with ``:fi_id`` set to each file's tenant, tagging rows with the file's path.

    The query is wrapped in a lateral subquery that Spark decorrelates into joins on the tenant ID,
    so all tenants share the same table scans. Returns ``None`` if Spark cannot plan it that way.
    """
    target_files_df = files_df.selectExpr("path AS due_path", "fi_id AS due_fi_id")
    subquery = _PARAMETER_PATTERN.sub(
        lambda match: "due_fi_id" if match[1] == "fi_id" else match[0], sql
    )
    lateral_sql = f"SELECT due_path, result.* FROM {{{_TARGET_FILES_VIEW}}}, LATERAL ({subquery}\n) AS result"
    try:
        result_df = run_query(
            lateral_sql,
            lambda name: target_files_df if name == _TARGET_FILES_VIEW else read(name),
            run,
            parameters,
        )
        plan = result_df._jdf.queryExecution().sparkPlan().toString()
    except (Py4JJavaError, PySparkException):
        return None
    return None if re.search("NestedLoopJoin|CartesianProduct", plan) else result_df
