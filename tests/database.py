"""JDBC test helpers backed by the embedded, in-memory Derby database that ships with Spark."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def new_database(spark: SparkSession) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def write_jdbc_table(df: DataFrame, url: str, table: str) -> None:
    """Write ``df`` with uppercase column names so that Derby can resolve unquoted identifiers."""
    df.toDF(*map(str.upper, df.columns)).write.jdbc(url, table)


def execute(spark: SparkSession, url: str, statement: str) -> None:
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(statement)
