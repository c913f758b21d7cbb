"""Replacing a relational table with a report's rows over JDBC.

Spark's JDBC writer commits once per partition, so a plain overwrite that fails
half way leaves a partly filled table. Here the rows first go to a staging table;
the target is then emptied and refilled from it inside one database transaction,
so a failure at any point leaves the previous rows in place. Reports written this
way are small (one row per language), which keeps the staging copy cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    staging_table: str | None = None,
) -> None:
    """Replace the rows of ``table`` with ``df``'s rows, all or nothing.

    ``table`` must already exist with ``df``'s columns. The staging table is
    overwritten by Spark's JDBC writer; the swap runs through the driver's JDBC
    connection as ``DELETE`` then ``INSERT ... SELECT`` in one transaction.
    """
    props = dict(properties or {})
    staging = staging_table or f"{table}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=props)
    columns = ", ".join(df.columns)
    jvm = df.sparkSession.sparkContext._jvm
    if "driver" in props:
        # make the driver jar shipped with the job visible to DriverManager
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        jvm.java.lang.Class.forName(props["driver"], True, loader)
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table}")
            stmt.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
