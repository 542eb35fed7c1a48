"""Database sinks over JDBC: batched appends and keyed upserts through a staging table.

Rows are written by the executors in parallel (``DataFrame.write.jdbc``), never
gathered on the driver.  An upsert lands the batch's last change per key in a
staging table and applies it inside the database in one transaction, so the target
sees a whole batch or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Append ``df`` to ``table``; each insert statement carries at most ``batch_size`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out = df.repartition(partitions) if partitions else df
    out.write.jdbc(url, table, mode="append", properties=props)


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str],
                    delete_col: str = "_delete") -> str:
    """SQL:2003 ``MERGE`` applying staged rows: delete flagged keys, upsert the rest."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED AND s.{delete_col} = TRUE THEN DELETE "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED AND s.{delete_col} = FALSE THEN INSERT ({cols}) VALUES ({vals})")


def mysql_statements(target: str, staging: str, keys: list[str], columns: list[str],
                     delete_col: str = "_delete") -> list[str]:
    """The same for MySQL, which has no ``MERGE``.  ``keys`` must be the target's primary key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{target}.{c} = s.{c}" for c in columns if c not in keys) or f"{target}.{keys[0]} = s.{keys[0]}"
    return [f"DELETE t FROM {target} t JOIN {staging} s ON {on} WHERE s.{delete_col}",
            f"INSERT INTO {target} ({', '.join(columns)}) "
            f"SELECT {', '.join(f's.{c}' for c in columns)} FROM {staging} s WHERE NOT s.{delete_col} "
            f"ON DUPLICATE KEY UPDATE {sets}"]


def upsert_jdbc(changes: DataFrame, url: str, table: str, keys: list[str],
                order_col: str | None = None, delete_col: str = "_delete",
                properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Upsert by (single or composite) key: the last change per key by ``order_col`` wins.

    Without ``order_col``, ``changes`` must hold one row per key.
    """
    columns = [c for c in changes.columns if c not in (order_col, delete_col)]
    last = changes
    if order_col:
        values = [c for c in columns if c not in keys]
        last = (changes.groupBy(*keys).agg(F.max_by(F.struct(*values, delete_col), order_col).alias("_l"))
                .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in (*values, delete_col)]))
    staging = f"{table}_staging"
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    last.write.jdbc(url, staging, mode="overwrite", properties=props)
    statements = (mysql_statements(table, staging, keys, columns, delete_col)
                  if url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
                  else [merge_statement(table, staging, keys, columns, delete_col)])
    conn = changes.sparkSession.sparkContext._jvm.java.sql.DriverManager.getConnection(
        url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
        stmt.close()
    finally:
        conn.close()


def apply_net_changes(changes: DataFrame, url: str, table: str, key: str = "id",
                      properties: dict[str, str] | None = None) -> None:
    """Apply rows of ``action`` (insert, update or delete) and values to a copy of a table."""
    upsert_jdbc(changes.withColumn("_delete", F.col("action") == "delete").drop("action"),
                url, table, [key], properties=properties)
