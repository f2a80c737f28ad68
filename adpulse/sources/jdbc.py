"""Result tables in a relational serving database, loaded by upsert over JDBC.

Spark's JDBC writer has no upsert mode, so a load writes the incoming rows
in parallel to a staging table, then runs one ``MERGE`` from the staging
table into the target inside a single transaction: the whole load commits
or none of it does, and repeating it changes nothing. Only the few
statements pass through the Spark driver; the rows go from the executors to
the database directly.

The target table is created when missing, with ``VARCHAR(255)`` ids, ``INT``
counts, an 8-byte float CTR and the primary key ``(date, advertiser_id,
product_id)``. The ``MERGE`` statement is standard SQL, accepted by
PostgreSQL 15 and later and by Derby.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import KEY, VALUE_COLUMNS, check_model
from adpulse.sources.results import check_incoming, conform

COLUMN_TYPES = {
    "date": "DATE",
    "advertiser_id": "VARCHAR(255)",
    "product_id": "VARCHAR(255)",
    "click": "INT",
    "impression": "INT",
    "ctr": "DOUBLE PRECISION",
    "views": "INT",
}


def _quote(name: str) -> str:
    return f'"{name}"'


def create_table_sql(table: str, model: str) -> str:
    """DDL of a model's target table with its primary key."""
    columns = KEY + VALUE_COLUMNS[check_model(model)]
    body = ", ".join(f"{_quote(c)} {COLUMN_TYPES[c]}" + (" NOT NULL" if c in KEY else "") for c in columns)
    return f"CREATE TABLE {table} ({body}, PRIMARY KEY ({', '.join(_quote(c) for c in KEY)}))"


def merge_sql(target: str, staging: str, model: str) -> str:
    """One standard ``MERGE`` that upserts the staging rows into the target by key."""
    values = VALUE_COLUMNS[check_model(model)]
    on = " AND ".join(f"t.{_quote(c)} = s.{_quote(c)}" for c in KEY)
    updates = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in values)
    columns = ", ".join(_quote(c) for c in KEY + values)
    inserted = ", ".join(f"s.{_quote(c)}" for c in KEY + values)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({inserted})")


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def table_names(table: str) -> list[tuple[str | None, str]]:
    """Schema and name as a database may store them: as written, in upper and in lower case."""
    forms = dict.fromkeys([table, table.upper(), table.lower()])
    return [(schema or None, name) for schema, _, name in (form.rpartition(".") for form in forms)]


def staging_column_types() -> str:
    """Spark types of the staging table's text keys; the dialect chooses the others."""
    return ", ".join(f"{name} {kind}" for name, kind in COLUMN_TYPES.items() if kind.startswith("VARCHAR"))


def _table_exists(connection, table: str) -> bool:
    meta = connection.getMetaData()
    for schema, name in table_names(table):
        found = meta.getTables(None, schema, name, None)
        try:
            if found.next():
                return True
        finally:
            found.close()
    return False


def ensure_table(spark: SparkSession, url: str, table: str, model: str, properties: dict[str, str]) -> None:
    """Create the target table with its primary key if it is missing."""
    connection = _connection(spark, url, properties)
    try:
        if not _table_exists(connection, table):
            statement = connection.createStatement()
            statement.execute(create_table_sql(table, model))
            statement.close()
    finally:
        connection.close()


def upsert_jdbc(spark: SparkSession, incoming: DataFrame, url: str, table: str, model: str,
                properties: dict[str, str], staging_table: str | None = None) -> None:
    """Upsert ``incoming`` into ``table`` through a staging table and one transaction."""
    incoming = conform(incoming, model)
    check_incoming(incoming)
    ensure_table(spark, url, table, model, properties)
    staging = staging_table or f"{table}_staging"
    (incoming.write.mode("overwrite")
        .option("createTableColumnTypes", staging_column_types())
        .option("batchsize", "10000")
        .jdbc(url, staging, properties=properties))
    connection = _connection(spark, url, properties)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        try:
            statement.executeUpdate(merge_sql(table, staging, model))
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            statement.close()
    finally:
        connection.close()


def read_jdbc(spark: SparkSession, url: str, table: str, model: str, properties: dict[str, str]) -> DataFrame:
    """A target table read back, cast to the model's result schema."""
    return conform(spark.read.jdbc(url, table, properties=properties), model)
