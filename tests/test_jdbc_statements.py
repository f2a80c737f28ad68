"""The relational sink's DDL and MERGE name the key, the types and the updated columns."""

from __future__ import annotations

from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.sources.jdbc import create_table_sql, merge_sql


def test_create_table_has_primary_key_and_types():
    ddl = create_table_sql("top_ctr_results", TOP_CTR)
    assert 'PRIMARY KEY ("date", "advertiser_id", "product_id")' in ddl
    assert '"advertiser_id" VARCHAR(255) NOT NULL' in ddl
    assert '"ctr" DOUBLE PRECISION' in ddl and '"click" INT' in ddl


def test_merge_updates_values_and_inserts_new_keys():
    sql = merge_sql("t_target", "t_staging", TOP_PRODUCT)
    assert sql.startswith("MERGE INTO t_target t USING t_staging s ON ")
    assert 'WHEN MATCHED THEN UPDATE SET "views" = s."views"' in sql
    assert 'INSERT ("date", "advertiser_id", "product_id", "views")' in sql


def test_statements_upsert_in_an_in_process_sql_engine():
    import duckdb

    con = duckdb.connect()
    con.execute(create_table_sql("target", TOP_PRODUCT))
    con.execute(create_table_sql("staging", TOP_PRODUCT))
    con.execute("INSERT INTO target VALUES ('2024-01-09', 'A', 'p1', 7), ('2024-01-10', 'A', 'p1', 1), "
                "('2024-01-10', 'B', '-', 0)")
    con.execute("INSERT INTO staging VALUES ('2024-01-10', 'A', 'p1', 5), ('2024-01-10', 'B', 'p7', 2)")
    con.execute(merge_sql("target", "staging", TOP_PRODUCT))
    con.execute(merge_sql("target", "staging", TOP_PRODUCT))
    rows = con.execute("SELECT CAST(date AS VARCHAR), advertiser_id, product_id, views FROM target ORDER BY ALL").fetchall()
    assert rows == [("2024-01-09", "A", "p1", 7), ("2024-01-10", "A", "p1", 5), ("2024-01-10", "B", "-", 0),
                    ("2024-01-10", "B", "p7", 2)]
