"""Inputs and outputs: Parquet tables, CSV logs, dated snapshots, upserted result tables and JDBC."""
