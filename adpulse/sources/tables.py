"""Reading the service's tables from a data folder of Parquet files.

A data folder holds one Parquet table per name: the raw logs ``ads_views``
and ``product_views``, the active list ``advertiser_ids`` and the stored
rankings ``topctr_results`` and ``topproduct_results``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import (
    ADS_VIEWS_COLUMNS,
    ADVERTISER_IDS_COLUMNS,
    PRODUCT_VIEWS_COLUMNS,
    RESULT_SCHEMAS,
    TOP_CTR,
    TOP_PRODUCT,
    check_model,
)
from adpulse.session import join_path

# Stored table name of each model in a data folder.
STORED_TABLE = {TOP_CTR: "topctr_results", TOP_PRODUCT: "topproduct_results"}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def ads_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ad log, as text columns."""
    return read_table(spark, data_dir, "ads_views").select(*ADS_VIEWS_COLUMNS)


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product-view log, as text columns."""
    return read_table(spark, data_dir, "product_views").select(*PRODUCT_VIEWS_COLUMNS)


def advertiser_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-advertiser list, repeats and nulls included."""
    return read_table(spark, data_dir, "advertiser_ids").select(*ADVERTISER_IDS_COLUMNS)


def stored_results(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """A model's stored ranking history, cast to the result schema."""
    schema = RESULT_SCHEMAS[check_model(model)]
    df = read_table(spark, data_dir, STORED_TABLE[model])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
