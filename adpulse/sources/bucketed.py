"""Both models' ranking histories laid out for being joined with each other.

Reports on how the models agree join two long histories by their whole key, and
each report would shuffle both again. Here each history is shuffled once, when
it is stored: its rows lie in buckets by ``(date, advertiser_id, product_id)``,
so rows with equal keys of both models are read by the same task. Since the
product takes part, a busy advertiser's rows spread over all buckets.

The rows are also partitioned by month, and a load rewrites only its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import KEY, MODELS, RESULT_SCHEMAS, result_columns
from adpulse.session import join_path
from adpulse.sources import fs
from adpulse.sources.results import conform


class BucketedHistories:
    """Catalog tables ``<name>_top_ctr`` and ``<name>_top_product`` over files under ``root``.

    Files written earlier are found again, also by a session whose catalog does
    not know them yet. ``buckets`` is the number of tasks that read a history, so
    choose it for the size of the longer one. The folders carry it in their
    names: another number starts anew and never misreads existing files.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, buckets: int = 64) -> None:
        self.spark = spark
        self.names = {model: f"{name}_{model.lower()}" for model in MODELS}
        self.buckets = buckets
        keys = ", ".join(KEY)
        for model, table in self.names.items():
            if spark.catalog.tableExists(table):
                continue
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULT_SCHEMAS[model].fields)
            folder = join_path(root, f"{model}-{buckets}")
            location = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {table} ({columns}, month date) USING parquet "
                      "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (month) "
                      f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'")
            if fs.exists(spark, folder):
                spark.catalog.recoverPartitions(table)

    def load(self, model: str, rows: DataFrame) -> None:
        """Replace every month that ``rows`` touches by its rows, so they must hold these months in full."""
        rows = conform(rows, model).withColumn("month", F.trunc("date", "month"))
        # Tasks get whole buckets, so a month has one file for each.
        rows.repartition(self.buckets, *KEY).write.insertInto(self.names[model], overwrite=True)

    def read(self, model: str) -> DataFrame:
        """A model's stored history."""
        return self.spark.table(self.names[model]).select(*result_columns(model))
