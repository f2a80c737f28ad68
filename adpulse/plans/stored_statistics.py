"""Statistics of the stored rankings that are kept current day by day.

Counting changes and advertisers from the stored rankings reads their whole
history. This keeps two small summaries of each day instead, and a load only
summarises the days that it wrote:

- a fingerprint of each advertiser's product set under TOP_CTR, which tells whether
  a day differs from the next without reading either day's products;
- a bitmap of the advertisers that either table holds that day. Advertisers are
  numbered once, and bitmaps of any days merge to their exact distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.session import join_path, new_work_dir
from adpulse.sources import fs, tables

FINGERPRINTS = "advertiser_id string, fingerprint string, date date"
BITMAPS = "bucket long, bitmap binary, date date"
NUMBERS = "advertiser_id string, number long"


class StoredStatistics:
    """Day summaries under ``root``. Refreshes of one folder run one at a time, and a stopped one is repeated."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _read(self, name: str, schema: str) -> DataFrame:
        path = join_path(self.root, name)
        return self.spark.read.schema(schema).parquet(path) if fs.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _replace(self, rows: DataFrame, name: str) -> None:
        (rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(join_path(self.root, name)))

    def refresh(self, top_ctr: DataFrame, top_product: DataFrame, days: list[dt.date]) -> None:
        """Summarise ``days`` anew from the two stored tables. Each day must hold a row in both."""
        ctr_rows, product_rows = (table.filter(F.col("date").isin(days)) for table in (top_ctr, top_product))
        # Ids may hold any character, so each is written with its length.
        named = F.transform(F.array_sort(F.collect_set("product_id")), lambda p: F.concat(F.length(p).cast("string"), F.lit(":"), p))
        self._replace(ctr_rows.groupBy("date", "advertiser_id").agg(F.sha2(F.array_join(named, ""), 256).alias("fingerprint")),
                      "fingerprints")
        seen = ctr_rows.select("date", "advertiser_id").union(product_rows.select("date", "advertiser_id")).distinct()
        numbers = self._read("numbers", NUMBERS)
        new = seen.select("advertiser_id").distinct().join(numbers, "advertiser_id", "left_anti")
        first = (numbers.agg(F.max("number")).first()[0] or 0) + 1
        (new.select("advertiser_id", (F.monotonically_increasing_id() + first).alias("number"))
         .write.mode("append").parquet(join_path(self.root, "numbers")))
        numbered = seen.join(self._read("numbers", NUMBERS), "advertiser_id")
        self._replace(numbered.groupBy("date", F.bitmap_bucket_number("number").alias("bucket"))
                      .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")), "bitmaps")

    def change_counts(self) -> DataFrame:
        """For each advertiser, on how many stored days its product set differs from the next calendar day's."""
        following = Window.partitionBy("advertiser_id").orderBy("date")
        day = self._read("fingerprints", FINGERPRINTS)
        same = (F.lead("date").over(following) == F.date_add("date", 1)) & (F.lead("fingerprint").over(following) == F.col("fingerprint"))
        return (day.select("advertiser_id", F.coalesce(same, F.lit(False)).alias("same"))
                .groupBy("advertiser_id").agg(F.count_if(~F.col("same")).alias("changes")))

    def reach(self, days: int) -> DataFrame:
        """For each stored day, how many advertisers had recommendations on it or the ``days`` - 1 days before."""
        bitmaps = self._read("bitmaps", BITMAPS)
        stored = bitmaps.select("date").distinct()
        windows = bitmaps.select("bucket", "bitmap", F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date"))
        return (windows.join(stored, "date", "left_semi").groupBy("date", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
                .groupBy("date").agg(F.sum(F.bitmap_count("bitmap")).alias("advertisers")))


WEEKLY_REACH_SQL = (
    "WITH s AS (SELECT DISTINCT date, advertiser_id FROM topctr_results UNION SELECT DISTINCT date, advertiser_id FROM topproduct_results), "
    "d AS (SELECT DISTINCT date FROM s) SELECT d.date, count(DISTINCT s.advertiser_id) FROM d JOIN s "
    "ON s.date BETWEEN d.date - 6 AND d.date GROUP BY d.date")


def weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many advertisers had recommendations in the seven days up to each stored day."""
    top_ctr, top_product = (tables.stored_results(spark, data_dir, model) for model in (TOP_CTR, TOP_PRODUCT))
    kept = StoredStatistics(spark, new_work_dir(spark, "statistics"))
    days = sorted(row[0] for row in top_ctr.select("date").union(top_product.select("date")).distinct().collect())
    kept.refresh(top_ctr, top_product, days)
    return kept.reach(7)
