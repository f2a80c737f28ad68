"""Two-pass external shuffle of documents into training shards, in SQL functions only.

The first pass scatters every row by seeded hashes: one hash per shard decides
the shard (the largest wins), another the bucket inside it, with as many
buckets as keep each one small enough for a task's memory. The second pass
shuffles each bucket in memory with ``shuffle``, Spark's seeded Fisher-Yates
shuffle, and writes the rows with their place in the shard.

A shard depends on nothing but the id and the number of shards. With one more
shard, a row either stays or moves to the new one, since its other hashes do
not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

SMALL = 500_000  # rows of three numbers that every executor can hold


def draw(id_column: str, shard: Column, seed: int) -> Column:
    """The row's seeded hash for one shard."""
    return F.xxhash64(F.lit(seed), F.col(id_column), shard.cast("int"))


def best_shard(id_column: str, shards: int, seed: int) -> Column:
    """The shard with the largest hash for this id, as a struct of hash and shard."""
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                                   lambda i: F.struct(draw(id_column, i, seed).alias("hash"), i.alias("shard"))))


def shuffled_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    seed: int = 17, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Store documents in ``shards`` shards in random order and return the stored rows.

    Returns ``id``, ``body`` (the text, null as it was), ``shard``, ``slot``
    (the place in the shard, from 0 without gaps) and ``grown_shard`` (the
    shard if there were one more). Rows with equal ids, nulls included, share
    a shard. Other columns are ignored. An empty input gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("body"), F.lit(0)) + 64).alias("bytes")).first()["bytes"] or 0
    buckets = 1 + total // (shards * bucket_bytes)
    placed = (rows.withColumn("best", best_shard("id", shards, seed))
              .select("id", "body", F.col("best.shard").alias("shard"),
                      F.when(draw("id", F.lit(shards), seed) > F.col("best.hash"), shards)
                      .otherwise(F.col("best.shard")).alias("grown_shard"),
                      F.pmod(F.xxhash64(F.lit(seed + 1), "id", "body"), F.lit(buckets)).alias("bucket")))
    scattered = (placed.groupBy("shard", "bucket")
                 .agg(F.array_sort(F.collect_list(F.struct("id", "grown_shard", "body"))).alias("rows")))
    mixed = stored(scattered.select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row"))
                   .select("shard", "bucket", "place", "row.*"), "shards")
    before = (mixed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
              .selectExpr("shard", "bucket", "coalesce(sum(rows) OVER (PARTITION BY shard ORDER BY bucket"
                          " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"))
    if shards * buckets <= SMALL:  # else Spark chooses how to join them
        before = F.broadcast(before)
    return (mixed.join(before, ["shard", "bucket"])
            .select("id", "body", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"))
