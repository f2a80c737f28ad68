"""Exact deduplication with mergeable counting quotient filters.

Every partition folds its texts' 64-bit fingerprints into a counting quotient
filter: the high bits (the quotient) choose a run, the run keeps the low bits
(the remainders) sorted, each with its count. Filters of different partitions
merge without loss, because runs of one quotient are sorted lists that can be
merged by remainder with their counts added up. Only fingerprints whose merged
count exceeds one send their texts on, where grouping by the text itself
verifies every byte, so a fingerprint collision never joins different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

FILTER_SCHEMA = "quotient int, remainders array<long>, counts array<long>"


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")  # merges sorted runs in near-linear time
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def build_filter(fingerprints: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """The runs of one partition's filter, one row for each occupied quotient."""
    keys, counts = add_up(fingerprints.view(np.uint64), np.ones(len(fingerprints), np.int64))
    shift = np.uint64(64 - quotient_bits)
    quotients = (keys >> shift).astype(np.int32)
    remainders = (keys & ((np.uint64(1) << shift) - np.uint64(1))).view(np.int64)
    first = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(keys) else np.zeros(0, np.int64)
    offsets = pa.array(np.r_[first, len(keys)].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[first]), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts))],
        names=["quotient", "remainders", "counts"])


def merge_filters(runs: pa.Table, quotient_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of all filters together, from their runs."""
    remainders = runs["remainders"].combine_chunks()
    lengths = np.diff(remainders.offsets.to_numpy())
    quotients = np.repeat(runs["quotient"].to_numpy().astype(np.uint64), lengths)
    keys = quotients << np.uint64(64 - quotient_bits) | remainders.flatten().to_numpy().view(np.uint64)
    keys, counts = add_up(keys, runs["counts"].combine_chunks().flatten().to_numpy())
    return keys.view(np.int64), counts


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int = 12) -> DataFrame:
    """Fingerprints that occur more than once, from a column ``fingerprint`` of non-null longs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [batch.column(0).to_numpy() for batch in batches]
        if columns:
            yield build_filter(np.concatenate(columns), quotient_bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = list(batches)
        if runs:
            keys, counts = merge_filters(pa.Table.from_batches(runs), quotient_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 1])], names=["fingerprint"])

    return (fingerprints.mapInArrow(build, FILTER_SCHEMA)
            .repartition("quotient").mapInArrow(merge, "fingerprint long"))


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's group of byte-identical texts.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` (whether this row's id is ``keep_id``) and
    ``text_sha256``. A null text counts as empty. Rows that repeat an id and
    its text all count, and all carry the same answer; a group whose ids are
    all null has a null ``keep_id`` and stays. Other columns are ignored. An
    empty input gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    repeated = stored(repeated_fingerprints(texts.select(F.xxhash64("body").alias("fingerprint"))), "repeated")
    groups = (texts.withColumn("fingerprint", F.xxhash64("body"))
              .join(repeated, "fingerprint", "left_semi")
              .groupBy("body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (texts.select("id", F.sha2("body", 256).alias("text_sha256"))
            .join(stored(groups, "copies"), "text_sha256", "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.when(F.col("group_size").isNull(), True)
                    .otherwise(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))
