"""Near-duplicate groups by MinHash with one permutation.

One hash function serves the whole signature: a document's shingle hashes are
split by their high bits into bins and each bin keeps its smallest one. An
empty bin borrows from a filled bin chosen by a random order that all documents
share (optimal densification), so two documents agree in a bin as often as
their sets overlap. Groups of bins form bands; documents that agree in a band
share a bucket.

A bucket of n documents yields at most n - 1 candidates, a star around the one
that shares most buckets with others, since copies look most like what they were
copied from. Candidates count as links only after their full shingle sets were
compared. Documents that no link connects to their bucket's star then get a
second star, and after that one star in each of the smaller buckets that further
bands split theirs into. Copies that even those stars miss are lost, so the number of
comparisons never grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adpulse.llm.components import components
from adpulse.llm.storage import stored

PRIME = np.uint64(0x9E3779B97F4A7C15)
BINS = 128
ROWS = 4  # bins in a band
SPLITS = (1, 5, 11)  # distances to the bands that split what two stars left apart
DONORS = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, one without words none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * PRIME + hashes[k:len(words) - size + 1 + k]
    return np.unique(mixed(total))


def bands(hashes: np.ndarray) -> np.ndarray:
    """One bucket for each band, from a non-empty sorted shingle set."""
    first = np.searchsorted(hashes, EDGES)
    filled = np.r_[first[1:], len(hashes)] > first
    source = np.where(filled, np.arange(BINS), DONORS[np.arange(BINS), filled[DONORS].argmax(axis=1)])
    signature = hashes[first[source]].reshape(-1, ROWS)
    total = np.zeros(len(signature), np.uint64)
    for k in range(ROWS):
        total = mixed(total * PRIME + signature[:, k])
    return total


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """For each row of ``docs`` (id, body): its number of shingles, a 128-bit hash of the set, and its buckets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch.column("body")]
            low = np.array([int(s.sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            high = np.array([int(mixed(s ^ PRIME).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low), pa.array(high),
                 pa.array([bands(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "low", "high", "buckets"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, low long, high long, buckets array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each row of ``docs`` (id, body)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size).view(np.int64) for text in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, left, right) whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = left.values.to_numpy(), right.values.to_numpy()
                both = np.sort(np.concatenate([left, right]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def connected(classes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The component of each of ``classes`` (first, n_shingles, buckets) that links to another one, as ``id`` and ``component``."""
    bucket = ["band", "bucket"]
    members = classes.select("first", "n_shingles", F.col("first").alias("component"), F.posexplode("buckets").alias(*bucket))
    labels = classes.select(F.col("first").alias("id"), F.col("first").alias("component")).limit(0)
    sets, compared = None, []
    for step in ("first star", "second star", "split buckets"):
        if step == "split buckets":
            other = [F.pmod(F.col("band") + distance, F.lit(BINS // ROWS)) for distance in SPLITS]
            parts = F.array(*[F.struct(band.alias("band"), F.xxhash64("bucket", F.lit(distance), F.get("buckets", band)).alias("bucket"))
                              for distance, band in zip(SPLITS, other, strict=True)])
            members = (members.join(classes.select("first", "buckets"), "first")
                       .select("first", "n_shingles", "component", F.inline(parts)))
        # Only buckets with several components can hold a link that joins anything.
        apart = (members.groupBy(bucket).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
                 .filter("low < high").select(*bucket, "n"))
        members = stored(members.join(apart, bucket), "members")
        if members.isEmpty():
            break
        if sets is None:
            ends = stored(members.select(F.col("first").alias("id")).distinct(), "ends")
            sets = stored(shingle_sets(rows.join(ends, "id", "left_semi"), size), "sets")
        weights = members.groupBy("first").agg(F.sum("n").alias("weight"))
        best = F.max(F.struct("weight", F.xxhash64("first").alias("draw"), F.col("first").alias("centre"),
                              F.col("n_shingles").alias("n_centre"), F.col("component").alias("around"))).alias("best")
        centres = stored(members.join(weights, "first").groupBy(bucket).agg(best)
                         .select(*bucket, "best.centre", "best.n_centre", "best.around"), "centres")
        pairs = (members.join(centres, bucket).filter("component != around")
                 .filter(F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * percent)
                 .select(F.least("first", "centre").alias("a"), F.greatest("first", "centre").alias("b")).distinct())
        for earlier in compared:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared.append(pairs)
        links = stored(confirmed(pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
                                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"), percent), "links")
        # A centre is done with its bucket: it was compared with all that it was not connected to.
        members = (members.join(centres.select(*bucket, F.col("centre").alias("first")), [*bucket, "first"], "left_anti")
                   .select("first", "n_shingles", "component", *bucket))
        if not links.isEmpty():
            labels = components(links.union(labels.select("id", "component")))
            members = (members.drop("component").join(labels.withColumnRenamed("id", "first"), "first", "left")
                       .withColumn("component", F.coalesce("component", "first")))
    return labels


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have at least ``percent`` % in common.

    Ids are integers without nulls. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row's own id). Words are separated by ASCII
    white space and compared with A-Z lower-cased. A text of fewer words is one
    shingle; a null or blank text has none and stays alone. Other columns are
    ignored. An empty input gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    sketched = stored(sketches(rows, size), "sketches")
    # Documents with equal sets need no comparison: the one with the smallest id stands for them.
    groups = (sketched.filter("n_shingles > 0").groupBy("low", "high", "n_shingles")
              .agg(F.min("id").alias("first"), F.first("buckets").alias("buckets")))
    classes = stored(groups, "classes")
    joined = connected(classes, rows, size, percent).withColumnRenamed("id", "first")
    named = (classes.join(joined, "first", "left")
             .select("low", "high", "n_shingles", F.coalesce("component", "first").alias("component")))
    return (sketched.join(named, ["low", "high", "n_shingles"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
