"""Pack tokenised documents into training sequences with little padding.

Texts are tokenised once, into pieces no longer than a sequence. The histogram
of piece lengths, whose size does not depend on the corpus, goes to a cutting
stock program that returns patterns with counts. Each piece then finds its
place by its rank among the pieces of its size: the first pieces fill the first
pattern that uses the size, the next ones the next pattern.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.cutting_stock import plan
from adpulse.llm.storage import stored
from adpulse.llm.word_tokens import encoder

END = (1).to_bytes(4, "little")
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Tokenise ``docs`` (id, body), end each document with id 1, and cut it every ``length`` ids."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("body")):
                ids = words.encode(text.as_py()) + END
                rows += [(k, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                         for at in range(0, len(ids), 4 * length) for part in [ids[at:at + 4 * length]]]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                             names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, f"id {dict(docs.dtypes)['id']}, {PIECES}")


def place_table(patterns: list[tuple[np.ndarray, int]]) -> dict[str, np.ndarray]:
    """For each size and pattern: the ranks that it takes, its first sequence and the place within one."""
    rows, taken, sequence = [], {}, 0
    for pattern, count in patterns:
        place = 0
        for size in np.flatnonzero(pattern)[::-1].tolist():
            rows.append((size, taken.get(size, 0), sequence, int(pattern[size]), place))
            taken[size] = taken.get(size, 0) + int(pattern[size]) * count
            place += int(pattern[size])
        sequence += count
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("size", "rank", "sequence", "copies", "place"), columns, strict=True))


def packed(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
           length: int = 2048, unit: int = 8, group: int = 50_000) -> DataFrame:
    """Pack every document into sequences of at most ``length`` token ids.

    ``tokenizer`` is the path of a tokenizer file that drops white space; each
    document ends with id 1. Returns one row per piece: the id, ``start`` (ids
    of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps). A document longer
    than a sequence is cut into full ones and a rest. A null or empty text is
    one piece with the id 1. Rows that repeat an id are packed each on its own.
    Other columns are ignored. An empty input gives no rows.

    Lengths are planned in steps of ``unit`` ids. ``group`` bounds how many
    pieces of one size are ranked together.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    pieces = stored(token_pieces(rows, tokenizer, length), "pieces").withColumn(
        "size", F.ceil(F.col("length") / unit).cast("int"))
    counts = {row["size"]: row["count"] for row in pieces.groupBy("size").count().collect()}
    demand = np.zeros(length // unit + 1, np.int64)
    for size, count in counts.items():
        demand[size] = count
    table = place_table(plan(demand))

    groups = 1 + max(counts.values(), default=0) // group
    order = F.xxhash64("id", "start", "ids_crc32")
    pieces = pieces.withColumn("group", F.pmod(order, F.lit(groups)).cast("int"))
    before = (pieces.groupBy("size", "group").count()
              .selectExpr("size", "group", "coalesce(sum(count) OVER (PARTITION BY size ORDER BY group"
                          " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"))
    ranked = (pieces.selectExpr("*", "row_number() OVER (PARTITION BY size, group ORDER BY id, start, ids_crc32) - 1 AS own")
              .join(before, ["size", "group"]).withColumn("rank", F.col("own") + F.col("before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table["size"] << 48) + table["rank"]
        for batch in batches:
            size, rank = (batch.column(name).to_numpy().astype(np.int64) for name in ("size", "rank"))
            row = np.searchsorted(keys, (size << 48) + rank, side="right") - 1
            nth = rank - table["rank"][row]
            sequence = table["sequence"][row] + nth // table["copies"][row]
            within = table["place"][row] + nth % table["copies"][row]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(within)],
                                             names=[*batch.schema.names[:5], "sequence_id", "place"])

    chosen = ranked.select("id", "start", "length", "ids_crc32", "doc_tokens", "size", "rank")
    placed = chosen.mapInArrow(place, f"id {dict(rows.dtypes)['id']}, {PIECES}, sequence_id long, place long")
    return placed.selectExpr(f"id AS `{id_column}`", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                             "sum(length) OVER (PARTITION BY sequence_id ORDER BY place) - length AS offset")
