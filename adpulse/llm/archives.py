"""Web archives (WARC) written from a table of pages and read back in parallel.

A record starts with ``WARC/1.`` after an empty line, but so may any line of a
page. Only the chain of lengths from the start of a file tells them apart, and
a task that reads the middle of a large file doesn't know where that chain
runs. Reading therefore takes three steps:

1. Each task lists the candidates of its part of a file, and for each one the
   offset where its stated length ends, which is where its successor starts.
   Following these links inside the part leaves one link out of it.
2. The links between parts are joined by pointer jumping, from the start of each
   file: every round doubles the distance covered. Candidates on the chain are
   records; all others lie inside a payload.
3. The parts are read again. A record without candidates inside its payload, the
   normal case, is one row already; the others are put together from their rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

MAGIC = b"WARC/1."
BREAK = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n|$)", re.IGNORECASE)
LOST = 1 << 62  # the end of a chain that leads to no record
PIECES = "file string, block long, at long, value binary"
RECORDS = ("record_type string, record_id string, target_uri string, refers_to string, digest string,"
           " payload_bytes long, payload binary")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", least_bytes: int = 100) -> None:
    """Write each page as one record to uncompressed archives in the new folder ``path``.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one
    with the smallest id is stored whole, as a response; the others are
    revisits that name it and keep only the length and digest. Rows that share
    that smallest id are all responses. A null html is an empty payload, a null
    id or url gives a record without it, and other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    copies = stored(rows.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "copies")
    joined = rows.join(copies, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.col(page).cast("string")), F.lit(">"))

    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        field("WARC-Record-ID", urn("id")), field("WARC-Target-URI", url),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("first")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """Files cut before each magic, every piece with its place ``at`` in the split (``file``, ``block``) it comes from."""
    raw = (spark.read.option("lineSep", (BREAK + MAGIC).decode()).text(path)
           .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, at = None, 0
        for batch in batches:
            files, blocks, values = batch.columns
            values, places = values.to_pylist(), []
            for k, current in enumerate(zip(files.to_pylist(), blocks.to_pylist(), strict=True)):
                if current != split:
                    split, at = current, 0
                    if current[1] == 0:  # only a file's first piece still has its magic
                        values[k] = values[k][len(MAGIC):] if values[k].startswith(MAGIC) else b""
                places.append(at)
                at += len(MAGIC) + len(values[k]) + len(BREAK)
            yield pa.RecordBatch.from_arrays([files, blocks, pa.array(places, pa.int64()), pa.array(values, pa.binary())],
                                             names=["file", "block", "at", "value"])

    return raw.mapInArrow(place, PIECES)


def stated_length(value: bytes) -> int:
    """Bytes from a candidate's start to its successor's, by its own header; 0 if it states none."""
    head = value.partition(BREAK)[0]
    found = LENGTH.search(head)
    return len(MAGIC) + len(head) + int(found[1]) + 2 * len(BREAK) if found else 0


def outlines(found: DataFrame) -> DataFrame:
    """One row for each split: the places and stated lengths of its candidates, and its size."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, starts, lengths, size = None, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"file": split[0], "block": split[1], "size": size, "starts": starts, "lengths": lengths}],
                pa.schema([("file", pa.string()), ("block", pa.int64()), ("size", pa.int64()),
                           ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]))

        for batch in batches:
            for file, block, at, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (file, block) != split:
                    if split:
                        yield row()
                    split, starts, lengths = (file, block), [], []
                starts.append(at)
                lengths.append(stated_length(value))
                size = at + len(MAGIC) + len(value) + len(BREAK)
        if split:
            yield row()

    return found.mapInArrow(outline, "file string, block long, size long, starts array<long>, lengths array<long>")


def successors(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each candidate of a split the index of its successor (-1: none here) and the place where its chain leaves."""
    ends = starts + lengths
    slots = np.minimum(np.searchsorted(starts, ends), len(starts) - 1)
    following = np.where((starts[slots] == ends) & (lengths > 0), slots, -1)
    leaves = np.where(ends > starts[-1], ends, LOST)
    for k in range(len(starts) - 1, -1, -1):
        if following[k] >= 0:
            leaves[k] = leaves[following[k]]
    return following, leaves


def links(splits: DataFrame) -> DataFrame:
    """Every candidate's offset in its file and the offset where its chain leaves the split."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.array(row["starts"], np.int64)
                leaves = successors(starts, np.array(row["lengths"], np.int64))[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(starts)), pa.array(np.full(len(starts), row["block"])),
                     pa.array(starts + row["base"]), pa.array(np.where(leaves < LOST, leaves + row["base"], LOST))],
                    names=["file", "block", "start", "leaves"])

    return (splits.select("file", "block", "base", "starts", "lengths")
            .mapInArrow(link, "file string, block long, start long, leaves long"))


def reached(hops: DataFrame) -> DataFrame:
    """The candidate at which the chain from the file's start enters each split."""
    targets = hops.select("file", F.col("leaves").alias("start")).distinct()
    entries = stored(hops.join(targets, ["file", "start"], "left_semi").unionByName(hops.filter("start = 0")), "entries")
    ends = entries.select("file", F.col("start").alias("leaves"))
    jumps = stored(entries.join(ends, ["file", "leaves"], "left_semi").select("file", "start", "leaves"), "jumps")
    chain = entries.filter("start = 0").select("file", "start")
    while not jumps.isEmpty():
        further = chain.join(jumps, ["file", "start"]).select("file", F.col("leaves").alias("start"))
        chain = stored(chain.unionByName(further), "chain")
        twice = jumps.select("file", F.col("start").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = stored(jumps.join(twice, ["file", "leaves"]).select("file", "start", F.col("beyond").alias("leaves")), "jumps")
    return entries.join(chain, ["file", "start"], "left_semi").withColumnRenamed("start", "entry")


def exceptions(splits: DataFrame) -> DataFrame:
    """Pieces that aren't a whole record: each with the offset ``ends`` where its record ends (``LOST``: in no record)."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts, lengths = np.array(row["starts"], np.int64), np.array(row["lengths"], np.int64)
                following = successors(starts, lengths)[0]
                ends = np.full(len(starts), LOST if row["open"] is None else row["open"])
                k = -1 if row["entry"] is None else int(np.searchsorted(starts, row["entry"] - row["base"]))
                while k >= 0:
                    stop = following[k] if following[k] >= 0 else len(starts)
                    end = starts[k] + lengths[k]
                    if following[k] < 0 and end <= starts[-1]:
                        ends[k], ends[k + 1:] = -1, LOST  # damaged: nothing after it can be trusted
                    else:
                        whole = stop == k + 1 and (stop < len(starts) or row["next"] is None or end + row["base"] == row["next"])
                        ends[k:stop] = -1 if whole else end + row["base"]
                    k = following[k]
                odd = np.flatnonzero(ends >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(odd), pa.string()), pa.array(np.full(len(odd), row["block"])),
                     pa.array(starts[odd]), pa.array(ends[odd])], names=["file", "block", "at", "ends"])

    return splits.mapInArrow(walk, "file string, block long, at long, ends long")


def parsed(values: DataFrame) -> DataFrame:
    """Records from their bytes after the magic, in a column ``value``."""

    def text(fields: dict[bytes, bytes], name: bytes) -> str | None:
        return fields[name].decode("utf-8", "replace") if name in fields else None

    def fields_of(head: bytes) -> dict[bytes, bytes]:
        pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("value"):
                head, _, body = value.as_py().partition(BREAK)
                fields, http = fields_of(head), b""
                payload = body[:int(fields.get(b"content-length", b"0"))]
                if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
                    http, _, payload = payload.partition(BREAK)
                size = len(payload)
                if fields.get(b"warc-type") == b"revisit":
                    stated = fields_of(http).get(b"content-length")
                    size, payload = stated and int(stated), None
                rows.append((text(fields, b"warc-type"), text(fields, b"warc-record-id"), text(fields, b"warc-target-uri"),
                             text(fields, b"warc-refers-to"), text(fields, b"warc-payload-digest"), size, payload))
            kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                             names=[part.split()[0] for part in RECORDS.split(",")])

    return values.select("value").mapInArrow(parse, RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``.

    Returns ``record_type``, ``record_id``, ``target_uri``, ``refers_to``,
    ``digest`` (as the header states it), ``payload_bytes`` and ``payload``
    (without HTTP headers). A revisit has no payload, and the length that its
    HTTP headers state. Fields that a record lacks are null. Large files are
    read in parallel parts unless they are compressed. If a record's length
    leads to no other record, the file is damaged and ends with that record.
    """
    per_file = Window.partitionBy("file").orderBy("block")
    sizes = stored(outlines(pieces(spark, path)), "outlines")
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = sizes.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    entries = stored(reached(stored(links(splits), "links")), "reached")
    known = (splits.join(entries, ["file", "block"], "left")
             .withColumn("open", F.max("leaves").over(before)).withColumn("next", F.lead("base").over(per_file)))
    odd = stored(exceptions(known), "exceptions")
    place = ["file", "block", "at"]
    if odd.isEmpty():
        return parsed(pieces(spark, path))
    whole = pieces(spark, path).join(odd, place, "left_anti").select("value")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "value"))), lambda part: part["value"].cast("string"))
    torn = (pieces(spark, path).join(odd.filter(F.col("ends") < LOST), place).groupBy("file", "ends")
            .agg(F.array_join(parts, (BREAK + MAGIC).decode()).cast("binary").alias("value")).select("value"))
    return parsed(whole.unionByName(torn))
