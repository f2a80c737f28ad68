"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are cut into windows of consecutive words, and all
windows go into one automaton. Its letters are numbered words, which keeps it
about six times smaller than one over characters. Each document is normalised
byte by byte, so every place in it maps back to the original, and scanned once. A
document is marked word by word: a word inside any occurrence of a window is hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a word: 0-9, a-z and everything beyond ASCII. A-Z becomes a-z, all else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
MATCHES = "id {id}, n_words long, ranges array<struct<first:int,last:int>>, items array<{item}>, " \
          "spans array<struct<start:int,stop:int>>"


def normalised(text: str) -> bytes:
    """The text's UTF-8 bytes, lower-cased, with a space for each byte outside a word."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS)


def letter(number: int) -> str:
    """The character that stands for a word number, without those reserved for surrogates."""
    return chr(number if number < 0xD800 else number + 0x800)


def build_automaton(items: list[tuple[object, str]], window: int) -> tuple[dict[bytes, str], ahocorasick.Automaton] | None:
    """Letters of the items' words and the automaton over all their windows; each carries its length and items."""
    letters: dict[bytes, str] = {}
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        line = "".join([letters.setdefault(word, letter(len(letters) + 1)) for word in normalised(text).split()])
        for first in range(max(1, len(line) - window + 1) if line else 0):
            part = line[first:first + window]
            owners.setdefault(part, (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return (letters, automaton) if owners else None


def word_spans(text: str, letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops in the original text, in characters."""
    inside = np.r_[False, np.frombuffer(letters, np.uint8) != 32, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    encoded = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    characters = np.r_[0, np.cumsum(encoded & 0xC0 != 0x80)]
    return characters[edges[::2]], characters[edges[1::2]]


def scan(text: str, built: tuple[dict[bytes, str], ahocorasick.Automaton] | None) -> tuple[int, list, list, list]:
    """Number of words, the word ranges hit, the items found, and the ranges as original characters."""
    letters = normalised(text)
    words = letters.split()
    if built is None or not words:
        return len(words), [], [], []
    found = list(built[1].iter("".join(map(built[0].get, words, repeat("\0")))))
    if not found:
        return len(words), [], [], []
    ranges: list[list[int]] = []
    items = set()
    for first, last in sorted((end + 1 - size, end + 1) for end, (size, _) in found):
        if ranges and first <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], last)
        else:
            ranges.append([first, last])
    for _, (_, owners) in found:
        items |= owners
    starts, ends = word_spans(text, letters)
    spans = [{"start": int(starts[a]), "stop": int(ends[b - 1])} for a, b in ranges]
    return len(words), [{"first": a, "last": b} for a, b in ranges], sorted(items, key=str), spans


def find_items(docs: DataFrame, items: list[tuple[object, str]], window: int, item_type: str) -> DataFrame:
    """Scan ``docs`` (id, body) for the given items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = MATCHES.format(id=dict(docs.dtypes)["id"], item=item_type)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for k, batch in enumerate(batches):
            automaton = build_automaton(shared.value, window) if k == 0 else automaton
            columns = defaultdict(list)
            for text in batch.column("body"):
                for name, value in zip(("n_words", "ranges", "items", "spans"), scan(text.as_py(), automaton), strict=True):
                    columns[name].append(value)
            place = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            kind = pa.list_(pa.string() if item_type == "string" else pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(columns["n_words"], pa.int64()), pa.array(columns["ranges"], place),
                 pa.array(columns["items"], kind), pa.array(columns["spans"], span)],
                names=["id", "n_words", "ranges", "items", "spans"])

    return docs.mapInArrow(match, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  window: int = 10, automaton_bytes: int = 4 << 20) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark window.

    ``benchmark`` has ``item_id`` (a string or an integer) and ``text``. An
    item with fewer words than ``window`` is one window; an item without words,
    or with a null text, matches nothing. Returns one row per document: the id,
    ``n_words``, ``n_hit`` (words hit), ``items`` (ids of the items found, as
    strings in order) and ``spans`` (hit passages as character offsets of the
    original text). A null text has no words. Other columns are ignored.

    The automaton is built from at most ``automaton_bytes`` of items at a time.
    A larger benchmark is split by item, and each distinct text is scanned for
    part by part. Rows that repeat an id, nulls included, stay rows of their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    item_type = "string" if dict(benchmark.dtypes)["item_id"] == "string" else "bigint"
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast(item_type), "text")
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    parts = 1 + size // automaton_bytes
    texts = rows if parts == 1 else (rows.groupBy(F.sha2("body", 256).alias("id")).agg(F.first("body").alias("body")))
    found = None
    for part in range(parts):
        own = [tuple(row) for row in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        hits = find_items(texts, own, window, item_type)
        found = hits if found is None else found.unionByName(hits)
    if parts > 1:
        lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("ranges", "items", "spans")]
        found = found.groupBy(F.col("id").alias("digest")).agg(F.max("n_words").alias("n_words"), *lists)
        found = rows.select("id", F.sha2("body", 256).alias("digest")).join(found, "digest")
    hit = F.expr("aggregate(array_sort(ranges), named_struct('hit', 0L, 'upto', 0), (s, r) -> named_struct("
                 "'hit', s.hit + greatest(0, r.last - greatest(r.first, s.upto)), 'upto', greatest(s.upto, r.last)), s -> s.hit)")
    return found.select(F.col("id").alias(id_column), "n_words", hit.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))).alias("items"), "spans")
