"""Remove long strings that occur more than once anywhere in the corpus.

A string of ``width`` bytes is judged wherever it starts. To bring equal strings
together without comparing everything with everything, each start follows an
anchor: the 64 bytes inside its string with the smallest hash. Equal strings
have equal anchors. Only anchors that occur twice send their surroundings on,
sorted by anchor, to the shards. Equal surroundings are kept once. A shard
builds a suffix array for one bounded piece of surroundings after another; common prefixes of neighbours in it show
which strings repeat. Where an anchor is so frequent that its surroundings span
pieces, their sorted strings are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.suffix_array import common_prefixes, suffix_array, words_at

GRAM = 64
SEGMENT = 1 << 15  # starts handled at a time, so that a place fits the low bits of a hash
PRIMES = np.random.default_rng(9).integers(2**63, size=7, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = np.random.default_rng(8).integers(2**63, size=256, dtype=np.uint64)
Starts = tuple[np.ndarray, np.ndarray, np.ndarray]


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each place on."""
    total = BYTES[text]
    for k in range(6):
        total = (total[:len(total) - (1 << k)] * PRIMES[k]) + total[1 << k:]
        total ^= total >> np.uint64(31)
    return total * PRIMES[6]


def anchors(text: bytes, width: int) -> Starts:
    """Hashes of the anchors in order, with the first start that follows each and their number."""
    data, found = np.frombuffer(text, np.uint8), ([], [], [])
    for first in range(0, len(data) - width + 1, SEGMENT):
        hashes = gram_hashes(data[first:first + SEGMENT + width - 1])
        least = hashes & ~np.uint64(0xFFFF) | np.arange(len(hashes), dtype=np.uint64)
        span, size = width - GRAM + 1, 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - span + size], least[span - size:])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        found[0].append(hashes[(least[starts] & np.uint64(0xFFFF)).astype(np.int64)])
        found[1].append(starts + first)
        found[2].append(np.diff(np.r_[starts, len(least)]))
    return tuple(map(np.concatenate, found)) if found[0] else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


class Shard:
    """Finds repeated strings among surroundings that come in the order of their anchors."""

    def __init__(self, width: int, piece_bytes: int) -> None:
        self.width, self.limit = width, piece_bytes
        self.anchor, self.group, self.held = None, {}, 0  # this anchor's distinct surroundings, and where each occurs
        self.texts: list[bytes] = []  # distinct surroundings of this piece
        self.members: list[tuple[int, int, int]] = []  # surroundings, document, first start
        self.size, self.carrying = 0, False
        self.carried = np.zeros(0, f"S{width + 1}")  # strings of this anchor, of pieces before this one
        self.waiting: list[tuple[int, int] | None] = []  # where the only copy so far starts

    def add(self, anchor: int, doc: int, first: int, around: bytes) -> Iterator[tuple[int, int, int]]:
        """Take one anchor's surroundings; gives repeated strings that are settled by now."""
        if anchor != self.anchor:
            yield from self.settle()
            self.anchor = anchor
        if around not in self.group:
            self.group[around] = []
            self.held += len(around)
        self.group[around].append((doc, first))
        self.held += 16
        if self.held > self.limit:
            yield from self.settle(goes_on=True)

    def settle(self, goes_on: bool = False) -> Iterator[tuple[int, int, int]]:
        """Move the anchor's surroundings to the piece, unless they are all copies of one."""
        group, self.group, self.held = self.group, {}, 0
        hot = goes_on or self.carrying
        if len(group) == 1 and not hot:  # nothing else shares the anchor, so only whole copies can repeat
            (around, places), = group.items()
            if len(places) > 1:
                yield from ((doc, first, first + len(around) - self.width) for doc, first in places)
            return
        if hot and not self.carrying:
            yield from self.flush()
        for around, places in group.items():
            self.members += [(len(self.texts), doc, first) for doc, first in places]
            self.texts.append(around)
            self.size += len(around)
        if hot or self.size > self.limit:
            yield from self.flush(goes_on)
        self.carrying = goes_on

    def finish(self) -> Iterator[tuple[int, int, int]]:
        """What is left when no more surroundings come."""
        yield from self.settle()
        yield from self.flush()

    def flush(self, goes_on: bool = False) -> Iterator[tuple[int, int, int]]:
        """Document, first and last start of runs of repeated strings in this piece."""
        if not self.members:
            return
        text = np.frombuffer(b"".join(self.texts), np.uint8)
        lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        begins = np.cumsum(lengths) - lengths
        which, docs, firsts = (np.array(column, np.int64) for column in zip(*self.members, strict=True))
        copies = np.bincount(which, minlength=len(lengths))
        valid = np.arange(len(text)) - np.repeat(begins, lengths) <= np.repeat(lengths - self.width, lengths)
        words = words_at(text)
        order = suffix_array(words, len(text))  # common prefixes need the full order
        group = np.cumsum(common_prefixes(words, order, self.width) < self.width)
        weight = np.bincount(group, np.where(valid, np.repeat(copies, lengths), 0)[order])
        repeated = np.zeros(len(text), bool)
        repeated[order] = weight[group] > 1
        repeated &= valid
        if goes_on or self.carrying:
            yield from self.merge(text, order[valid[order]], repeated, begins, which, docs, firsts)
        if not goes_on:
            self.carried, self.waiting = self.carried[:0], []
        edges = np.diff(np.r_[False, repeated, False].astype(np.int8))  # no run goes beyond its surroundings
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        own = [list(zip(*pair, strict=True)) for pair in self.runs_of_each(starts, stops - 1, begins, lengths)]
        for k, doc, first in self.members:
            for start, last in own[k]:
                yield doc, first + start, first + last
        self.texts, self.members, self.size = [], [], 0

    @staticmethod
    def runs_of_each(starts: np.ndarray, lasts: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[list, list]]:
        """The runs inside each of the surroundings, counted from its begin."""
        cuts = np.searchsorted(starts, np.r_[begins, begins[-1] + lengths[-1]]).tolist()
        shift = np.repeat(begins, np.diff(cuts))
        starts, lasts = (starts - shift).tolist(), (lasts - shift).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield starts[a:b], lasts[a:b]

    def merge(self, text, order, repeated, begins, which, docs, firsts) -> Iterator[tuple[int, int, int]]:
        """Compare this piece's sorted strings with those carried over, and carry its own on."""
        strings = np.lib.stride_tricks.sliding_window_view(text, self.width)[order]
        strings = np.ascontiguousarray(np.c_[strings, np.ones(len(order), np.uint8)]).view(self.carried.dtype).ravel()
        at = np.searchsorted(self.carried, strings)
        same = np.flatnonzero(self.carried[np.minimum(at, len(self.carried) - 1)] == strings) if len(self.carried) else at[:0]
        repeated[order[same]] = True
        for k in np.unique(at[same]).tolist():
            if self.waiting[k] is not None:
                doc, start = self.waiting[k]
                self.waiting[k] = None
                yield doc, start, start
        member = dict(zip(which.tolist(), zip(docs.tolist(), firsts.tolist(), strict=True), strict=True))
        new = np.setdiff1d(np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]]), same)
        for place in order[new].tolist():
            k = int(np.searchsorted(begins, place, side="right")) - 1
            self.waiting.append(None if repeated[place] else (member[k][0], member[k][1] + place - int(begins[k])))
        self.carried = np.concatenate([self.carried, strings[new]])
        sort = np.argsort(self.carried)
        self.carried, self.waiting = self.carried[sort], [self.waiting[k] for k in sort.tolist()]


def batch(names: list[str], rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def repeated_strings(texts: DataFrame, width: int, piece_bytes: int = 1 << 20) -> DataFrame:
    """Runs (doc, first, last) of starts of repeated strings in ``texts`` (doc, body; other columns are ignored)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [anchors(text.as_py().encode(), width) for text in part.column("body")]
            counts = [len(hashes) for hashes, _, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                 pa.array(np.repeat(part.column("doc").to_numpy(), counts)),
                 *(pa.array(np.concatenate([f[k] for f in found]).astype(np.int32)) for k in (1, 2))],
                names=["anchor", "doc", "first", "starts"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose anchor may go on in the next batch, and whether it came before
        for part in batches:
            part = pa.Table.from_batches([part])
            part = part if held is None else pa.concat_tables([held[0], part])
            keys = part["anchor"].to_numpy()
            same = keys[1:] == keys[:-1]
            keep = np.r_[held is not None and held[1], same] | np.r_[same, False]
            held = part.slice(len(keys) - 1), bool(keep[-1])
            yield from part.slice(0, len(keys) - 1).filter(pa.array(keep[:-1])).to_batches()
        if held is not None and held[1]:
            yield from held[0].to_batches()

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for doc, text, places in zip(part.column("doc").to_pylist(), part.column("body"), part.column("places"), strict=True):
                data, places = text.as_py().encode(), places.values.flatten()
                rows = [(anchor, doc, first, data[first:first + starts + width - 1])
                        for anchor, first, starts in zip(*(c.to_pylist() for c in places), strict=True)]
                yield batch(["anchor", "doc", "first", "around"], rows, [pa.int64(), pa.int64(), pa.int32(), pa.binary()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(width, piece_bytes)
        names, kinds = ["doc", "first", "last"], [pa.int64(), pa.int64(), pa.int64()]
        for part in batches:
            rows = []
            for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                rows += shard.add(*row)
            yield batch(names, rows, kinds)
        yield batch(names, list(shard.finish()), kinds)

    kind = "anchor long, doc long, first int, starts int"
    places = (texts.select("doc", "body").mapInArrow(find, kind)
              .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, kind)
              .groupBy("doc").agg(F.collect_set(F.struct("anchor", "first", "starts")).alias("places")))
    return (texts.join(places, "doc").mapInArrow(surround, "anchor long, doc long, first int, around binary")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc long, first long, last long"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 200) -> DataFrame:
    """Remove every byte that a repeated string of ``width`` bytes covers.

    Strings are judged on the whole input as UTF-8 and never cross documents;
    all their copies go. Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``spans`` (removed runs as byte offsets) and ``kept_sha256``
    (of the bytes that stay). A null text counts as empty. Rows that repeat an
    id and its text are copies like any other. Other columns are ignored. An
    empty input gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    rows = rows.withColumn("doc", F.xxhash64("id", "body"))
    # Both joins of the texts are in one plan and need the same columns, so Spark shuffles the texts once for both.
    found = repeated_strings(rows, width)
    starts = found.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            for text, own in zip(part.column("body"), part.column("starts").to_pylist(), strict=True):
                data, spans, kept, at = text.as_py().encode(), [], sha256(), 0
                for row in own or []:
                    if spans and row["first"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], row["last"] + width)
                    else:
                        spans.append({"start": row["first"], "stop": row["last"] + width})
                for span in spans:
                    kept.update(data[at:span["start"]])
                    at = span["stop"]
                kept.update(data[at:])
                for column, value in zip(columns, (len(data), sum(s["stop"] - s["start"] for s in spans), spans, kept.hexdigest()), strict=True):
                    column.append(value)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), span, pa.string()), strict=True))],
                names=["id", "n_bytes", "n_removed", "spans", "kept_sha256"])

    schema = f"id {dict(rows.dtypes)['id']}, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>, kept_sha256 string"
    result = rows.join(starts, "doc", "left").select("id", "body", "starts").mapInArrow(remove, schema)
    return stored(result, "repeats").withColumnRenamed("id", id_column)
