"""Alignment of two tokenizers, scored by how many documents link two token ids.

Both tokenizers cut the same bytes. Where their tokens end at the same byte,
the text falls into groups, and inside a group every token of one that
overlaps a token of the other is linked to it.

Counting in how many documents each pair of ids is linked uses an inverted
index. Documents are dealt into blocks, and each block keeps one posting for each
pair: a bitmap of the documents that hold the pair, and the number of links in
each as bit planes, one bitmap for each binary digit. A bitmap is stored as places
or as bits, whichever is shorter. The planes' union has as many set bits as the
block has documents with the pair, and blocks never share a document, so these
numbers add up to the pair's count. The postings then carry the counts back to
their documents.

Tokenizing dominates the cost. Neither tokenizer has a token that goes on
after a space between two words, so each distinct word is tokenized once and
remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.storage import stored

SPACE = "▁"  # how the piece tokenizer writes a space
# A space alone between two words starts a token of both; next to other white space it may belong to a longer one.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
KEPT_WORDS = 600_000
TOGETHER = 256  # texts whose new words are tokenized at once
BLOCK_LINKS = 3_000_000
ALIGNERS: dict[bytes, Aligner] = {}
ROWS = ("block long, place int, id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
        " a int, b int, documents int, planes array<binary>")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Tokenizes words with both tokenizers and keeps their groups and links."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        self.first_bytes = {i: bytes(alphabet[c] for c in entry) for entry, i in json.loads(definition)["model"]["vocab"].items()}
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(SPACE, " ").encode()
                             for i, name in enumerate(names)]
        self.forget()

    def forget(self) -> None:
        """Start with no known words."""
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of each kind, groups (-1: the bytes differ), links
        self.offsets = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, each with a space before it."""
        sizes, found = [], []
        firsts = self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        for word, first, b in zip(words, firsts, self.second.encode(words, num_threads=1), strict=True):
            a = first.ids
            groups, links = self.align((" " + word).encode(), a, b)
            self.known[word] = len(self.texts)
            self.texts.append(groups)
            sizes.append((len(a), len(b), groups.count(";") + 1 if groups else -1, len(links)))
            found += links
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64).reshape(-1, 4)])
        self.links = np.concatenate([self.links, np.array(found, np.int64)])
        self.offsets = np.r_[0, np.cumsum(self.sizes[:, 3])]

    def align(self, data: bytes, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """Groups as text and the links as ``a << 32 | b``; nothing if either tokenizer's bytes differ from the data."""
        one, two = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(one) != data or b"".join(two) != data:
            return "", []
        groups, links = [], []
        i = j = from_a = from_b = end_a = end_b = 0
        while i < len(a) and j < len(b):
            links.append(a[i] << 32 | b[j])
            next_a, next_b = end_a + len(one[i]), end_b + len(two[j])
            if next_a <= next_b:
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                j, end_b = j + 1, next_b
            if next_a == next_b:
                groups.append(f"{a[from_a]}|{b[from_b]}" if i == from_a + 1 and j == from_b + 1 else
                              ",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                from_a, from_b = i, j
        return ";".join(groups), links

    def documents(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Indexes of each text's words; none if it has no tokens."""
        for k in range(0, len(texts), TOGETHER):
            if len(self.known) > KEPT_WORDS:
                self.forget()
            cut = [BETWEEN.split(text) if text else [] for text in texts[k:k + TOGETHER]]
            new = set().union(*cut).difference(self.known)
            if new:
                self.learn(list(new))
            for words in cut:
                found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                yield found if (self.sizes[found, 2] >= 0).all() else found[:0]

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """All links of the words in turn."""
        counts = self.sizes[words, 3]
        ends = np.cumsum(counts)
        return self.links[np.repeat(self.offsets[words] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def aligner(definition: str, model: bytes) -> Aligner:
    """This worker's aligner for two tokenizers."""
    key = hashlib.sha256(definition.encode() + model).digest()
    if key not in ALIGNERS:
        ALIGNERS.clear()
        ALIGNERS[key] = Aligner(definition, model)
    return ALIGNERS[key]


def packed_places(places: np.ndarray) -> bytes:
    """A bitmap of sorted places: a list of 16-bit places or the bits themselves, after a byte that says which."""
    if 16 * len(places) <= places[-1]:
        return b"\0" + places.astype("<u2").tobytes()
    bits = np.zeros(places[-1] + 1, bool)
    bits[places] = True
    return b"\1" + np.packbits(bits, bitorder="little").tobytes()


def unpacked_places(bitmap: bytes) -> np.ndarray:
    """The places of a bitmap."""
    if bitmap[0]:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1), bitorder="little"))
    return np.frombuffer(bitmap, "<u2", offset=1)


def postings(links: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, list[bytes]]]:
    """Each pair of a block with its number of documents and its bit planes, from all links and their documents' places."""
    order = np.lexsort((places, links))
    links, places = links[order], places[order]
    first = np.flatnonzero(np.r_[True, (links[1:] != links[:-1]) | (places[1:] != places[:-1])])
    counts = np.diff(np.r_[first, len(links)])
    links, places = links[first], places[first]
    starts = np.flatnonzero(np.r_[True, links[1:] != links[:-1]])
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(links)], strict=True):
        held, many = places[start:stop], counts[start:stop]
        planes = []
        for digit in range(int(many.max()).bit_length()):
            chosen = held[many >> digit & 1 == 1]
            planes.append(packed_places(chosen) if len(chosen) else b"")
        yield int(links[start]), len(held), planes


def indexed(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Rows of documents (``place`` set) and postings (``a`` and ``b`` set), both with their ``block``."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    fields = ROWS.replace("array<binary>", "planes").split(",")
    names = [field.split()[0] for field in fields]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), *[pa.int32()] * 3, pa.list_(pa.binary())]

    def batch_of(columns: dict[str, list], size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns.get(name, [None] * size), kind) for name, kind in zip(names, kinds, strict=True)],
                                          names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = aligner(*shared.value)
        block = TaskContext.get().partitionId() << 32
        held, waiting = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            links = np.concatenate(held)
            places = np.repeat(np.arange(len(held)), [len(part) for part in held])
            if len(links):
                pairs, documents, planes = zip(*postings(links, places), strict=True)
                for k in range(0, len(pairs), 20_000):
                    keys = np.array(pairs[k:k + 20_000])
                    yield batch_of({"block": np.full(len(keys), block), "a": (keys >> 32).astype(np.int32), "b": keys.astype(np.int32),
                                    "documents": documents[k:k + 20_000], "planes": planes[k:k + 20_000]}, len(keys))

        for batch in batches:
            rows = []
            for i, words in zip(batch.column("id").to_pylist(), known.documents(batch.column("body").to_pylist()), strict=True):
                n_a, n_b, n_groups, n_links = known.sizes[words].sum(axis=0).tolist()
                groups = hashlib.sha256(";".join(map(known.texts.__getitem__, words.tolist())).encode()).hexdigest() if n_a else ""
                if held and (waiting + n_links > BLOCK_LINKS or len(held) == 1 << 16):
                    yield from flush()
                    block, held, waiting = block + 1, [], 0
                rows.append((block, len(held), i, n_a, n_b, n_groups, n_links, groups))
                held.append(known.links_of(words))
                waiting += n_links
            if rows:
                yield batch_of(dict(zip(names, zip(*rows, strict=True), strict=False)), len(rows))
        if held:
            yield from flush()

    return docs.mapInArrow(index, ROWS)


def scored(rows: DataFrame) -> DataFrame:
    """Sums for each document of a block, from postings (``block``, ``planes``, ``count``, ``best``) sorted by block."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums(block: int, totals: np.ndarray) -> pa.RecordBatch:
            places = np.flatnonzero(totals[0])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), block)), pa.array(places.astype(np.int32)),
                                               pa.array(totals[1, places]), pa.array(totals[0, places])],
                                              names=["block", "place", "n_best", "count_sum"])

        current, totals = None, np.zeros((2, 1 << 16), np.int64)
        for batch in batches:
            for block, planes, count, best in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if block != current:
                    if current is not None:
                        yield sums(current, totals)
                    current, totals = block, np.zeros((2, 1 << 16), np.int64)
                for digit, plane in enumerate(planes):
                    if plane:
                        places = unpacked_places(plane)
                        totals[0, places] += count << digit
                        if best:
                            totals[1, places] += 1 << digit
        if current is not None:
            yield sums(current, totals)

    return (rows.select("block", "planes", "count", "best")
            .mapInArrow(score, "block long, place int, n_best long, count_sum long"))


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer on every text, with a space put before it.

    Returns one row per input row: the id, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the partner that
    the first tokenizer's id shares most documents with, ties included),
    ``count_sum`` (over the links, in how many rows their pair is linked) and
    ``groups_sha256`` of the groups' ids, as in ``1,2|7;3|8,9``. Texts that are
    null, empty or that a tokenizer changes have zeros and an empty string.
    Repeated rows and ids, nulls included, count one by one. Other columns are
    ignored. An empty input gives no rows.
    """
    definition, model = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_tokenizer).read_bytes()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body"))
    index = stored(indexed(rows, definition, model), "alignment")
    found = index.filter("a IS NOT NULL").select("block", "a", "b", "documents", "planes")
    counts = stored(found.groupBy("a", "b").agg(F.sum("documents").alias("count")), "counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    ranked = stored(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "ranked")
    # Nothing bounds the number of pairs, so their table is never sent to all tasks.
    sums = scored(found.join(ranked.hint("merge"), ["a", "b"]).select("block", "planes", "count", "best")
                  .repartition("block").sortWithinPartitions("block"))
    return (index.filter("place IS NOT NULL").select("block", "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups")
            .join(sums, ["block", "place"], "left")
            .select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256")))
