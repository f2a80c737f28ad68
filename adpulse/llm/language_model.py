"""Score documents by masked pseudo-likelihood with a bidirectional window network.

The network predicts every word from the two words on each side, without seeing
the word itself. Every partition trains a copy on its own documents, and the
copies are averaged, so the whole corpus teaches the model while only weights
travel. A document's score is the sum of the log-probabilities of all its
words, each given its neighbours.

The vocabulary is every word of the corpus, kept with its count in a table. The
most frequent words have a unit of the network each. The others share a unit
with the words of the same ending, and the network's probability of that unit is
divided among its words by their counts. Common words bring their counts along
with the model; the others are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

WORDS, ENDINGS, HIDDEN = 191, 64, 24
UNITS = 1 + WORDS + ENDINGS  # unit 0 stands outside of the text
SIDES = (-2, -1, 1, 2)
STEP = 1024  # words that one training step learns from
SINGLE = 1 << 18  # multiplications in a matrix product that stays in one thread
PIECE = 1 << 23  # bytes of text that are split into words at a time
COMMON = 1_000_000  # a common word makes up at least this part of all words, so there are no more than that
LONGEST = 64  # bytes of a common word
SHAPES = {"near": (len(SIDES) * UNITS, HIDDEN), "inner": (HIDDEN,), "out": (HIDDEN, UNITS), "bias": (UNITS,)}
SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())
Params = dict[str, np.ndarray]


def split(flat: np.ndarray) -> Params:
    """Views of the network's weights in one flat array."""
    params, at = {}, 0
    for name, shape in SHAPES.items():
        params[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += params[name].size
    return params


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``PIECE`` bytes."""
    rows = max(1, batch.num_rows * PIECE // max(1, batch.nbytes))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts between white space, with A-Z in lower case, and each text's number of words."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), None, plain))
    return words.flatten(), pc.fill_null(pc.list_value_length(words), 0).to_numpy()


def split_words(text: str) -> list[bytes]:
    """The words of one text."""
    return split_texts(pa.array([text]))[0].cast(pa.binary()).to_pylist()


def units(words: pa.Array | list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """The words' units, with room for the neighbours of the first and last word."""
    words = pa.array(words, pa.binary()) if isinstance(words, list) else words.cast(pa.binary())
    places = pc.fill_null(pc.index_in(words, value_set=pa.array(list(known), pa.binary())), len(known)).to_numpy()
    own = np.array([*known.values(), 0], np.int64)[places]
    ends = pc.binary_slice(words, -2).dictionary_encode()
    shared = np.array([1 + WORDS + crc32(end) % ENDINGS for end in ends.dictionary.to_pylist()], np.int64)
    return np.pad(np.where(own > 0, own, shared[ends.indices.to_numpy()]), 2)


def text_lines(words: pa.Array, sizes: np.ndarray, known: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Each text's units, with room for the neighbours of its first and last word."""
    line = units(words, known)
    for start, stop in pairwise(np.cumsum([2, *sizes]).tolist()):
        yield np.concatenate([line[:2], line[start:stop], line[-2:]])


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product, in blocks of rows so small that numpy computes each without waking further threads.

    Tasks already keep every core busy, and threads that wait for work take their time.
    """
    out, step = np.empty((len(left), right.shape[1]), np.float32), SINGLE // right.size
    for first in range(0, len(left), step):
        np.matmul(left[first:first + step], right, out=out[first:first + step])
    return out


def forward(params: Params, line: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the neighbours, hidden values, all units' weights, their sums, and the log-probability of the unit at each place."""
    rows = np.stack([line[at + side] + k * UNITS for k, side in enumerate(SIDES)])
    hidden = np.ones((len(at), HIDDEN + 1), np.float32)  # the last one carries the bias
    np.tanh(sum(params["near"].take(row, axis=0) for row in rows) + params["inner"], out=hidden[:, :-1])
    largest = float((np.abs(params["out"]).sum(axis=0) + params["bias"]).max())  # no score exceeds it
    scores = product(hidden, np.vstack([params["out"], params["bias"] - max(0.0, largest - 80)]))
    own = scores[np.arange(len(at)), line[at]]
    np.exp(scores, out=scores)
    total = scores.sum(axis=1)
    return rows, hidden[:, :-1], scores, total, own - np.log(total)


def learn(flat: np.ndarray, line: np.ndarray, at: np.ndarray, square: np.ndarray, rate: float = 0.05) -> None:
    """One adaptive step towards the units at these places."""
    params, grad = split(flat), np.empty(SIZE, np.float32)
    rows, hidden, error, total, _ = forward(params, line, at)
    error /= (total * len(at))[:, None]
    error[np.arange(len(at)), line[at]] -= 1 / len(at)
    inner = product(error, params["out"].T) * (1 - hidden**2)
    slopes, step = split(grad), SINGLE // params["out"].size
    slopes["out"][:] = sum(hidden[first:first + step].T @ error[first:first + step] for first in range(0, len(at), step))
    for k, column in enumerate(np.tile(np.ascontiguousarray(inner.T, float), len(SIDES))):
        slopes["near"][:, k] = np.bincount(rows.ravel(), column, len(params["near"]))
    slopes["inner"][:], slopes["bias"][:] = inner.sum(axis=0), error.sum(axis=0)
    square += grad * grad
    flat -= rate * grad / (np.sqrt(square) + 1e-6)


def joined_lines(texts: Iterator[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Units of several texts in one line of bounded size, the places of words in it, and each one's text."""
    lines, owners, total = [], [], 0
    for k, line in enumerate(texts):
        for first in range(2, max(3, len(line) - 2), size):  # a very long text comes in several parts
            part = line[first - 2:first + size + 2]
            lines.append(part)
            owners.append(k)
            total += len(part)
            if total >= size:
                yield gather(lines, owners)
                lines, owners, total = [], [], 0
    if lines:
        yield gather(lines, owners)


def gather(lines: list[np.ndarray], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(part) - 4 for part in lines]
    at = np.arange(sum(sizes)) + np.repeat(4 * np.arange(len(lines)) + 2, sizes)
    return np.concatenate(lines), at, np.repeat(owners, sizes)


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (body) and how often it occurs, as a stored table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = pc.value_counts(split_texts(piece.column("body"))[0])
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return stored(docs.select("body").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def frequent_words(counts: DataFrame) -> dict[bytes, int]:
    """Units of the most frequent words."""
    return {row["word"].encode(): k + 1 for k, row in enumerate(counts.orderBy(F.desc("n"), "word").limit(WORDS).collect())}


def ending(word: str) -> Column:
    """The unit, from 0, that a rarer word shares with others."""
    return F.crc32(F.substring(F.col(word).cast("binary"), -2, 2)) % ENDINGS


def unit_totals(rare: DataFrame) -> np.ndarray:
    """For each unit that words share, the logarithm of their occurrences; 0 for the other units."""
    totals = np.zeros(UNITS)
    for row in rare.groupBy(ending("word").alias("ending")).agg(F.sum("n").alias("total")).collect():  # at most ENDINGS rows
        totals[1 + WORDS + row["ending"]] = np.log(row["total"])
    return totals


def common_words(counts: DataFrame, rare: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Common words of ``rare`` and the logarithms of their counts; their number and length are bounded at every corpus size."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = rare.filter((F.col("n") >= total / COMMON) & (F.octet_length("word") <= LONGEST)).toArrow()
    return common["word"].combine_chunks(), np.log(common["n"].to_numpy())


def fit_language_model(docs: DataFrame, known: dict[bytes, int], rounds: int = 1, fan_in: int = 64) -> np.ndarray:
    """Weights trained on every word of every document of ``docs`` (body), ``rounds`` times."""
    flat = np.random.default_rng(7).normal(0, 0.1, SIZE).astype(np.float32)
    context = docs.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast((known, flat))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words, own = shared.value[0], shared.value[1].copy()
            square, seen = np.full(SIZE, 1e-4, np.float32), 0
            for batch in batches:
                texts = (line for piece in pieces(batch) for line in text_lines(*split_texts(piece.column("body")), words))
                for line, at, _ in joined_lines(texts, 8192):
                    for first in range(0, len(at), STEP):
                        learn(own, line, at[first:first + STEP], square)
                    seen += len(at)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([own], pa.list_(pa.float32()))],
                                                 names=["seen", "weights"])

        copies = stored(docs.select("body").mapInArrow(train, "seen long, weights array<float>"), "weights")
        while (count := copies.count()) > 1:
            groups = -(-count // fan_in)
            copies = stored(copies.repartition(groups).mapInArrow(average, "seen long, weights array<float>"), "weights")
        flat = next((np.array(row["weights"], np.float32) for row in copies.collect()), flat)
    return flat


def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of weights, each as heavy as the words it has seen."""
    seen, total = 0, np.zeros(SIZE)
    for batch in batches:
        for count, weights in zip(batch.column("seen").to_pylist(), batch.column("weights"), strict=True):
            seen += count
            total += count * weights.values.to_numpy()
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([(total / seen).astype(np.float32)], pa.list_(pa.float32()))],
                                         names=["seen", "weights"])


def language_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Score every document with a model trained on all of them.

    Returns one row per input row: the id, ``n_words``, ``log_likelihood`` (the
    sum over its words) and ``mean_log_likelihood``, null where a text is null
    or blank and so has no words. Other columns are ignored. An empty input
    gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    counts = word_counts(rows)
    frequent = frequent_words(counts)
    rare = counts.filter(~F.col("word").isin([word.decode() for word in frequent]))
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent, fit_language_model(rows, frequent, **options), unit_totals(rare), *common_words(counts, rare)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat, totals, common, common_count = shared.value
        params, own = split(flat), pa.array([word.decode() for word in known], pa.string())
        listed, count = pa.concat_arrays([own, common]), np.concatenate([np.zeros(len(own)), common_count, [0.0]])
        for piece in (piece for batch in batches for piece in pieces(batch)):
            words, sizes = split_texts(piece.column("body"))
            sums = np.zeros(len(sizes))
            for line, places, owners in joined_lines(text_lines(words, sizes, known), 8192):
                for first in range(0, len(places), STEP):
                    at, owner = places[first:first + STEP], owners[first:first + STEP]
                    sums += np.bincount(owner, forward(params, line, at)[4] - totals[line[at]], len(sums))
            found = pc.fill_null(pc.index_in(words, value_set=listed), len(listed)).to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums += np.bincount(owner, count[found], len(sums))
            others = found == len(listed)
            ends = np.cumsum([0, *np.bincount(owner[others], minlength=len(sizes))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes, pa.int64()), pa.array(sums),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(others)))],
                names=["id", "n_words", "known", "others"])

    # Stored with a key of its own for each row, since ids may repeat or be null.
    scored = stored(rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, n_words long, known double, others array<string>")
                    .withColumn("row", F.monotonically_increasing_id()), "known_scores")
    repeated = rare.filter("n > 1").select("word", F.log("n").alias("count"))  # the logarithm of 1 adds nothing
    within = (scored.select("row", F.explode("others").alias("word")).join(repeated, "word")
              .groupBy("row").agg(F.sum("count").alias("within")))
    total = F.col("known") + F.coalesce("within", F.lit(0.0))
    return (scored.select("id", "n_words", "known", "row").join(within, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", total.alias("log_likelihood"),
                    F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")))
