"""Groups spelling variants: frequent words that differ by one character.

Comparing all words with each other is out of the question, so words are first
cut into grams of variable length, and only words that share enough of them are
compared.

- **Dictionary.** A gram is extended as long as it is frequent, up to
  ``LONGEST`` characters, since a frequent one says little. The dictionary holds
  the frequent grams with their counts. A gram is frequent when it makes up more
  than 1 / ``FREQUENT`` of all places, so there are at most ``FREQUENT`` of each
  length at any size of the corpus, and the dictionary fits into every task.
- **Decomposition.** A word, with a mark at both ends, has one gram for each
  place: the shortest one that starts there and isn't frequent.
- **Affected grams.** One changed character can only affect the grams that cover
  it. Those before it stay where they are from the start of the word, those after
  it from the end. So for each place where a character may be replaced, missing or
  added, two variants share all other grams.
- **Merging.** Of these shared grams, the rarest few are enough to tell words apart:
  their lists are merged by joining on them together. Both words choose the same
  ones, as the choice depends on nothing else. A word has few different choices,
  since the rarest grams stay the same for most places.
- **Verification.** Words found together count as near only if their edit distance is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adpulse.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
START, END = "\u0001", "\u0002"
SHORTEST, LONGEST = 2, 4
FREQUENT = 20_000
MERGED = 4


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of ``least_length`` letters or more, with A-Z lower-cased, that occur at least ``least_count`` times.

    A word is a longest run of Latin letters. Returns ``word`` and ``n``. Null texts have no words.
    """
    runs = F.regexp_extract_all(text_column, F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    # Lower-casing letter by letter is slow, so equal runs are folded first.
    raw = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return raw.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary, at most ``FREQUENT`` grams of each length."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    size = F.length("marked")
    grams = F.flatten(F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda q: F.transform(
        F.sequence(F.lit(1), F.greatest(size - q + 1, F.lit(1))), lambda i: F.substring("marked", i, q))))
    places = words.select(F.sum(F.length("word") + 1)).first()[0] or 0
    counts = (words.select(marked.alias("marked")).select(F.explode(grams).alias("gram")).groupBy("gram")
              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > places / FREQUENT))
    return {row["gram"]: row["n"] for row in counts.collect()}


def decomposed(word: str, frequent: dict[str, int]) -> list[tuple[int, int, str]]:
    """The word's grams with their start and end, one for each place of the marked word but the last."""
    text = START + word + END
    grams = []
    for start in range(len(text) - 1):
        end = start + SHORTEST
        while end < min(start + LONGEST, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append((start, end, text[start:end]))
    return grams


def merge_keys(word: str, frequent: dict[str, int]) -> set[int]:
    """Hashes of the rarest grams that stay when one character is replaced, missing or added, for every place."""
    grams = decomposed(word, frequent)
    size = len(word) + 2
    # Rarest first. A gram counts from the start of the word when before the change, and from its end when after it.
    ranked = sorted((frequent.get(gram, 0), -len(gram), gram, start, end) for start, end, gram in grams)
    keys = set()
    for low in range(1, size):
        for high in (low, low + 1):  # something added before ``low``, or the character there changed or missing
            if high == size:
                continue
            chosen = []
            for _, _, gram, start, end in ranked:
                if end <= low:
                    chosen.append(f"{start}{gram}")
                elif start >= high:
                    chosen.append(f"{start - size}{gram}")
                else:
                    continue
                if len(chosen) == MERGED:
                    break
            keys.add("".join(chosen))
    return {xxh3_64_intdigest(key.encode()) - (1 << 63) for key in keys}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) at an edit distance of one, both ways: ``word``, ``other`` and their counts."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(merge_keys(word, frequent.value)) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["word", "n", "keys"])

    lists = stored(words.mapInArrow(index, "word string, n long, keys array<long>").select("word", "n", F.explode("keys").alias("key")), "grams")
    others = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = stored(lists.join(others, "key").filter("word < other AND levenshtein(word, other, 1) = 1")
                   .select("word", "n", "other", "other_n").distinct(), "near")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of the texts with the spelling that it is probably a variant of.

    Returns one row per word: ``word``, ``form`` (its most frequent near word, if
    that occurs at least ``ratio`` times as often; of equally frequent ones the
    first in code-point order), ``root`` (the last word when forms are followed,
    the word itself without a form), ``n``, ``n_near`` (near words) and
    ``form_n``. Words are near at an edit distance of exactly one. See
    ``word_counts`` for what a word is. Repeated rows count each time, other
    columns are ignored, and without words there are no rows.
    """
    words = stored(word_counts(docs, text_column, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"))).alias("best")
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(words.join(found, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    # Each round doubles the steps followed; counts grow by the ratio with each step, so chains are short.
    roots = stored(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                  F.col("beyond").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (formed.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
