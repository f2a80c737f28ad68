"""Prepare a document table for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the documents that the stage before it kept and returns those
that stay, with all their columns; the last one returns packed sequences.

Stages decide about rows, not ids: a row with a null id is judged like any other,
and rows that share an id are judged one by one. A null text counts as empty.
Stages pass empty tables on, and leave further columns as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import contamination
from adpulse.llm.exact_dedup import exact_groups
from adpulse.llm.near_dedup import near_groups
from adpulse.llm.packing import packed
from adpulse.llm.queries import toxicity_model
from adpulse.llm.storage import stored, table
from adpulse.llm.toxicity import toxicity
from adpulse.llm.word_tokens import default_tokenizer


ROW = "pipeline_row"


def without(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], condition: str, name: str) -> DataFrame:
    """The documents but for those whose decision meets the condition.

    ``decide`` gets the documents with a number for each row in the column ``ROW``
    and returns its decisions with that column. The numbers are stored with the
    documents: they depend on how Spark splits the files, which changes with the
    number of cores, so numbering again for the second read could drop other rows.
    Each stage keeps such a copy of all its texts, so they are compressed well.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{name}-numbered", compression="zstd")
    dropped = stored(decide(rows).filter(condition).select(ROW), name)
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity_model(spark, folder)
    return without(docs, lambda rows: toxicity(rows, model, id_column=ROW), "score >= 0.5", "toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return without(docs, lambda rows: exact_groups(rows, id_column=ROW), "NOT kept", "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, lambda rows: near_groups(rows, id_column=ROW), "NOT kept", "near-copies")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = table(spark, folder, "benchmark")
    return without(docs, lambda rows: contamination(rows, benchmark, id_column=ROW), "n_hit > 0", "leaks")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
