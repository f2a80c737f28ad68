"""Corpus reports over a data folder, one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.alignment import aligned
from adpulse.llm.archives import read_archives, write_archives
from adpulse.llm.decontamination import contamination
from adpulse.llm.exact_dedup import exact_groups
from adpulse.llm.language_model import language_scores
from adpulse.llm.main_text import extracted
from adpulse.llm.near_dedup import near_groups
from adpulse.llm.packing import packed
from adpulse.llm.repeats import without_repeats
from adpulse.llm.sharding import shuffled_shards
from adpulse.llm.storage import table
from adpulse.llm.surrogates import pseudonymised
from adpulse.llm.toxicity import fit_toxicity, toxicity
from adpulse.llm.word_tokens import default_tokenizer, tokenizer_file
from adpulse.session import new_work_dir


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of identical texts and the one that stays."""
    return exact_groups(table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 token ids."""
    return packed(table(spark, folder, "documents"), default_tokenizer())


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shuffled shards, with the size and checksum of its stored text."""
    rows = shuffled_shards(table(spark, folder, "documents"), shards=24)
    text = F.coalesce("body", F.lit(""))
    return rows.select(F.col("id").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard",
                       F.col("slot").cast("long").alias("slot"), "grown_shard")


def is_held_out() -> Column:
    """Whether a document's label is kept for testing: about a fifth, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> dict:
    """The model that the folder's labels teach, without those held out."""
    return fit_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score."""
    scored = toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_groups(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page with its main text."""
    return extracted(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its pseudo-likelihood under a model of the whole corpus."""
    return language_scores(table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key here only serves reports. Callers with real data pass their own secret.
    """
    return pseudonymised(table(spark, folder, "documents"), key=b"report")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what stays of it without long repeated passages."""
    return (without_repeats(table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives that store each payload once."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)

    def page(urn: str) -> Column:
        return F.url_decode(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1)).cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its links between the tokens of two public tokenizers, and how common they are."""
    return aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
