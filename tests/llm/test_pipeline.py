"""Each stage returns documents with all their columns, and the last one packs what is left."""

from __future__ import annotations

import glob
import os

import corpus_pipeline
from adpulse.llm.exact_dedup import exact_groups
from adpulse.llm.storage import stored, table
from adpulse.session import shared_dir


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, kept, small_dir), "stage")
        assert after.columns == columns, name
        assert after.join(kept, "doc_id", "left_anti").isEmpty(), name
        kept = after
    assert 0 < kept.count() < docs.count()
    assert exact_groups(kept).filter("NOT kept").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert pieces.select("doc_id").distinct().count() == kept.count()


def test_rows_with_missing_and_shared_ids_are_judged_one_by_one(spark, small_dir):
    words = [f"word{k}" for k in range(60)]
    plain, near = " ".join(words), " ".join([*words[:-1], "last"])
    leak = table(spark, small_dir, "benchmark").first()["text"]
    rows = [(1, plain), (1, plain), (None, plain), (1, near), (1, "something else"), (None, leak), (1, leak + " more"), (None, None), (None, "")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "rows")
    stages = dict(corpus_pipeline.STAGES)

    def texts(name: str) -> list[str]:
        return sorted(row.text or "" for row in stages[name](spark, docs, small_dir).collect())

    everything = sorted(text or "" for _, text in rows)
    assert texts("exact copies") == sorted({*everything})
    assert len(texts("near copies")) == len(rows) - 3 - (len(leak.split()) > 20)
    assert texts("benchmark") == [text for text in everything if leak not in text]
    assert set(texts("toxicity")) <= set(everything)
    assert stages["packing"](spark, docs, small_dir).agg({"length": "sum"}).first()[0] >= len(rows)


def test_decisions_hold_when_the_cluster_changes(spark, tmp_path):
    """Spark splits files by the number of cores, so the second read may come in other parts than the first."""
    path = str(tmp_path / "docs")
    spark.range(40).withColumnRenamed("id", "doc_id").repartition(4).write.parquet(path)
    cores = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(cores, "4")
        kept = corpus_pipeline.without(spark.read.parquet(path), lambda rows: rows, "doc_id % 2 = 0", "even")
        spark.conf.set(cores, "1")
        assert sorted(row.doc_id for row in kept.collect()) == list(range(1, 40, 2))
    finally:
        spark.conf.unset(cores)


def test_the_numbered_copy_is_smaller_than_its_documents(spark, small_dir, tmp_path):
    table(spark, small_dir, "documents").coalesce(1).write.parquet(str(tmp_path / "docs"), compression="snappy")
    docs = spark.read.parquet(str(tmp_path / "docs"))
    corpus_pipeline.without(docs, lambda rows: rows, "doc_id % 2 = 0", "copy-size")
    copy, = glob.glob(f"{shared_dir(spark).removeprefix('file:')}/copy-size-numbered-*")

    def size(folder: str) -> int:
        return sum(os.path.getsize(part) for part in glob.glob(f"{folder}/*.parquet"))

    assert 0 < size(copy) < 0.9 * size(str(tmp_path / "docs"))
