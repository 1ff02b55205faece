"""From raw documents to token ids: quality rules, near-duplicates, benchmark passages, encoding.

Each stage is a function of (spark, docs, data_dir) and works on everything
its predecessor kept. ``run`` writes every stage's rows to the shared folder
named by ``spark.checkpoint.dir`` and reads them back for the next one, so a
lost executor or a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, decontamination, near_duplicates, quality_rules
from shoplens.plans.storage import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the text policy: no words, repetitive, mostly symbols, capitals or endless words."""
    ledger = quality_rules.ledger(quality_rules.measure(docs))
    return ledger.where(quality_rules.passes("text-1")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each class of texts that share 80% of their five-word shingles: the one with the smallest id.

    Rows are compared by their texts, whatever their ids: of rows that repeat
    an id and its text one stays, different texts under one id are judged
    apart, and a row without an id stays only if its class has no row with one.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(keyed, id_col="row_key").groupBy("row_key").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    members = keyed.select("row_key", "doc_id").distinct().join(classes, "row_key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key", F.lit(True).alias("kept"))
    # Most texts are the only row of their key and stay; the others are few, so the texts need no shuffle.
    special = members.join(kept, "row_key", "left").where("kept IS NULL OR copies > 1").select("row_key", "kept").checkpoint()
    single = keyed.join(special, "row_key", "left_anti")
    repeated = keyed.join(special.where("kept"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts ten-word phrases of the benchmark out of the texts; a document without any other words is dropped."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    text = decontamination.without_spans(F.col("text"), F.col("hit_spans"))
    cleaned = found.where("n_hit = 0 OR n_hit < n_words").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document by byte-level BPE."""
    encoded = byte_bpe.encode(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", remove_benchmark_passages),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir`` and returns the last one's rows."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
