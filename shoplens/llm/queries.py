"""Corpus jobs: each function reads the tables in ``data_dir`` and returns one row per input row.

The operators in this package return texts, spans, models and files; these
jobs apply them with production parameters to the whole table and derive
compact columns (counts, digests, verdicts) from their results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_bpe,
    decontamination,
    host_reputation,
    katz_model,
    kd_shards,
    near_duplicates,
    quality_model,
    quality_rules,
    token_alignment,
    token_counts,
    token_files,
)
from shoplens.plans.storage import ensure_checkpoint_dir, new_run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80% of their two-word shingles; the smallest id of each is kept."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"), 2, 80)
    return classes.select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document; kept are those that pass the base and the text policy."""
    rows = quality_rules.ledger(quality_rules.measure(_table(spark, data_dir, "documents").select("doc_id", "text")))
    base = quality_rules.passes("base-1")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~base).alias("base_failed"), (base & quality_rules.passes("text-1")).alias("kept"),
                       "failed_rules")


URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# A page whose source consists of these marks by more than this share is junk: tag clouds, shouting, separators.
JUNK_MARKS, JUNK_SHARE = "#*$%|!", 0.03


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by URL rules, else by its host's reputation for pages that are not junk."""
    pages = _table(spark, data_dir, "pages")
    host, _ = host_reputation.host_and_path(F.col("url"))
    marks = F.length("html") - F.length(F.translate("html", JUNK_MARKS, ""))
    outcomes = pages.select(host.alias("host"), (marks <= JUNK_SHARE * F.length("html")).alias("good"))
    return host_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "good_share")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document by byte-level BPE, decodes the ids again and returns digests of both."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.with_digests(byte_bpe.decode(encoded, ranks)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into eight shards of near-equal bytes along language, source and size."""
    text = F.coalesce("text", F.lit(""))
    ensure_checkpoint_dir(spark)
    meta = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftright(F.crc32(F.col("lang").cast("binary")), 1).alias("lang_code"),
        F.shiftright(F.crc32(F.col("source").cast("binary")), 1).alias("source_code")).checkpoint()
    leaves = kd_shards.kd_tree_leaves(meta, ("lang_code", "source_code", "size"), "size", 8)
    return kd_shards.number_slots(leaves, "leaf").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("leaf").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word phrases of the benchmark, and in how many of its items."""
    found = decontamination.find_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found_items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to seekable files and describes each document as read back from them."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ensure_checkpoint_dir(spark)
    index = token_files.write_token_files(
        _table(spark, data_dir, "documents"), tokenizer, new_run_folder(spark, "token-files"), end_id=2)
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a Katz bigram model; a seventh of the documents is held out of it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return katz_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each document under a byte-level and a sentencepiece vocabulary lie over each other."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        _table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from three quarters of the labelled ones."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = quality_model.score_quality(_table(spark, data_dir, "documents"), labels, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
