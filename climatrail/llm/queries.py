"""Queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.llm import (alignment, collocations, decontamination, language_model, licenses, line_quality, mixing, personal_data, repeats,
                            sharding, simhash, toxicity, warc)
from climatrail.session import work_dir


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def remainder(parts: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``parts``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, and where the three best-known licenses are named."""
    found = licenses.license_blocks(read(spark, sf_dir, "documents"))
    exact = F.filter("blocks", lambda b: b["exact"] & b["label"].isin("mit", "apache", "gpl"))
    names = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")
    starts = F.transform("base", lambda b: b["start"])
    return found.withColumn("base", exact).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(F.col("base")).alias("base_labels"),
        names(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)).alias("score"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the passage that shows it."""
    return decontamination.contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")).drop("row_hash")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and places of each kind."""
    found = personal_data.personal_data(read(spark, sf_dir, "documents"))
    kinds = [k.name for k in personal_data.KINDS]

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    spans = lambda names: F.array_join(F.concat(*map(named, names)), ",")
    return found.select(
        "doc_id", *[F.size(n).cast("long").alias(f"n_{n}") for n in kinds],
        F.sha2(spans(personal_data.ALWAYS).cast("binary"), 256).alias("base_sha256"), spans(kinds).alias("spans"),
        F.coalesce(F.greatest(*[F.array_max(F.transform(n, lambda s: s["score"])) for n in kinds]), F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether enough is left of it without its host's repeated lines."""
    return line_quality.line_quality(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "words_left", "kept")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a back-off model learned from six sevenths of them."""
    return language_model.language_scores(read(spark, sf_dir, "documents"), remainder(7) != 2).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as archived and read back, in the order of the capture index."""
    return warc.archive_captures(read(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in a mixture whose sources weigh as the square root of their size."""
    return mixing.mixing_order(read(spark, sf_dir, "documents")).drop("row_hash")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic; a third of the labels is held out to measure it."""
    labels = read(spark, sf_dir, "labels").filter(remainder(3) != 1)
    return toxicity.toxicity_scores(read(spark, sf_dir, "documents"), labels).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence", "n_clauses")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes that stand earlier are removed."""
    return repeats.without_repeats(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document and its slot there, in 24 shards of near-equal bytes."""
    found = sharding.shard_documents(read(spark, sf_dir, "documents"), work_dir(spark, "slot-map"), shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align on every document; their folder defaults to TOKENIZER_DIR."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return alignment.align_tokenizers(read(spark, sf_dir, "documents"), (folder / "byte_bpe_50k.json").read_bytes(),
                                      (folder / "piece_bpe_32k.model").read_bytes())


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best collocations of two or three words in each language of the documents."""
    return collocations.collocations(read(spark, sf_dir, "documents"))
