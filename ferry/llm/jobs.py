"""Jobs over a folder of tables: each reads what it needs whole and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (
    archives,
    fingerprints,
    licenses,
    merkle,
    mixing,
    packing,
    personal,
    phrases,
    quality,
    repeats,
    toxicity,
    vectors,
)
from ferry.workspace import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs).select(
        "doc_id",
        *(
            F.col(f"quality.{name}")
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
                "kept",
                "lost_chars",
            )
        ),
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.with_personal_data(docs)
    return found.select(
        "doc_id",
        *(
            personal.count_kind("spans", kind).alias(f"n_{kind}") for kind in personal.KINDS
        ),
        F.sha2(personal.span_list(F.col("spans")), 256).alias("base_sha256"),
        personal.span_list(F.concat("spans", "learned")).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = table(spark, tables_dir, "documents")
    sizes = docs.select(
        F.col("doc_id").alias("key"), "source", mixing.word_count("text").alias("size")
    )
    return mixing.mix(sizes).select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the archived records by page."""
    folder = run_folder(spark, "archive")
    archives.write_archive(table(spark, tables_dir, "pages"), folder)
    records = archives.read_archive(spark, folder).where(
        F.col("record_type").isin("response", "revisit")
    )
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("long")
    stored_digest = F.replace("payload_digest", F.lit("sha1:"), F.lit(""))
    return records.select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(archives.base32_sha1(F.col("payload")), stored_digest).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Places and digests of all pieces of training sequences; tokenizers default to ``TOKENIZER_DIR``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.pack(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vectors.near_duplicates(table(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known license notices in all documents."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprints.near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.where(~held_out))
    score = F.col("toxicity")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests that prove each document part of the dataset, tried on documents that were tampered with."""
    docs = table(spark, tables_dir, "documents")
    values = lambda size: [F.col(c) for c in ("doc_id", "source", "lang")] + [size, F.col("text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    size = F.col("n_chars").cast("long")
    leaf = merkle.row_digest(values(size))
    leaves = docs.select(
        F.col("doc_id").alias("key"),
        F.col("lang").alias("branch"),
        leaf.alias("digest"),
        F.when(tampered, merkle.row_digest(values(size + 1))).otherwise(leaf).alias("changed"),
    )
    return merkle.versions(leaves).select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of two and three words of every language."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
