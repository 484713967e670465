"""Ready-to-run corpus jobs: each reads whole tables of a folder and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import byte_bpe, exact_dedup, licences, packing, paragraph_sketch, quality_classifier, repetition, simhash, source_divergence, suffix_dedup, token_shards, url_filter, vector_codes
from cinelytics.llm.small_tables import attach


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, for dropping or crediting texts by licence."""
    return licences.licence_notices(read_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts up to white space, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by listed rules and learnt path templates."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token ids in binary files with a key index, as read back from them."""
    return token_shards.token_file_contents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of documents once 50-byte strings of earlier documents are removed."""
    return suffix_dedup.passage_report(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to multilingual token ids and decoded again."""
    return byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged by how much of them repeats."""
    return repetition.repetition_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents scored for quality by rules learnt from labelled ones."""
    return quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped with their near copies by SimHash."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with paragraph fingerprints, and how like they are to an edited version and to the next document."""
    return paragraph_sketch.compare_with_edits(read_table(spark, data_dir, "documents"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as codes of 16 bytes, with their errors, those of their labels and a digest of the codebooks."""
    codes, books = vector_codes.learn_codes(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach(codes, by_label, ["label"]).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
