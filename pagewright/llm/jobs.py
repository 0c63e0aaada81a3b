"""The operators applied to the stored tables of one folder.

Each job takes (spark, folder of stores), works on every row of its table and
returns a DataFrame of keys, counts and digests of what its operator made.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm import (alignment, bpe, compression, language, lines, near_dup, packing, personal_data, quality, secrets, spans, token_store,
                            top_k)
from pagewright.llm.staging import stage
from pagewright.llm.tokens import vocabulary_path
from pagewright.sources.tables import read_table


def ids_crc32(values: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each binary value."""
    return pa.array([zlib.crc32(v.as_buffer()) for v in values], pa.int64())


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = lines.drop_common_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, counted per kind, with all their spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs)
    return found.select(
        "doc_id",
        *[spans.count_kind("secrets", kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(spans.joined(spans.of_kinds("secrets", secrets.BASE_KINDS)), 256).alias("base_sha256"),
        spans.joined("secrets").alias("spans"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the word vocabulary, and decoded again."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, vocabulary_path("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to directly addressable files and read back."""
    docs = read_table(spark, root, "documents")
    blocks = token_store.write_tokens(docs, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return token_store.read_tokens(blocks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        arrow_udf(ids_crc32, "bigint")("ids").alias("ids_crc32"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    pieces = packing.cut_pieces(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by integer inner product."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), top_k.quantised("embedding").alias("vector")).where("vec_id is not null")
    return top_k.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    found = near_dup.near_duplicates(read_table(spark, root, "documents"), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out() -> Column:
    """Documents kept from training: a third, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, counted per kind, with all their spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.scan_personal_data(docs, personal_data.train())
    return found.select(
        "doc_id", *[spans.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(spans.joined("base_spans"), 256).alias("base_sha256"), spans.joined("spans").alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = compression.fit(docs, read_table(spark, root, "labels").where(~held_out()))
    return compression.score_quality(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in two vocabularies, linked where they cover the same bytes."""
    aligned = alignment.align_tokens(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return alignment.count_links(stage(aligned.select("*", digest).drop("groups"), "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
