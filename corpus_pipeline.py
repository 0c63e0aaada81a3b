"""From collected documents to packed training sequences.

The stages run in the order of ``STAGES``. Each takes the documents that the
one before it kept and returns documents with the same columns; the last
returns the packed pieces. Every result is written as Parquet and read back, so
a stage is never repeated after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm import language, lines, near_dup, packing, personal_data
from pagewright.llm.staging import stage
from pagewright.llm.tokens import vocabulary_path
from pagewright.sources.tables import read_table

#: Mean probability below which no language is accepted.
MIN_LANGUAGE_SCORE = 0.35
#: Words of a document, in percent, that must be left when its common lines go.
MIN_WORDS_LEFT = 10


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents with another text, its length brought up to date."""
    changed = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go.

    Where no document has a language label, all texts with letters stay.
    """
    model = language.fit(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify(docs.withColumn("_text", F.col("text")), model, "_text")
    return named.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``_key`` of id and text together, null where the id is."""
    return docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share; those without a word go.

    Exact and near copies of a text count as one document: their lines are no
    boilerplate, and near-duplicate removal needs them to keep one copy whole.
    For the same reason a document made of common lines alone is left as it is.
    """
    keyed = _keyed(docs)
    copies = near_dup.near_duplicates(keyed, shingle=5, percent=80, id_col="_key")
    groups = copies.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id"))
    left = lines.drop_common_lines(keyed, min_docs=10, id_col="_key", groups=groups, min_left=MIN_WORDS_LEFT)
    return _with_text(left, "text", docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows that share an id are told apart by their texts, so a text goes only
    where a near duplicate of it stays. Rows without an id all stay.
    """
    keyed = _keyed(docs)
    named = keyed.where("_key is not null")
    found = near_dup.near_duplicates(named, shingle=5, percent=80, id_col="_key")
    first = (found.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(named.select("_key", "doc_id"), "_key").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key"))
    kept = named.join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.unionByName(keyed.where("_key is null")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    scanned = personal_data.scan_personal_data(docs, personal_data.train())
    return _with_text(scanned, "redacted", docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids, in sequences of at most 1024 tokens."""
    return packing.pack_pieces(packing.cut_pieces(docs, vocabulary_path("byte_bpe_50k.json"), with_ids=True))


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("personal data removal", without_personal_data),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of stores."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
