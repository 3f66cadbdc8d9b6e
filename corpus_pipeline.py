"""Corpus preparation in five steps, from raw documents to packed training sequences.

Each step reads the documents that the one before it kept, so a rejected text costs nothing further on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import language, packing, personal_data, repeated_passages, simhash
from termwise.session import work_path

SEQUENCE_WORDS = 2048


def one_text_per_id(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give documents without an id, and all but one of the different texts under one id, an id made from the text.

    These ids lie from 2^62 on, so a document with an ordinary id is preferred among copies.
    """
    text_id = F.xxhash64(F.coalesce("text", F.lit("")))  # only the documents have a text, so its name is never ambiguous
    shared = docs.groupBy(F.col("doc_id").alias("of_doc")).agg(F.min(text_id).alias("first_text"), F.max(text_id).alias("last_text"))
    path = work_path(spark, "ids-of-different-texts")
    shared.filter("of_doc IS NOT NULL AND first_text != last_text").write.parquet(path)
    joined = docs.alias("d").join(spark.read.parquet(path).alias("s"), F.col("d.doc_id") == F.col("s.of_doc"), "left")
    made = text_id.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    own = F.when(F.col("d.doc_id").isNull() | (text_id != F.col("s.first_text")), made).otherwise(F.col("d.doc_id"))
    return joined.select(*[own.alias(c) if c == "doc_id" else F.col(f"d.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and set ``lang`` of the others to the language found."""
    docs = one_text_per_id(spark, docs)
    texts = language.document_texts(docs)
    found = language.identify_language(texts, language.train_language(texts)).filter("kept")
    found = found.select("id", "language").dropDuplicates(["id"])
    joined = docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.id"))
    return joined.select(*[F.col("f.language").alias(c) if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.alias("d").join(first.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"), "left_semi").dropDuplicates(["doc_id"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which no word remains is dropped."""
    return repeated_passages.cut_repeated_passages(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 words."""
    return packing.pack_documents(packing.word_lengths(docs), SEQUENCE_WORDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the table ``documents``; each result is written and read again for the next step."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        path = work_path(spark, f"corpus-{name}")
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
