"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to a whole table and returns one row per item.

Long outputs (texts, spans, token ids) are returned as digests, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import (
    byte_pairs,
    language,
    packing,
    passage_quality,
    personal_data,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    vector_dedup,
    whitening,
)

#: One in four documents, by a checksum of the id, is never learned from.
HELD_OUT_REMAINDER = 2
ACCEPT_SCORE = 0.7
#: Tokens that a document may have to fit into one training sequence.
TOKEN_LIMIT = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(path: str | None, name: str) -> str:
    """A tokenizer file given by its path, or the named one in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the plain pattern kinds, a digest of their spans, and all spans as text."""
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in kinds],
        F.sha2(_joined_spans(plain), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the trained verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.train_quality(docs, _table(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage, and a digest of the kept text."""
    found = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), window_words=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, by kind."""
    return _span_digest(secret_scan.find_secrets(_table(spark, data_dir, "documents")), secret_scan.KINDS[:3])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count and digests of both.

    ``tokenizer_path`` names a byte-level tokenizer file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), path)
    return byte_pairs.decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        byte_pairs.ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def passage_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that has seen only three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER
    weights = passage_quality.train_passage_quality(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return passage_quality.score_passage_quality(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
        "passages",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is kept."""
    texts = language.document_texts(_table(spark, data_dir, "documents"))
    return language.identify_language(texts, language.train_language(texts)).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, its markup and its address."""
    model = language.train_language(language.document_texts(_table(spark, data_dir, "documents")))
    texts = language.page_texts(_table(spark, data_dir, "pages"))
    return language.identify_language(texts, model).withColumnRenamed("id", "page_id")


def packed_sequences(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Every document placed in training sequences of ``capacity`` words."""
    return packing.pack_documents(packing.word_lengths(_table(spark, data_dir, "documents")), capacity)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding, at a cosine of 0.9 or more."""
    return vector_dedup.link_near_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, by kind."""
    return _span_digest(personal_data.find_personal_data(_table(spark, data_dir, "documents")), tuple(personal_data.PATTERNS))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest principal components of the different embeddings."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), count=4)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence of 512 tokens."""
    path = _tokenizer(tokenizer_path, "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def aligned_tokens(spark: SparkSession, data_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    a_path, b_path = _tokenizer(a_path, "byte_bpe_50k.json"), _tokenizer(b_path, "piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), a_path, b_path)
