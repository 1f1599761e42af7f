"""The operators of this package applied to whole tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    context_mixing,
    embedding_join,
    exact_dedup,
    language_cnn,
    license_notices,
    line_dedup,
    mixing,
    packing,
    quality_qda,
    shingle_join,
    url_rules,
)
from kestrel.llm.staging import staged
from kestrel.sources.tables import read_table

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Notices whose exact places are counted apart from the fuzzy matches.
COUNTED_NOTICES = ("cc by", "general public license", "all rights reserved")

GOOD_QUALITY = 0.7


def in_fold(fold: int, folds: int):
    """Whether a document belongs to one of the folds that its id's checksum deals out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def license_notice_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with the exact places of the counted ones.

    ``score`` is the likeness of the best match: 1 for an exact notice, less by
    its edits for each character, 0 without any notice.
    """
    found = license_notices.find_notices(read_table(spark, folder, "documents"))
    counted = ", ".join(f"'{n}'" for n in COUNTED_NOTICES)
    exact = F.expr(f"filter(matches, m -> m.edits = 0 AND m.notice IN ({counted}))")
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(m["label"])), ",")
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"),
        F.array_max("exact.first_word").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.expr("coalesce(array_max(transform(matches, m -> 1D - m.edits / length(m.notice))), 0D)").alias("score"),
        "matches",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    network = language_cnn.fit_languages(docs.where(~in_fold(2, 4)))
    found = language_cnn.identify_languages(docs, network)
    return found.select("doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    stats = staged(quality_qda.text_statistics(read_table(spark, folder, "documents")), "text-statistics")
    labels = read_table(spark, folder, "labels").where(F.col("quality").isNotNull())
    known = stats.where(~in_fold(2, 4)).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = quality_qda.score_quality(stats, quality_qda.fit_discriminant(known))
    return scored.select("doc_id", in_fold(2, 4).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, with its ids' checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    line = packing.token_line(read_table(spark, folder, "documents"), tokenizer)
    return packing.document_pieces(line).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))[0]


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share three quarters of their word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"))


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's direct links at a cosine of 0.95 or more, and its group."""
    return embedding_join.near_vectors(read_table(spark, folder, "embeddings"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from four fifths of the documents."""
    return context_mixing.score_texts(read_table(spark, folder, "documents"), in_fold(1, 5))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the checksum of the rest.

    A line goes when ten documents or more have it, apart from white space
    around it and the case of A-Z; empty lines stay.
    """
    docs = read_table(spark, folder, "documents")
    kept = line_dedup.without_dropped_lines(docs, line_dedup.keep_bitmaps(docs, least_documents=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
