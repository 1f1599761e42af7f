"""Turn a table of raw documents into packed training sequences.

Each stage works on what the one before it kept: texts without a language go,
exact and near copies go, sources are mixed to their weights in reading order,
and the result is packed into sequences of tokens.

Stages tell documents apart by ``doc_id``.  A row without one can't be traced
and goes in the first stage; of several rows with one id, one stays after the
exact copies, even if their texts differ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import exact_dedup, language_cnn, mixing, packing, shingle_join
from kestrel.llm.staging import staged
from kestrel.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are in some language; a missing label is filled in.

    Without any label to learn from, every text with a letter stays.
    """
    network = language_cnn.fit_languages(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn(
            "lang", F.coalesce("lang", F.lit(language_cnn.UNDETERMINED))).select(docs.columns)
    found = language_cnn.identify_languages(docs, network).where(F.col("lang_pred") != language_cnn.UNDETERMINED)
    return docs.join(found.select("doc_id", "lang_pred").dropDuplicates(["doc_id"]), "doc_id").withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of equal texts."""
    kept = exact_dedup.exact_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar texts."""
    kept = shingle_join.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order in which the mix of sources reads them."""
    _, readings = mixing.mix_sources(docs)
    return docs.join(readings, "doc_id").repartitionByRange("slot", "doc_id").sortWithinPartitions(
        "slot", "doc_id").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 4096 tokens, each with the documents that it holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(packing.token_line(docs, tokenizer))


STAGES = [
    ("language", identified),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
