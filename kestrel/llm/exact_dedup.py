"""Exact de-duplication with streaming state.

A stream of text digests updates one state entry per distinct text: the
smallest id seen, the file that holds it and the number of texts.  The state
never expires and lies in RocksDB, on disk and checkpointed.  Texts that meet
an entry are then compared byte for byte, so equal digests alone never merge
two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.staging import staged
from kestrel.session import scratch_path
from kestrel.streaming.lines import batch_writer, read_batches, run_available, start, use_rocksdb_state

# Many small stores: no space set aside on disk, and only changes uploaded after each batch.
SMALL_STORES = {"allowFAllocate": "false", "changelogCheckpointing.enabled": "true"}

FIRST = "struct<id:{id}, file:string>"


def one_spaced(text: str | Column) -> Column:
    """Text with every run of ASCII white space as one space; null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def first_seen(digests: str, schema, state: str, files_per_batch: int = 10_000) -> DataFrame:
    """Stream a folder of ``id, file, digest`` rows through the state.

    Returns ``digest, first, group_size`` for every digest ever seen under
    ``state``.  Called again after more files have landed, it reads only those
    and goes on from the stored state, as it does after a stop.
    """
    spark = SparkSession.active()
    use_rocksdb_state(spark)
    for name, value in SMALL_STORES.items():
        spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{name}", value)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(digests)
    entries = rows.groupBy("digest").agg(
        F.min(F.struct("id", "file")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    run_available(start(entries, "first_seen", f"{state}/checkpoint", batch_writer(f"{state}/entries"), "update"))
    # Each batch wrote the entries it changed; ids only fall and counts only rise.
    changed = read_batches(spark, f"{state}/entries", _entry_schema(schema))
    return changed.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def _entry_schema(schema) -> str:
    return f"digest string, first {FIRST.format(id=schema['id'].dataType.simpleString())}, group_size bigint"


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns ``key, keep_id, group_size, kept, digest, keep_file`` for every row;
    the document with the smallest id of a group is kept, and ``keep_file``
    names the file it was read from (empty for rows that come from no file).
    Texts are equal when they are identical after runs of white space are
    reduced to one space.  Null texts count as empty, and all empty texts are
    one group.  Repeated rows are counted each, and those with the kept id are
    all marked as kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.input_file_name().alias("file"), one_spaced(text).alias("text"))
    folder = scratch_path(spark, "text-digests")
    rows = texts.select("id", "file", digest(F.col("text")).alias("digest"))
    rows.write.parquet(folder)
    digests = spark.read.schema(rows.schema).parquet(folder)
    entries = first_seen(folder, rows.schema, scratch_path(spark, "seen-texts"))
    members = digests.drop("file").join(entries, "digest").select(
        "id", "digest", "group_size", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"))

    hits = members.where("group_size > 1").select("id", "digest", "keep_id").distinct()
    seen = staged(texts.join(hits, "id").select("id", "digest", "keep_id", "file", "text"), "repeated-texts")
    kept = seen.where("id = keep_id").select("keep_id", F.col("text").alias("kept_text")).dropDuplicates(["keep_id"])
    others = staged(seen.join(kept, "keep_id").where("text != kept_text").drop("kept_text"), "digest-collisions")
    if not others.isEmpty():
        members = regrouped(members, others)
    return members.select(
        F.col("id").alias(key), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        "digest", "keep_file")


def regrouped(members: DataFrame, others: DataFrame) -> DataFrame:
    """Move texts that only share a digest with the kept one to groups of their own."""
    apart = others.groupBy("digest", "text").agg(
        F.min(F.struct("id", "file")).alias("own"), F.count(F.lit(1)).alias("own_size"))
    moved = others.select("id", "digest", "text").distinct().join(apart, ["digest", "text"]).drop("text")
    left = others.groupBy("digest").agg(F.count(F.lit(1)).alias("n_moved"))
    return members.join(moved, ["id", "digest"], "left").join(left, "digest", "left").select(
        "id", "digest",
        F.coalesce("own_size", F.col("group_size") - F.coalesce("n_moved", F.lit(0))).alias("group_size"),
        F.coalesce("own.id", "keep_id").alias("keep_id"),
        F.coalesce("own.file", "keep_file").alias("keep_file"))
