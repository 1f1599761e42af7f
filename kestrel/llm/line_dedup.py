"""Find lines that many documents share, and say which lines each document keeps.

Lines travel as hashes.  They are dealt out in ranges of the hash and sorted by
document and place, so one pass over a range meets the first occurrence in
every document in order, and a line that very many documents have simply takes
several ranges.  What comes back to a document is a compressed bitmap of the
lines that it keeps; texts never meet each other.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged

WHITE_SPACE = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

HASH = ["hash", "second_hash"]
DOCUMENT = ["id", "text_hash"]


def line_key(line: Column) -> Column:
    """What has to be equal for two lines to be the same: no outer white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def text_of(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def hashed_lines(docs: DataFrame, key: str, text: str, least_length: int) -> DataFrame:
    """``id, text_hash, place, hash, second_hash`` of every line that may count as repeated."""
    lines = docs.select(F.col(key).alias("id"), text_of(text).alias("text")).select(
        "id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keyed = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= least_length)
    return keyed.select(*DOCUMENT, "place", F.xxhash64("line").alias("hash"),
                        F.xxhash64(F.lit(1), "line").alias("second_hash"))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", least_documents: int = 10,
                 least_length: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines stay, for every document that loses some.

    Returns ``key, text_hash, n_dropped, keep``.  ``keep`` lists the 64-line
    words of the document's bitmap that have a dropped line, as ``word, bits``
    with a set bit for each line that stays; in all other words every line
    stays.  A line goes when at least ``least_documents`` documents have its
    key and the key has ``least_length`` characters or more.  With
    ``keep_first``, its first occurrence, by document and place, stays.

    Null texts are one empty line.  Rows with equal id and text count as one
    document; null is an id like any other.  Other columns are ignored.
    """
    within = Window.partitionBy(*HASH, *DOCUMENT).orderBy("place")
    # Ranges are found from a sample, which then reads hashes and no texts.
    hashed = staged(hashed_lines(docs, key, text, least_length), "hashed-lines")
    lines = staged(
        hashed.repartitionByRange(*HASH, *DOCUMENT)
        .sortWithinPartitions(*HASH, *DOCUMENT, "place")
        .withColumn("opens", F.row_number().over(within) == 1), "ordered-lines")
    # Read from files, so that the join can split the rows of a very common line over tasks.
    repeated = staged(lines.where("opens").groupBy(*HASH).agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct(*DOCUMENT, "place")).alias("first"),
    ).where(F.col("documents") >= least_documents), "repeated-lines")
    dropped = lines.join(repeated, HASH)
    if keep_first:
        dropped = dropped.where(~F.struct(*DOCUMENT, "place").eqNullSafe(F.col("first")))
    words = dropped.groupBy(*DOCUMENT, F.expr("place div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("gone"))
    return words.groupBy(*DOCUMENT).agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"),
    ).withColumnRenamed("id", key)


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply :func:`keep_bitmaps` to the documents: ``key, n_lines, n_dropped, kept_text``.

    One row for each row of ``docs``; ``n_lines`` counts lines before dropping.
    """
    spread = bitmaps.select(F.col(key).alias("_id"), F.col("text_hash").alias("_hash"), "n_dropped", "keep")
    rows = docs.select(F.col(key), text_of(text).alias("text"))
    joined = rows.join(spread, F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # The one-element array gives the split text a name, so that it is split once and not for every line.
    kept = F.expr(r"""
        transform(array(split(text, '\n')), lines -> array_join(transform(
            array_except(
                sequence(0, size(lines) - 1),
                flatten(transform(keep, w -> filter(
                    transform(sequence(0, 63), b -> if(getbit(w.bits, b) = 0, w.word * 64 + b, -1)), p -> p >= 0)))),
            p -> lines[p]), '\n'))[0]""")
    return joined.select(
        key, F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))
