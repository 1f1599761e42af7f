"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled by hash and laid end to end, and that
line is cut into blocks of equal numbers of words.  Golden-ratio points, mapped
through the sources' cumulative shares, say which source fills each slot of
the mix; a source's slots take its blocks in turn, starting over when all are
used.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"

# Golden-ratio points on a grid of 2^31: slot i lies at (i * GOLDEN) mod GRID.
GRID = 2**31
GOLDEN = 1327217885

HASH_CHUNKS_LOG2 = 12  # stretches of the shuffled order whose totals are summed apart
SLOTS_IN_CHUNK = 65_536


def running_before(rows: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str | Column],
                   value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over a group's earlier rows.

    Rows are ordered by ``chunk`` and then ``order``.  Only rows of one chunk
    meet in a task; whole chunks enter by their totals, so a group may hold
    any part of all rows.
    """
    keys = [*group, chunk]
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    starts = totals.select(*keys, F.coalesce(
        F.sum("_total").over(Window.partitionBy(*group).orderBy(chunk).rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    inside = rows.withColumn("_inside", F.coalesce(
        F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)), F.lit(0)))
    return inside.join(starts, keys).withColumn("before", F.col("_start") + F.col("_inside")).drop("_start", "_inside")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3,
                   block_words: int = 8192, least_blocks: int = 1024) -> DataFrame:
    """One row per source: its size, target and blocks, and its share of the slots.

    Sources by code point, null last, get the weights in turn and share the
    total size.  A target stops at ``most`` times its source's size and the
    excess is shared among the others by weight.  In the order of size by
    weight, the level that a source would reach if all before it had stopped
    first rises and then falls, so its maximum is the common level.  Blocks have
    ``block_words`` words, fewer in sources of under ``least_blocks`` such blocks.

    The windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    words = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / least_blocks)))
    listed = F.array(*[F.lit(w) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(listed, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("level", (F.sum("source_size").over(everywhere)
                              - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                    / F.sum("weight").over(after))
        .withColumn("target", F.least(F.col("source_size") * float(most),
                                      F.greatest(F.max("level").over(everywhere), F.lit(0.0)) * F.col("weight")))
        .withColumn("block_words", words.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")).cast("long"))
        .withColumn("wanted", F.col("target") / F.col("block_words"))
        .withColumn("high", F.sum("wanted").over(Window.orderBy("place")))
        .withColumn("slots", F.ceil(F.sum("wanted").over(everywhere)))
        .withColumn("low", F.col("high") - F.col("wanted"))
        .select("source", "place", "source_size", "target", "block_words", "blocks", "low", "high", "slots")
    )


def schedule(targets: DataFrame, most: int = 3) -> DataFrame:
    """The mix in order: ``slot, place, block, turn`` for every slot.

    ``turn`` counts how often the source's blocks have been used up before;
    slots beyond ``most`` turns stay empty.
    """
    spark = targets.sparkSession
    first = targets.agg(F.max("slots").alias("slots"), F.max("high").alias("high"), F.count(F.lit(1)).alias("n")).first()
    slots, width, n = int(first["slots"] or 0), float(first["high"] or 0) or 1.0, max(1, first["n"])
    # Sources lie on the line [0, width); equal cells of it turn the search into an equality join.
    cell = lambda c: F.least(F.floor(F.col(c) / width * n), F.lit(n - 1))
    ranges = targets.where("high > low").select(
        "place", "blocks", "low", "high", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    points = spark.range(slots).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / SLOTS_IN_CHUNK).alias("chunk"),
        (F.pmod(F.pmod("id", F.lit(GRID)) * GOLDEN, F.lit(GRID)) * (width / GRID)).alias("point"),
    ).withColumn("cell", cell("point"))
    filled = points.join(ranges, "cell").where("point >= low AND point < high").select("slot", "chunk", "place", "blocks")
    ranked = running_before(filled, ["place"], "chunk", ["slot"], F.lit(1))
    return ranked.select("slot", "place", F.expr("before % blocks").alias("block"), F.expr("before div blocks").alias("turn")
                         ).where(F.col("turn") < most)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, DataFrame]:
    """How much of every document the mix takes, and when.

    The first table has ``key, size, source_size, target, taken`` for every
    row: words in the document and in its source, the source's target, and
    the words taken, repeats included.  The second has ``key, slot, turn``:
    the slot in which each reading of a document begins.

    Null and empty texts have size 0 and are never taken.  Null is a source of
    its own.  Repeated rows are laid out each; other columns are ignored.  The
    same rows give the same mix.
    """
    sizes = staged(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    targets = staged(source_targets(sizes, weights, most), "source-targets")
    slots = staged(schedule(targets, most), "mix-schedule")

    order = F.xxhash64(F.col("id").cast("string"))
    placed = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "id", "size", "place", "source_size", "target", "block_words",
        order.alias("hash"), F.shiftright(order, 64 - HASH_CHUNKS_LOG2).alias("chunk"))
    lined = staged(running_before(placed, ["place"], "chunk", ["hash", "id", "size"], F.col("size")), "source-lines")

    parts = (
        lined.where("size > 0")
        .selectExpr("id", "place", "before", "before + size AS after", "block_words",
                    "explode(sequence(before div block_words, (before + size - 1) div block_words)) AS block")
        .selectExpr("id", "place", "before", "block", "before >= block * block_words AS begins",
                    "least(after, (block + 1) * block_words) - greatest(before, block * block_words) AS words")
    )
    uses = slots.groupBy("place", "block").agg(F.count(F.lit(1)).alias("uses"))
    taken = parts.join(uses, ["place", "block"]).groupBy("place", "before").agg(F.sum(F.expr("words * uses")).alias("taken"))
    result = lined.join(taken, ["place", "before"], "left").select(
        F.col("id").alias(key), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
    readings = parts.where("begins").join(slots, ["place", "block"]).select(F.col("id").alias(key), "slot", "turn")
    return result, readings
