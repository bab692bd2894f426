"""Mixing sources to target weights by hash thresholds, without sorting documents.

A source that should give more words than it has repeats all its documents as often as fits, and the rest comes
from documents whose hash lies below a threshold. The threshold is found by histograms: words are summed by
source and hash bucket, the bucket in which the budget runs out is split again by the next hash bits, and so on
until it holds hardly more than one document. Selected sets are nested: a larger budget only adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unirec.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 10, 4


def words_in(text: str) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def place() -> Column:
    """A document's fixed place among ``2 ** (BITS * LEVELS)``, from its id and text."""
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << BITS * LEVELS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Per source its size and target in words: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn and share all words. A target stops at
    ``most_copies`` times the source's size and the others share the excess by weight: with ``level`` words a
    unit of weight for all open sources, the level is where the targets add up to all words.
    """
    by_name, by_room = W.orderBy(F.col("source").asc_nulls_last()), W.orderBy("room", "source")
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", most_copies * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("open_words", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("open_words") / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def source_thresholds(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Per source (source, source_size, target, whole, below): how often all its documents are taken, and the
    place below which a document is taken once more. ``sizes`` holds source, size and place of every document.

    The last document is added if that comes closer to the target. Rows alike in id and text move together.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        source_targets(sizes, weights, most_copies)
        .withColumn("whole", whole.cast("int"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long"))
        .withColumn("found", F.lit(0).cast("long"))
    )
    for level in range(LEVELS):
        state = stored(state, "shares")
        outer, inner = BITS * (LEVELS - level), BITS * (LEVELS - level - 1)
        known = state.select(F.col("source").alias("_source"), F.col("below").alias("_below"), F.col("left").alias("_left"))
        same = F.col("source").eqNullSafe(F.col("_source"))
        if level:
            same &= F.shiftright("place", outer) == F.shiftright("_below", outer)
        buckets = (
            sizes.join(known, same)
            .groupBy("source", "_left", F.shiftright("place", inner).alias("bucket")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(W.partitionBy("source").orderBy("bucket")))
            .where((F.col("upto") > F.col("_left")) & (F.col("upto") - F.col("words") <= F.col("_left")) & (F.col("words") > 0))
            .select(
                F.col("source").alias("_source"), F.shiftleft("bucket", inner).alias("_below"),
                (F.col("_left") - F.col("upto") + F.col("words")).alias("_left"), F.col("words").alias("_found"),
            )
        )
        state = state.join(buckets, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce("_left", "left").alias("left"),
            F.coalesce("_below", "below").alias("below"),
            F.coalesce("_found", "found").alias("found"),
        )
    closer = (F.col("found") > 0) & (2 * F.col("left") >= F.col("found"))
    return stored(state.withColumn("below", F.col("below") + closer.cast("int")).drop("left", "found"), "shares")


def copies() -> Column:
    return F.col("whole") + (F.col("place") < F.col("below")).cast("int")


def mix_report(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and taken, in words.

    ``docs`` needs doc_id, text and source. Documents without words take part with size 0. The result depends
    on the rows alone, not on their order or partitions.
    """
    sizes = stored(docs.select("doc_id", "source", words_in("text").alias("size"), place().alias("place")), "sizes")
    shares = source_thresholds(sizes, weights, most_copies).withColumnRenamed("source", "_source")
    return (
        sizes.join(shares, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies())
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as the mix takes it."""
    sizes = stored(docs.select("source", words_in("text").alias("size"), place().alias("place")), "sizes")
    shares = source_thresholds(sizes, weights, most_copies).select(F.col("source").alias("_source"), "whole", "below")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_key"), place().alias("place"))
    taken = rows.join(shares, F.col("_key").eqNullSafe(F.col("_source"))).withColumn("copies", copies())
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
