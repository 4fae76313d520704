"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal size.  Slot i belongs to the source in
whose stretch of the cumulative weights the point ``frac(i * golden ratio)``
falls, so every stretch of the mix, not only the whole, holds the sources in
nearly the target shares.  The documents of a source are shuffled and cut into
blocks of equally many words; its slots take these blocks in turn, starting
again when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.common import WORD_PATTERN, materialise
from trialcart.operators.joins import join_small_side
from trialcart.operators.ordering import bucketed_running_sum

GOLDEN = 0.6180339887498949
SLOTS = 1 << 17
SHUFFLE_SEED = 7
SHUFFLE_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``(source_key, source_size, target)`` for ``sizes(source_key, source, source_size)``, a row a source.

    Sources in code-point order, null last, have the ``weights`` in turn and
    share all words by them.  No target exceeds ``most_repeats`` times its source;
    what is cut off goes to the others by weight.  Sources are few next to
    documents: one sorted pass over them finds the level at which the shares
    add up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rated = (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
             .withColumn("most", (F.col("source_size") * most_repeats).cast("double")))
    full = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # Up to the first source that does not reach its most at this level, all are full.
    tried = rated.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "source_key", "level"))) \
        .over(Window.partitionBy())["level"]
    return tried.select("source_key", "source_size", F.least("most", F.col("weight") * common).alias("target"))


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(slot, source_key, block, blocks, pass_no)``: what each slot of the mix takes.

    A source has ``blocks`` blocks, each close to the mix divided by ``slots``, and
    as many slots as its target needs.  The golden-ratio points of all slots are
    ranked; a source owns a run of these ranks as long as its slots are many, so
    even the smallest source gets all of them.  There are about ``slots`` slots, or a few
    for each source if those are more.  Without any words there are none.
    """
    everything = Window.partitionBy()
    block_words = F.greatest(F.sum("source_size").over(everything) / slots, F.lit(1.0))
    cut = (targets.filter("source_size > 0 AND words > 0")
           .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
           .withColumn("due", F.expr("words div source_size * blocks"
                                     " + (words % source_size * blocks + source_size - 1) div source_size"))
           .withColumn("upto", F.sum("due").over(Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0))))
    owned = cut.select("source_key", "blocks", F.explode(F.expr("sequence(upto - due, upto - 1)")).alias("place"))
    points = (cut.agg(F.sum("due").alias("n")).filter("n > 0")
              .select(F.explode(F.expr("sequence(0L, n - 1)")).alias("slot"))
              .select("slot", (F.row_number().over(Window.orderBy(F.expr(f"pmod((slot + 0.5D) * {GOLDEN}D, 1D)"), "slot")) - 1)
                      .cast("long").alias("place")))
    turn = (F.row_number().over(Window.partitionBy("source_key").orderBy("slot")) - 1).cast("long")
    return (points.join(owned, "place").withColumn("turn", turn)
            .select("slot", "source_key", F.expr("turn % blocks").alias("block"), "blocks", F.expr("turn div blocks").alias("pass_no")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` in words and ``shuffle_key``, a hash of id and text that puts them in random order."""
    return (docs.withColumn("size", word_count(F.col("text")))
            .withColumn("shuffle_key", F.xxhash64("doc_id", "text", F.lit(SHUFFLE_SEED))))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``slots``.

    ``taken`` counts the words of a document that the mix takes, repeats
    included; it never exceeds ``most_repeats`` times its ``size``.  The words taken of
    a source are its target, rounded.  Documents are shuffled by a hash of ``doc_id``
    and text, so reruns agree whatever the order of the rows; repeated rows are
    documents of their own, and so are rows that share an id or have none.  Empty and
    null texts have size 0 and are never taken; an empty table gives an empty mix.
    ``slots`` has the place in the mix for each time a document is taken: the slot
    that takes the block in which the document begins.
    Columns of ``docs`` with these names are replaced.
    """
    sized = measured(docs.drop("size", "source_size", "target", "taken", "slots", "shuffle_key"))
    return mix_sized(sized, weights, most_repeats, slots)


def mix_sized(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, slots: int = SLOTS) -> DataFrame:
    """``mix`` for documents that ``measured`` has seen; it reads ``sized`` three times and needs no texts."""
    sized = sized.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    small = materialise(sized.groupBy("source")
                        .agg(F.sum("size").alias("source_size"))
                        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sources")
    targets = materialise(source_targets(small, weights, most_repeats)
                          .withColumn("words", F.round("target").cast("long")), "targets")
    takers = materialise(schedule(targets, slots).groupBy("source_key", "block").agg(
        F.max("blocks").alias("blocks"), F.array_sort(F.collect_list("slot")).alias("slots")), "takers")
    drawn = materialise(targets.join(takers.groupBy("source_key").agg(F.max("blocks").alias("_blocks")), "source_key", "left").select(
        F.col("source_key").alias("_source"), "source_size", "target", "words", F.coalesce("_blocks", F.lit(1)).alias("_blocks")), "drawn")
    placed = bucketed_running_sum(sized, ["_source"], [F.col("shuffle_key"), F.col("doc_id"), F.col("size")],
                                  F.shiftrightunsigned("shuffle_key", 64 - SHUFFLE_BUCKETS.bit_length() + 1), F.col("size"), "_end")
    # All words some number of times, then the first ones of the shuffled source once more.
    part = F.expr("greatest(0, least(size, words % greatest(source_size, 1) - (_end - size)))")
    taken = (F.expr("words div greatest(source_size, 1)") * F.col("size") + part).cast("long")
    places = takers.select(F.col("source_key").alias("_source"), F.col("block").alias("_block"), F.col("slots").alias("_slots"))
    # Both tables have a few rows for each source and slot, so texts usually need not be shuffled for them.
    blocked = join_small_side(placed, drawn, "_source").withColumn("taken", taken).withColumn(
        "_block", F.expr("(_end - size) * _blocks div greatest(source_size, 1)"))
    return (join_small_side(blocked, places, ["_source", "_block"], "left")
            .withColumn("slots", F.when(F.col("taken") > 0, F.col("_slots")).otherwise(F.array().cast("array<bigint>")))
            .drop("_source", "shuffle_key", "_end", "_blocks", "words", "_block", "_slots"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The documents of the mix: each text once for every time it is taken, with its ``slot``.

    Sorted by ``slot``, every stretch holds the sources in nearly the target shares.
    Texts stay whole: a document that the mix takes only in part, one at most for
    each source, is taken once more if at least half of it is due.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mix(docs, weights, most_repeats).filter("taken > 0")
            .select(*(c for c in docs.columns if c != "slot"), F.explode(F.slice("slots", F.lit(1), times)).alias("slot")))
