"""A training order that mixes sources by weights that change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Running totals are taken in two steps, within slices of a source and over the
# slices' sums, so that a source of any size is spread over many tasks.
SLICES = 4096


def source_targets(sizes: DataFrame, schedule: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """How many words each source gives to the mix, and when.

    ``sizes`` has a row per document with ``source`` and ``size``; ``schedule``
    has rows ``source``, ``time`` (0 to 1) and ``weight``, between which weights
    change linearly.  A source's share follows the integral of its weight.  All
    targets add up to the size of all documents.  A target stops at
    ``most_repeats`` times its source's size, and what is above is shared out
    again by weight.

    Returns ``source``, ``source_size``, ``target`` and ``spans``, the source's
    schedule as spans of time with the part of its words due before each.
    """
    by_time = Window.partitionBy("source").orderBy("time", "weight")
    knots = schedule.select("source", F.col("time").cast("double").alias("time"), F.col("weight").cast("double").alias("weight"))
    spans = (
        knots.withColumn("until", F.lead("time").over(by_time))
        .withColumn("last_weight", F.lead("weight").over(by_time))
        .where("until > time")
        .withColumn("area", (F.col("until") - F.col("time")) * (F.col("weight") + F.col("last_weight")) / 2)
        .withColumn("before", F.sum("area").over(by_time) - F.col("area"))
        .groupBy("source")
        .agg(F.sum("area").alias("weight"), F.sort_array(F.collect_list(F.struct("before", "area", "time", "until", F.col("weight").alias("first"), F.col("last_weight").alias("last")))).alias("spans"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = sources.join(spans, sources["source"].eqNullSafe(spans["source"]), "left").select(
        sources["source"], "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), "spans"
    )
    # With t words per unit of weight, source s gives min(t * weight, limit).  In
    # the order of limit / weight, the sources before some place are at their
    # limit, and the others share the rest.  One row per source is small.
    limit = F.col("source_size") * most_repeats
    filled = Window.orderBy(F.col("filled_at"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    return (
        joined.withColumn("limit", limit)
        .withColumn("filled_at", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(float("inf")))
        .withColumn("all_words", F.sum("source_size").over(every))
        .withColumn("limits_before", F.sum("limit").over(filled) - F.col("limit"))
        .withColumn("weights_left", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("each", F.try_divide(F.col("all_words") - F.col("limits_before"), F.col("weights_left")))
        # The first source that its share does not fill sets the level for the rest.
        .withColumn("level", F.max(F.when(F.col("each") < F.col("filled_at"), F.col("each"))).over(every))
        .withColumn("target", F.when(F.col("weight") > 0, F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))).otherwise(0.0))
        .select("source", "source_size", "target", "spans")
    )


def _time_of(part: Column, spans: Column) -> Column:
    """When a source has given ``part`` (0 to 1) of its words, by inverting the integral of its weight."""

    def within(span: Column, due: Column) -> Column:
        # Solve first * x + slope * x * x / 2 = due for the time x since the span began.
        length = span["until"] - span["time"]
        slope = (span["last"] - span["first"]) / length
        root = F.sqrt(F.greatest(F.lit(0.0), span["first"] * span["first"] + 2 * slope * due))
        return span["time"] + F.least(length, F.when(due <= 0, 0.0).otherwise(2 * due / (span["first"] + root)))

    total = F.aggregate(spans, F.lit(0.0), lambda s, x: s + x["area"])
    begun = F.filter(spans, lambda x: (x["before"] <= part * total) & (x["area"] > 0))
    return F.transform(F.slice(begun, F.greatest(F.size(begun), F.lit(1)), 1), lambda x: within(x, part * total - x["before"]))[0]


def assign_positions(docs: DataFrame, schedule: DataFrame, most_repeats: float = 3.0, id_column: str = "doc_id", source_column: str = "source", size_column: str = "size") -> DataFrame:
    """Places every document in the training order, as often as its source's target asks.

    A source's documents are lined up in a fixed random order, again and again
    until its target is reached; a document whose middle lies before the target
    is taken.  Its middle's share of the source's words is due at the time at
    which the integral of the source's weight has grown to that share, which is
    its position (0 to 1).  See ``source_targets`` for ``schedule`` and targets.

    Returns a row per document: ``id``, ``source``, ``size``, ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``positions`` (ascending,
    empty if it is not taken).  Sources match null-safely.  A document of a source without
    weight is not taken and has a target of 0.  A null size counts as 0, and
    empty documents are never taken.  Repeated rows share their places in the
    line; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("turn", F.xxhash64("id")).withColumn("slice", F.pmod("turn", F.lit(SLICES)).cast("int"))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_slice = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("slices_before", F.sum("slice_size").over(by_slice) - F.col("slice_size")).drop("slice_size")
    targets = source_targets(rows, schedule, most_repeats)
    slices = slices.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"), "left").select(
        F.col("s.source").alias("source"), "slice", "slices_before", "source_size", "target", "spans"
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("up_to", F.sum("size").over(in_slice))
        .alias("d")
        .join(slices.alias("s"), F.expr("d.source <=> s.source and d.slice = s.slice"))
        .select("id", F.col("d.source").alias("source"), "size", "source_size", "target", "spans", (F.col("slices_before") + F.col("up_to") - F.col("size") / 2).alias("middle"))
    )
    times = F.sequence(F.lit(0), F.lit(int(most_repeats)))
    middles = F.filter(F.transform(times, lambda k: F.col("middle") + k * F.col("source_size")), lambda m: (m < F.col("target")) & (F.col("size") > 0))
    return (
        placed.withColumn("middles", F.coalesce(middles, F.array().cast("array<double>")))
        .withColumn("positions", F.transform("middles", lambda m: _time_of(m / F.col("target"), F.col("spans"))))
        .select("id", "source", "size", "source_size", "target", (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions")
    )


def in_training_order(assigned: DataFrame) -> DataFrame:
    """One row for each time a document is taken, with its ``position``, range-sorted by it."""
    copies = assigned.withColumn("position", F.explode("positions")).drop("positions")
    return copies.repartitionByRange("position").sortWithinPartitions("position", "id")
