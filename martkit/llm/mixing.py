"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that runs linearly from the start of training to its
end.  The integral of the weights sets each source's token target; the running
sum of its documents, in a fixed random order, against the inverse of its
cumulative demand sets each document's position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import keyed_rows, settled

#: Hash ranges per source, so that no task sums a large source alone.
SLICES = 1024


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Token target of each source, one row per source.

    ``sizes`` has ``source`` and ``source_size``; ``schedule`` has ``source``,
    ``first_weight`` and ``last_weight`` (at the start and the end of training).
    Targets share ``share`` times all tokens by integrated weight.  No target
    exceeds ``max_repeats`` times its source's size; what is above goes to the other
    sources by weight.  Both tables have one row per source, few enough for one task.
    """
    integral = (F.col("first_weight") + F.col("last_weight")) / 2
    table = sizes.join(schedule, sizes.source.eqNullSafe(schedule.source)).select(
        sizes.source, "source_size", "first_weight", "last_weight", integral.alias("weight"),
        (F.lit(max_repeats) * F.col("source_size")).cast("double").alias("most"))
    # Sources reach their limits in the order of limit per weight; a level is the
    # tokens per weight once a source and all before it are at their limits.
    order = Window.orderBy((F.col("most") / F.nullif(F.col("weight"), F.lit(0.0))).asc_nulls_last(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = table.withColumn("wanted", share * F.sum("source_size").over(everything)).withColumn(
        "level", (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.nullif(F.sum("weight").over(onward), F.lit(0.0)))
    free = levels.withColumn("free", F.col("level") * F.col("weight") <= F.col("most"))
    common = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return free.select("source", "source_size", "first_weight", "last_weight", F.when(F.col("weight") == 0, F.lit(0.0))
                       .otherwise(F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))).alias("target"))


def time_of(share: Column, first: Column, last: Column) -> Column:
    """Training time in [0, 1] at which a source has used ``share`` of its target.

    Inverts the integral of a weight that runs linearly from ``first`` to ``last``.
    """
    used = share * (first + last) / 2
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * used, F.lit(0.0)))
    return F.coalesce(F.least(F.lit(1.0), 2 * used / F.nullif(first + root, F.lit(0.0))), F.lit(0.0))


def plan_mix(docs: DataFrame, size: Column, schedule: DataFrame, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Each row of ``docs`` with its share of the mix.

    Returns the struct ``row`` (the columns of ``docs``), ``size``, ``source_size``,
    ``target``, ``copies`` (how often the mix takes the document) and ``positions``
    (the training time of each copy, in [0, 1)).  ``docs`` needs ``doc_id`` and
    ``source``, where null is a source of its own.  Documents of a source follow one
    another in hash order, again from the first when all are used, and a copy counts
    while more than half of it lies before the target; so the taken tokens miss the
    target by half a document at most and reruns agree.  Empty documents take no tokens.
    """
    place = F.xxhash64("row.doc_id")
    rows = docs.select(F.struct("*").alias("row"), size.cast("long").alias("size")).select(
        "row", "size", F.col("row.source").alias("source"), place.alias("place"),
        F.shiftrightunsigned(place, 54).cast("int").alias("slice"))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, schedule, share, max_repeats)
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("plan_source"), F.col("s.slice").alias("plan_slice"), "slice_start",
        "source_size", "target", "first_weight", "last_weight")
    inside = Window.partitionBy("source", "slice").orderBy("place", "row.doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    begun = F.col("slice_start") + F.sum("size").over(inside) - F.col("size")
    middle = F.col("begun") + F.col("size") / 2
    copies = F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0)))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slice") == F.col("plan_slice"))) \
        .withColumn("begun", begun) \
        .withColumn("copies", F.least(F.lit(max_repeats), F.greatest(F.lit(0), F.coalesce(copies, F.lit(1)))).cast("int")) \
        .select("row", "size", "source_size", "target", "copies", F.transform(
            F.slice(F.array(*[F.lit(n) for n in range(max_repeats)]), F.lit(1), F.col("copies")),
            lambda n: time_of((n * F.col("source_size") + F.col("begun")) / F.nullif(F.col("target"), F.lit(0.0)),
                              F.col("first_weight"), F.col("last_weight"))).alias("positions"))


def mix(docs: DataFrame, size: Column, schedule: DataFrame, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The mixed corpus: every copy of every taken document, sorted by training position.

    Texts stay out of the planning and join the plan once it is made.
    """
    return settled(lambda: _taken(docs, size, schedule, share, max_repeats), "taken-documents").orderBy("position", "row_key").select("row.*")


def _taken(docs: DataFrame, size: Column, schedule: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Every copy of every taken document: ``row_key``, ``row`` and ``position``."""
    rows = keyed_rows(docs)
    sized = rows.select("row.*", F.col("row_key").alias("_row_key")).select("_row_key", "doc_id", "source", size.alias("words"))
    plan = plan_mix(sized, F.col("words"), schedule, share, max_repeats).select(
        F.col("row._row_key").alias("row_key"), F.explode("positions").alias("position"))
    return rows.join(plan, "row_key")


def cycled_schedule(docs: DataFrame, ramps: tuple[tuple[float, float], ...]) -> DataFrame:
    """A schedule that deals ``ramps`` (first and last weight) to the sources in order, repeating.

    Sources are ordered by code point, null last.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(ramps)))
    weights = F.array(*[F.struct(F.lit(float(a)).alias("first_weight"), F.lit(float(b)).alias("last_weight"))
                        for a, b in ramps])
    return docs.select("source").distinct().select("source", F.get(weights, turn).alias("w")).select("source", "w.*")
