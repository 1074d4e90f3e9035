"""Mix sources to target weights along a curriculum.

A source's weight may change over training.  Its share of the mix is its
weight's integral, and the point at which a document is due is found by
inverting the source's cumulative demand for words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import hash_range, total_before, words

#: Weight at the start and at the end of training, dealt to the sources in turn.
#: The means are 1, 2 and 3.
SCHEDULE = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, from rows of (source, size).

    The targets add up to all sizes.  None is above ``most`` times its source's
    size: sources are ordered by size per weight, and those that would be above
    it are filled to the brim, the rest share what is left by weight.  Sources
    are dealt the schedule in order of code points, null last.  A source whose
    weight is 0 throughout has the target 0.
    """
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("_turn", F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1))
    pick = F.pmod("_turn", F.lit(len(schedule))) + 1
    ends = [F.element_at(F.array(*(F.lit(float(s[k])) for s in schedule)), pick) for k in (0, 1)]
    d = ranked.withColumns({"_from": ends[0], "_to": ends[1]}).withColumn("weight", (F.col("_from") + F.col("_to")) / 2)
    everything = Window.partitionBy()
    upward = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), "_turn")
    d = d.withColumns({
        "_all": F.sum("source_size").over(everything),
        "_full_before": F.coalesce(F.sum("source_size").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_weight_left": F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing)),
    })
    # The level at which this source and all larger ones would stand if all smaller ones were full.
    level = F.try_divide(F.col("_all") - most * F.col("_full_before"), F.col("_weight_left"))
    d = d.withColumn("_open", F.when(level * F.col("weight") <= most * F.col("source_size"), level))
    # From the first source that stays below its brim on, all stand at that level.
    shared = F.first("_open", ignorenulls=True).over(upward.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(F.col("weight") == 0, 0.0).otherwise(F.coalesce(shared * F.col("weight"), (most * F.col("source_size")).cast("double")))
    return d.select("source", "source_size", "_from", "_to", target.alias("target"))


def due(part: Column, start: Column, end: Column) -> Column:
    """The point in training (0 to 1) by which ``part`` of a source's demand has
    come, when its weight goes straight from ``start`` to ``end``."""
    # Only a part of 0 with a start of 0 divides by 0.
    return F.coalesce(F.try_divide(part * (start + end), start + F.sqrt(start * start + part * (end * end - start * start))), F.lit(0.0))


def plan_mix(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Add to each document what the mix takes of it.

    Each source is read in an order drawn from ``seed`` and ``doc_id``, over and
    over until its target is met.  ``uses`` has a (position, words) for each time
    the document comes up; only a source's last one may take fewer words than
    the document has.  Null texts have size 0 and no uses.  Repeated rows each
    count.  Also added: size, source_size, target, taken.
    """
    sized = docs.drop("size", "source_size", "target", "taken", "uses").withColumns({
        "size": F.size(words("text")).cast("long"), "_draw": F.xxhash64(F.lit(seed), "doc_id")})
    targets = source_targets(sized.select("source", "size"), schedule, most).withColumnRenamed("source", "_source")
    placed = total_before(sized, ["source"], hash_range("_draw"), ["_draw", "doc_id", "size"], "size", "_before")
    placed = placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))

    def use(k: Column) -> Column:
        begin = F.col("_before") + k * F.col("source_size")
        take = F.least(F.col("size"), F.round("target").cast("long") - begin)
        return F.struct(due(F.least(F.try_divide(begin, F.col("target")), F.lit(1.0)), F.col("_from"), F.col("_to")).alias("position"), take.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), use), lambda u: u["words"] > 0)
    return (placed.withColumn("uses", uses)
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"]))
            .drop("_draw", "_before", "_source", "_from", "_to"))


def mix(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The documents in training order, one row each time one is due.

    The result has the columns of ``docs`` and is range-sorted by position.
    Documents stay whole: one within which its source's target ends comes up
    when at least half of it lies before that end.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    due_rows = plan_mix(rows, schedule, most, seed).select("*", F.explode("uses").alias("_use")).where(2 * F.col("_use.words") >= F.col("size"))
    return (due_rows.withColumn("_position", F.col("_use.position"))
            .repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id")
            .select("_row.*"))
