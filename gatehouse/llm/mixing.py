"""Mixing sources to target weights that change over a training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

#: Weight of a source at the start, middle and end of training, given to the sources in turn.
#: Over the whole run they come to 3, 1 and 2; at any time three of them add up to 6.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
#: Words that the mix takes, as a share of all words.
BUDGET = 1.5
#: No source, and no document, is taken more often than this.
MOST_PASSES = 2
#: Each source is dealt into so many coarse cells, and each of them into so many fine ones.
COARSE, FINE = 256, 65_536
#: Up to so many sources, their plans (a few KB each) are broadcast.
BROADCAST_SOURCES = 2_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and ``place``: a fixed pseudo-random cell of each document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place().alias("place"))


def place() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(COARSE * FINE)).cast("int")


def areas(knots: tuple[float, ...]) -> list[float]:
    """Integral of a weight schedule, linear between equally spaced knots, up to each knot."""
    width, total = 1 / (len(knots) - 1), [0.0]
    for a, b in zip(knots, knots[1:], strict=False):
        total.append(total[-1] + (a + b) / 2 * width)
    return total


def targets(sources: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
            budget: float = BUDGET, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sources`` (source, source_size) with schedule, weight and target in words.

    Sources get the schedules in turn, ordered by code point with null last. The
    budget is shared by the integral of the weights. A source stops at ``most_passes``
    times its size and the others share what it leaves: taken in order of the budget
    at which they fill up, each source is full if the share left for it reaches its limit.
    The windows run over one row for each source.
    """
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    weights = F.array(*(F.lit(areas(s)[-1]) for s in schedules))
    limit = F.lit(float(most_passes)) * F.col("source_size")
    rows = (sources.withColumn("schedule", number.cast("int")).withColumn("weight", F.get(weights, F.col("schedule")))
            .withColumn("limit", limit))
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("turn", F.row_number().over(filling)).withColumn("left", F.lit(budget) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    rows = rows.withColumn("rate", F.col("left") / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("full", F.col("limit") <= F.col("rate") * F.col("weight"))
    # The first source that is not full has the rate for all of them, also if others would fill up together with it.
    open_rate = F.min_by("rate", F.when(~F.col("full"), F.col("turn"))).over(every)
    return rows.select("source", "source_size", "schedule", "weight",
                       F.when(F.col("full"), F.col("limit")).otherwise(open_rate * F.col("weight")).alias("target"))


def source_plans(sized: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
                 budget: float = BUDGET, most_passes: int = MOST_PASSES) -> DataFrame:
    """How to take each source: one row with its target, whole passes and the end of the last, partial pass.

    ``sized`` comes from ``measured``. Each source is read in order of place. ``cells``
    holds, for each coarse cell, the words before and in it, so a document's share of
    the source's demand follows from its place alone. The last pass ends between the two
    fine cells that bring the words taken nearest to the target. Only sums for each
    cell are shuffled, never a source's documents.
    """
    coarse = F.floor(F.col("place") / FINE).cast("int")
    cells = stored(sized.groupBy("source", coarse.alias("cell")).agg(F.sum("size").alias("words")), "mix-cells")
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    plans = targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, budget, most_passes)
    by_source = cells.groupBy(F.col("source").alias("s")).agg(
        F.map_from_entries(F.collect_list(F.struct("cell", F.struct("before", "words")))).alias("cells"))
    plans = (plans.join(by_source, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    plans = stored(plans, "mix-plans")
    ends = (cells.join(plans.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where("before <= rest and rest < before + words").select("s", "rest", "cell", "before"))
    inside = (sized.join(F.broadcast(ends) if few(plans) else ends,
                         F.col("source").eqNullSafe(F.col("s")) & (coarse == F.col("cell")))
              .groupBy("s", "rest", "cell", "before", F.pmod("place", F.lit(FINE)).alias("fine")).agg(F.sum("size").alias("words")))
    running = Window.partitionBy("s").orderBy("fine")
    reached = F.col("before") + F.sum("words").over(running)
    ends = (inside.withColumn("miss", F.abs(reached - F.col("rest")))
            .groupBy("s", "cell").agg(F.min(F.struct("miss", F.col("fine").alias("last"))).alias("best"),
                                      F.first(F.col("rest") - F.col("before")).alias("none")))
    end = F.col("cell") * FINE + F.when(F.col("none") <= F.col("best.miss"), 0).otherwise(F.col("best.last") + 1)
    return (plans.join(ends.select("s", end.alias("end")), F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "schedule", "target", "cells", "passes", F.coalesce("end", F.lit(0)).alias("end")))


def few(plans: DataFrame) -> bool:
    return plans.count() <= BROADCAST_SOURCES


def moment(share: Column, schedules: tuple[tuple[float, ...], ...]) -> Column:
    """When, from 0 to 1, a source's demand has reached ``share`` of its target.

    The inverse of the integrated schedule: inside a stretch with weights a to b, the
    demand grows as a quadratic in time.
    """
    result = F.lit(None).cast("double")
    for number, knots in enumerate(schedules):
        total, width = areas(knots), 1 / (len(knots) - 1)
        wanted = share * total[-1]
        when = F.lit(1.0)
        for k in reversed(range(len(knots) - 1)):
            a, b, rest = knots[k], knots[k + 1], F.greatest(wanted - total[k], F.lit(0.0))
            inside = k * width + 2 * rest / (a + F.sqrt(F.greatest(a * a + 2 * (b - a) * rest / width, F.lit(0.0))) + 1e-300)
            when = F.when(wanted <= total[k + 1], F.least(inside, F.lit((k + 1) * width))).otherwise(when)
        result = F.when(F.col("schedule") == number, when).otherwise(result)
    return result


def mixed(rows: DataFrame, plans: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """``rows`` (with source and place) and their source's plan, with ``positions``: when each copy is trained on.

    Documents that the mix leaves out have no positions. Which documents these are
    depends on doc_id and text alone, so reruns agree; rows that repeat both share one fate.
    """
    plans = plans.withColumnRenamed("source", "source_")
    joined = rows.join(F.broadcast(plans) if few(plans) else plans, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
    cell = F.col("cells")[F.floor(F.col("place") / FINE).cast("int")]
    before = cell["before"] + cell["words"] * (F.pmod("place", F.lit(FINE)) / FINE)
    copies = F.col("passes") + (F.col("place") < F.col("end")).cast("int")
    numbers = F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<bigint>"))

    def share(copy: Column) -> Column:
        return F.least((copy * F.col("source_size") + before) / F.greatest("target", F.lit(1e-9)), F.lit(1.0))

    return joined.withColumn("positions", F.transform(numbers, lambda k: moment(share(k), schedules))).drop("cells", "passes", "end", "place", "schedule")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """One row per document with size, source_size, target, taken words and positions, in training order.

    ``docs`` needs doc_id, source and text. A null text has size 0; a null source is a
    source of its own. Documents that are not taken come last.
    """
    sized = stored(measured(docs), "mix-sizes")
    rows = mixed(sized, source_plans(sized))
    return (rows.select("doc_id", "source", "size", "source_size", "target",
                        (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents of the mix in the order of training, all columns of ``docs``, repeats as rows of their own."""
    plans = source_plans(stored(measured(docs), "mix-sizes"))
    clash = {c: f"kept_{i}_" for i, c in enumerate(docs.columns) if c != "source"}
    rows = docs.select(*(F.col(f"`{c}`").alias(clash.get(c, c)) for c in docs.columns), place().alias("place"))
    rows = mixed(rows, plans).withColumn("position", F.explode("positions"))
    return rows.orderBy("position").select(*(F.col(clash.get(c, c)).alias(c) for c in docs.columns))
