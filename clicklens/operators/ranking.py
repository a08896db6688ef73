"""Positions and scores over a whole table, computed by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize


def with_rows_before(df: DataFrame, order: list[Column], weight: str | None = None) -> DataFrame:
    """Add ``rows_before``: how many rows come before each one in ``order``, which must leave no ties.

    With ``weight`` a row stands for that many.  The rows are split by range and written
    out, so that the ranges stay as they are; each then starts where those before it end.
    Only one row per range passes a single task.
    """
    n = F.lit(1) if weight is None else F.col(weight)
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range")
        .agg(F.sum(n).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum(n).over(within), F.lit(0))
    return ranged.join(F.broadcast(starts), "_range").withColumn("rows_before", before).drop("_range", "_start")


def with_scores(df: DataFrame, scores: dict[str, str], steps: int = 5) -> DataFrame:
    """Add a score from 1 to ``steps`` for each value: ``scores`` names the score of each integer column.

    A score is ``1 + floor(steps * b / n)`` for ``n`` rows, of which ``b`` hold a smaller
    value, so equal values score alike.  The smallest value of each score is found from the
    counts per value; these few bounds are all that reaches Spark's driver.
    """
    df = materialize(df)
    total = df.count()
    if total == 0:
        return df.select("*", *(F.lit(1).alias(score) for score in scores.values()))
    values = [F.struct(F.lit(i).alias("measure"), F.col(c).alias("value")) for i, c in enumerate(scores)]
    counts = df.select(F.inline(F.array(*values))).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_rows_before(counts, [F.col("measure"), F.col("value")], "n")
    # every measure has one value for each row
    score = F.expr(f"1 + {steps} * (rows_before - measure * {total}L) div {total}L")
    bounds = ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("lowest")).collect()

    def scored(i: int, column: str) -> Column:
        reached = [F.when(F.col(column) >= b.lowest, F.lit(b.score)) for b in bounds if b.measure == i]
        return F.greatest(F.lit(1), *reached).cast("int")

    return df.select("*", *(scored(i, column).alias(name) for i, (column, name) in enumerate(scores.items())))
