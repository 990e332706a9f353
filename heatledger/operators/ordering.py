"""Positions and running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.session import Warehouse


def running(df: DataFrame, wh: Warehouse, order: list[Column], group: list[str] = [], position: str = "position",
            sums: dict[str, str] = {}) -> DataFrame:
    """Number the rows of each group from 1 in the given order, and add running sums.

    ``sums`` maps new columns to the decimal columns they add up; without ``group``, all rows
    are one group.  The rows are dealt into ranges of that order and written once.  Each range
    counts on from the totals of those before it, so a group may span any number of tasks.
    ``order`` must tell all rows of a group apart.
    """
    placed = wh.write(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), f"steps/{position}")
    totals = placed.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    # One row for each range and group in it.
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", *group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
                                               for c in ("_rows", *(f"_{n}" for n in sums))])
    here = Window.partitionBy("_range", *group).orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = placed.select("*", F.row_number().over(here).alias("_row"), *[F.sum(c).over(so_far).alias(n) for n, c in sums.items()])
    return (numbered.join(before, ["_range", *group])
            .withColumns({position: F.col("_rows") + F.col("_row"), **{n: F.col(n) + F.col(f"_{n}") for n in sums}})
            .drop("_range", "_row", "_rows", *[f"_{n}" for n in sums]))
