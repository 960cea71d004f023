"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is numbered in parts of about this many rows, each sorted in one task.
ROWS_PER_PART = 200_000


def number_within(df: DataFrame, by: str, order: list[str], column: str, rows: int) -> DataFrame:
    """Add ``column``: numbers 0, 1, 2, ... within each value of ``by``, which is never null.

    Groups are cut into parts by a hash of ``order``, so that one holding most
    of the rows spreads over many tasks.  Rows count up by ``order`` within a
    part, and parts follow each other.  ``df`` is read twice: give a stored
    table.  ``rows`` is its number of rows.
    """
    cut = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(1 + rows // ROWS_PER_PART)))
    earlier = Window.partitionBy(by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(by, "__part").agg(F.count("*").alias("__n"))
              .select(by, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    place = F.row_number().over(Window.partitionBy(by, "__part").orderBy(*order)) - 1
    return (cut.withColumn("__place", place).join(before, [by, "__part"])
            .withColumn(column, F.col("__before") + F.col("__place"))
            .drop("__part", "__place", "__before"))
