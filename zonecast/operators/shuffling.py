"""Seeded shufflings of a column over the rows of a frame, for tests against chance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.operators.reuse import persist_for_reuse


def with_row_numbers(rows: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """Numbers rows from 0 in the given order, by sorted ranges, so that no task holds all of them."""
    ranges = persist_for_reuse(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    base = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(base), "_range").withColumn(name, F.col("_base") + within - 1).drop("_range", "_base")


def _drawn(numbered: DataFrame, kept: list[str], column: str, times: int, seed: int) -> DataFrame:
    """Rows of ``numbered`` with the columns ``kept``, once for every ``draw``, and the ``column`` that the draw gives them."""
    n = numbered.count()
    random = np.random.default_rng(seed)
    steps = []
    while len(steps) < times and n:
        a, b = (int(x) for x in random.integers(max(1, n // 7), n + 1, 2))
        if math.gcd(a, n) == 1 or n < 3:
            steps.append((a if math.gcd(a, n) == 1 else 1, b))
    moves = F.array(*[F.struct(F.lit(i).alias("draw"), F.lit(a).cast("long").alias("_a"), F.lit(b).cast("long").alias("_b")) for i, (a, b) in enumerate([(1, 0), *steps])])
    wide = "long" if n < 3_000_000_000 else "decimal(19,0)"  # a product must fit
    target = (F.col("number").cast(wide) * F.col("_a") + F.col("_b")) % F.lit(max(n, 1))
    wanted = numbered.select(*kept, F.inline(moves)).withColumn("_from", target.cast("long")).drop("_a", "_b")
    return wanted.join(numbered.select(F.col("number").alias("_from"), column).hint("shuffle_hash"), "_from").drop("_from")


def redrawn(rows: DataFrame, column: str, key: list[str], times: int, seed: int = 0) -> DataFrame:
    """Every row with its ``number`` and ``draw`` 0, then with the ``column`` it has in each of ``times`` shufflings over all rows.

    Rows are put in an order by hash, which has nothing to do with time or
    place, and row i gets the value of row a*i + b modulo their number, with
    other a and b each time.  ``key`` identifies a row.
    """
    numbered = persist_for_reuse(with_row_numbers(rows, F.xxhash64(F.lit(seed), *key), *key))
    return _drawn(numbered, [c for c in numbered.columns if c != column], column, times, seed)


def shuffled(rows: DataFrame, column: str, key: list[str], times: int, seed: int = 0) -> DataFrame:
    """Adds ``draws``: the row's own ``column``, then its value in each of ``times`` shufflings over all rows, as ``redrawn`` gives them."""
    numbered = persist_for_reuse(with_row_numbers(rows, F.xxhash64(F.lit(seed), *key), *key))
    values = F.transform(F.array_sort(F.collect_list(F.struct("draw", column))), lambda d: d[column])
    draws = _drawn(numbered, ["number"], column, times, seed).groupBy("number").agg(values.alias("draws"))
    return numbered.join(draws, "number").drop("number")
