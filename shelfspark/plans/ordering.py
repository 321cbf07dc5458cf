"""Order-dependent computations that stay spread out over hot keys.

A plain window partitioned by url puts every row of a url into one task; a
best-selling page can hold a large share of all captures. These helpers cut
each key's ordered rows into buckets of consecutive rows (by time or by id),
work inside the buckets in parallel, and carry each bucket's summary to the
next bucket through a small per-key table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import materialize


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """Rows written in ranges of `order` that hold about as many rows each: adds `_part`, which rises along `order`.

    Spark cuts the ranges at sampled quantiles, so gaps and dense places in the
    values do not matter. Rows that are equal in all of `order` share a range.
    """
    return materialize(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")


def with_sum_before(rows: DataFrame, group: str, order: list[str], amount: Column, before: str, total: str) -> DataFrame:
    """Add the sum of `amount` over the rows of the same group that come before in order, and over the whole group.

    A group with a large part of all rows is added up range by range, from the
    sums of the ranges before. A null group is a group of its own.
    """
    ranged = in_ranges(rows.withColumn("_amount", amount), group, *order)
    sums = ranged.groupBy(F.col(group).alias("_of"), F.col("_part").alias("_in")).agg(F.sum("_amount").alias("_sum"))
    whole = Window.partitionBy("_of")
    starts = sums.select("_of", "_in", (F.sum("_sum").over(whole.orderBy("_in")) - F.col("_sum")).alias("_start"), F.sum("_sum").over(whole).alias(total))
    upto = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = F.sum("_amount").over(upto) - F.col("_amount")
    same = F.col(group).eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in"))
    added = ranged.withColumn("_inside", inside).join(starts, same).withColumn(before, F.col("_start") + F.col("_inside"))
    return added.drop("_of", "_in", "_part", "_start", "_inside", "_amount")


def with_positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `position`, a row's number from 0 among those of its group in order, and `group_size`."""
    return with_sum_before(rows, group, order, F.lit(1).cast("bigint"), "position", "group_size")


def value_changes(df: DataFrame, key: str, order: list[str], value: str, bucket: Column) -> DataFrame:
    """Rows whose value differs from the previous row of the same key.

    `bucket` must not decrease along `order` within a key. Returns df's
    columns plus `previous_<value>` (null for a key's first row); a key's
    first row is always kept.
    """
    prev_col = f"previous_{value}"
    b = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(key, "_b").orderBy(*order)
    b = b.withColumn("_lag", F.lag(value).over(w_in)).withColumn("_rn", F.row_number().over(w_in))
    last = b.groupBy(key, "_b").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_b")
    carried = last.withColumn("_carry", F.lag("_last").over(w_b)).select(key, "_b", "_carry")
    joined = b.join(carried, [key, "_b"])
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    out = joined.withColumn(prev_col, prev)
    kept = out.filter(F.col(prev_col).isNull() | (F.col(prev_col) != F.col(value)))
    return kept.drop("_b", "_lag", "_rn", "_carry")


def prior_running_max(df: DataFrame, order: str, value: str) -> DataFrame:
    """Add `prior_max`: greatest `value` among rows before this one in `order`.

    Rows are cut into ranges with about as many each. A window inside each
    range gives the running maximum there, and a prefix maximum over the
    maxima of the ranges (one row for each) carries it across ranges. No
    single task sees all rows, whatever gaps `order` has.
    """
    ranged = in_ranges(df, order)
    w_in = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_part").agg(F.max(value).alias("_greatest"))
    w_b = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("_part", F.max("_greatest").over(w_b).alias("_carry"))
    out = ranged.withColumn("_in", F.max(value).over(w_in)).join(carried, "_part")
    return out.withColumn("prior_max", F.greatest("_in", "_carry")).drop("_part", "_in", "_carry")
