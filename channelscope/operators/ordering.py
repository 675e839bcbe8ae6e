"""Order statistics within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group)`` sends a whole group to one task; if one
channel owns a third of all videos, that task sorts a third of the data.  Here
the rows are dealt by ranges of (group, order) instead, so a large group spans
many ranges.  Each range is worked on by itself, and what the group's earlier
ranges hold is added from a small table with one row per group and range.

Values that many rows share are counted first, so ranges never have to split them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.session import cut_lineage


def in_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with ``_range``, a number that grows along ``keys``; stored, so all readers see the same ranges."""
    return cut_lineage(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")


def sum_before_within(df: DataFrame, group: Sequence[str], order: Sequence[str], weight: str,
                      out: str = "sum_before") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the group's rows that come before each row.

    ``order`` must be a total order within a group.
    """
    ranged = in_ranges(df, [*group, *order])
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group, "_range").agg(F.sum(weight).alias("_total"))
    earlier = totals.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_of"), F.coalesce(
        F.sum("_total").over(so_far.partitionBy(*group).orderBy("_range")), F.lit(0)).alias("_earlier"))
    local = F.coalesce(F.sum(weight).over(so_far.partitionBy(*group, "_range").orderBy(*order)), F.lit(0))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return (ranged.withColumn("_local", local).join(earlier, [F.col("_range") == F.col("_of"), *same])
            .withColumn(out, (F.col("_earlier") + F.col("_local")).cast("long")).select(*df.columns, out))


def count_lower_within(df: DataFrame, group: Sequence[str], value: str, out: str = "n_lower") -> DataFrame:
    """Add ``out``: the number of rows of the same group with a strictly lower ``value``.

    Also adds ``n_group``, the number of non-NULL values in the group.  Rows with
    a NULL value get NULL in both and are not counted.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    lower = sum_before_within(counts, group, [value], "_rows", out)
    sizes = counts.groupBy(*group).agg(F.sum("_rows").alias("n_group"))
    return df.join(lower.drop("_rows").join(sizes, list(group)), [*group, value], "left").select(*df.columns, "n_group", out)


def previous_within(df: DataFrame, group: Sequence[str], key: str, out: str = "previous") -> DataFrame:
    """Add ``out``: the group's greatest ``key`` below the row's own, NULL for its first; keys are distinct in a group."""
    ranged = in_ranges(df.where(F.col(key).isNotNull()), [*group, key])
    ends = ranged.groupBy(*group, "_range").agg(F.max(key).alias("_last"))
    carried = ends.select(*group, "_range", F.lag("_last").over(
        Window.partitionBy(*group).orderBy("_range")).alias("_carry"))
    inside = F.lag(key).over(Window.partitionBy(*group, "_range").orderBy(key))
    return (ranged.withColumn("_prev", inside).join(carried, [*group, "_range"])
            .withColumn(out, F.coalesce("_prev", "_carry")).select(*df.columns, out))
