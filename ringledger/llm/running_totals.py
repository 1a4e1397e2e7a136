"""Running totals over groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 12


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreak_col: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each group.

    Rows are ordered by ``sort_hash``, then ``tiebreak_col``. ``sort_hash`` must be a 64-bit hash
    and ``group_col`` must not be null. The top bits of the hash split each group into 4,096
    equal-width ranges: one window accumulates the range totals, and another sums within each range.
    """
    bucketed = df.withColumn("_range", F.shiftright(sort_hash, 64 - _RANGE_BITS))
    range_totals = bucketed.groupBy(group_col, "_range").agg(
        F.sum(weight).alias("_total")
    )
    range_cumsum = F.sum("_total").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = range_totals.select(
        group_col, "_range", (range_cumsum - F.col("_total")).alias("_start")
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(
        sort_hash, tiebreak_col
    )
    row_cumsum = F.sum(weight).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(offsets, [group_col, "_range"])
    return joined.select(
        *df.columns, (F.col("_start") + row_cumsum - weight).alias(output_col)
    )
