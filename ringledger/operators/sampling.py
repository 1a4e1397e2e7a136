"""Fixed-size random sampling that is independent of input ordering and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.storage.workspace import materialize_lookup


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int, buckets: int = 4096
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, adding ``sample_no`` and ``population``.

    Every row is equally likely, including each duplicate. Rows are first counted per hash bucket,
    and the counts determine which bucket each draw comes from. Only the selected buckets are then
    shuffled to sample their rows.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    bucket_cols = [*group_cols, "bucket"]
    bucketed = df.withColumn("bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))

    population = F.sum("count").over(Window.partitionBy(*group_cols))
    bucket_counts = (
        bucketed.groupBy(*bucket_cols).count().withColumn("population", population)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("draw")
    )
    bucket_draws = materialize_lookup(
        _sample_without_replacement(
            bucket_counts, group_cols, bucket_cols, size, seed
        ).select(
            *bucket_cols,
            F.col("draw").alias("sample_no"),
            "population",
            rank_in_bucket.alias("turn")
        )
    )

    candidates = (
        bucketed.join(bucket_draws, bucket_cols, "left_semi")
        .groupBy(*bucketed.columns)
        .count()
    )
    sampled = _sample_without_replacement(
        candidates, bucket_cols, bucketed.columns, size, seed
    ).withColumnRenamed("draw", "turn")
    return sampled.join(bucket_draws, [*bucket_cols, "turn"]).select(
        *df.columns, "sample_no", "population"
    )


def _sample_without_replacement(
    key_counts: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Return up to ``size`` numbered draws per group, where each key has ``count`` copies.

    Each copy gets an exponentially distributed arrival time derived from a hash, and the earliest
    arrivals are sampled. For n copies, the k-th interarrival time has rate n - k + 1, so times are
    only needed for the first copies of the earliest keys.
    """

    def interarrival_time(copy_number: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols, copy_number), 11)
            + 1
        ) / 2.0**53
        return -F.log(uniform) / (F.col("count") - copy_number + 1)

    def keep_earliest_arrivals(df: DataFrame, arrival_time: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("arrival", *key_cols)
        )
        ranked = df.withColumn("arrival", arrival_time).withColumn("draw", rank)
        return ranked.filter(F.col("draw") <= size)

    earliest_keys = keep_earliest_arrivals(
        key_counts, interarrival_time(F.lit(1).cast("bigint"))
    )
    copy_numbers = F.sequence(F.lit(1), F.least("count", F.lit(size)))
    copies = earliest_keys.withColumn("copy", F.explode(copy_numbers))
    cumulative_time = F.sum(interarrival_time(F.col("copy"))).over(
        Window.partitionBy(*key_cols).orderBy("copy")
    )
    return keep_earliest_arrivals(copies, cumulative_time)
