"""Join and partitioning helpers that mitigate skew from hot keys and large files."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 19
# Cells are rows times columns. For subscriber rows, this is about 100 MB of shuffle data.
_CELLS_PER_TASK = 20_000_000
_MAX_HOT_KEYS = 64
_ROWS_PER_SALT = 128
_SALTS_PER_TASK = 4


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows. Otherwise it
    splits skewed partitions, but only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. A lookup just grouped by the same keys would prevent
    that, so a hash of the keys is added as a join key to force a separate shuffle.
    """
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*join_keys)) for df in (rows, lookup)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`join_lookup`, but salt the hot keys with a hash of ``salt_col``.

    AQE only splits partitions of hundreds of megabytes and cannot split a single map task's output.
    Salting has neither limitation. It costs an extra scan of the keys, so it is best suited to
    materialized data that is known to be skewed.
    """
    num_salts = _salts(rows, join_keys)
    left, right = (df.withColumn("_salts", num_salts) for df in (rows, lookup))
    left = left.withColumn("_salt", F.pmod(F.xxhash64(salt_col), "_salts"))
    right = right.withColumn("_salt", F.expr("explode(sequence(0, _salts - 1))"))
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _salts(rows: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the salt bucket count per key. At most ``_MAX_HOT_KEYS`` keys get more than one."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys))
    key_counts = (
        rows.groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") > _ROWS_PER_SALT)
    )
    hot_keys = key_counts.orderBy(F.desc("count"), "digest").limit(_MAX_HOT_KEYS)
    num_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT),
        F.lit(_SALTS_PER_TASK * shuffle_partitions),
    )
    num_salts_by_hash = hot_keys.agg(
        F.map_from_entries(F.collect_list(F.struct("digest", num_salts)))
    ).scalar()
    return F.coalesce(F.try_element_at(num_salts_by_hash, key_hash), F.lit(1))


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``wanted``, without shuffling ``rows``.

    Use before an exact join: like a Bloom filter, it allows false positives but no false negatives.
    Keys are hashed into a bitmap of at most 4 MiB regardless of their count; beyond roughly ten
    million keys, the false positive rate simply increases.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def semi_join_prefiltered(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``wanted``, dropping most unmatched rows before the shuffle."""
    join_keys = wanted.columns
    return join_lookup(
        prefilter_by_keys(rows, wanted, join_keys), wanted, join_keys, "left_semi"
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small or narrow result to write one file per core, not per shuffle partition."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_for_write(stored: DataFrame, day: str) -> DataFrame:
    """Repartition materialized rows so each task writes one size-bounded file for a single day.

    Scans the ``day`` column to estimate the partition count per day. Rows are assigned by content
    and input partition ID, never by row order, so assignment is deterministic across task retries.
    """
    day_hash = F.xxhash64(day)
    rows_per_day = dict(stored.groupBy(day_hash).count().collect())
    if not rows_per_day:
        return stored
    partitions_per_day = [
        _estimate_task_count(count, stored.columns) for count in rows_per_day.values()
    ]
    day_index = F.array_position(F.lit(list(rows_per_day)), day_hash) - 1
    base_partition_id = F.get(F.lit([0, *accumulate(partitions_per_day)]), day_index)
    partition_offset = F.pmod(
        F.hash(F.spark_partition_id(), *stored.columns),
        F.get(F.lit(partitions_per_day), day_index),
    )
    return stored.repartitionById(
        sum(partitions_per_day), base_partition_id + partition_offset
    )


def sort_in_bounded_partitions(
    stored: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort materialized rows, exceeding the shuffle partition count if needed.

    AQE coalesces small ranges but never splits large ones, so the rows are counted up front.
    """
    num_partitions = _estimate_task_count(stored.count(), stored.columns)
    if num_partitions > int(
        stored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return stored.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return stored.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _estimate_task_count(rows: int, columns: Sequence[str]) -> int:
    return ceil(rows * len(columns) / _CELLS_PER_TASK)


def sort_by_skewed_key(rows: DataFrame, key: str) -> DataFrame:
    """Sort materialized or checkpointed rows by a potentially skewed key.

    The input partition ID breaks ties, so rows with the same key can span multiple tasks.
    """
    return (
        rows.withColumn("_split", F.spark_partition_id())
        .orderBy(key, "_split")
        .drop("_split")
    )
