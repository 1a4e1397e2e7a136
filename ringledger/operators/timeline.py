"""Date filtering and change tracking for tables of full daily snapshots.

Snapshots can be missing, so "previous day" always means the previous date present in the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Defaults to the latest day and the seven days before it."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def ending_by(self, latest_day: date) -> "Period":
        """Return the period with both bounds resolved, using ``latest_day`` as the default end."""
        end = self.end or latest_day
        return Period(self.start or end - timedelta(_DAYS_PER_WEEK), end)

    def select(self, df: DataFrame, date_col: str) -> tuple[DataFrame, int]:
        """Return the rows within the period and the period's length in days."""
        if self == Period():
            return filter_latest_days(df, date_col, _DAYS_PER_WEEK), _DAYS_PER_WEEK + 1
        resolved = self.ending_by(
            self.end or df.agg(F.max(date_col)).first()[0] or self.start
        )
        in_period = F.col(date_col).between(resolved.start, resolved.end)
        return df.filter(in_period), (resolved.end - resolved.start).days + 1


def filter_latest_days(df: DataFrame, date_col: str, days_back: int = 0) -> DataFrame:
    """Filter to the latest date and the ``days_back`` calendar days before it.

    The lower bound is a scalar subquery, which Spark pushes down to the scan to skip other dates.
    """
    start_date = df.agg(F.date_sub(F.max(date_col), days_back)).scalar()
    return df.filter(F.col(date_col) >= start_date)


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per distinct date with its rank ``day_no``, ``prev_day`` and ``next_day``.

    The result has a broadcast hint because its size depends on the date range, not the data volume.
    """
    date_window = Window.orderBy(date_col)
    dates = df.select(date_col).distinct()
    return F.broadcast(
        dates.select(
            date_col,
            F.row_number().over(date_window).alias("day_no"),
            F.lag(date_col).over(date_window).alias("prev_day"),
            F.lead(date_col).over(date_window).alias("next_day"),
        )
    )


def get_state_transitions(
    states: DataFrame, key_col: str, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Pair each key's daily ``state`` with its state on the previous day.

    ``states`` must have one row per key and date. The result has ``key_col``, ``date_col``,
    ``prev_day``, ``old`` and ``new`` for every key present on either day. ``old`` or ``new`` is
    null if the key is absent on the corresponding day.
    """
    key_window = Window.partitionBy(key_col).orderBy(date_col)
    present_on_prev_day = F.lag(date_col).over(key_window) == F.col("prev_day")
    with_prev_state = states.join(calendar, date_col).withColumns(
        {
            "old": F.when(present_on_prev_day, F.lag("state").over(key_window)),
            "leaves": ~F.lead(date_col).over(key_window).eqNullSafe(F.col("next_day")),
        }
    )
    current_expr = f"struct({date_col}, prev_day, old, state AS new)"
    removal_expr = f"struct(next_day AS {date_col}, {date_col} AS prev_day, state AS old, NULL AS new)"
    transitions = with_prev_state.selectExpr(
        key_col, f"inline(array({current_expr}, if(leaves, {removal_expr}, NULL)))"
    )
    return transitions.filter("prev_day IS NOT NULL")


def collapse_consecutive_days(
    states: DataFrame,
    key_col: str,
    date_col: str,
    value_cols: Sequence[str],
    calendar: DataFrame,
    *extra_aggs: Column,
) -> DataFrame:
    """Collapse consecutive days with the same key and values into runs (gaps and islands).

    ``states`` must have one row per key and date. Each run has ``first_day``, ``last_day``, its
    length ``days``, ``day_after`` (null for an ongoing run) and any ``extra_aggs``.
    """
    run_window = Window.partitionBy(key_col, *value_cols).orderBy(date_col)
    return (
        states.join(calendar, date_col)
        .withColumn("run", F.col("day_no") - F.row_number().over(run_window))
        .groupBy(key_col, *value_cols, "run")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max_by("next_day", date_col).alias("day_after"),
            *extra_aggs,
        )
        .drop("run")
    )
