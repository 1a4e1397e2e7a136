"""Compare approximate counts with exact counts."""

from ringledger.operators.sketches import estimate_rolling_subscribers
from ringledger.queries import statistics
from ringledger.queries.plain_sql import load_query_sql
from tests.support import run_sql


def assert_close(estimated_df, exact_rows: list[tuple], num_exact_columns: int) -> None:
    """Assert that the leading columns match and the rest are within 5% or 3. Zeros must be exact."""
    estimates = {
        row[:num_exact_columns]: row[num_exact_columns:]
        for row in estimated_df.collect()
    }
    exact = {row[:num_exact_columns]: row[num_exact_columns:] for row in exact_rows}
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimates[key], counts, strict=True):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0), key


def test_trend_estimates(spark, data_dir):
    sql = f"""
        FROM (SELECT cdrtime, count(*) FROM udc_snapshots GROUP BY cdrtime)
        JOIN ({load_query_sql("historical_trends")}) USING (cdrtime)"""
    assert_close(
        statistics.historical_trends_approx(spark, data_dir),
        run_sql(data_dir, sql)[1],
        2,
    )


def test_roaming_reach_estimates(spark, data_dir):
    sql = f"""
        SELECT rule_kind, rule_label, count(*), count(DISTINCT msisdn)
        FROM ({load_query_sql("visits")}) GROUP BY ALL"""
    assert_close(
        statistics.roaming_reach_approx(spark, data_dir), run_sql(data_dir, sql)[1], 3
    )


def test_rolling_subscriber_estimates(spark, data_dir):
    sql = """
        SELECT day,
               count(DISTINCT cdrtime) FILTER (cdrtime >= day - 7),
               count(DISTINCT msisdn) FILTER (cdrtime >= day - 7),
               count(DISTINCT msisdn) FILTER (cdrtime >= day - 7 AND tick = '215'),
               count(DISTINCT msisdn)
        FROM (SELECT DISTINCT cdrtime AS day FROM udc_snapshots)
        JOIN udc_snapshots ON cdrtime <= day
        GROUP BY day"""
    estimated_df = statistics.rolling_subscribers_approx(spark, data_dir)
    assert_close(estimated_df, run_sql(data_dir, sql)[1], 2)
