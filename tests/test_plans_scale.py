"""Test the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators import ported_numbers, profiles, switch_logs
from ringledger.operators.partitioning import (
    join_lookup,
    join_salted,
    semi_join_prefiltered,
)
from ringledger.queries.common import read_snapshots
from ringledger.sources.tables import read_table
from tests.support import to_multiset

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}
AQE_DISABLED_CONF = SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE plan."""

    def execute_and_explain(df: DataFrame, mode: str = "simple") -> str:
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.partition("== Initial Plan ==")[0] if mode == "simple" else plan

    return execute_and_explain


@pytest.fixture
def hot_rows(spark):
    """Return skewed VoLTE rows, a third of which share one MSISDN."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, '2011', '2011' || id) AS msisdn",
        "md5(string(id)) AS imsi",
        "'215' AS tick",
        *(
            f"'' AS {name}"
            for name in ("epsprofileid", "epsindmappingcontextid", "impi")
        ),
    )


def test_skew_join_applies_between_two_aggregations(hot_rows, settings, final_plan):
    settings(SMALL_CLUSTER_CONF)
    lookup_df = hot_rows.groupBy("msisdn").agg(F.max("imsi").alias("last"))
    joined_df = join_lookup(hot_rows, lookup_df, ["msisdn"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("msisdn").agg(F.expr("count_if(imsi < last)"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN NULL ELSE id END"
    df = spark.range(2000).selectExpr(
        f"{key_expr} AS key", "nullif(id % 700, 0) AS holder"
    )
    lookup_df = spark.sql(
        "VALUES (-1, 'a'), (-1, 'b'), (3, 'c'), (NULL, 'd') AS t(key, label)"
    )
    salted_df = join_salted(df, lookup_df, ["key"], "holder", how)
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))
    assert join_salted(df.limit(0), lookup_df, ["key"], "holder", how).isEmpty()


@pytest.mark.parametrize(
    ("lookup", "tables"),
    [
        (profiles.lookup_profiles, ["udc_snapshots", "lookup_lines"]),
        (
            ported_numbers.lookup_status,
            ["lookup_lines", "mnp_details", "udc_snapshots"],
        ),
        (ported_numbers.lookup_history, ["lookup_lines", "mnp_details"]),
    ],
)
def test_large_lookup_list_is_semi_joined_before_aggregation(
    spark, sample_dir, settings, lookup, tables
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = lookup(*(read_table(spark, sample_dir, name) for name in tables))
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    aggregate_inputs = re.findall(
        r"Aggregate .*(?:min|max|count)\(.*\n(?:.*Project .*\n)*(.*)", plan
    )
    assert len(aggregate_inputs) == len(tables) - 1 and all(
        "Join LeftSemi" in node for node in aggregate_inputs
    )


def test_prefiltered_semi_join_splits_skewed_partition(
    spark, hot_rows, settings, final_plan
):
    settings(SMALL_CLUSTER_CONF)
    keys_df = spark.range(900).selectExpr(
        "'2011' || nvl(string(nullif(id, 0)), '') AS msisdn"
    )
    matched_df = semi_join_prefiltered(hot_rows, keys_df)
    assert "skew=true" in final_plan(matched_df) and matched_df.count() == 10_600


def test_switch_logs_are_read_once_and_shuffled_once(spark, sample_dir, final_plan):
    plan = final_plan(
        switch_logs.logged_titles(read_table(spark, sample_dir, "switch_logs"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(("length", "pushed"), [(3, True), (500, False)])
def test_predicate_pushdown_applies_only_to_small_lookup_lists(
    spark, sample_dir, final_plan, length, pushed
):
    lines_df = spark.range(length).selectExpr("string(id) AS line_text")
    filtered_df = read_snapshots(spark, sample_dir).filter(
        profiles.build_pushdown_filter(lines_df, "msisdn", "imsi")
    )
    plan = final_plan(filtered_df.select("mscid"), "formatted")
    assert ("PushedFilters: [Or(In(msisdn" in plan) == pushed
