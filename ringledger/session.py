"""Spark session settings. The library works with any session and leaves it unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single nightly run or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_WIDE_COLUMN_THRESHOLD = 40
_MAX_METHOD_BYTES = 3000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session using the cluster's resource sizing; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("ringledger")
    builder = builder.config(map={**_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def tune_for_write(df: DataFrame) -> DataFrame:
    """Rebind a wide DataFrame to a cloned session that limits whole-stage codegen method size.

    Narrow DataFrames are returned unchanged. With all 52 attributes, the JVM can spend up to
    20 seconds JIT-compiling a large generated method and still bail out, leaving the stage running
    at half speed. The limit does not affect results.
    """
    if len(df.columns) < _WIDE_COLUMN_THRESHOLD:
        return df
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.codegen.hugeMethodLimit", str(_MAX_METHOD_BYTES)
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)
