"""Clean, deduplicate, decontaminate, mix and shard raw documents into a training corpus.

Each stage writes its output to Parquet, and the next stage reads it back::

    spark-submit corpus_pipeline.py <input tables directory> <new output directory>

Every stage processes the full text, passes other columns through, and returns an empty DataFrame
for empty input. Null text is treated as empty, and a null source as a separate source. Rows with a
null or duplicate id are evaluated by their text like any other row, and identical rows are handled
identically. Among near-duplicates, the smallest id is kept. See the operator docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import decontamination, near_duplicates, quality, sharding
from ringledger.llm.queries import plan_standard_mix
from ringledger.llm.tables import read_corpus_table
from ringledger.session import build_session
from ringledger.storage.workspace import work_folder, written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail the quality rules."""
    return quality.clean_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8."""
    return near_duplicates.remove_near_duplicates(
        docs, near_duplicates.find_near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    leaks_df = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated_documents(docs, leaks_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return plan_standard_mix(docs).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column that assigns documents to 24 shards of near-equal byte size."""
    return sharding.shard_documents(docs).apply(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<output_dir>/<stage name>``."""
    output_dir = output_dir or work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
