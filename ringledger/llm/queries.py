"""Queries that run each corpus operator with production settings on a full table in a directory."""

from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm import (
    decontamination,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    site_style,
    token_counts,
    warc,
)
from ringledger.llm.tables import read_corpus_table
from ringledger.llm.vocabulary import Vocabulary
from ringledger.storage.workspace import work_folder

SOURCE_WEIGHTS = (5, 2, 1)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into rows of 4,096 token ids and return the segment index."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    return packing.pack_documents(documents, vocabulary, work_folder(spark, "packed"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, Vocabulary.load("piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, leaks)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    return quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding site template boilerplate."""
    return site_style.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 and flag the document kept in each."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(documents, percent=85).drop("doc")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null, since a 25th shard needs a rerun.
    """
    assignments = sharding.shard_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).report()
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = work_folder(spark, "warc")
    pages = read_corpus_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, archive_dir, datetime.now(UTC))
    return warc.compute_payload_digests(warc.read_archives(index, archive_dir))


def plan_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix matching the corpus word count, cycling weights 5, 2, 1 over sorted sources."""
    stats = mixing.compute_corpus_stats(documents)
    return mixing.plan_mix(stats, dict(zip(stats.sources, cycle(SOURCE_WEIGHTS))))
