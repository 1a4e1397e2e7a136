"""Tests for quality metrics and boilerplate removal against hand-computed values and SQL."""

import random
import re

import pyarrow.parquet as pq

from ringledger.llm import queries
from ringledger.llm.plain_sql import DOCUMENT_QUALITY_SQL
from ringledger.llm.quality import assess_quality, clean_documents
from ringledger.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_arrow_table, to_multiset


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.document_quality(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "documents", DOCUMENT_QUALITY_SQL)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_query_matches_sql_on_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\r\n",
        "7 ",
        "42 ",
        "<é> ",
        "😀\u00a0",
        "\x0b",
        "  ",
    ]
    rows = [
        (
            n,
            "".join(rng.choices(fragments, k=n % 90)),
            "en",
            rng.choice(["x", "y", None]),
        )
        for n in range(400)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    result_df = queries.document_quality(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), "documents", DOCUMENT_QUALITY_SQL)


def test_metrics_match_hand_computed_values(spark):
    documents_df = make_documents(
        spark, [(1, "a b c d e #\n\na b c d e #\n\n<f> g"), (2, "x x x x x x")]
    )
    assert to_multiset(
        row[:8] for row in assess_quality(documents_df).collect()
    ) == to_multiset(
        [(1, 14, 16, 4, 1, 12, True, False), (2, 6, 6, 0, 0, 6, True, False)]
    )


def test_removes_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    boilerplate = random_text(0, 15)
    bodies = {
        n: f"{random_text(n, 20)}\n\n{random_text(-n - 50, 5)}" for n in range(1, 5)
    }
    rows = [
        (n, f"Page {n}:  {boilerplate}\n{body}", "en", "news")
        for n, body in bodies.items()
    ]
    mostly_boilerplate_row = (
        5,
        f"{random_text(5, 12)}\nPAGE 77: {boilerplate}",
        "en",
        "news",
    )
    other_host_row = (6, f"Page 1: {boilerplate}\n{random_text(6, 20)}", "en", "blog")
    duplicate_rows = [(n, random_text(7, 20), "en", "news") for n in range(7, 20)]
    cleaned_df = clean_documents(
        make_documents(
            spark, [*rows, mostly_boilerplate_row, other_host_row, *duplicate_rows]
        )
    )
    unchanged_rows = [row[:2] for row in (other_host_row, *duplicate_rows)]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [*bodies.items(), *unchanged_rows]
    )


def test_removes_high_frequency_lines_regardless_of_host_size(spark, tmp_path):
    line_over_threshold = random_text(20_000, 15)
    line_at_threshold = random_text(20_001, 15)
    shared_lines = (
        [line_over_threshold] * 101 + [line_at_threshold] * 100 + [""] * 11_799
    )
    rows = [
        (n, f"{random_text(n, 12)}\n{line}", "en", "news")
        for n, line in enumerate(shared_lines)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    result_df = queries.document_quality(spark, str(tmp_path))
    changed_df = result_df.where("n_removed_lines > 0 OR NOT kept")
    actual = changed_df.select("doc_id", "n_removed_words", "kept").collect()
    assert sorted(actual) == [(n, 15, False) for n in range(101)]
    assert_matches_sql(result_df, str(tmp_path), "documents", DOCUMENT_QUALITY_SQL)


def test_handles_edge_case_documents(spark):
    documents_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, (9, "again and again\n" * 30_000)])
    )
    quality_df = assess_quality(documents_df).select("doc_id", "n_words", "kept")
    word_counts = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS]
    assert to_multiset(quality_df) == to_multiset(
        [(9, 90_000, False), *((doc_id, n, n >= 10) for doc_id, n in word_counts)]
    )
    assert to_multiset(clean_documents(documents_df)) == to_multiset(
        documents_df.where("doc_id IS NULL OR doc_id IN (5, 6, 7)")
    )


def test_handles_empty_input(spark):
    assert assess_quality(make_documents(spark, [])).isEmpty()
