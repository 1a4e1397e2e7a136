"""End-to-end tests that each corpus pipeline stage transforms the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ringledger.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset

BENCHMARK_ITEM = random_text(900, 30)


def run_pipeline_stages(spark, data_dir, rows: list[tuple]) -> list[list[dict]]:
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], table_rows), data_dir / f"{name}.parquet"
        )
    corpus_pipeline.run_pipeline(spark, str(data_dir), str(data_dir / "out"))
    return [
        pq.read_table(data_dir / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_produces_expected_output(spark, tmp_path):
    valid_rows = [
        (n, f"All rights kept\n{random_text(n, 100)}", "en", "xy"[n % 2])
        for n in range(100, 170)
    ]
    invalid_rows = [
        (200, "buy now " * 40, "en", "x"),
        (201, replace_words(random_text(100, 100), 1, 0), "en", "y"),
        (
            202,
            f"{random_text(202, 80)} {replace_words(BENCHMARK_ITEM, 2, 0)}",
            "en",
            "x",
        ),
    ]
    stage_outputs = run_pipeline_stages(spark, tmp_path, [*valid_rows, *invalid_rows])
    *filter_outputs, mixed_rows, sharded_rows = stage_outputs
    valid_ids = {row[0] for row in valid_rows}
    ids_by_stage = [{row["doc_id"] for row in rows} for rows in filter_outputs]
    assert ids_by_stage == [valid_ids | {201, 202}, valid_ids | {202}, valid_ids]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert [list(rows[0]) for rows in stage_outputs] == [
        *[columns] * 4,
        [*columns, "shard"],
    ]
    assert all(
        (row["text"], row["n_chars"]) == (random_text(row["doc_id"], 100), 799)
        for row in sharded_rows
    )
    assert Counter(row["source"] for row in mixed_rows) == {"x": 50, "y": 20}
    assert Counter(row["doc_id"] for row in sharded_rows) == Counter(
        row["doc_id"] for row in mixed_rows
    )
    assert {row["shard"] for row in sharded_rows} == set(range(24))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, sample_dir, name, stage
):
    documents_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    input_rows = to_multiset(documents_df.drop("n_chars", "shard"))
    output_rows = to_multiset(
        stage(spark, documents_df, sample_dir).drop("n_chars", "shard")
    )
    assert output_rows.keys() <= input_rows.keys()
    if name == "quality_rules":
        assert {row[0] for row in output_rows} == {None, 5, 6, 7}
    elif name == "mixing":
        assert {row[0] for row in output_rows} >= {None, 4, 5, 6, -8}
    else:
        assert output_rows == input_rows


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, []) == [[]] * 5
