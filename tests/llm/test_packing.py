"""Tests for best-fit sequence packing and round-tripping documents through shard files."""

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.best_fit import best_fit_decreasing
from ringledger.llm.packing import pack_documents, read_shard
from ringledger.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"


@given(st.lists(st.integers(1, 37), max_size=80), st.sampled_from([37, 63, 64]))
def test_best_fit_decreasing_matches_linear_search(lengths, capacity):
    bin_loads, expected_starts = [], {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        expected_starts[item] = max(
            (n for n in bin_loads if n + lengths[item] <= capacity), default=0
        )
        if expected_starts[item]:
            bin_loads.remove(expected_starts[item])
        bin_loads.append(expected_starts[item] + lengths[item])
    bin_ids, starts = best_fit_decreasing(np.array(lengths, int), capacity)
    assert dict(enumerate(starts)) == expected_starts
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_shards_preserve_all_tokens_and_boundaries(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, *((100 + n, random_text(n, n)) for n in range(60))]
    vocabulary = Vocabulary.load(BYTE_BPE_FILE)
    output_dir = str(tmp_path / "packed ids")
    encoder = vocabulary.encoder()
    documents_df = with_conflicting_columns(make_documents(spark, rows)).coalesce(2)
    index = pack_documents(
        documents_df, vocabulary, output_dir, row_length=64, shard_tokens=50_000
    ).collect()
    shards = {
        name: read_shard(output_dir, name) for name in {entry.shard for entry in index}
    }
    assert len(shards) > 2

    actual, end_offsets_by_row = [], defaultdict(set)
    for entry in index:
        shard = shards[entry.shard]
        token_span = slice(entry.start, entry.start + entry.n_tokens)
        actual.append(
            (entry.doc_id, entry.part, shard.ids[entry.row, token_span].tolist())
        )
        assert shard.position_ids[entry.row, token_span].tolist() == list(
            range(entry.n_tokens)
        )
        end_offsets_by_row[entry.shard, entry.row].add(token_span.stop)
    for (name, row), end_offsets in end_offsets_by_row.items():
        assert shards[name].boundaries(row).tolist() == [0, *sorted(end_offsets)]
        assert set(shards[name].ids[row, max(end_offsets) :]) <= {encoder.end_id}

    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*encoder.encode_batch([text or ""])[0].tolist(), encoder.end_id]
        assert encoder.decode(token_ids[:-1]) == (text or "")
        expected += [
            (doc_id, offset // 64, token_ids[offset : offset + 64])
            for offset in range(0, len(token_ids), 64)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_query_packs_all_documents_with_minimal_padding(spark, sample_dir):
    index = queries.packed_token_ids(spark, sample_dir).collect()
    expected_doc_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "documents")
    }
    assert {entry.doc_id for entry in index} == expected_doc_ids
    token_capacity = 4096 * len({(entry.shard, entry.row) for entry in index})
    assert sum(entry.n_tokens for entry in index) > 0.99 * token_capacity


def test_packing_is_deterministic(spark, tmp_path):
    documents_df = make_documents(
        spark, [(n, random_text(n, 50)) for n in range(20)]
    ).coalesce(1)
    first_df, second_df = (
        pack_documents(
            documents_df, Vocabulary.load(BYTE_BPE_FILE), str(tmp_path / name)
        )
        for name in "ab"
    )
    assert first_df.collect() == second_df.collect()


def test_handles_empty_input(spark, tmp_path):
    assert pack_documents(
        make_documents(spark, []), Vocabulary.load(BYTE_BPE_FILE), str(tmp_path)
    ).isEmpty()
