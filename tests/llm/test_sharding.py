"""Shards are balanced, and linked documents are co-located as far as the balance allows."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.label_propagation import MoveGroup, approve_moves, partition_graph
from ringledger.llm.sharding import shard_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def get_size_and_checksum(doc_id: int | None, text: str | None) -> tuple:
    content = (text or "").encode()
    return doc_id, len(content) + 8, zlib.crc32(content)


def validate_and_get_shard_sizes(rows: list) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 9)), max_size=30
    )
)
def test_approved_moves_keep_shards_within_size_limits(proposals):
    moves = [
        MoveGroup(shard, (shard + offset) % 4, n % 3, n, size)
        for n, (shard, offset, size) in enumerate(proposals)
    ]
    shard_sizes, expected = [100] * 4, [100] * 4
    for move in approve_moves(moves, shard_sizes, 95, 105):
        expected[move.shard] -= move.size
        expected[move.target] += move.size
    assert shard_sizes == expected and 95 <= min(shard_sizes) <= max(shard_sizes) <= 105


def test_full_shards_allow_cyclic_moves_and_prioritize_higher_gains():
    cycle = [
        MoveGroup(0, 1, 2, 0, 9),
        MoveGroup(1, 2, 0, 0, 9),
        MoveGroup(2, 0, 0, 0, 9),
    ]
    assert approve_moves([*cycle, MoveGroup(0, 1, 1, 0, 9)], [50] * 3, 50, 50) == cycle


def test_partition_graph_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(0)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(2000) for _ in range(3)
    ]
    nodes = make_df(spark, "node bigint, size bigint", [(n, 1) for n in range(2000)])
    edges = make_df(spark, "a bigint, b bigint", [*links, (1, None), (1, 9999)])
    shards = dict(partition_graph(nodes, edges, 4, passes=6).collect())
    assert len(shards) == 2000 and all(
        490 <= n <= 510 for n in Counter(shards.values()).values()
    )
    assert sum(shards[a] != shards[b] for a, b in links) < 0.1 * len(links)


def test_query_colocates_duplicate_texts_in_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        get_size_and_checksum(*item) for item in texts.items()
    )
    shard_sizes = validate_and_get_shard_sizes(rows)
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_oversized_group_is_split_deterministically(spark):
    documents_df = make_documents(
        spark, [(n, random_text(n if n % 3 else 0, 20)) for n in range(1500)]
    )
    first, second = (
        shard_documents(df, 8).report().collect()
        for df in (documents_df, documents_df.repartition(3))
    )
    assert to_multiset(first) == to_multiset(second)
    shard_sizes = validate_and_get_shard_sizes(first)
    assert max(shard_sizes) < 1.05 * min(shard_sizes)
    assert (
        max(Counter(row.shard for row in first if row.doc_id % 3 == 0).values()) > 180
    )


def test_edge_case_rows(spark):
    documents_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    sharding = shard_documents(documents_df, 3)
    report = sharding.report().collect()
    sharded_df = sharding.apply(documents_df)
    assert to_multiset(row[:3] for row in report) == to_multiset(
        get_size_and_checksum(*row[:2]) for row in EDGE_CASE_DOCUMENTS
    )
    assert len(validate_and_get_shard_sizes(report)) == 3
    assert to_multiset(sharded_df.drop("shard")) == to_multiset(
        documents_df.drop("shard")
    )
    assert to_multiset(sharded_df.select("doc_id", "shard")) == to_multiset(
        (row.doc_id, row.shard) for row in report
    )


def test_accepts_empty_table_and_rejects_too_many_shards(spark):
    assert shard_documents(make_documents(spark, [])).report().isEmpty()
    with pytest.raises(ValueError, match="1 to 256"):
        shard_documents(make_documents(spark, []), 1000)
