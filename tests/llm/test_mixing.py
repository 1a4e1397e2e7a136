"""Tests that source mixes meet their targets and each block is assigned to exactly one shard."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringledger.llm import queries
from ringledger.llm.mixing import compute_capped_targets, plan_mix, compute_corpus_stats
from ringledger.llm.splitting_tree import get_shard_blocks, compute_shard_quotas
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 70), min_size=1, max_size=5),
    st.integers(1, 13),
    st.integers(0, 9),
)
def test_shard_assignments_are_disjoint_and_balanced(quotas, num_shards, seed):
    shard_blocks = [
        list(zip(*get_shard_blocks(np.array(quotas), num_shards, n, seed)))
        for n in range(num_shards)
    ]
    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(sum(shard_blocks, [])) == all_blocks
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_quota_is_hypergeometric():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 10, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


def test_capped_targets_redistribute_all_excess():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, None: 50}
    targets = compute_capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, 1000, 3)
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0, None: 0}


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    documents_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.size == len(split_words(documents_by_id[row.doc_id]["text"]))
        rows_by_source[documents_by_id.pop(row.doc_id)["source"]].append(row)
    assert not documents_by_id
    weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(rows_by_source))
    }
    total_words = sum(row.size for rows in rows_by_source.values() for row in rows)
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(
            total_words * weights[source] / sum(weights.values())
        )
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
        assert max(row.copies for row in rows) <= min(
            3, 1 + min(row.copies for row in rows)
        )


def test_mix_is_deterministic_and_proportional_per_shard(spark):
    documents_df = make_documents(
        spark, [(n, random_text(n, 10), "en", "ab"[n % 2]) for n in range(2000)]
    )
    mixes = [
        plan_mix(
            compute_corpus_stats(df), {"a": 3, "b": 1}, block_words=20, shard_words=4100
        )
        for df in (documents_df, documents_df.repartition(3))
    ]
    first_df, second_df = (
        mix.apply(documents_df).withColumn("part", F.spark_partition_id())
        for mix in mixes
    )
    mixed_rows = first_df.collect()
    assert mixed_rows == second_df.collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 1500, "b": 500}
    assert Counter(row.part for row in mixed_rows) == dict.fromkeys(range(5), 400)
    assert all(
        60 < n < 140
        for n in Counter(r.part for r in mixed_rows if r.source == "b").values()
    )


@pytest.mark.parametrize("long_words", [2100, 9000])
def test_meets_target_despite_oversized_document(spark, long_words):
    sources = "abcdefgh"
    sizes = [long_words, *[5] * 500]
    rows = [
        (n, "w " * size, "en", source)
        for source in sources
        for n, size in enumerate(sizes)
    ]
    documents_df = make_documents(spark, rows)
    mix = plan_mix(
        compute_corpus_stats(documents_df),
        dict.fromkeys(sources, 1),
        share=2000 / sum(sizes),
    )
    words_by_source = Counter()
    for row in mix.apply(documents_df).collect():
        words_by_source[row.source] += sizes[row.doc_id]
    assert [words_by_source[source] for source in sources] == [2000] * len(sources)


def test_last_epoch_greedily_selects_documents_that_fit(spark):
    rows = [(n, "w " * (1 + n * 37 % 401), "en", f"s{n % 12}") for n in range(3600)]
    corpus_stats = compute_corpus_stats(make_documents(spark, rows))
    mix = plan_mix(corpus_stats, corpus_stats.sizes, share=1.25)
    shuffled_rows = corpus_stats.rows.orderBy(F.xxhash64("doc", F.lit(0))).collect()
    expected = dict.fromkeys(range(3600), 1)
    for source, size in corpus_stats.sizes.items():
        remaining_words = round(1.25 * size) - size
        skipped_docs = []
        for row in (row for row in shuffled_rows if row.source == source):
            if row.size <= remaining_words:
                remaining_words -= row.size
                expected[row.doc.id] += 1
            else:
                skipped_docs.append((row.size, row.doc.id))
        min_size, doc_id = min(skipped_docs)
        expected[doc_id] += min_size < 2 * remaining_words
    assert dict(mix.report().select("doc_id", "copies").collect()) == expected


def test_handles_edge_case_documents(spark):
    documents_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    mix = queries.plan_standard_mix(documents_df)
    report = mix.report().collect()
    assert mix.inventory.sources == ["", "a", "b", "é", None]
    assert to_multiset(r[:2] for r in report) == to_multiset(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_DOCUMENTS
    )
    assert all(row.taken == 3 * row.size for row in report if row.doc_id != 7)
    mixed_df = mix.apply(documents_df)
    assert mixed_df.columns == documents_df.columns and mixed_df.count() == sum(
        row.copies for row in report
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS[:3]])
def test_handles_corpus_without_words(spark, rows):
    mix = queries.plan_standard_mix(make_documents(spark, rows))
    assert [row.taken for row in mix.report().collect()] == [0] * len(rows)
