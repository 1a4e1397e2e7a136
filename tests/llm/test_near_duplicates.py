"""Tests for near-duplicate clustering, using brute-force pairwise comparison as a reference."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ringledger.llm import hyperminhash, queries
from ringledger.llm.crowds import assign_block_pairs, prune_candidates
from ringledger.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from ringledger.llm.plain_sql import NEAR_DUPLICATE_GROUPS_SQL
from ringledger.llm.shingles import compute_shingles
from ringledger.operators.graph import find_component_roots
from ringledger.storage.workspace import scratch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def brute_force_clusters(texts: dict[int, str], threshold_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def get_compared_pairs(
    spark, texts: list[str], labels: list[int]
) -> set[tuple[int, int]]:
    """Return the index pairs compared after pruning and blocking, with all texts in group 0."""
    rows = [(n, text, len(compute_shingles(text))) for n, text in enumerate(texts)]
    texts_df = make_df(spark, "node bigint, text string, n_shingles bigint", rows)
    members = [(0, *member) for member in enumerate(labels)]
    candidates_df = make_df(spark, "crowd bigint, node bigint, label bigint", members)
    with scratch(spark, "test") as materialize:
        assignments = assign_block_pairs(
            prune_candidates(candidates_df, texts_df, 80, materialize), 2000
        ).collect()
    nodes_by_block = defaultdict(list)
    for row in assignments:
        nodes_by_block[row.low, row.high, row.block].append(row.node)
    return {
        (row.node, other_node)
        for row in assignments
        for other_node in nodes_by_block[
            row.low, row.high, row.low + row.high - row.block
        ]
        if row.node < other_node
    }


def make_sketch_pairs(num_shared: int, num_unique: int, num_pairs: int) -> np.ndarray:
    """Sketch pairs of random sets with ``num_shared`` common and ``num_unique`` other items each."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    sides = hashes[:, : num_shared + num_unique], hashes[:, num_unique:]
    return np.array(
        [
            [hyperminhash.compute_sketch(np.sort(hash_set)) for hash_set in side]
            for side in sides
        ]
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = (3 << 56) | (0b1_1000000001 << 41)
    registers = hyperminhash.compute_sketch(
        np.array([min_hash, min_hash + 2**55], np.uint64)
    )
    assert (
        registers[3] == (4 + 1) << 10 | 0b1000000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("common, own", [(10, 5), (340, 30), (4000, 4000)])
def test_jaccard_estimates_are_unbiased(common, own):
    estimates, _ = hyperminhash.estimate_jaccard(*make_sketch_pairs(common, own, 300))
    assert estimates.mean() == pytest.approx(common / (common + 2 * own), abs=0.006)


def test_jaccard_estimate_corrects_for_random_collisions():
    a, b = make_sketch_pairs(0, 2000, 2000)
    assert abs(hyperminhash.estimate_jaccard(a, b)[0].mean()) < (a == b).mean() / 3


@pytest.mark.parametrize("common, own", [(12, 1), (34, 3), (1700, 150)])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(common, own):
    a, b = make_sketch_pairs(common, own, 2000)
    band_width = hyperminhash.choose_band_width(0.85, 1e-5)
    assert (
        (
            hyperminhash.compute_band_keys(a, band_width)
            == hyperminhash.compute_band_keys(b, band_width)
        )
        .any(axis=1)
        .all()
    )
    assert hyperminhash.may_reach_threshold(a, b, 0.85).all()


def test_short_unrelated_texts_share_no_lsh_band():
    band_keys = hyperminhash.compute_band_keys(make_sketch_pairs(0, 8, 500)[0], 7)
    assert len(np.unique(band_keys)) == band_keys.size


def test_finds_connected_components_of_long_chains(spark):
    ids = random.Random(0).sample(range(300), 300)
    chains = ids[:200], sorted(ids[200:])
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with scratch(spark, "test") as materialize:
        actual = to_multiset(
            find_component_roots(
                make_df(spark, "node bigint, root bigint", edges * 2), materialize
            )
        )
    assert actual == to_multiset(
        (n, min(chain)) for chain in chains for n in chain if n != min(chain)
    )


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "documents", NEAR_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize("percent, block_shingles", [(85, 5000), (80, 1 << 19)])
def test_matches_brute_force_with_large_lsh_buckets(spark, percent, block_shingles):
    base_text = random_text(0, 200)
    edit_chain = [random_text(1, 100)]
    for step in range(40):
        edit_chain.append(replace_words(edit_chain[-1], 1, step))
    outliers = [replace_words(base_text, 5, n) for n in range(500, 520)]
    texts = [
        *(replace_words(base_text, 1 + n % 4, n) for n in range(150)),
        *outliers,
        *(replace_words(text, 1, 0) for text in outliers),
        *edit_chain,
        *[base_text] * 30,
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    clusters_df = find_near_duplicates(
        make_documents(spark, texts.items()), percent, 1e-5, block_shingles
    )
    assert to_multiset(clusters_df.drop("doc")) == to_multiset(
        brute_force_clusters(texts, percent)
    )


def test_prunes_pairs_that_share_only_a_template(spark):
    templated_texts = [
        f"{random_text(0, 204)} {random_text(n, 26 + n % 60)}" for n in range(1, 151)
    ]
    near_duplicates = [
        text for original in templated_texts for text in (original, f"{original} more")
    ]
    assert (
        get_compared_pairs(spark, near_duplicates, [n - n % 2 for n in range(300)])
        == set()
    )


def test_skips_only_pairs_within_largest_component_or_among_distant_texts(spark):
    largest_component = range(20)
    close_ids = range(20, 40)
    distant_ids = range(40, 80)
    texts = [
        f"{random_text(0, 204)} {random_text(n + 1, 30 if n in distant_ids else 5)}"
        for n in range(80)
    ]
    skipped_pairs = {*combinations(largest_component, 2), *combinations(distant_ids, 2)}
    compared_pairs = get_compared_pairs(
        spark, texts, [*[0] * len(largest_component), *close_ids, *distant_ids]
    )
    assert compared_pairs == set(combinations(range(80), 2)) - skipped_pairs


def test_matches_brute_force_on_templated_texts(spark):
    rng = random.Random(0)
    template = random_text(0, 204).split()
    texts = [
        " ".join(
            [*template[rng.randrange(25) :], random_text(n, rng.randrange(20, 60))]
        )
        for n in range(1, 300)
    ]
    texts = dict(
        enumerate([*texts, *(replace_words(text, 4, 0) for text in texts[:30])])
    )
    clusters_df = find_near_duplicates(
        make_documents(spark, texts.items()), 80, 1e-5, 3000
    )
    expected = brute_force_clusters(texts, 80)
    assert to_multiset(clusters_df.drop("doc")) == to_multiset(expected)
    assert 200 < sum(is_representative for *_, is_representative in expected) < 290


def test_threshold_is_exact_and_lowercasing_is_ascii_only(spark):
    at_threshold = random_text(0, 24).split()
    below_threshold = random_text(1, 24).split()
    texts = [
        at_threshold,
        at_threshold[:21],
        below_threshold,
        below_threshold[:20],
        ["A", "b"],
        ["a\tB\n"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    cluster_rows = (
        find_near_duplicates(make_documents(spark, texts.items()), 85)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in cluster_rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


def test_handles_edge_case_documents(spark):
    duplicate_rows = [
        (20, random_text(4, 30)),
        (21, random_text(5, 30)),
        (22, replace_words(random_text(6, 60_000), 50, 0)),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, *duplicate_rows, (None, "ONE")])
    )
    clusters_df = find_near_duplicates(documents_df)
    expected = [(row[0], row[0], True) for row in EDGE_CASE_DOCUMENTS]
    expected += [(20, 6, False), (21, 6, False), (22, 7, False), (None, 4, False)]
    assert to_multiset(
        clusters_df.select("doc_id", "component_id", "kept")
    ) == to_multiset(expected)
    expected_deduplicated_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS)
    )
    assert to_multiset(
        remove_near_duplicates(documents_df, clusters_df)
    ) == to_multiset(expected_deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
