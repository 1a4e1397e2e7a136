"""Tests for benchmark decontamination, using dynamic-programming edit distance as a reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.decontamination import (
    build_contamination_report,
    find_leaks,
    drop_contaminated_documents,
)
from ringledger.llm.edit_search import (
    PieceIndex,
    find_closest_passage,
    split_normalized_words,
)
from ringledger.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

WORD_STRATEGY = st.sampled_from(["a", "b", "ab", "é"])


def min_edit_distance(pattern: list[str], text: list[str]) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best_match = (column[-1], 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (word != pattern_word),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


@given(
    st.lists(WORD_STRATEGY, min_size=1, max_size=90),
    st.lists(WORD_STRATEGY, max_size=120),
)
def test_bit_parallel_search_matches_dynamic_programming(pattern, text):
    assert find_closest_passage(pattern, text) == min_edit_distance(pattern, text)


@settings(max_examples=400)
@given(
    st.lists(st.lists(WORD_STRATEGY, min_size=3, max_size=10), max_size=4),
    st.lists(WORD_STRATEGY, max_size=40),
)
def test_piece_index_finds_all_matches(patterns, text):
    patterns_with_max_edits = [(pattern, len(pattern) // 3) for pattern in patterns]
    expected = [
        (pattern_id, *min_edit_distance(pattern, text))
        for pattern_id, (pattern, max_edits) in enumerate(patterns_with_max_edits)
        if min_edit_distance(pattern, text)[0] <= max_edits
    ]
    assert sorted(PieceIndex(patterns_with_max_edits).matches(text)) == expected


def test_word_splitting_normalizes_case_punctuation_and_unicode():
    assert split_normalized_words("“Straße”, ﬁn_ÉTÉ!\n字字") == [
        "strasse",
        "fin",
        "été",
        "字",
        "字",
    ]


def test_finds_items_within_max_edits_regardless_of_block_size(spark):
    item = random_text(50, 40)
    other_item = random_text(51, 20)
    items = [(2, item), (1, item), (None, other_item), (3, None), (4, ""), (5, "one")]
    benchmark_df = with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    contaminated_rows = [
        (101, f"{random_text(52, 30_000)}\n{item.upper().replace(' ', ',  ')}"),
        (102, f"{replace_words(item, 8, 0)} {random_text(53, 9)}"),
        (103, f"{other_item} {replace_words(item, 1, 0)}"),
    ]
    clean_rows = [
        *EDGE_CASE_DOCUMENTS,
        (104, replace_words(item, 9, 0)),
        (101, "the same id, but a clean text"),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*clean_rows, *contaminated_rows])
    )
    expected = [(101, True, 1, 1, 0), (102, True, 1, 1, 8), (103, True, 2, None, 0)]
    expected += [(row[0], False, 0, None, None) for row in clean_rows]
    for block_chars in (200, 10**6):
        leaks_df = find_leaks(documents_df, benchmark_df, block_chars=block_chars)
        assert to_multiset(
            build_contamination_report(documents_df, leaks_df)
        ) == to_multiset(expected)
    assert to_multiset(
        drop_contaminated_documents(documents_df, leaks_df)
    ) == to_multiset(with_conflicting_columns(make_documents(spark, clean_rows)))


def test_edit_threshold_is_exact_for_short_items(spark):
    items = {length: random_text(length, length) for length in range(4, 22)}
    # The edited benchmark items are synthetic test data.
    within_threshold = [
        (length, replace_words(item, length // 5, length))
        for length, item in items.items()
    ]
    over_threshold = [
        (-length, replace_words(item, length // 5 + 1, length))
        for length, item in items.items()
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(items.items()))
    leaks_df = find_leaks(
        make_documents(spark, [*within_threshold, *over_threshold]), benchmark_df
    )
    actual = leaks_df.select("doc.id", "item_id", "distance").collect()
    assert set(map(tuple, actual)) == {
        (length, length, length // 5) for length in items
    }


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(split_normalized_words(row["text"]))
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        r["doc_id"]: " ".join(split_normalized_words(r["text"]))
        for r in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


def test_handles_empty_benchmark_or_corpus(spark):
    documents_df = make_documents(spark, EDGE_CASE_DOCUMENTS[:4])
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [])
    assert (
        drop_contaminated_documents(
            documents_df, find_leaks(documents_df, benchmark_df)
        ).count()
        == 4
    )
    empty_df = make_documents(spark, [])
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, random_text(0, 9))])
    assert build_contamination_report(
        empty_df, find_leaks(empty_df, benchmark_df)
    ).isEmpty()
