"""Token counts match the reference tokenizer library's counts for the unsplit text."""

import os
from functools import cache

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringledger.llm import queries
from ringledger.llm.batching import batch_by_weight
from ringledger.llm.token_counts import count_tokens, token_count
from ringledger.llm.vocabulary import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    get_physical_plan,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILES = [SENTENCEPIECE_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"a B 1 é ▁ 字 . _ 's the <s> <|endoftext|>".split(),
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
]
FRAGMENTS += [*"\t\r\0,!/\"'。，のİΣ😀\u0301", "ing", "</s>"]


@cache
def encoder(name: str) -> Encoder:
    return Vocabulary.load(name).encoder()


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", [*TOKENIZER_FILES, "byte_bpe_50k.tiktoken"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_splitting_at_every_safe_boundary_preserves_tokens(name, text):
    encoded_segments = encoder(name).encode([(0, text)], batch_bytes=9, segment_chars=1)
    assert [token for _, ids in encoded_segments for token in ids] == list(
        *encoder(name).encode_batch([text])
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_texts_are_split(name):
    assert max(map(len, encoder(name).segments(random_text(0, 5000), 100))) < 120


@pytest.mark.parametrize("name", [*TOKENIZER_FILES, "byte_bpe_50k.tiktoken"])
@pytest.mark.parametrize(
    "unit", ["今日は晴れです。", "word\r\n", '{"a":[1,2]},', "two  spaces  "]
)
def test_texts_without_single_spaces_are_split(name, unit):
    text = unit * 2000
    assert max(map(len, encoder(name).segments(text, 100))) < 120
    encoded_segments = encoder(name).encode([(0, text)], segment_chars=100)
    assert [token for _, ids in encoded_segments for token in ids] == list(
        *encoder(name).encode_batch([text])
    )


def test_batches_are_filled_by_weight():
    assert list(batch_by_weight([3, 3, 3, 20, 1, 5], int, 6)) == [
        [3, 3],
        [3],
        [20],
        [1, 5],
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    expected = [
        (row[0], len(text.encode()), count, count > 4096)
        for row, text, count in zip(
            EDGE_CASE_DOCUMENTS, texts, reference_token_counts(name, texts)
        )
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS)
    ).coalesce(2)
    assert to_multiset(
        count_tokens(documents_df, Vocabulary.load(name))
    ) == to_multiset(expected)


def test_null_text_and_text_without_spaces(spark):
    documents_df = make_documents(spark, [(1, None), (2, "字" * 30_000)])
    counts_df = documents_df.select(
        token_count(F.col("text"), Vocabulary.load(SENTENCEPIECE_FILE))
    )
    assert to_multiset(counts_df) == to_multiset(
        zip(reference_token_counts(SENTENCEPIECE_FILE, ["", "字" * 30_000]))
    )


def test_query_counts_tokens_for_every_document_without_shuffle(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected_counts = reference_token_counts(
        SENTENCEPIECE_FILE, [row["text"] for row in rows]
    )
    result_df = queries.document_token_counts(spark, sample_dir)
    assert to_multiset(result_df.select("doc_id", "n_tokens")) == to_multiset(
        zip((r["doc_id"] for r in rows), expected_counts)
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("lengths(") == 1
    )


def test_empty_table(spark):
    assert (
        count_tokens(
            make_documents(spark, []), Vocabulary.load(SENTENCEPIECE_FILE)
        ).collect()
        == []
    )
