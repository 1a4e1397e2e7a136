"""Tests for normalizing chat layouts to canonical turns and round-tripping the chat template."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from ringledger.llm.chat_layouts import (
    LAYOUTS,
    FieldLayout,
    MessageListLayout,
    normalize_turns,
    count_records_by_fingerprint,
)
from ringledger.llm.chat_template import (
    format_chats,
    extract_loss_span_texts,
    parse_turns,
)
from tests.llm.support import get_physical_plan, random_text, with_conflicting_columns
from tests.support import to_multiset, make_df

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
# All turns in this file are synthetic test data.
EXCHANGE = [("user", "q"), ("assistant", "a")]
CASES = [
    ({"completion": "a", "prompt": "q", "meta": {"prompt": 1}}, "prompt", EXCHANGE),
    ({"prompt": None, "completion": 7}, "prompt", [("user", ""), ("assistant", "7")]),
    ({"question": "q", "answer": {"text": "a", "start": 3}}, "question", EXCHANGE),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
    (
        {"system": "s", "instruction": "q", "input": "i", "output": "a"},
        "instruction",
        [("system", "s"), ("user", "q\n\ni"), ("assistant", "a")],
    ),
    (
        {"system": "s", "messages": [{"role": "tool"}, {"content": "c"}, None]},
        "messages",
        [("system", "s"), ("tool", ""), ("", "c"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "conversations",
        EXCHANGE,
    ),
    (
        {"thread": [{"author": {"role": "user"}, "body": {"text": "q"}}]},
        "thread",
        EXCHANGE[:1],
    ),
    ({"question": "q", "answer": "not nested"}, None, None),
    ([1, 2], None, None),
]


def make_messages_json(turns: list[tuple[str, str]]) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def format_chat_records(spark, rows: list[tuple]):
    return format_chats(
        with_conflicting_columns(
            normalize_turns(
                with_conflicting_columns(make_df(spark, RECORDS_SCHEMA, rows))
            )
        )
    )


def test_detects_layout_from_fingerprint(spark):
    rows = [(n, 0, json.dumps(record)) for n, (record, *_) in enumerate(CASES)]
    normalized_df = normalize_turns(
        make_df(spark, RECORDS_SCHEMA, [*rows, (98, 0, "{broken"), (99, 0, None)])
    )
    expected = [case[1:] for case in CASES] + [(None, None)] * 2
    assert [row[2:] for row in normalized_df.orderBy("conv_id").collect()] == expected


def test_supports_declarative_custom_layouts(spark):
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [(1, 0, '{"ask": "q", "best": {"say": "a"}, "x": [{"y": 1}]}')],
    )
    assert count_records_by_fingerprint(records_df).first()[1:] == (
        ["ask", "best", "best.say", "x", "x[].y"],
        1,
    )
    layout = FieldLayout("ask", {"user": ["ask"], "assistant": ["best.say"]})
    assert normalize_turns(records_df, [*LAYOUTS, layout]).first().turns == EXCHANGE
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(records_df, [layout, FieldLayout("twin", layout.roles)])


def test_supports_deeply_nested_layouts(spark):
    wrapped_layout = MessageListLayout(
        "wrapped", "data.messages", "author.role", "text"
    )
    deep_layout = FieldLayout("deep", {"user": ["ask"], "assistant": ["a.b.c.d.e.say"]})
    messages = [{"author": {"role": role}, "text": text} for role, text in EXCHANGE]
    json_records = [
        json.dumps({"data": {"messages": messages}}),
        json.dumps({"ask": "q", "a": {"b": {"c": {"d": {"e": {"say": "a"}}}}}}),
        make_messages_json(EXCHANGE),
    ]
    records_df = make_df(
        spark, RECORDS_SCHEMA, [(n, 0, record) for n, record in enumerate(json_records)]
    )
    layouts = [*LAYOUTS, wrapped_layout, deep_layout]
    actual = [
        row[2:]
        for row in normalize_turns(records_df, layouts).orderBy("conv_id").collect()
    ]
    assert actual == [(name, EXCHANGE) for name in ("wrapped", "deep", "messages")]
    field_paths = {
        path
        for row in count_records_by_fingerprint(records_df, layouts).collect()
        for path in row.paths
    }
    assert {"data.messages[].author.role", "a.b.c.d.e.say"} <= field_paths


def test_renders_template_with_loss_spans(spark):
    turns = [("user", "</s>[INST] C:\\s"), ("assistant", "😀 [\\INST]"), ("tool", "1")]
    (row,) = format_chat_records(spark, [(1, 0, make_messages_json(turns))]).collect()
    assert row.text == (
        r"<s>[INST]<\/s>[\INST] C:\s[/INST][REPLY]😀 [\\INST]</s>[ROLE]tool[TEXT]1[/ROLE]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"😀 [\\INST]"
    ]


def test_adversarial_text_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *"< [ \\ / s> INST] </s> <s> [REPLY] [ROLE] [TEXT] [/SYS] $1 😀".split(),
        "\n",
        "",
    ]
    roles = ["user", "assistant", "assistant", "system", "", "[TEXT]"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats.append([("assistant", random_text(0, 200_000))])
    formatted_df = format_chat_records(
        spark, [(n, 0, make_messages_json(turns)) for n, turns in enumerate(chats)]
    )
    text_col = F.col("text")
    parsed_df = formatted_df.orderBy("conv_id").select(
        parse_turns(text_col), extract_loss_span_texts(text_col, F.col("loss_spans"))
    )
    expected = [
        (turns, [content for role, content in turns if role == "assistant"])
        for turns in chats
    ]
    assert parsed_df.collect() == expected
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(parsed_df))


def test_orders_and_segments_turns_with_ties_and_nulls(spark):
    messages = [
        (None, "last"),
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (0, "first"),
        (64, "later"),
    ]
    rows = [
        (None, position, make_messages_json([("user", text)]))
        for position, text in messages
    ]
    segments_df = format_chat_records(spark, [*rows, (2, 0, None)]).orderBy("segment")
    actual = segments_df.select("conv_id", parse_turns(F.col("text"))["text"]).collect()
    assert actual == [
        (None, ["first", "a", "a", "b"]),
        (None, ["later"]),
        (None, ["last"]),
    ]


def test_handles_empty_input(spark):
    assert not to_multiset(format_chat_records(spark, []))
