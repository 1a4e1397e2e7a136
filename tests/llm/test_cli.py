"""Smoke tests that each CLI command reads a Parquet table and writes its output."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringledger.llm.cli import main
from tests.llm.support import random_text

TEXTS = [random_text(0, 30), random_text(0, 30), random_text(1, 30), "short"]
# The chat record is synthetic test data.
RECORDS = ['{"prompt": "q", "completion": "a"}'] * 3 + ["{}"]
COMMANDS = [
    ("archive --captured-at 2026-01-04T12:00:00Z", "index", 4),
    ("extract", "", 4),
    ("clean", "", 3),
    ("deduplicate --percent 90", "", 3),
    ("decontaminate --benchmark {table}", "", 1),
    ('mix --weights {{"a":1}} --share 2', "", 8),
    ("shard --shards 2", "", 4),
    ("count --tokenizer {tokenizers}/piece_bpe_32k.model", "", 4),
    ("pack --tokenizer {tokenizers}/byte_bpe_50k.json", "index", 4),
    ("chats", "unknown", 1),
]


@pytest.mark.parametrize(("line", "part", "rows"), COMMANDS)
def test_command_writes_expected_row_count(spark, tmp_path, line, part, rows):
    input_path = tmp_path / "table.parquet"
    id_columns = dict.fromkeys(
        ("doc_id", "page_id", "item_id", "conv_id", "position"), range(4)
    )
    text_columns = {
        "text": TEXTS,
        "html": TEXTS,
        "record": RECORDS,
        "url": ["u"] * 4,
        "source": ["a"] * 4,
    }
    pq.write_table(pa.table(id_columns | text_columns), input_path)
    args = line.format(table=input_path, tokenizers=os.environ["TOKENIZER_DIR"]).split()
    main([*args, str(input_path), str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out" / part)) == rows
