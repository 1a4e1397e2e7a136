"""Synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.columns import WORD_PATTERN
from ringledger.llm.tables import SCHEMAS
from tests.support import to_multiset, make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    """doc row node size shard slot kept content host page line words start block rank
    n_tokens n_words digest payload removed turns layout _key_hash _range""".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words so that texts with different seeds share no word sequence."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghé", k=7)) for _ in range(num_words))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c ", "en", "a"),
    (4, "one", "en", "b"),
    (None, random_text(1, 40), "en", "b"),
    (None, random_text(2, 40), None, None),
    (5, random_text(3, 30), "en", "a"),
    (5, random_text(3, 30), "en", "a"),
    (6, random_text(4, 30), "en", "b"),
    (6, random_text(5, 30), "en", "b"),
    (7, random_text(6, 60_000), "fr", "é"),
    (-8, "Ünï\x00code 😀 字字字\u00a0<s> <|endoftext|>\n\n  end ", "xx", ""),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) tuples; omitted columns are null."""
    return make_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, table_name: str, sql: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
