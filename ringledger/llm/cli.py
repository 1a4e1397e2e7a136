"""CLI with one subcommand per operator. Parameters after the input and output become options."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ringledger.llm import (
    chat_layouts,
    chat_template,
    decontamination,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    site_style,
    token_counts,
    warc,
)
from ringledger.llm.vocabulary import Vocabulary
from ringledger.session import build_session
from ringledger.storage.workspace import written


def archive(pages: DataFrame, out: str, captured_at: str = "") -> None:
    """Write pages (page_id, url, html) as WARC archives with an ISO capture time (default: now)."""
    capture_time = (
        datetime.fromisoformat(captured_at) if captured_at else datetime.now(UTC)
    )
    warc.write_archives(pages, out, capture_time)


def extract(pages: DataFrame, out: str) -> None:
    """Extract the main text of pages (page_id, url, html)."""
    site_style.extract_main_text(pages).write.parquet(out)


def clean(documents: DataFrame, out: str, host: str = "source") -> None:
    """Remove per-host boilerplate lines and drop documents that fail the quality rules."""
    quality.clean_documents(documents, quality.QualityRules(host)).write.parquet(out)


def deduplicate(documents: DataFrame, out: str, percent: int = 80) -> None:
    """Keep one document from each group of near duplicates."""
    groups = near_duplicates.find_near_duplicates(documents, percent)
    near_duplicates.remove_near_duplicates(documents, groups).write.parquet(out)


def decontaminate(
    documents: DataFrame, out: str, benchmark: str, edit_percent: int = 20
) -> None:
    """Drop documents that contain a benchmark item (item_id, text)."""
    items = documents.sparkSession.read.parquet(benchmark)
    leaks = decontamination.find_leaks(
        documents, items, decontamination.Tolerance(edit_percent)
    )
    decontamination.drop_contaminated_documents(documents, leaks).write.parquet(out)


def mix(
    documents: DataFrame, out: str, weights: str, share: float = 1.0, seed: int = 0
) -> None:
    """Mix sources according to weights given as a JSON object."""
    plan = mixing.plan_mix(
        mixing.compute_corpus_stats(documents), json.loads(weights), share, seed=seed
    )
    plan.apply(documents).write.parquet(out)


def shard(documents: DataFrame, out: str, shards: int = 24) -> None:
    """Write documents partitioned into shards of roughly equal byte size."""
    sharded = sharding.shard_documents(documents, shards).apply(documents)
    sharded.write.parquet(out, partitionBy="shard")


def count(documents: DataFrame, out: str, tokenizer: str, limit: int = 4096) -> None:
    """Count each document's tokens with a tokenizer file."""
    token_counts.count_tokens(
        documents, Vocabulary.load(tokenizer, "."), limit
    ).write.parquet(out)


def pack(
    documents: DataFrame, out: str, tokenizer: str, row_length: int = 4096
) -> None:
    """Write documents as packed matrices of token ids."""
    packing.pack_documents(documents, Vocabulary.load(tokenizer, "."), out, row_length)


def chats(records: DataFrame, out: str) -> None:
    """Format JSON records (conv_id, position, record) and list those with an unknown layout."""
    turns = written(chat_layouts.normalize_turns(records), f"{out}/turns")
    chat_template.format_chats(turns).write.parquet(f"{out}/formatted")
    turns.filter("layout IS NULL").select("conv_id", "position").write.parquet(
        f"{out}/unknown"
    )


_COMMANDS = (
    archive,
    extract,
    clean,
    deduplicate,
    decontaminate,
    mix,
    shard,
    count,
    pack,
    chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="ringledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument("table", help="the Parquet file or folder to read")
        subparser.add_argument("out", help="the new folder to write")
        for param in list(inspect.signature(command).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            required = param.default is param.empty
            kwargs = {"required": True} if required else {"default": param.default}
            subparser.add_argument(flag, type=param.annotation, **kwargs)
    options = vars(parser.parse_args(argv))
    options.pop("command")(
        build_session().read.parquet(options.pop("table")), **options
    )
