"""Parse blocks of the directory's LDIF exports into one record per subscription and file.

A subscription's attributes span several entries that share an ``mscId``. Each block is parsed
within its partition, and a single aggregation then selects each attribute's first value in file order.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions import ldif_arrow
from ringledger.functions.file_names import IS_SUBSCRIBER_FILE
from ringledger.functions.ldif_arrow import (
    NON_BASE64_PATTERN,
    POSITION_BYTES,
    LdifEntries,
    dialled_numbers,
    get_first_values,
    little_endian_numbers,
    parse_entries,
)
from ringledger.functions.profile import FORWARDING_LABELS, VALID_APN_MAPPINGS
from ringledger.functions.rules import build_conditional_sums
from ringledger.functions.text import trim_whitespace
from ringledger.schemas import ATTRIBUTES, LDIF_ATTRIBUTES, columns_ddl

cloudpickle.register_pickle_by_value(ldif_arrow)

RECORD_KEY = ("mscid", "cdrtime", "source_file")

# An entry lists one mapping per APN, and VoLTE needs only one of them to be valid.
_PREFERRED_VALUES = {"EpsIndMappingContextId": VALID_APN_MAPPINGS}
_DECODERS = {name.upper(): dialled_numbers for name in FORWARDING_LABELS}
_DECODERS["SCHAR"] = little_endian_numbers
_KEY_VALUES = {
    "msisdn": "MSISDN",
    "tick": "TICK",
    "apn_mapping": "EpsIndMappingContextId",
}


def summarize_entries(blocks: DataFrame) -> DataFrame:
    """Return each entry's subscription, attribute count and key values for inspecting an export."""

    def summarize_batch(entries: LdifEntries) -> pa.RecordBatch:
        attr_counts = np.bincount(entries.entry, minlength=entries.heads.num_rows)
        batch = entries.heads.append_column(
            "attr_count", pa.array(attr_counts, pa.int32())
        )
        for column, attribute in _KEY_VALUES.items():
            batch = batch.append_column(column, entries.column(attribute))
        return batch

    base_schema = (
        "file_name string, block_no bigint, entry_no int, mscid string, attr_count int"
    )
    return _map_entries(
        blocks, summarize_batch, f"{base_schema}, {columns_ddl(_KEY_VALUES, 'string')}"
    )


def parse_subscriber_records(blocks: DataFrame, cdrtime: Column) -> DataFrame:
    """Return one row with all attributes per file and subscription that has an MSISDN.

    ``cdrtime`` is an expression that derives each row's date from its ``file_name``.
    """
    return finalize_records(merge_fragments(record_fragments(blocks, cdrtime)))


def record_fragments(blocks: DataFrame, cdrtime: Column) -> DataFrame:
    """Extract partial records from each batch of blocks, prefixing values with their file position.

    The prefix makes the first value in the file the minimum. Fragments can therefore be merged in
    any order and any number of times: per task, per micro-batch or after an earlier merge.
    """
    fragments = _map_entries(
        blocks,
        lambda entries: get_first_values(entries, LDIF_ATTRIBUTES, _DECODERS),
        f"mscid string, file_name string, {columns_ddl(ATTRIBUTES, 'binary')}",
    )
    with_date = fragments.filter("mscid IS NOT NULL").withColumn("cdrtime", cdrtime)
    return with_date.withColumnRenamed("file_name", "source_file")


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments by record key, keeping each attribute's first value in file order."""
    first_values = (F.expr(f"min({name}) AS {name}") for name in ATTRIBUTES)
    return fragments.groupBy(*RECORD_KEY).agg(*first_values)


def finalize_records(merged_fragments: DataFrame) -> DataFrame:
    """Strip the position prefixes from merged fragments and drop records without an MSISDN."""
    value_exprs = (
        f"string(substr({name}, {POSITION_BYTES + 1})) AS {name}" for name in ATTRIBUTES
    )
    return merged_fragments.filter("msisdn IS NOT NULL").selectExpr(
        *RECORD_KEY, *value_exprs
    )


def file_statistics(blocks: DataFrame) -> DataFrame:
    """Count entries read, drops by reason and records produced for each subscriber file."""
    subscriptions = (
        summarize_entries(blocks)
        .groupBy("file_name", "mscid")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("count_if(msisdn <> '') AS numbers"),
        )
    )
    files = blocks.select("file_name").distinct().filter(IS_SUBSCRIBER_FILE)
    outcome_conditions = {
        "subscriptions": "mscid IS NOT NULL",
        "records": "mscid IS NOT NULL AND numbers > 0",
        "dropped_without_msisdn": "mscid IS NOT NULL AND numbers = 0",
    }
    return (
        subscriptions.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *build_conditional_sums(
                {"entries": "true", "entries_without_mscid": "mscid IS NULL"},
                "entry_count",
            ),
            *build_conditional_sums(outcome_conditions),
        )
    )


def summarize_binary_values(blocks: DataFrame) -> DataFrame:
    """Count and decode each distinct base64 forwarding number and charging class."""
    pattern = rf"(?md)^[ \t\r]*+((?:{'|'.join(_DECODERS)})[ \t\r]*+:.*)"
    lines = blocks.filter(IS_SUBSCRIBER_FILE).select(
        F.explode(F.regexp_extract_all("body", F.lit(pattern), 1)).alias("line")
    )
    value_counts = lines.groupBy(
        trim_whitespace(F.substring_index("line", ":", 1)).alias("attr"),
        trim_whitespace(F.expr("substr(line, instr(line, ':') + 1)")).alias(
            "raw_value"
        ),
    ).agg(F.count("*").alias("occurrences"))
    is_charging_class = F.col("attr") == "SCHAR"
    raw_value = F.col("raw_value")
    # Spark has no arbitrary-precision integers, so decode the few charging classes in a Python UDF.
    charging_class = F.arrow_udf(little_endian_numbers, "string")(
        F.when(is_charging_class, raw_value)
    )
    decoded = F.when(is_charging_class, charging_class).otherwise(
        _decode_dialled_number(raw_value)
    )
    return value_counts.select(
        "attr", "raw_value", decoded.alias("decoded"), "occurrences"
    )


def _decode_dialled_number(encoded: Column) -> Column:
    base64_chars = F.regexp_replace(encoded, NON_BASE64_PATTERN, "")
    is_valid_base64 = (F.length(base64_chars) % 4 == 0) & base64_chars.rlike(
        "^[^=]+={0,2}$"
    )
    digits = F.substr(
        F.lower(F.hex(F.try_to_binary(base64_chars, F.lit("base64")))), F.lit(3)
    )
    return F.when(
        is_valid_base64 & (digits != ""), F.regexp_replace(digits, "(.)(.)", "$2$1")
    )


def _map_entries(
    blocks: DataFrame, transform: Callable[[LdifEntries], pa.RecordBatch], schema: str
) -> DataFrame:
    """Parse each Arrow batch of subscriber file blocks and apply ``transform`` to its entries."""

    def parse_batches(batches):
        for batch in batches:
            yield transform(parse_entries(batch.sort_by("block_no"), _PREFERRED_VALUES))

    subscriber_blocks = blocks.filter(IS_SUBSCRIBER_FILE).select(
        "file_name", "block_no", "body"
    )
    return subscriber_blocks.mapInArrow(parse_batches, schema)
