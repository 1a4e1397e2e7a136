"""Parse number-portability LDIF exports into porting records and select the files to load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.file_names import (
    IS_PORTING_FILE,
    IS_SUBSCRIBER_FILE,
    parse_file_date,
)
from ringledger.functions.rules import first_matching_label
from ringledger.functions.text import trim_whitespace

# A smaller export contains at most a header, which indicates a failed transfer.
MIN_PORTING_FILE_BYTES = 100

_ATTRIBUTES = ("MSISDN", "NPREFIX", "SUBSTYPE")
_WHITESPACE_PATTERN = r"[ \t\r]*+"


def parse_porting_records(blocks: DataFrame) -> DataFrame:
    """Return one row per entry with an MSISDN and routing code, dated from the file name."""
    entries = blocks.select(
        "file_name", F.explode(F.split("body", r"\n\r*\n")).alias("entry")
    )
    # Emit the attributes through a generator so the filter below does not re-evaluate the regexes.
    raw_attributes = F.struct(
        *(
            _extract_last_attribute_line(name).alias(name.lower())
            for name in _ATTRIBUTES
        )
    )
    return (
        entries.select("file_name", F.inline(F.array(raw_attributes)))
        .withColumns(
            {
                name.lower(): _parse_line_value(F.col(name.lower()))
                for name in _ATTRIBUTES
            }
        )
        .filter("length(msisdn) >= 4 AND nprefix <> ''")
        .select(
            parse_file_date().alias("mnp_date"),
            "msisdn",
            F.expr("left(msisdn, 4) AS prefix"),
            "nprefix",
            "substype",
            F.col("file_name").alias("source_file"),
        )
    )


def classify_drop_folder_files(
    listing: DataFrame, details: DataFrame, run_date: date
) -> DataFrame:
    """Classify each listed file and decide whether the nightly run for ``run_date`` loads it."""
    file_kinds = {"UDC": IS_SUBSCRIBER_FILE, "MNP": IS_PORTING_FILE}
    skip_conditions = {
        "ignore": "file_kind = 'OTHER'",
        "other_day": f"file_kind = 'UDC' AND NOT contains(file_name, '{run_date:%Y%m%d}')",
        "no_date": "file_kind = 'MNP' AND file_date IS NULL",
        "too_small": f"file_kind = 'MNP' AND size_bytes < {MIN_PORTING_FILE_BYTES}",
        "already_stored": "file_kind = 'MNP' AND stored",
    }
    loaded_dates = details.selectExpr(
        "mnp_date AS file_date", "true AS stored"
    ).distinct()
    return (
        listing.withColumns(
            {
                "file_kind": first_matching_label(file_kinds, "'OTHER'"),
                "file_date": parse_file_date(),
            }
        )
        .join(loaded_dates, "file_date", "left")
        .withColumn("decision", first_matching_label(skip_conditions, "'load'"))
        .select("file_name", "file_kind", "file_date", "size_bytes", "decision")
    )


def _extract_last_attribute_line(name: str) -> Column:
    """Extract the text after the first ':' on the attribute's last line in ``entry``, or ''.

    The first '::' takes precedence as the delimiter, so a line with a later '::' belongs to a
    different attribute.
    """
    return F.regexp_extract(
        "entry",
        rf"(?md)\A(?s:.*)^{_WHITESPACE_PATTERN}{name}{_WHITESPACE_PATTERN}:(:.*|(?!.*::).*)",
        1,
    )


def _parse_line_value(raw_value: Column) -> Column:
    """Trim an attribute value, also stripping '=' padding if the delimiter is '::'.

    Values after '::' only look like base64, so they are not decoded.
    """
    unpadded = F.rtrim(trim_whitespace(F.substr(raw_value, F.lit(2))), F.lit("="))
    return F.when(raw_value.startswith(":"), unpadded).otherwise(
        trim_whitespace(raw_value)
    )
