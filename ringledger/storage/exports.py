"""CSV exports for end users and spreadsheets."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# RFC 4180 quoting that preserves commas, quotes, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write a DataFrame to a new directory as CSV with a header. Fails if the path exists.

    Sort order is preserved across the part files when they are read in file name order.
    """
    df.write.format("csv").options(**CSV_OPTIONS).save(path, partitionBy=folder_per)
    log.info("exported %s", path)
