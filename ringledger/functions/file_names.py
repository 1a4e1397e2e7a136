"""Derive the export type and date from file names in the LDIF drop folder."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_LDIF_FILE = "(endswith(file_name, '.ldif') OR endswith(file_name, '.ldif.gz'))"
IS_PORTING_FILE = f"{IS_LDIF_FILE} AND startswith(file_name, 'MNP_')"
IS_SUBSCRIBER_FILE = f"{IS_LDIF_FILE} AND left(file_name, 4) NOT RLIKE '(?i)mnp[_.]'"


def parse_file_date(default: date | None = None) -> Column:
    """Parse the first eight consecutive digits of ``file_name`` as a date, or use ``default``."""
    digits = F.regexp_extract("file_name", "[0-9]{8}", 0)
    parsed_date = F.when(digits >= "0001", F.try_to_date(digits, "yyyyMMdd"))
    return parsed_date if default is None else F.coalesce(parsed_date, F.lit(default))
