"""Reader for the manually maintained audit sheet, saved as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.schemas import columns_ddl
from ringledger.sources.folders import RECORD_NO, STRICT_READ_OPTIONS
from ringledger.storage.exports import CSV_OPTIONS
from ringledger.storage.filesystem import literal_path

# The sheet's columns from left to right; an empty column separates the three lists.
SHEET_LAYOUT = (
    "pc2",
    "pc2_status",
    "gap_1",
    "pc3",
    "pc3_status",
    "gap_2",
    "gt",
    "gt_status",
    "gt_node",
    "gt_comment",
)


def read_audit_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the data rows of one CSV file, numbered from 2 to account for the header."""
    reader = spark.read.schema(columns_ddl(SHEET_LAYOUT, "string")).options(
        **CSV_OPTIONS, **STRICT_READ_OPTIONS
    )
    sheet_df = reader.csv(literal_path(path))
    return sheet_df.select(F.expr(f"{RECORD_NO} + 1 AS row_no"), "*").drop(
        "gap_1", "gap_2"
    )
