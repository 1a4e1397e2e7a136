"""Parse global titles and dialled-prefix routes from switch configuration exports (MML).

File-level context is aggregated per file and joined back to the lines, so a large export can be
parsed in parallel across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.carriers import HOME_GLOBAL_TITLE_PREFIX
from ringledger.functions.text import parse_hex, trim_whitespace
from ringledger.operators.partitioning import join_lookup

# The syntax of the commands and block headers in an export.
_TITLE_COMMAND = "ADD SCCPGT:GTNM="
_GROUP_COMMAND = "ADD SCCPGTG:GTGNM="
_PREFIX_COMMAND = "ADD CNACLD"
_TITLE_PATTERN = (
    rf"""(?s){_TITLE_COMMAND}"([^"]*)"(?>.*?ADDR=K')([^,]*+),(?>.*?GTGNM=")([^"]*)\""""
)
_GROUP_PATTERN = rf"""(?s){_GROUP_COMMAND}"([^"]*)".*?OPC="H'(\p{{XDigit}}+)\""""
_POINT_CODE_PATTERN = r"""SPC="H'(\p{XDigit}+)\""""
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_DIALLED_PREFIX_PATTERN = rf"PFX=(?!{_WHITESPACE_PATTERN}\z)([^,]+)"
_ROUTE_NAME_PATTERN = 'RSNAME="([^"]+)"'
_HEADER_PATTERN = r"\*\s*MOC\s*="
_PREFIX_HEADER_PATTERN = _HEADER_PATTERN + r"\s*CNACLD\s*\*"

_TITLE_DIGITS = 12
# The parsers ignore lines that contain none of these keywords.
KEYWORDS = ("SCCPGT", "CNACLD", "MOC")


def configured_titles(lines: DataFrame) -> DataFrame:
    """Extract each home global title with its node, its point code and its group's point code."""
    text = F.col("line_text")
    commands = lines.filter(
        text.contains(_TITLE_COMMAND) & text.contains(HOME_GLOBAL_TITLE_PREFIX)
    )
    node, title, group = (
        trim_whitespace(F.regexp_extract(text, _TITLE_PATTERN, index))
        for index in (1, 2, 3)
    )
    point_code = F.regexp_extract(
        F.regexp_extract(text, _TITLE_PATTERN, 0), _POINT_CODE_PATTERN, 1
    )
    titles = commands.withColumns(
        {"gt": title, "node": node, "gtgnm": group, "spc_hex": point_code}
    ).filter(
        F.col("gt").rlike(
            rf"\A(?={HOME_GLOBAL_TITLE_PREFIX})[0-9]{{{_TITLE_DIGITS}}}\z"
        )
    )

    # Nodes whose second letter is B or R belong to signalling network 3, all others to network 2.
    network = F.expr("if(substr(node, 2, 1) IN ('B', 'R', 'b', 'r'), '3', '2')")

    def format_point_code(column: str) -> Column:
        return F.when(F.col(column) > 0, F.concat_ws("-", network, column)).otherwise(
            ""
        )

    return (
        join_lookup(titles, _parse_title_groups(lines), ["file_name", "gtgnm"])
        .withColumn("spc_dec", parse_hex(F.col("spc_hex")))
        .select(
            "file_name",
            "line_no",
            "gt",
            "node",
            "gtgnm",
            F.concat(network, F.lit("-PC")).alias("pc_type"),
            "spc_dec",
            format_point_code("spc_dec").alias("spc_as_pc"),
            "grp_opc_dec",
            format_point_code("grp_opc_dec").alias("grp_opc_as_pc"),
        )
    )


def parse_prefix_routes(lines: DataFrame) -> DataFrame:
    """Extract the dialled prefixes and their routes from the first CNACLD block of each export.

    A pre-filtered export has no header, so the first command can also start the block.
    """
    text = F.col("line_text")
    # A substring check before each regex is cheaper and is pushed down to the scan.
    contains = text.contains
    is_header = text.rlike(_HEADER_PATTERN)
    is_prefix_header = text.rlike(_PREFIX_HEADER_PATTERN)
    is_command = text.rlike(rf"\A{_WHITESPACE_PATTERN}{_PREFIX_COMMAND}") & ~(
        contains("MOC") & is_header
    )

    block_ends = (
        lines.withColumn("opens", contains("CNACLD") & (is_command | is_prefix_header))
        .filter(F.col("opens") | (contains("MOC") & is_header))
        .groupBy("file_name")
        .agg(
            F.expr("min(if(opens, line_no, NULL)) AS opens_at"),
            F.expr("collect_list(if(opens, NULL, line_no)) AS headers"),
        )
        .selectExpr(
            "file_name", "array_min(filter(headers, at -> at > opens_at)) AS closes_at"
        )
    )
    has_required_fields = text.rlike(_DIALLED_PREFIX_PATTERN) & text.rlike(
        _ROUTE_NAME_PATTERN
    )
    routes = lines.filter(
        contains(_PREFIX_COMMAND) & is_command & has_required_fields
    ).select(
        "file_name",
        "line_no",
        trim_whitespace(F.regexp_extract(text, _DIALLED_PREFIX_PATTERN, 1)).alias(
            "pfx"
        ),
        trim_whitespace(F.regexp_extract(text, _ROUTE_NAME_PATTERN, 1)).alias("rsname"),
    )
    in_block = "closes_at IS NULL OR line_no < closes_at"
    return (
        join_lookup(routes, block_ends, ["file_name"])
        .filter(in_block)
        .drop("closes_at")
    )


def route_statistics(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Count prefix entries, distinct prefixes and distinct routes per ``file_name`` in ``files``."""
    counts = routes.groupBy("file_name").agg(
        F.count("*").alias("entries"),
        F.count_distinct("pfx").alias("prefixes"),
        F.count_distinct("rsname").alias("routes"),
    )
    return (
        files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )


def _parse_title_groups(lines: DataFrame) -> DataFrame:
    """Return the point code from the last definition of each title group in each file."""
    text = F.col("line_text")
    point_code = F.max_by(F.regexp_extract(text, _GROUP_PATTERN, 2), "line_no")
    return (
        lines.filter(text.contains(_GROUP_COMMAND) & text.rlike(_GROUP_PATTERN))
        .groupBy("file_name", F.regexp_extract(text, _GROUP_PATTERN, 1).alias("gtgnm"))
        .agg(parse_hex(point_code).alias("grp_opc_dec"))
    )
