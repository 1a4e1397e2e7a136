"""Parse global title routes from switch terminal logs.

A route combines three printouts from one log: global title to routing case, routing case to point
codes, and point code to node name. Each log is one self-contained row, so printouts are extracted
in a single scan and shuffled once by file. All windows and aggregations reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.carriers import HOME_GLOBAL_TITLE_PREFIX
from ringledger.functions.rules import first_matching_label
from ringledger.functions.text import extract_first_group, trim_whitespace

# Commands that mark the start of each printout, and regexes for parsing its lines.
_TITLES_COMMAND = "<c7gsp;"
_CASES_COMMAND = "<c7gcp:gtrc=all;"
_NODES_COMMAND = "<c7spp:sp=all;"
_TITLE_LINE_PATTERN = (
    rf"^(?:\d+\s+){{3}}(?={HOME_GLOBAL_TITLE_PREFIX})(\d{{12,}})\s+(\d+)"
)
_NODE_LINE_PATTERN = r"^([\d-]+)\s++(?:OWNSP\s+)?+(?!OWNSP(?!\S))(\S+)"
_PLAIN_CASE_PATTERN = r"^(\d+)(?:\s+\S+){3}"
_POINT_CODE_PATTERN = r"(?<!\S)\d+-\d+\S*"
_PRIORITY_CASE_PATTERN = r"^(\d+)(?:\s+\d+){2}\s+\d+-\d"
_PRIORITY_CODE_PATTERN = r"^(?:\d+\s+){2,3}(\d+-\d+)"


def parse_routing_cases(logs: DataFrame) -> DataFrame:
    """Return the distinct point codes for each routing case in each log."""
    cases = _with_routing_cases(_extract_printout_lines(logs, _CASES_COMMAND))
    return (
        cases.filter("gtrc <> '' AND pc <> ''")
        .select("file_name", "gtrc", "pc")
        .distinct()
    )


def logged_titles(logs: DataFrame) -> DataFrame:
    """Return one row per log, home global title and routed point code, with the node name.

    If a title or point code is defined more than once, its last definition is used.
    """

    def extract_field(command: str, pattern: str, group: int) -> Column:
        return F.when(
            F.col("command") == command, F.regexp_extract("line", pattern, group)
        )

    lines = _with_routing_cases(
        _extract_printout_lines(logs, _TITLES_COMMAND, _CASES_COMMAND, _NODES_COMMAND)
    )
    parsed_lines = lines.select(
        "file_name",
        F.expr("shiftleft(bigint(printout_no), 32) + line_no AS place"),
        extract_field(_TITLES_COMMAND, _TITLE_LINE_PATTERN, 1).alias("gt"),
        extract_field(_TITLES_COMMAND, _TITLE_LINE_PATTERN, 2).alias("title_case"),
        "gtrc",
        F.coalesce("pc", extract_field(_NODES_COMMAND, _NODE_LINE_PATTERN, 1)).alias(
            "pc"
        ),
        extract_field(_NODES_COMMAND, _NODE_LINE_PATTERN, 2).alias("node"),
    )
    # Aggregate to one row per title (with its case) and per point code (with its node and cases).
    cases_expr = (
        "if(gt <> '', array(max_by(title_case, place)), collect_set(nullif(gtrc, '')))"
    )
    definitions = parsed_lines.groupBy("file_name", "gt", "pc").agg(
        F.expr(f"{cases_expr} AS cases"),
        F.expr("max_by(node, place) FILTER (WHERE node <> '') AS node"),
    )
    return (
        definitions.withColumn(
            "gtrc", F.expr("explode(if(gt <> '' OR pc <> '', cases, NULL))")
        )
        .groupBy("file_name", "gtrc")
        .agg(
            F.collect_list("gt").alias("titles"),
            F.expr("collect_list(if(pc <> '', struct(pc, node), NULL)) AS routes"),
        )
        .select("file_name", F.explode("titles").alias("gt"), "gtrc", "routes")
        .select("file_name", "gt", "gtrc", F.inline_outer("routes"))
        .fillna("")
    )


def _extract_printout_lines(logs: DataFrame, *commands: str) -> DataFrame:
    """Extract trimmed, numbered lines from every complete printout of the given commands."""
    matches = (
        F.regexp_extract_all("log_text", F.lit(f"(?s){command}(.*?)END"), 1)
        for command in commands
    )
    printouts_by_command = F.map_from_arrays(F.lit(list(commands)), F.array(*matches))
    lines = F.posexplode(F.split("printout", "\n")).alias("line_no", "line")
    return (
        logs.select(
            "file_name", F.explode(printouts_by_command).alias("command", "printouts")
        )
        .repartition("file_name")
        .select(
            "file_name",
            "command",
            F.posexplode("printouts").alias("printout_no", "printout"),
        )
        .select("file_name", "command", "printout_no", lines)
        .withColumn("line", trim_whitespace("line"))
    )


def _with_routing_cases(lines: DataFrame) -> DataFrame:
    """Add the routing case ``gtrc`` and explode each line to one row per point code ``pc``.

    Lines without a point code are kept. A header line determines the table format: the plain format
    lists a case and all its point codes on one line, while the priority format lists one point code
    per line and includes the case only on the first, so the case is forward-filled.
    """
    header_template = "startswith(line, 'GTRC') AND contains(line, '{}')"
    format_rules = {
        "plain": header_template.format("PSP"),
        "priority": header_template.format("PRIO"),
    }
    printout_window = Window.partitionBy("file_name", "command", "printout_no").orderBy(
        "line_no"
    )
    is_priority = F.col("form") == "priority"
    line = F.when(F.col("command") == _CASES_COMMAND, F.col("line"))
    priority_case = F.last(
        F.when(is_priority, extract_first_group(line, _PRIORITY_CASE_PATTERN)),
        ignorenulls=True,
    )
    routing_case = F.when(is_priority, priority_case.over(printout_window)).otherwise(
        extract_first_group(line, _PLAIN_CASE_PATTERN)
    )
    point_codes = F.when(
        is_priority, F.regexp_extract_all(line, F.lit(_PRIORITY_CODE_PATTERN), 1)
    ).otherwise(F.regexp_extract_all(line, F.lit(_POINT_CODE_PATTERN), 0))
    return (
        lines.withColumn(
            "form",
            F.last(first_matching_label(format_rules), ignorenulls=True).over(
                printout_window
            ),
        )
        .withColumn("gtrc", routing_case)
        .withColumn("pc", F.explode_outer(point_codes))
    )
