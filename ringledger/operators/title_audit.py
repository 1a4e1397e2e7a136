"""Reconcile the register against the actual switch configuration."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import first_matching_label, build_conditional_sums
from ringledger.functions.text import contains_text
from ringledger.operators.register import IS_TITLE, IS_UNDEFINED

_NODE_COLUMNS = ("sheet_node", "mml_node", "log_node")
_NODE_NAMES = ", ".join(
    f"if({node} <> '', upper({node}), NULL)" for node in _NODE_COLUMNS
)

# Report labels identify each source of switch data by its vendor.
ISSUES = {
    "Missing in Audit CSV": "NOT in_sheet",
    "Missing in Huawei": "NOT in_mml",
    "Missing in Ericsson": "NOT in_log",
    "Node name mismatch": f"least({_NODE_NAMES}) <> greatest({_NODE_NAMES})",
}
NO_ISSUE, ANY_ISSUE = "OK", "any"


def reconcile_titles(
    register: DataFrame, configured_titles: DataFrame, logged_titles: DataFrame
) -> DataFrame:
    """Return one row per global title in any source, with each source's first entry and any issues.

    The sources are unioned and grouped by title once to avoid joins.
    """
    sources = {
        "sheet": register.filter(IS_TITLE).selectExpr(
            "code AS gt", "struct(row_no, node, status, remark) AS sheet"
        ),
        "mml": configured_titles.selectExpr(
            "gt", "struct(file_name, line_no, node) AS mml"
        ),
        "log": logged_titles.selectExpr("gt", "struct(file_name, pc, node) AS log"),
    }
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources.values()
    )
    issue_labels = F.concat_ws(
        "; ", *(F.when(F.expr(condition), issue) for issue, condition in ISSUES.items())
    )
    return (
        entries.groupBy("gt")
        .agg(*(F.min(source).alias(source) for source in sources))
        .selectExpr(
            "gt",
            *(f"{source} IS NOT NULL AS in_{source}" for source in sources),
            "sheet.node AS sheet_node",
            "sheet.status AS sheet_status",
            "sheet.remark AS sheet_comment",
            "mml.node AS mml_node",
            "log.node AS log_node",
            "log.pc AS log_pc",
        )
        .fillna("")
        .withColumn(
            "audit_result", F.when(issue_labels == "", NO_ISSUE).otherwise(issue_labels)
        )
    )


def filter_report(
    report: DataFrame, issue: str | None = None, search_text: str | None = None
) -> DataFrame:
    """Filter a report by issue (a key of :data:`ISSUES`, 'any' or 'OK') and by search text."""
    audit_result = F.col("audit_result")
    if issue == ANY_ISSUE:
        report = report.filter(audit_result != NO_ISSUE)
    elif issue in (NO_ISSUE, *ISSUES):
        report = report.filter(audit_result.contains(issue))
    elif issue is not None:
        raise ValueError(
            f"unknown issue {issue!r}; choose from {[ANY_ISSUE, NO_ISSUE, *ISSUES]}"
        )
    string_cols = [name for name, data_type in report.dtypes if data_type == "string"]
    return (
        report.filter(contains_text(string_cols, F.lit(search_text)))
        if search_text
        else report
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Return one row of title counts: total, matching, with issues, and per issue type."""
    issue_cols = (
        "missing_in_sheet",
        "missing_in_mml",
        "missing_in_log",
        "node_mismatch",
    )
    summary_conditions = {
        "total_gts": "true",
        "matching": f"audit_result = '{NO_ISSUE}'",
        "issues": f"audit_result <> '{NO_ISSUE}'",
    }
    return report.agg(
        *build_conditional_sums(
            summary_conditions | dict(zip(issue_cols, ISSUES.values()))
        )
    )


def find_point_code_conflicts(
    register: DataFrame, configured_titles: DataFrame, logged_titles: DataFrame
) -> DataFrame:
    """Find point codes used by switches but marked as free in, or missing from, the register."""
    used_codes = configured_titles.selectExpr(
        "spc_as_pc AS pc", "gt", "file_name AS mml_file", "NULL AS log_file"
    ).union(logged_titles.selectExpr("pc", "gt", "NULL", "file_name"))
    registered_codes = (
        register.filter(f"NOT {IS_TITLE}")
        .groupBy(F.col("code").alias("pc"))
        .agg(F.expr(f"bool_or({IS_UNDEFINED}) AS free"))
    )
    conflict_rules = {"not_listed": "free IS NULL", "listed_as_free": "free"}
    return (
        used_codes.filter("pc <> ''")
        .groupBy("pc")
        .agg(
            F.count_distinct("mml_file").alias("mml_files"),
            F.count_distinct("log_file").alias("log_files"),
            F.count_distinct("gt").alias("titles"),
        )
        .join(registered_codes, "pc", "left")
        .withColumn("finding", first_matching_label(conflict_rules))
        .filter("finding IS NOT NULL")
        .select("pc", "finding", "mml_files", "log_files", "titles")
    )
