"""Parse and query the manually maintained register of point codes (PC) and global titles (GT)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import quoted, build_stack_expr, build_conditional_sums
from ringledger.functions.text import contains_text, trim_whitespace
from ringledger.operators.groups import with_empty_groups, with_position

IS_TITLE = "kind = 'GT'"
IS_UNDEFINED = "lower(status) = 'not defined'"
# An undefined global title may still be in use, so it is free only if explicitly marked as such.
IS_FREE_CODE = (
    f"{IS_UNDEFINED} AND (NOT {IS_TITLE} "
    "OR contains(lower(node), 'free to use') OR contains(lower(remark), 'free to use'))"
)
_IS_DEFINED = f"if({IS_TITLE}, lower(status) = 'defined', NOT {IS_UNDEFINED})"

# Source sheet columns for the code, status, node and remark fields of each resource kind.
_FIELDS = ("code", "status", "node", "remark")
_SHEET_COLUMNS = {
    "2-PC": ("pc2", "pc2_status"),
    "3-PC": ("pc3", "pc3_status"),
    "GT": ("gt", "gt_status", "gt_node", "gt_comment"),
}


def parse_audit_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot the sheet's three side-by-side lists into one register row per non-empty code."""
    source_cols = [name for columns in _SHEET_COLUMNS.values() for name in columns]
    cleaned_cols = {name: trim_whitespace(name) for name in source_cols} | {
        "gt": _parse_title_number()
    }
    stack_rows = (
        [quoted(kind), *columns] + ["''"] * (len(_FIELDS) - len(columns))
        for kind, columns in _SHEET_COLUMNS.items()
    )
    stack_expr = build_stack_expr(f"kind, {', '.join(_FIELDS)}", stack_rows)
    return (
        sheet.fillna("")
        .withColumns(cleaned_cols)
        .selectExpr("row_no", stack_expr)
        .filter("code <> ''")
    )


def get_invalid_titles(sheet: DataFrame) -> DataFrame:
    """Return the non-empty ``gt`` cells that :func:`parse_audit_sheet` drops as invalid numbers."""
    return sheet.filter(
        (trim_whitespace("gt") != "") & (_parse_title_number() == "")
    ).select("row_no", "gt")


def to_sheet_layout(register: DataFrame) -> DataFrame:
    """Pivot the register into three side-by-side lists, each contiguous below the header row."""
    pivot_exprs = (
        F.expr(f"max(if(kind = '{kind}', {field}, NULL)) AS {column}")
        for kind, columns in _SHEET_COLUMNS.items()
        for field, column in zip(_FIELDS, columns)
    )
    numbered_df = with_position(register, "kind", "row_no")
    return numbered_df.groupBy(F.expr("position + 1 AS sheet_row")).agg(*pivot_exprs)


def resource_metrics(register: DataFrame) -> DataFrame:
    """Count total, defined and free rows for each of the three resource kinds."""
    conditions = {
        "total_rows": "true",
        "defined_rows": _IS_DEFINED,
        "free_rows": IS_FREE_CODE,
    }
    return with_empty_groups(
        register.groupBy("kind").agg(*build_conditional_sums(conditions)),
        "kind",
        _SHEET_COLUMNS,
    )


def search_text(
    register: DataFrame, routes: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return the register rows and prefix routes that contain each search term."""
    exploded_terms = F.explode(F.lit(sorted(set(terms))).cast("array<string>"))
    term = F.col("term")
    register_matches = register.withColumn("term", exploded_terms).filter(
        contains_text(_FIELDS, term)
    )
    route_matches = routes.withColumn("term", exploded_terms).filter(
        contains_text(("pfx", "rsname"), term)
    )
    return register_matches.selectExpr(
        "term", "kind AS origin", "'' AS file_name", "row_no AS item_no", "code AS item"
    ).union(route_matches.selectExpr("term", "'CNACLD'", "file_name", "line_no", "pfx"))


def _parse_title_number() -> Column:
    """Extract the integer part of ``gt``, or '' if invalid. Spreadsheets often add decimals."""
    return F.regexp_extract(
        trim_whitespace("gt"), r"\A0*([1-9][0-9]*)(?:\.[0-9]+)?\z", 1
    )
