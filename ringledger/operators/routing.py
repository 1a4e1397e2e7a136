"""Parse and reconcile the VoLTE routing records of the three nodes.

Every node must have the same NAPTR pattern for a number. Reconciliation is a single aggregation
with one column per node, which avoids joining the nodes' records to each other.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.carriers import MOBILE_NUMBER_PREFIX
from ringledger.functions.profile import IS_VOLTE
from ringledger.functions.rules import (
    first_matching_label,
    is_set,
    is_in,
    quoted,
    build_stack_expr,
    build_conditional_sums,
)
from ringledger.operators.timeline import build_calendar, get_state_transitions

NODES = ("SIPW", "KIPW", "YIPW")
NODE_COLUMNS = tuple(node.lower() for node in NODES)
PATTERN_COLUMNS = tuple(f"{node}_pattern" for node in NODE_COLUMNS)
OK = "OK"
MISSING = "MISSING"
MISMATCH = "PATTERN_MISMATCH"
STATE_COUNTS = {
    "ok_count": f"status = '{OK}'",
    "missing_count": f"status = '{MISSING}'",
    "mismatch_count": f"status = '{MISMATCH}'",
    "total_count": "status IS NOT NULL",
}

# The first field of a repeated header line, and the strings that represent null in the exports.
_HEADER_FIELD = "enumDn"
_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_routing_records(
    lines: DataFrame, node_files: Mapping[str, str], run_date: date
) -> DataFrame:
    """Parse each node's export, skipping the header (first line) and malformed lines."""
    node_exprs = (
        F.when(F.col("file_name") == name, node) for node, name in node_files.items()
    )
    lines = lines.withColumn("source_file", F.coalesce(*node_exprs)).filter(
        "source_file IS NOT NULL"
    )
    headers = lines.groupBy("source_file").agg(F.min("line_no").alias("header_no"))
    return (
        lines.join(
            F.broadcast(headers), "source_file"
        )  # Safe to broadcast: at most one row per node
        .filter("line_no > header_no")
        .filter(F.size(F.split("line_text", "\t")) == 2)
        .select(
            F.lit(run_date).alias("process_date"),
            F.substring_index("line_text", "\t", 1).alias("msisdn"),
            F.substring_index("line_text", "\t", -1).alias("naptrtxt"),
            "source_file",
        )
        .filter(f"NOT {is_in('msisdn', (_HEADER_FIELD, *_NULL_MARKERS))}")
        .filter(f"NOT {is_in('naptrtxt', _NULL_MARKERS)}")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by date, node and number, keeping the max pattern and replacing nulls with ''."""
    return (
        records.fillna("")
        .groupBy("process_date", "source_file", "msisdn")
        .agg(F.max("naptrtxt").alias("naptrtxt"))
    )


def count_rows_per_node(records: DataFrame) -> DataFrame:
    """Count the records from each node and from other sources, per date."""
    source_conditions = {
        f"{node.lower()}_rows": f"source_file = '{node}'" for node in NODES
    }
    source_conditions["other_rows"] = f"({is_in('source_file', NODES)}) IS NOT TRUE"
    return records.groupBy("process_date").agg(
        *build_conditional_sums(source_conditions)
    )


def pivot_node_patterns(records: DataFrame) -> DataFrame:
    """Put each record's pattern in its node's column, leaving the other node columns null."""
    return records.selectExpr(
        "process_date",
        "msisdn",
        *(
            f"if(source_file = '{node}', coalesce(naptrtxt, ''), NULL) AS {column}"
            for node, column in zip(NODES, PATTERN_COLUMNS)
        ),
    )


def merge_patterns(patterns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each node's max pattern per date and number. The result can be merged again."""
    max_patterns = (F.expr(f"max({column}) AS {column}") for column in PATTERN_COLUMNS)
    return patterns.groupBy("process_date", "msisdn").agg(*max_patterns, *extra_aggs)


def consistency_status() -> Column:
    """Build an expression that derives a number's status from its merged patterns."""
    first, *others = PATTERN_COLUMNS
    failure_conditions = {
        MISSING: " OR ".join(f"{column} IS NULL" for column in PATTERN_COLUMNS),
        MISMATCH: " OR ".join(f"{first} <> {other}" for other in others),
    }
    return first_matching_label(failure_conditions, f"'{OK}'")


def reconcile(records: DataFrame) -> DataFrame:
    """Return each number's presence and pattern on each node and its consistency status, per date."""
    nodes = list(zip(NODES, NODE_COLUMNS, PATTERN_COLUMNS))
    missing_nodes = ", ".join(
        f"if({pattern} IS NULL, '{node}', NULL)" for node, _, pattern in nodes
    )
    missing_from = F.expr(
        f"CASE WHEN coalesce({', '.join(PATTERN_COLUMNS)}) IS NULL "
        f"THEN 'Missing from all {len(NODES)}' "
        f"WHEN status = '{MISSING}' THEN 'Missing from ' || concat_ws(', ', {missing_nodes}) ELSE '' END"
    )
    merged = merge_patterns(pivot_node_patterns(records.filter(is_set("msisdn"))))
    return merged.withColumn("status", consistency_status()).select(
        "process_date",
        "msisdn",
        *(F.expr(f"{pattern} IS NOT NULL AS in_{name}") for _, name, pattern in nodes),
        *(
            F.expr(f"coalesce({pattern}, '') AS {pattern}")
            for pattern in PATTERN_COLUMNS
        ),
        "status",
        missing_from.alias("missing_from"),
    )


def summarize_runs(records: DataFrame) -> DataFrame:
    """Count each node's records and the consistent, missing and mismatched numbers, per date."""
    count_cols = [f"{name}_rows" for name in NODE_COLUMNS]
    per_number = merge_patterns(
        pivot_node_patterns(records),
        F.count("*").alias("all_rows"),
        *(
            F.count(pattern).alias(count_col)
            for pattern, count_col in zip(PATTERN_COLUMNS, count_cols)
        ),
    ).withColumn("status", F.when(F.expr(is_set("msisdn")), consistency_status()))
    return per_number.groupBy("process_date").agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
        F.expr(f"sum(all_rows - {' - '.join(count_cols)}) AS other_rows"),
        *build_conditional_sums(STATE_COUNTS),
    )


def count_status_changes(records: DataFrame) -> DataFrame:
    """Count the numbers in each status transition between consecutive runs."""
    states = reconcile(records).selectExpr("process_date", "msisdn", "status AS state")
    return (
        get_state_transitions(
            states, "msisdn", "process_date", build_calendar(records, "process_date")
        )
        .fillna("ABSENT", ["old", "new"])
        .groupBy(
            "process_date",
            F.col("old").alias("old_status"),
            F.col("new").alias("new_status"),
        )
        .agg(F.count("*").alias("numbers"))
    )


def find_inconsistent_numbers(merged_patterns: DataFrame) -> DataFrame:
    """Return the numbers whose status is not OK, with the count of nodes each is present on."""
    node_count = " + ".join(f"int({column} IS NOT NULL)" for column in PATTERN_COLUMNS)
    return merged_patterns.select(
        "process_date",
        "msisdn",
        consistency_status().alias("status"),
        F.expr(f"{node_count} AS nodes_present"),
    ).filter(f"status <> '{OK}'")


def build_repair_plan(run_records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """List what each node must 'add', 'replace' or 'remove' to match the directory and its peers.

    A VoLTE number's target is the majority pattern among the nodes it is present on. If there is no
    majority, all three nodes get a 'review' action. The snapshot's numbers are unioned with the
    run's records, so only one aggregation is needed.
    """
    volte_numbers = snapshot.filter(IS_VOLTE).selectExpr("msisdn", "true AS volte")
    combined = pivot_node_patterns(run_records).unionByName(
        volte_numbers, allowMissingColumns=True
    )
    max_aggs = (F.max(name).alias(name) for name in (*PATTERN_COLUMNS, "volte"))
    non_null_patterns = f"array_compact(array({', '.join(PATTERN_COLUMNS)}))"
    majority = "filter(held, one -> one <> '' AND 2 * size(array_remove(held, one)) < size(held))"
    action_conditions = {
        "review": "volte AND target_pattern IS NULL",
        "add": "volte AND current_pattern IS NULL",
        "replace": "volte AND current_pattern <> target_pattern",
        "remove": "volte IS NULL AND current_pattern IS NOT NULL "
        f"AND startswith(msisdn, '{MOBILE_NUMBER_PREFIX}')",
    }
    unpivot_expr = build_stack_expr(
        "node, current_pattern", zip(map(quoted, NODES), PATTERN_COLUMNS)
    )
    return (
        combined.filter(is_set("msisdn"))
        .groupBy("msisdn")
        .agg(*max_aggs)
        .withColumn("held", F.expr(non_null_patterns))
        .withColumn("target_pattern", F.expr(f"if(volte, get({majority}, 0), NULL)"))
        .selectExpr("msisdn", "volte", "target_pattern", unpivot_expr)
        .withColumn("action", first_matching_label(action_conditions))
        .filter("action IS NOT NULL")
        .select("msisdn", "node", "action", "current_pattern", "target_pattern")
    )
