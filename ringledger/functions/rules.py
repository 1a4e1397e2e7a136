"""Builders for business rules expressed as SQL predicates.

Static rules are SQL strings, so they can be defined in module-level mappings and read without
knowing the Column API. User input never passes through these builders; it enters query plans as
Column literals.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Conditions = Mapping[str, str]


def quoted(value: str) -> str:
    """Escape and quote the value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(column: str) -> str:
    """Return a SQL predicate that is true when the column is null or empty.

    Missing strings are stored as null in the lake and as '' in the serving table.
    """
    return f"({column} IS NULL OR {column} = '')"


def is_set(column: str) -> str:
    """Return a SQL predicate that is true when the column is neither null nor empty."""
    return f"({column} IS NOT NULL AND {column} <> '')"


def is_in(column: str, values: Iterable[str]) -> str:
    """Return a SQL predicate that is true when the column equals one of ``values``."""
    return f"{column} IN ({', '.join(map(quoted, values))})"


def first_matching_label(conditions: Conditions, otherwise: str = "NULL") -> Column:
    """Return the first true condition's label, defaulting to the SQL expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    return F.expr(f"CASE {branches} ELSE {otherwise} END")


def map_code_to_label(
    code_expr: str, labels: Mapping[str, str], otherwise: str = "NULL"
) -> Column:
    """Map ``code_expr`` to its label, defaulting to ``otherwise``. Both are SQL expressions."""
    branches = " ".join(
        f"WHEN {quoted(code)} THEN {quoted(label)}" for code, label in labels.items()
    )
    return F.expr(f"CASE {code_expr} {branches} ELSE {otherwise} END")


def build_bitmask_expr(conditions: Iterable[str]) -> str:
    """Build SQL that packs up to 63 predicates into a bigint, least significant bit first."""
    return " | ".join(
        f"if({cond}, {1 << bit}L, 0L)" for bit, cond in enumerate(conditions)
    )


def build_stack_expr(columns: str, rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` call that unpivots a row into ``rows`` of SQL expressions for ``columns``."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"


def build_conditional_sums(conditions: Conditions, weight: str = "1") -> list[Column]:
    """Build one aggregate per condition that sums ``weight`` over matching rows (0 if none)."""
    return [
        F.expr(f"coalesce(sum(if({cond}, {weight}, 0)), 0) AS `{name}`")
        for name, cond in conditions.items()
    ]
