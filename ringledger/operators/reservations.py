"""Reserve and release free point codes and global titles.

Requests take effect in chronological order. They do not need to be replayed sequentially: the
holder of a code is always its first reserve request after its latest undo.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import first_matching_label, is_blank, is_set
from ringledger.operators.groups import with_greatest_before
from ringledger.operators.partitioning import join_lookup
from ringledger.operators.register import IS_FREE_CODE, IS_TITLE

_CODE_KEY = ["kind", "code"]
_REQUEST_ORDER = "struct(requested_at, request_id)"
_IS_UNDO = "request_type = 'undo'"
_IS_RESERVE = f"request_type = 'reserve' AND {is_set('assigned_name')}"


def live_requests(requests: DataFrame) -> DataFrame:
    """Return each code's latest undo, if any, and the reserve requests after it.

    Other requests cannot affect the holder regardless of what arrives later, so they can be
    dropped from streaming state.
    """
    last_undo = F.expr(f"max({_REQUEST_ORDER}) AS last_undo")
    latest_undos = requests.filter(_IS_UNDO).groupBy(*_CODE_KEY).agg(last_undo)
    return (
        join_lookup(
            requests.filter(f"{_IS_UNDO} OR ({_IS_RESERVE})"), latest_undos, _CODE_KEY
        )
        .filter(f"last_undo IS NULL OR {_REQUEST_ORDER} >= last_undo")
        .drop("last_undo")
    )


def get_active_reservations(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each reserved free code with its holding request and the values an undo restores."""
    return (
        _get_free_codes(register)
        .join(_get_reservation_holders(requests), _CODE_KEY)
        .selectExpr(
            *_CODE_KEY,
            "first.row_no",
            "request_id",
            "requested_at",
            "assigned_name",
            "remark",
            "requested_by",
            *(
                f"first.{field} AS previous_{field}"
                for field in ("status", "node", "remark")
            ),
        )
    )


def get_available_codes(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the free codes with no active reservation, each with its first free row number."""
    available = _get_free_codes(register).join(
        _get_reservation_holders(requests), _CODE_KEY, "left_anti"
    )
    return available.select(*_CODE_KEY, "first.row_no")


def apply_reservations(
    register: DataFrame, active_reservations: DataFrame
) -> DataFrame:
    """Mark every register row whose code has an active reservation as reserved."""
    reservations = active_reservations.selectExpr(
        *_CODE_KEY, "request_id", "assigned_name", "coalesce(remark, '') AS note"
    )
    is_reserved_title = f"request_id IS NOT NULL AND {IS_TITLE}"
    return join_lookup(register, reservations, _CODE_KEY).selectExpr(
        "row_no",
        *_CODE_KEY,
        f"if({is_reserved_title}, 'Reserved', coalesce('Reserved/' || assigned_name, status)) AS status",
        f"if({is_reserved_title}, assigned_name, node) AS node",
        f"if({is_reserved_title}, note, remark) AS remark",
        "request_id",
    )


def evaluate_requests(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct request with its success flag, outcome and the code's prior holder.

    Undos split a code's requests into periods (``term``), and the first valid reserve request in a
    period holds the code until the period ends. Both are computed by aggregation, regardless of
    how many requests a code has.
    """
    codes = register.groupBy(*_CODE_KEY).agg(F.expr(f"bool_or({IS_FREE_CODE}) AS free"))
    deduplicated = requests.drop("remark", "requested_by").distinct()
    hour = F.expr("left(string(requested_at), 13)")
    order = F.expr(_REQUEST_ORDER)
    with_terms = with_greatest_before(
        deduplicated, _CODE_KEY, hour, order, F.expr(_IS_UNDO), "last_undo"
    )
    with_terms = join_lookup(with_terms, codes, _CODE_KEY).withColumn(
        "term", F.struct(*_CODE_KEY, "last_undo")
    )
    valid_reserves = with_terms.filter(f"free AND {_IS_RESERVE}")
    first_reserves = valid_reserves.groupBy("term").agg(F.min(order).alias("first"))
    is_held = "holder_request_id IS NOT NULL"
    outcome_conditions = {
        "released": f"{_IS_UNDO} AND {is_held}",
        "not_held": _IS_UNDO,
        "unknown_request": "request_type <> 'reserve'",
        "unknown_code": "free IS NULL",
        "not_free": "NOT free",
        "already_held": is_held,
        "no_name": is_blank("assigned_name"),
    }
    return (
        join_lookup(with_terms, first_reserves, ["term"])
        .withColumn(
            "holder_request_id",
            F.when(F.col("first") < order, F.col("first.request_id")),
        )
        .withColumn("outcome", first_matching_label(outcome_conditions, "'reserved'"))
        .selectExpr(
            "request_id",
            "requested_at",
            "request_type",
            *_CODE_KEY,
            "outcome IN ('reserved', 'released') AS succeeded",
            "outcome",
            "holder_request_id",
        )
    )


def _get_free_codes(register: DataFrame) -> DataFrame:
    first_row = F.expr("min(struct(row_no, status, node, remark)) AS first")
    return register.filter(IS_FREE_CODE).groupBy(*_CODE_KEY).agg(first_row)


def _get_reservation_holders(requests: DataFrame) -> DataFrame:
    request_struct = (
        "struct(requested_at, request_id, assigned_name, remark, requested_by)"
    )
    return (
        live_requests(requests)
        .filter(_IS_RESERVE)
        .groupBy(*_CODE_KEY)
        .agg(F.expr(f"min({request_struct}) AS holder"))
        .select(*_CODE_KEY, "holder.*")
    )
