r"""Format canonical turns as training text with loss masks, and parse it back, using built-ins.

::

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

A control token inside a text is escaped with a backslash after its first character, ``<\/s>``; if
it already has backslashes there, one more is added. This prevents turn injection, is reversible,
and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_CONTROL_TOKENS = (
    BOS_TOKEN,
    *OTHER_ROLE_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)
_OPENING_MARKERS = (
    OTHER_ROLE_MARKERS[0],
    *(opening for opening, _ in ROLE_MARKERS.values()),
)
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in _CONTROL_TOKENS
)


def escape_control_tokens(text: Column) -> Column:
    """Escape every control token in the text."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse :func:`escape_control_tokens`."""
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_chats(
    conversations: DataFrame, positions_per_segment: int = 64
) -> DataFrame:
    """Render rows of ``conv_id``, ``position`` and ``turns`` into each conversation's ``text``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of every
    assistant text. To keep long conversations from overloading a task, the output has one row per
    ``segment`` of ``positions_per_segment`` positions; in order, the segments form the full
    conversation. Null positions sort last. Ties are broken by role and text, and duplicates are
    preserved. Rows with a null id form one conversation. Text is never truncated. Rows without
    turns are skipped, empty input produces no rows, and other columns are ignored.
    """
    position = F.coalesce(F.col("position").cast("long"), F.lit(2**63 - 1)).alias(
        "position"
    )
    turns = conversations.select(
        "conv_id", position, F.posexplode("turns").alias("number", "turn")
    )
    role = F.col("turn.role")
    other_role_opening = F.concat(
        F.lit(OTHER_ROLE_MARKERS[0]),
        escape_control_tokens(role),
        F.lit(OTHER_ROLE_MARKERS[1]),
    )
    with_markers = turns.select(
        "conv_id",
        F.expr(f"position DIV {positions_per_segment} AS segment"),
        F.struct("position", "number", role).alias("place"),
        _get_role_marker(role, 0, other_role_opening).alias("opening"),
        escape_control_tokens(F.col("turn.text")).alias("body"),
        _get_role_marker(role, 1, F.lit(OTHER_ROLE_MARKERS[2])).alias("closing"),
    )
    segment_window = Window.partitionBy("conv_id", "segment").orderBy("place", "body")
    turn_text = F.concat("opening", "body", "closing")
    end = F.sum(F.length(turn_text)).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("body")
    start = len(BOS_TOKEN) + F.col("end") - F.length("closing") - length
    span = F.struct(start.cast("int").alias("start"), length.alias("length"))
    ordered_texts = F.sort_array(
        F.collect_list(F.struct("end", turn_text.alias("text")))
    )["text"]
    spans = F.sort_array(
        F.collect_list(F.when(F.col("place.role") == "assistant", span))
    )
    text = F.concat(F.lit(BOS_TOKEN), F.array_join(ordered_texts, ""))
    segments = with_markers.withColumn("end", end).groupBy("conv_id", "segment")
    return segments.agg(text.alias("text"), spans.alias("loss_spans"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(turn_text: Column) -> Column:
        def strip_markers(opening: str, closing: str) -> Column:
            length = F.length(turn_text) - len(opening) - len(closing)
            return turn_text.substr(F.lit(len(opening) + 1), length)

        def build_turn(role: Column, body: Column) -> Column:
            return F.struct(
                role.alias("role"), unescape_control_tokens(body).alias("text")
            )

        known_role_cases = (
            F.when(
                turn_text.startswith(markers[0]),
                build_turn(F.lit(role), strip_markers(*markers)),
            )
            for role, markers in ROLE_MARKERS.items()
        )
        role_and_body = F.split(
            strip_markers(OTHER_ROLE_MARKERS[0], OTHER_ROLE_MARKERS[2]),
            re.escape(OTHER_ROLE_MARKERS[1]),
        )
        return F.coalesce(
            *known_role_cases,
            build_turn(unescape_control_tokens(role_and_body[0]), role_and_body[1]),
        )

    turn_texts = F.split(text, f"(?={'|'.join(map(re.escape, _OPENING_MARKERS))})")
    return F.transform(F.array_remove(turn_texts, BOS_TOKEN), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape_control_tokens(
            text.substr(span["start"] + 1, span["length"])
        ),
    )


def _get_role_marker(role: Column, marker_index: int, default: Column) -> Column:
    return F.coalesce(
        *(
            F.when(role == name, pair[marker_index])
            for name, pair in ROLE_MARKERS.items()
        ),
        default,
    )
