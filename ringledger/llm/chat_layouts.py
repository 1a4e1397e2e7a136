"""Normalize JSON chat records of different layouts into canonical turns using built-in functions.

A record's layout is detected from its fingerprint: the hash of its sorted nested field paths, such
as ``messages[].role``. Layouts are declarative, and all of them compile into a single projection.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import let

# Alternative names that datasets use for the user and assistant roles.
_ROLE_ALIASES = {"user": ("human", "prompter"), "assistant": ("bot", "gpt", "model")}


@dataclass(frozen=True)
class FieldLayout:
    """A layout with one turn per role, built from the fields at the given paths.

    A role's non-empty fields are joined with a blank line. The paths in ``optional`` may be
    missing, and a role whose fields are all missing produces no turn.
    """

    name: str
    roles: Mapping[str, Sequence[str]]
    optional: Sequence[str] = ()

    def paths(self) -> set[str]:
        """Return the field paths that this layout reads."""
        return {path for paths in self.roles.values() for path in paths}

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a record with this layout."""
        turns = []
        for role, paths in self.roles.items():
            values = F.array_compact(
                F.array(*(_extract_text(record, path) for path in paths))
            )
            has_turn = F.lit(not set(paths) <= set(self.optional)) | (
                F.size(values) > 0
            )
            text = F.array_join(F.array_remove(values, ""), "\n\n")
            turns.append(F.when(has_turn, _build_turn(F.lit(role), text)))
        return F.array_compact(F.array(*turns))


@dataclass(frozen=True)
class MessageListLayout:
    """A layout with a list of messages at ``path``, each with a ``role`` and a ``text`` field.

    A top-level ``system`` field, if present, becomes the first turn.
    """

    name: str
    path: str
    role: str
    text: str
    optional = ("system",)

    def paths(self) -> set[str]:
        """Return the field paths that this layout reads."""
        return {
            f"{self.path}[].{self.role}",
            f"{self.path}[].{self.text}",
            *self.optional,
        }

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a record with this layout."""

        def to_turn(message: Column) -> Column:
            return _build_turn(
                let(_extract_text(message, self.role), _normalize_role),
                _extract_text(message, self.text),
            )

        system_turns = FieldLayout(
            self.name, {"system": self.optional}, self.optional
        ).turns(record)
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.concat(system_turns, F.transform(messages, to_turn))


Layout = FieldLayout | MessageListLayout

LAYOUTS = (
    MessageListLayout("messages", "messages", "role", "content"),
    MessageListLayout("conversations", "conversations", "from", "value"),
    MessageListLayout("thread", "thread", "author.role", "body.text"),
    FieldLayout("prompt", {"user": ["prompt"], "assistant": ["completion"]}),
    FieldLayout("question", {"user": ["question"], "assistant": ["answer.text"]}),
    FieldLayout(
        "instruction",
        {
            "system": ["system"],
            "user": ["instruction", "input"],
            "assistant": ["output"],
        },
        optional=("system", "input"),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse rows of ``conv_id``, ``position`` and a JSON ``record`` into ``layout`` and ``turns``.

    A conversation is one or more records, ordered by position. Fields that no layout reads are
    excluded from the fingerprint, so metadata does not affect detection. A null role or text
    becomes ''. Layout and turns are null if the record is null, is invalid JSON or matches no
    layout; use :func:`count_records_by_fingerprint` to inspect those records. Duplicate rows are
    preserved, and other columns are ignored.
    """
    known_paths = _sorted_array({path for layout in layouts for path in layout.paths()})
    parsed = records.select(
        "conv_id", "position", F.try_parse_json("record").alias("record")
    )
    paths = F.array_intersect(
        known_paths, _extract_field_paths(F.col("record"), _get_max_depth(layouts))
    )
    map_entries = [
        entry
        for path_set, name in _index_layouts_by_paths(layouts).items()
        for entry in (F.xxhash64(_sorted_array(path_set)), F.lit(name))
    ]
    with_layout = parsed.withColumn(
        "layout", F.try_element_at(F.create_map(*map_entries), F.xxhash64(paths))
    )
    cases = (
        F.when(F.col("layout") == layout.name, layout.turns(F.col("record")))
        for layout in layouts
    )
    return with_layout.select(
        "conv_id", "position", "layout", F.coalesce(*cases).alias("turns")
    )


def count_records_by_fingerprint(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` by the ``fingerprint`` of their field ``paths``.

    Includes all fields, known or not, down to the depth of the deepest path in ``layouts``.
    """
    raw_paths = _extract_field_paths(
        F.try_parse_json("record"), _get_max_depth(layouts)
    )
    paths = F.sort_array(F.array_distinct(raw_paths))
    counts = records.groupBy(paths.alias("paths")).agg(F.count("*").alias("records"))
    return counts.select(F.xxhash64("paths").alias("fingerprint"), "paths", "records")


def _get_max_depth(layouts: Sequence[Layout]) -> int:
    return 1 + max(path.count(".") for layout in layouts for path in layout.paths())


def _index_layouts_by_paths(layouts: Sequence[Layout]) -> dict[frozenset[str], str]:
    names_by_paths = {}
    for layout in layouts:
        for omitted_paths in _powerset(layout.optional):
            existing_name = names_by_paths.setdefault(
                frozenset(layout.paths() - set(omitted_paths)), layout.name
            )
            if existing_name != layout.name:
                raise ValueError(
                    f"the layouts {existing_name} and {layout.name} have the same fields"
                )
    return names_by_paths


def _powerset(items: Sequence[str]) -> Iterator[tuple[str, ...]]:
    for size in range(len(items) + 1):
        yield from combinations(items, size)


def _sorted_array(paths: set[str] | frozenset[str]) -> Column:
    return F.lit(sorted(paths))


def _extract_field_paths(value: Column, depth: int) -> Column:
    """Return an object's field paths up to ``depth`` object levels, traversing arrays in between."""

    def expand_field(field: Column) -> Column:
        if depth == 1:
            return F.array(field["key"])
        items = field["value"].try_cast("array<variant>")
        prefix = F.concat(field["key"], F.when(items.isNull(), ".").otherwise("[]."))
        children = F.coalesce(items, F.array(field["value"]))
        child_paths = F.transform(
            children, lambda child: _extract_field_paths(child, depth - 1)
        )
        prefixed_paths = F.transform(
            F.array_distinct(F.flatten(child_paths)),
            lambda path: F.concat(prefix, path),
        )
        return F.array_prepend(prefixed_paths, field["key"])

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(F.flatten(F.transform(fields, expand_field)), F.array())


def _extract_text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _normalize_role(role: Column) -> Column:
    return F.coalesce(
        *(
            F.when(role.isin(*aliases), canonical)
            for canonical, aliases in _ROLE_ALIASES.items()
        ),
        role,
    )


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
