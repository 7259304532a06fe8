"""Detect a JSON record's layout from a fingerprint of its field paths, and map the record to canonical turns.

A path identifies a nested field, with ``[]`` denoting array elements: ``messages[].content``. The fingerprint hashes
only the paths declared by some layout, so field order and unrelated metadata don't affect it. The layout is looked
up by fingerprint in a small literal map, so no join or shuffle is needed. A record with fields from several layouts,
as is common in merged datasets, gets the fingerprint of the largest layout whose fields are all populated.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Spark limits: the maximum string length in the default JSON parser, and the maximum size of a parsed record.
DEFAULT_PARSER_MAX_CHARS = 20_000_000
MAX_RECORD_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``, read from ``path``. Any text at ``extra`` is appended after a blank line.

    An ``optional`` turn is omitted if its field is missing, null or empty.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if it is omitted."""
        texts = [
            F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths()
        ]
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``. ``role`` and ``text`` are paths relative to each element."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        """Return the turns in array order, with roles mapped through ``role_names``."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _extract_text(message, self.role)
            for source_name, canonical_name in self.role_names.items():
                role = F.when(raw_role == source_name, canonical_name).otherwise(role)
            return _make_turn(role, _extract_text(message, self.text))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record format whose turns come from ``parts``, in order. ``ignored`` paths are allowed but not read."""

    name: str
    parts: Sequence[Turn | Messages]
    ignored: Sequence[str] = ()

    def path_sets(self) -> list[frozenset[str]]:
        """Return every combination of declared paths that a record with this layout can have."""
        paths = dict.fromkeys(self.ignored, False)
        for part in self.parts:
            paths |= part.paths()
        required, optional = (
            [path for path in paths if paths[path] == is_required]
            for is_required in (True, False)
        )
        subsets = (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        )
        return [_with_parent_paths([*required, *subset]) for subset in subsets]


_SYSTEM_TURN = Turn("system", "system", optional=True)

LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, Messages("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "message_parts", [_SYSTEM_TURN, Messages("messages", "role", "content[].text")]
    ),
    Layout(
        "content_parts",
        [Messages("contents", "role", "parts[].text", {"model": "assistant"})],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [Turn("user", "instruction", extra="context"), Turn("assistant", "response")],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            Turn("user", "question", extra="context"),
            Turn("assistant", "answer"),
        ],
    ),
)


def canonical_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    *,
    id_column: str = "conv_id",
    json_column: str = "record",
) -> DataFrame:
    """Return each row's id, ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text``).

    Null roles and texts become empty strings. Unreadable records are kept, with a null layout, null turns and a
    ``problem`` code: 'no_json' (invalid JSON or null), 'no_layout', or 'too_long' (over Spark's 128 MiB limit per
    record). Within that limit, texts may be any length. Rows are not deduplicated, and an empty input returns an
    empty result. Ambiguous layouts raise ``ValueError``.
    """
    layout_by_paths: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if layout_by_paths.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {layout_by_paths[paths]} and {layout.name} both fit {sorted(paths)}"
                )
    if not layout_by_paths:
        raise ValueError("There must be at least one layout")
    declared_paths = sorted(frozenset().union(*layout_by_paths))
    depth = max(path.count(".") + path.count("[]") for path in declared_paths) + 1
    fingerprints = [
        sha256("\n".join(sorted(paths)).encode()).hexdigest()
        for paths in layout_by_paths
    ]
    layout_by_fingerprint = F.map_from_arrays(
        F.lit(fingerprints), F.lit(list(layout_by_paths.values()))
    )

    turns = F.lit(None).cast(TURNS_SCHEMA)
    for layout in layouts:
        layout_turns = F.concat(*[part.turns(F.col("record")) for part in layout.parts])
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    record = F.col("record")
    exact_fingerprint = _fingerprint(
        F.array_intersect("field_paths", F.lit(declared_paths))
    )
    fallback_fingerprint = _fingerprint(
        _find_largest_populated_path_set(record, F.col("field_paths"), layout_by_paths)
    )
    fingerprint = bind_once(
        exact_fingerprint,
        lambda exact: F.coalesce(
            F.when(exact.isin(fingerprints), exact), fallback_fingerprint, exact
        ),
    )
    parse_error = F.when(F.col("n_bytes") >= MAX_RECORD_BYTES, "too_long").otherwise(
        "no_json"
    )
    problem = (
        F.when(record.isNull(), parse_error)
        .when(F.col("layout").isNull(), "no_layout")
        .alias("problem")
    )
    return (
        records.select(
            id_column, _parse_variant(F.col(json_column)), F.octet_length(json_column)
        )
        .toDF("id", "record", "n_bytes")
        .withColumn("field_paths", _extract_field_paths(record, depth))
        .withColumn("fingerprint", fingerprint)
        .withColumn(
            "layout", F.try_element_at(layout_by_fingerprint, F.col("fingerprint"))
        )
        .select(
            F.col("id").alias(id_column),
            "field_paths",
            "fingerprint",
            "layout",
            turns.alias("turns"),
            problem,
        )
    )


def layout_census(conversations: DataFrame) -> DataFrame:
    """Count the rows of ``canonical_turns`` by layout and field paths, to identify unsupported layouts."""
    return conversations.groupBy("layout", "fingerprint", "field_paths").agg(
        F.count("*").alias("n_records")
    )


def gather_turns(
    rows: DataFrame,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per id with an ordered ``turns`` array.

    Duplicate rows are kept as separate turns. Turns are sorted by ``order_column`` with nulls last, and ties are
    broken by role and then text. Null roles and texts become empty strings. Each conversation is one training
    example, so it must fit in a single row.
    """
    position = F.col(order_column)
    entry = F.struct(
        position.isNull(),
        position.alias("place"),
        _make_turn(F.col(role_column), F.col(text_column)).alias("turn"),
    )
    return rows.groupBy(id_column).agg(
        F.sort_array(F.collect_list(entry))["turn"].alias("turns")
    )


def _parse_variant(text: Column) -> Column:
    """Parse JSON as a variant. Spark's string limit can only be raised for nested values, hence the array wrapper."""
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        "array<variant>",
        {"maxStringLen": MAX_RECORD_BYTES},
    )
    unwrapped = bind_once(
        wrapped, lambda values: F.when(F.size(values) == 1, values[0])
    )
    return F.when(F.octet_length(text) > DEFAULT_PARSER_MAX_CHARS, unwrapped).otherwise(
        F.try_parse_json(text)
    )


def _fingerprint(sorted_paths: Column) -> Column:
    return F.sha2(F.array_join(sorted_paths, "\n"), 256)


def _find_largest_populated_path_set(
    record: Column, paths: Column, path_sets: Iterable[frozenset[str]]
) -> Column:
    """Return the largest path set contained in ``paths``, excluding null top-level fields. Ties go to the first."""
    fields = F.try_variant_get(record, "$", "map<string, variant>")
    null_fields = F.map_keys(
        F.map_filter(fields, lambda _, value: value.isNull() | F.is_variant_null(value))
    )
    candidates_json = json.dumps(
        [sorted(path_set) for path_set in sorted(path_sets, key=len, reverse=True)]
    )
    candidates = F.from_json(F.lit(candidates_json), "array<array<string>>")

    def find_first_subset(populated_paths: Column) -> Column:
        return F.get(
            F.filter(
                candidates,
                lambda candidate: F.size(F.array_except(candidate, populated_paths))
                == 0,
            ),
            0,
        )

    return bind_once(F.array_except(paths, null_fields), find_first_subset)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a path, joining array elements with newlines. A string is accepted in place of an array."""
    head, _, rest = path.partition("[].")
    plain_text = F.try_variant_get(value, f"$.{head}", "string")
    if not rest:
        return plain_text
    parts = F.transform(
        F.try_variant_get(value, f"$.{head}", "array<variant>"),
        lambda part: _extract_text(part, rest),
    )
    return F.coalesce(F.array_join(parts, "\n"), plain_text)


def _with_parent_paths(paths: Iterable[str]) -> frozenset[str]:
    split_paths = [path.split(".") for path in paths]
    return frozenset(
        ".".join(path[:end]).removesuffix("[]")
        for path in split_paths
        for end in range(1, len(path) + 1)
    )


def _extract_field_paths(record: Column, depth: int) -> Column:
    """Return the sorted paths of a record's fields and arrays, traversing breadth-first to ``depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        entries = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent["value"], "$", "array<variant>")
        return F.coalesce(
            F.transform(
                entries,
                lambda entry: make_node(
                    F.concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(F.concat_ws("", path, F.lit("[]")), element),
            ),
            F.array(),
        )

    def make_state(level: Column, paths: Column) -> Column:
        return F.struct(level.alias("level"), paths.alias("paths"))

    def visit_next_level(acc: Column, _: Column) -> Column:
        next_level = F.flatten(F.transform(acc["level"], get_children))
        return bind_once(
            next_level,
            lambda level: make_state(level, F.array_union(acc["paths"], level["path"])),
        )

    root_state = make_state(F.array(make_node(F.lit(None), record)), F.array())
    initial_state = root_state.cast(
        "struct<level: array<struct<path: string, value: variant>>, paths: array<string>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(depth)),
        initial_state,
        visit_next_level,
        lambda acc: F.sort_array(acc["paths"]),
    )
