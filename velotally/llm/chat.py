"""Normalizes chat records with different layouts into one training format, using only built-in Spark functions.

A record is a JSON object. Its schema *fingerprint* is the hash of its nested field paths, such as ``messages[].role``.
Each distinct fingerprint maps to one declarative ``Layout``, which defines how to extract the turns. The normalized
turns are then serialized with ChatML markers, along with the spans used to compute the training loss.

Conversations with one row per turn are grouped into parts of bounded size, so no task holds an entire long
conversation. Texts are never truncated, and empty input produces an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from velotally.functions.arrays import (
    with_pushdown_barrier,
    array_indexes,
    split_at,
    with_value,
)
from velotally.llm.tables import with_running_total, store
from velotally.operators.joins import join_lookup

TURNS_TYPE = "array<struct<role: string, text: string>>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Target size of a conversation part. Turns are assigned to parts by their starting byte offset.
PART_BYTES = 1 << 20

_TURNS_PER_FOLD = 256


@dataclass(frozen=True)
class Field:
    """A single turn with a fixed ``role``, whose text is read from a dotted ``path``.

    Text from each path in ``appended`` is added after a blank line. An ``optional`` turn is omitted if it is empty.
    """

    role: str
    path: str
    appended: tuple[str, ...] = ()
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Extract the turn as an array with at most one element."""
        parts = [
            nullif(_get_variant_field(record, path), lit(""))
            for path in (self.path, *self.appended)
        ]
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """An array of messages at ``path``, with field names given by ``role`` and ``text``.

    ``roles`` maps source role names to normalized ones. If the text field is an array of content parts, their
    ``text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Extract the turns, preserving message order."""

        def parse_message(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            mapped_role = coalesce(
                *(when(role == old, new) for old, new in self.roles.items()), role
            )
            parts = transform(
                _get_variant_field(message, self.text, "array<variant>"),
                lambda part: _get_variant_field(part, "text"),
            )
            return _make_turn(
                mapped_role,
                coalesce(array_join(parts, ""), _get_variant_field(message, self.text)),
            )

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """An ordered set of rules for extracting turns from one record format."""

    name: str
    parts: tuple[Field | Messages, ...]

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [path for part in self.parts for path in part.required_paths()]

    def turns(self, record: Column) -> Column:
        """Extract the normalized turns from a record."""
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM = Field("system", "system", optional=True)

# Layouts of common public chat and instruction datasets. Each record uses the first matching layout.
LAYOUTS = (
    Layout("messages", (_SYSTEM, Messages("messages", "role", "content"))),
    Layout(
        "speakers",
        (
            _SYSTEM,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Field("user", "instruction", ("input",)),
            Field("assistant", "output"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM,
            Field("user", "instruction", ("context",)),
            Field("assistant", "response"),
        ),
    ),
    Layout(
        "prompt", (_SYSTEM, Field("user", "prompt"), Field("assistant", "completion"))
    ),
    Layout(
        "question", (_SYSTEM, Field("user", "question"), Field("assistant", "answer"))
    ),
)


def group_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id`` and ``part``.

    A conversation that fits in ``part_bytes`` becomes part 0. Longer ones are split at turn boundaries into parts with
    increasing numbers starting at 1. Concatenating the formatted parts gives the full formatted conversation.

    Rows are sorted by ``turn`` (nulls last), then by role and text. Duplicates are kept. A null role or text becomes
    an empty string.
    """
    content = _make_turn(col("role"), col("text"))
    sort_key = struct(
        col("turn").isNull().alias("is_unnumbered"), "turn", content.alias("content")
    )
    size = octet_length(concat_ws("", "role", "text")) + len(
        f"{TURN_START}\n{TURN_END}\n"
    )
    turns = df.select(
        "conv_id",
        lit(0).cast("bigint").alias("part"),
        sort_key.alias("place"),
        size.alias("size"),
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = store(
        conv_sizes.where(col("size") > part_bytes).select("conv_id"), "long_chats"
    )
    if not oversized_ids.isEmpty():
        within_limit, oversized = (
            join_lookup(turns, oversized_ids, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        with_offsets = with_running_total(
            oversized, ["conv_id"], [col("place")], "size", "end"
        )
        part = floor((col("end") - col("size")) / part_bytes) + 1
        turns = within_limit.unionByName(
            with_offsets.withColumn("part", part).drop("end")
        )
    return turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list("place"))["content"].alias("turns")
    )


def build_layout_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``paths``, ``n_records`` and the matching ``layout`` (or null) per ``fingerprint`` of ``record``."""
    layout_matches = (
        when(
            F.size(
                array_except(lit(spec.required_paths()).cast("array<string>"), "paths")
            )
            == 0,
            spec.name,
        )
        for spec in layouts
    )
    return (
        _add_fingerprints(records.select("record"), layouts)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse the JSON ``record`` column and return the ``keys`` columns, ``fingerprint``, ``layout`` and ``turns``.

    Records that are null, match no layout or cannot be parsed as a JSON object (Spark enforces size limits and rejects
    duplicate keys) are kept with a null layout and null turns. A null role or text becomes an empty string. Duplicate
    rows and null IDs are kept; other columns are ignored.
    """
    catalog = store(
        build_layout_catalog(records, layouts).select("fingerprint", "layout"),
        "chat_layouts",
    )
    turns = coalesce(
        *(
            when(col("layout") == spec.name, spec.turns(col("parsed")))
            for spec in layouts
        )
    )
    fingerprinted = _add_fingerprints(records.select(*keys, "record"), layouts)
    return join_lookup(fingerprinted, catalog, ["fingerprint"]).select(
        *keys, "fingerprint", "layout", turns.cast(TURNS_TYPE).alias("turns")
    )


def format_chats(
    chats: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_end: bool = False,
) -> DataFrame:
    """Replace ``turns`` with the ``formatted`` ChatML text and its ``loss_spans``. Both are null if ``turns`` is null.

    Each turn is serialized as start marker, role, newline, text, end marker and newline. Spans are half-open UTF-8
    byte ranges, one per turn whose role is in ``trained_roles``. A span covers the turn's text, plus its end marker
    if ``train_end`` is set.
    """

    def format_turn(turn: Column) -> Column:
        role = replace(
            replace(turn["role"], lit("%"), lit("%25")), lit("\n"), lit("%0A")
        )
        header = concat(lit(TURN_START), escape(role), lit("\n"))
        formatted = concat(header, escape(turn["text"]), lit(f"{TURN_END}\n"))
        is_trained = turn["role"].isin(list(trained_roles))
        return struct(
            formatted.alias("whole"),
            octet_length(header).alias("head"),
            is_trained.alias("trained"),
        )

    turns = col("turns")
    spans = _loss_spans(turns, untrained_tail=1 if train_end else len(TURN_END) + 1)
    return (
        chats.withColumn(
            "turns", with_pushdown_barrier(transform("turns", format_turn))
        )
        .withColumns(
            {
                "formatted": array_join(turns["whole"], ""),
                "loss_spans": when(turns.isNotNull(), spans),
            }
        )
        .drop("turns")
    )


def escape(text: Column) -> Column:
    """Escape control tokens by adding one more backslash between each ``<`` and ``|``. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted ChatML text back into turns."""

    def parse_turn(parts: Column) -> Column:
        role = replace(
            replace(unescape(parts[0]), lit("%0A"), lit("\n")), lit("%25"), lit("%")
        )
        return _make_turn(role, unescape(parts[1]))

    bodies = regexp_extract_all(
        formatted, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E\n"), 1
    )
    return transform(bodies, lambda body: with_value(split(body, "\n", 2), parse_turn))


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span."""

    def slice_span(data: Column, span: Column) -> Column:
        return substring(
            data,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    return with_value(
        formatted.cast("binary"),
        lambda data: transform(
            spans, lambda span: unescape(slice_span(data, span).cast("string"))
        ),
    )


def _add_fingerprints(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add the ``parsed``, ``paths`` and ``fingerprint`` columns.

    Paths are collected one level deeper than any layout requires, so the catalog also shows those nested fields.
    """
    depth = (
        max(
            (path.count(".") for spec in layouts for path in spec.required_paths()),
            default=0,
        )
        + 2
    )
    return (
        records.withColumn(
            "parsed",
            with_pushdown_barrier(try_parse_json(col("record").cast("string"))),
        )
        .withColumn("paths", sort_array(_field_paths(col("parsed"), lit(""), depth)))
        .withColumn("fingerprint", xxhash64("paths"))
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's distinct field paths up to ``depth`` levels deep, or an empty array for non-objects."""

    def get_entry_paths(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        if depth == 1:
            return array(path)

        def get_subpaths(elements: Column) -> Column:
            child_prefix = concat(path, when(elements.isNull(), ".").otherwise("[]."))
            children = coalesce(elements, array(entry["value"]))
            return flatten(
                transform(
                    children, lambda child: _field_paths(child, child_prefix, depth - 1)
                )
            )

        return array_append(
            with_value(
                try_variant_get(entry["value"], "$", "array<variant>"), get_subpaths
            ),
            path,
        )

    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    return coalesce(
        array_distinct(flatten(transform(entries, get_entry_paths))), array()
    )


def _loss_spans(turns: Column, untrained_tail: int) -> Column:
    """Compute the byte span of each trained turn, excluding its header and last ``untrained_tail`` bytes.

    ``aggregate`` copies the accumulated spans at every step, so long conversations are aggregated in chunks.
    """

    def make_state(end: Column, spans: Column) -> Column:
        return struct(
            end.cast("bigint").alias("end"), spans.cast(SPANS_TYPE).alias("spans")
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["end"] + octet_length(turn["whole"])
        span = struct(
            (acc["end"] + turn["head"]).alias("start"),
            (end - untrained_tail).alias("end"),
        )
        return make_state(
            end,
            when(turn["trained"], array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            ),
        )

    def add_chunk(acc: Column, chunk: Column) -> Column:
        def merge_spans(chunk_acc: Column) -> Column:
            return make_state(
                chunk_acc["end"], concat(acc["spans"], chunk_acc["spans"])
            )

        return aggregate(
            chunk["values"], make_state(acc["end"], array()), add_turn, merge_spans
        )

    chunks = split_at(turns, array_indexes(turns, _TURNS_PER_FOLD))
    return aggregate(chunks, make_state(lit(0), array()), add_chunk)["spans"]


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
