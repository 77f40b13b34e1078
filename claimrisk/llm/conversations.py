"""Detect faults in chat logs and repair their structure, with an audit trail of every edit.

Texts are shuffled once and never leave the JVM; the edit search only receives one-letter role and
fault codes. A conversation too large for one task is split into parts. Each part is solved for
every possible start state, then one pass over these small results selects each boundary state.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.llm.audits import Transition
from claimrisk.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    TurnEditor,
    route,
)
from claimrisk.operators.joins import broadcast_if_small, lookup_join
from claimrisk.operators.ranking import with_running_totals
from claimrisk.sources.scratch import materialize

PART_BYTES = 4 * 2**20

_BYTES_PER_TURN = 256
_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text")
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, letter: string>>"
)
_ARROW_TRANSITIONS = pa.list_(
    pa.struct(
        zip(Transition._fields, (pa.int32(), pa.int32(), pa.int64(), pa.string()))
    )
)
_REPAIR_SCHEMA = (
    "cost bigint, audit string, turns array<struct<number: int, role: string>>"
)
_ARROW_TURNS = pa.list_(pa.struct({"number": pa.int32(), "role": pa.string()}))
_ARROW_REPAIR = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": _ARROW_TURNS}
)


def _iter_records(*columns: pa.Array) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _weight() -> Column:
    return (
        F.octet_length("text").cast("bigint") + F.octet_length("role") + _BYTES_PER_TURN
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Collect turns with ``position``, ``is_repeat``, ``part`` and ``parts`` into sorted arrays."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = F.sort_array(
        F.collect_list(F.struct("position", *_SORT_COLUMNS, fault.alias("fault")))
    )
    parts = turns.groupBy("key", "part", "parts").agg(rows.alias("rows"))
    return parts.selectExpr(
        "*",
        "array_join(transform(rows.role, role -> rpad(role, 1, ' ')), '') AS roles",
        "array_join(rows.fault, '') AS faults",
    )


def _group_single_part(turns: DataFrame) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("key").orderBy(*_SORT_COLUMNS))
    occurrence = F.row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("position")
    )
    numbered = turns.withColumn("position", position.cast("bigint"))
    part_columns = {"part": F.lit(0).cast("bigint"), "parts": F.lit(1).cast("bigint")}
    parts = _parts(numbered.withColumns({"is_repeat": occurrence > 1, **part_columns}))
    return parts.withColumns({"source": F.lit(START), "target": F.lit(END)})


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into ``_parts``. ``part`` is increasing but may have gaps."""
    numbered = with_running_totals(
        turns, ["key"], _SORT_COLUMNS, {"position": F.lit(1), "bytes": _weight()}
    )
    content_key = F.struct("role", F.unhex(F.sha2("text", 256)).alias("digest"))
    numbered = materialize(
        numbered.withColumn("content", content_key), "numbered-turns"
    )
    first_positions = numbered.groupBy("key", "content").agg(
        F.min("position").alias("first")
    )
    flagged = lookup_join(numbered, first_positions, ["key", "content"]).selectExpr(
        "*",
        "position > first AS is_repeat",
        f"bytes div {part_bytes} AS part",
        "0 AS parts",
    )
    return materialize(_parts(flagged).drop("parts"), "conversation-parts")


def _group_multipart(
    turns: DataFrame, editor: TurnEditor, part_bytes: int
) -> DataFrame:
    """Return parts with their source and target states and the previous turn's role and number."""

    @F.arrow_udf(_TRANSITIONS_SCHEMA)
    def compute_transitions(
        roles: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        records = _iter_records(roles, faults, is_last)
        return pa.array(
            [editor.crossings(*record) for record in records], _ARROW_TRANSITIONS
        )

    @F.arrow_udf(_TRANSITIONS_SCHEMA)
    def find_best_paths(conversations: pa.Array) -> pa.Array:
        paths = (
            route(
                [Transition(**transition) for transition in part.as_py()]
                for part in parts.values
            )
            for parts in conversations
        )
        return pa.array(paths, _ARROW_TRANSITIONS)

    parts = _split_conversations(turns, part_bytes)
    window = Window.partitionBy("key").orderBy("part")
    part_summaries = parts.selectExpr(
        "key", "part", "roles", "faults", "element_at(rows.turn, -1) AS last_turn"
    )
    last_parts = part_summaries.groupBy("key").agg(F.max("part").alias("last"))
    transitions = lookup_join(part_summaries, last_parts, "key").select(
        *("key", "part", "last_turn", F.right("roles", F.lit(1)).alias("last_role")),
        compute_transitions("roles", "faults", F.col("part") == F.col("last")).alias(
            "moves"
        ),
    )
    lag_columns = (
        F.lag(f"last_{name}").over(window).alias(f"{name}_before")
        for name in ("role", "turn")
    )
    links = transitions.select(
        "key", F.struct("part", *lag_columns, "moves").alias("link")
    )
    grouped_links = links.groupBy("key").agg(
        F.sort_array(F.collect_list("link")).alias("links")
    )
    plan = grouped_links.withColumn("route", find_best_paths("links.moves")).selectExpr(
        "key",
        "bigint(size(links)) AS parts",
        "posexplode(arrays_zip(links, route)) AS (place, at)",
    )
    plan = plan.selectExpr("key", "parts", "place", "at.links.*", "at.route.*")
    return parts.join(plan, ["key", "part"]).selectExpr(
        *("key", "bigint(place) AS part", "parts", "rows", "roles", "faults"),
        *("source", "target", "role_before", "turn_before"),
    )


def _fault_counts() -> list[Column]:
    # Use decimals because differences between 64-bit turn numbers can overflow a bigint.
    gap_sizes = "zip_with(rows.turn, array_prepend(rows.turn, turn_before), (a, b) -> 0BD + a - b - 1)"
    sum_gaps = "(total, step) -> CAST(total + greatest(step, 0) AS decimal(21))"
    gaps = F.expr(
        f"try_cast(aggregate({gap_sizes}, CAST(0 AS decimal(21)), {sum_gaps}) AS bigint)"
    )
    role_codes = F.concat_ws("", "role_before", "roles")
    counts = {
        "gaps": gaps,
        "blank": F.regexp_count("faults", F.lit(BLANK)),
        "duplicate": F.regexp_count("faults", F.lit(DUPLICATE)),
        "truncated": F.regexp_count("faults", F.lit(TRUNCATED)),
        "illegal": F.regexp_count(role_codes, F.lit("(?s)(?!su|ua|au).(?=.)")),
    }
    return [count.cast("bigint").alias(name) for name, count in counts.items()]


def repair_conversations(
    turns: DataFrame, editor: TurnEditor = TurnEditor(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair the conversations in a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation. A conversation larger than ``part_bytes`` instead gets one row
    per ``part`` (zero-based, out of ``parts``) of about that size. To combine parts, sum their
    counts and costs and concatenate their audits and turns.

    - ``gaps``: the count of missing turn numbers, or null if it overflows 64 bits.
    - ``blank``, ``duplicate``, ``truncated``: counts of turns that are whitespace-only, repeat an
      earlier turn's role and text, or do not end in ``.``, ``!`` or ``?``. Only the first matching
      fault of each turn is counted.
    - ``illegal``: the count of invalid role transitions between adjacent turns.
    - ``cost`` and ``audit``: the minimum edit cost and its one-letter edit codes, with ties broken
      alphabetically.
    - ``turns``: the repaired ``role`` and ``text`` pairs. Inserted turns have empty text.

    Turns are sorted by number (nulls first), then by role and text. Roles are identified by their
    first letter. A null role or text is treated as empty, null ids form one conversation, and a
    repeated row counts as a duplicate turn. Other columns are ignored. Empty input returns no rows.
    """
    if part_bytes < 1:
        raise InputError(f"a part holds at least one byte, not {part_bytes}")

    @F.arrow_udf(_REPAIR_SCHEMA)
    def repair_parts(
        roles: pa.Array, faults: pa.Array, source: pa.Array, target: pa.Array
    ) -> pa.Array:
        cached_repair = functools.cache(editor.repair)
        records = _iter_records(roles, faults, source, target)
        return pa.array([cached_repair(*record) for record in records], _ARROW_REPAIR)

    turns = turns.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) AS turn",
        *(f"coalesce({name}, '') AS {name}" for name in ("role", "text")),
    )
    sizes = turns.groupBy("key").agg(F.sum(_weight()).alias("bytes"))
    large_keys = materialize(
        sizes.filter(F.col("bytes") > part_bytes).select("key"), "conversations"
    )
    if large_keys.isEmpty():
        parts = _group_single_part(turns).selectExpr(
            "*", "string(NULL) AS role_before", "bigint(NULL) AS turn_before"
        )
    else:
        large_keys = broadcast_if_small(large_keys)
        parts = _group_single_part(
            turns.join(large_keys, "key", "left_anti")
        ).unionByName(
            _group_multipart(
                turns.join(large_keys, "key", "left_semi"), editor, part_bytes
            ),
            allowMissingColumns=True,
        )
    repaired_turns = F.expr("""transform(repair.turns, turn -> struct(
               coalesce(turn.role, rows[turn.number].role) AS role,
               coalesce(rows[turn.number].text, '') AS text))""")
    return parts.withColumn(
        "repair", repair_parts("roles", "faults", "source", "target")
    ).select(
        *("key.conv_id", "part", "parts", *_fault_counts()),
        *("repair.cost", "repair.audit", repaired_turns.alias("turns")),
    )
