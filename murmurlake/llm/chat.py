"""Repair conversation roles at minimum edit cost and render the conversations for training.

A finite automaton defines the valid role transitions. Dynamic programming over its states assigns
each turn a role, minimising the total cost of merging turns into their predecessors, relabelling
them, and inserting empty turns before them or at the end. Text is never dropped or reordered.

A conversation too large for one task is split into parts. Each part is reduced to a small
state-to-state cost matrix, the matrices determine the states at the part boundaries, and the parts
are then repaired independently. The total cost equals that of repairing the unsplit conversation.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from murmurlake.llm.corpus import (
    broadcast_if_small,
    read_corpus_table,
    materialize,
    document_text,
)
from murmurlake.llm.words import BLOCK_BYTES, split_batch_by_size

START_STATE = "start"

# Valid next roles for the start state and for each role.
ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
# Common aliases mapped to canonical role names.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string(), "edit": pa.string()})
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
        "reply_spans": pa.list_(_SPAN_TYPE),
        "cost": pa.float64(),
    }
)

Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class ChatFormat:
    """Valid role transitions, edit costs and the chat template used to render turns."""

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    reply_role: str = "assistant"
    merge_cost: float = 3
    insert_cost: float = 4
    relabel_cost: float = 5
    unknown_role_cost: float = 1
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"


class _Transition(NamedTuple):
    """The minimum-cost transition from a state to a turn with a given role."""

    cost: float
    merges: bool = False
    inserted: tuple[str, ...] = ()


class _Automaton:
    """Indexed states and transition costs for a chat format. State 0 is the start state."""

    def __init__(self, form: ChatFormat):
        self.form = form
        self.states = [
            START_STATE,
            *(role for role in form.followers if role != START_STATE),
        ]
        self.steps = [
            [self._step(state, role) for role in self.states] for state in self.states
        ]
        self.endings = [self._ending(state) for state in self.states]
        if math.isinf(self.endings[0].cost):
            raise ValueError(
                f"No legal conversation reaches the role {form.reply_role!r}"
            )
        self._costs = {
            role: self._turn_costs(role) for role in [None, *self.states[1:]]
        }

    def known_role(self, label: str | None) -> str | None:
        name = (label or "").strip().lower()
        name = self.form.aliases.get(name, name)
        return name if name in self.states[1:] else None

    def costs(self, turns: Iterable[Mapping[str, Any]]) -> list[Matrix]:
        """Return the state-to-state transition cost matrix for each turn."""
        return [self._costs[self.known_role(turn["role"])] for turn in turns]

    def _turn_costs(self, input_role: str | None) -> Matrix:
        relabel_cost = (
            self.form.relabel_cost if input_role else self.form.unknown_role_cost
        )
        return [
            [
                transition.cost + (role != input_role) * relabel_cost
                for role, transition in zip(self.states, transitions)
            ]
            for transitions in self.steps
        ]

    def _bridge(self, state: str, role: str) -> _Transition:
        """Find the fewest empty turns to insert before `role`, using breadth-first search."""
        queue, visited = deque([(state, ())]), {state}
        while queue:
            current, inserted = queue.popleft()
            if role in self.form.followers[current]:
                return _Transition(
                    len(inserted) * self.form.insert_cost, inserted=inserted
                )
            for next_role in self.form.followers[current]:
                if next_role not in visited:
                    visited.add(next_role)
                    queue.append((next_role, (*inserted, next_role)))
        return _Transition(math.inf)

    def _step(self, state: str, role: str) -> _Transition:
        insertion = self._bridge(state, role)
        return (
            min(insertion, _Transition(self.form.merge_cost, True))
            if state == role != START_STATE
            else insertion
        )

    def _ending(self, state: str) -> _Transition:
        if state == self.form.reply_role:
            return _Transition(0)
        insertion = self._bridge(state, self.form.reply_role)
        inserted = (*insertion.inserted, self.form.reply_role)
        return _Transition(insertion.cost + self.form.insert_cost, inserted=inserted)

    def cheapest_path(
        self, matrices: Iterable[Matrix], entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state path, including the entry and exit states.

        An `exit_state` of None means the conversation ends here, so ending costs apply.
        """
        path_costs, backpointers = self.forward(matrices, entry_state)
        if exit_state is None:
            final_costs = [
                cost + ending.cost for cost, ending in zip(path_costs, self.endings)
            ]
            exit_state = final_costs.index(min(final_costs))
        path = [exit_state]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return path[::-1]

    def forward(
        self, matrices: Iterable[Matrix], entry_state: int
    ) -> tuple[Sequence[float], list]:
        """Run the Viterbi forward pass, returning minimum costs per end state and backpointers."""
        states = range(len(self.states))
        path_costs, backpointers = [
            0.0 if state == entry_state else math.inf for state in states
        ], []
        for matrix in matrices:
            best = [
                min((path_costs[src] + matrix[src][dst], src) for src in states)
                for dst in states
            ]
            path_costs, predecessors = zip(*best)
            backpointers.append(predecessors)
        return path_costs, backpointers


def format_conversations(
    turns: DataFrame,
    form: ChatFormat = ChatFormat(),
    part_turns: int = 2048,
    part_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Repair and render turns (`conv_id`, `turn`, `role`, `text`) into one row per conversation.

    The output `turns` column holds the repaired sequence with the `edit` applied to each entry, and
    `cost` is the total edit cost. `reply_spans` holds the code point ranges in `text` written by
    the reply role, for loss masking. A conversation exceeding `part_turns` rows or `part_bytes` of
    text is split across several rows; concatenate their texts in `part` order to reconstruct it.

    Null text is treated as empty. Null or unknown roles are assigned the lowest-cost role. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are dropped. Rows
    with a null `conv_id` form one conversation. Other columns are ignored.
    """
    automaton = _Automaton(form)
    turn = F.struct(
        turns["turn"].isNull().alias("unnumbered"),
        "turn",
        "role",
        document_text(turns).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = F.struct(turns["conv_id"].cast("long").alias("conv_id"))
    keyed_turns = turns.select(conversation_key.alias("talk"), turn.alias("turn"))
    sizes = keyed_turns.groupBy("talk").agg(
        F.count("*").alias("turns"),
        F.sum(F.octet_length("turn.text")).alias("bytes"),
        F.max(F.octet_length("turn.text")).alias("longest"),
    )
    part_turns_expr = f"least(greatest({part_bytes} div (longest + 1), 1), {part_turns}) AS part_turns"
    is_oversized = (F.col("turns") > part_turns) | (F.col("bytes") > part_bytes)
    oversized_conversations = materialize(
        sizes.where(is_oversized).selectExpr("talk", part_turns_expr)
    )

    regular_turns = keyed_turns.join(
        broadcast_if_small(oversized_conversations), "talk", "left_anti"
    )
    parts = _gather(regular_turns.withColumn("part", F.lit(0).cast("long")))
    parts = parts.withColumns({"entry": F.lit(0), "leave": F.lit(None).cast("int")})
    if oversized_conversations.rows:
        turns_to_split = keyed_turns.join(
            broadcast_if_small(oversized_conversations), "talk"
        )
        parts = parts.unionByName(_split_conversations(turns_to_split, automaton))
    size = F.aggregate(
        "turns", F.lit(0), lambda acc, x: acc + F.octet_length(x["text"])
    )
    parts = parts.select(
        "talk.conv_id", "part", "turns", "entry", "leave", size.alias("size")
    )
    return parts.mapInArrow(
        partial(_format_parts, automaton), from_arrow_schema(_RESULT_SCHEMA)
    )


def _gather(df: DataFrame) -> DataFrame:
    return df.groupBy("talk", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _split_conversations(df: DataFrame, automaton: _Automaton) -> DataFrame:
    """Split conversations into parts of at most `part_turns` turns, with entry and exit states."""

    def compute_cost_matrices(parts: pa.Array) -> pa.Array:
        entry_states = range(len(automaton.states))
        part_costs = (automaton.costs(turns.as_py()) for turns in parts)
        matrices = [
            [automaton.forward(turn_costs, state)[0] for state in entry_states]
            for turn_costs in part_costs
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def assign_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        path = automaton.cheapest_path(
            (matrix.as_py() for matrix in parts["matrix"]), 0, None
        )
        states = {
            "number": pa.array(range(len(parts)), pa.int64()),
            "entry": pa.array(path[:-1], pa.int32()),
            "leave": pa.array([*path[1:-1], None], pa.int32()),
        }
        return pa.table({"talk": parts["talk"], "part": parts["part"], **states})

    sorted_turns = df.distinct().orderBy("talk", "turn")
    turns_with_part = sorted_turns.withColumn(
        "part", F.expr("monotonically_increasing_id() div part_turns")
    )
    with materialize(turns_with_part) as saved_turns:
        parts = materialize(_gather(saved_turns.frame)).frame
    matrix = F.arrow_udf(compute_cost_matrices, "array<array<double>>")("turns")
    schema = "talk struct<conv_id: long>, part long, number long, entry int, leave int"
    by_conversation = parts.select("talk", "part", matrix.alias("matrix")).groupBy(
        "talk"
    )
    parts_with_states = parts.join(
        by_conversation.applyInArrow(assign_boundary_states, schema), ["talk", "part"]
    )
    return parts_with_states.withColumn("part", F.col("number")).drop("number")


def _format_parts(
    automaton: _Automaton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_batch_by_size(batch, batch["size"], BLOCK_BYTES):
            results = []
            for part in block.to_pylist():
                turns, cost = _repair_turns(
                    automaton, part["turns"], part["entry"], part["leave"]
                )
                text, spans = _render_turns(
                    automaton.form, turns, part["entry"], part["leave"]
                )
                results.append(
                    part | dict(text=text, turns=turns, reply_spans=spans, cost=cost)
                )
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _repair_turns(
    automaton: _Automaton, turns: list[dict], entry_state: int, exit_state: int | None
) -> tuple[list[dict], float]:
    def build_empty_turns(transition: _Transition) -> list[dict]:
        return [
            {"role": role, "text": "", "edit": "insert"} for role in transition.inserted
        ]

    matrices = automaton.costs(turns)
    path = automaton.cheapest_path(matrices, entry_state, exit_state)
    repaired, cost = [], 0.0
    for turn, matrix, src, dst in zip(turns, matrices, path, path[1:]):
        transition, role = automaton.steps[src][dst], automaton.states[dst]
        edits = ["relabel"] * (role != automaton.known_role(turn["role"])) + [
            "merge"
        ] * transition.merges
        repaired += build_empty_turns(transition)
        repaired.append(
            {"role": role, "text": turn["text"], "edit": "+".join(edits) or None}
        )
        cost += matrix[src][dst]
    ending = automaton.endings[path[-1]] if exit_state is None else _Transition(0)
    return repaired + build_empty_turns(ending), cost + ending.cost


def _render_turns(
    form: ChatFormat, turns: list[dict], entry_state: int, exit_state: int | None
) -> tuple[str, list[dict]]:
    """Return the rendered text and its reply spans.

    Each closing tag is deferred until the next turn opens, so merges can cross part boundaries.
    """
    segments, spans, offset = [], [], 0
    for turn in turns:
        if (turn["edit"] or "").endswith("merge"):
            prefix = form.merge_separator
        else:
            prefix = form.closing * bool(segments or entry_state) + form.opening.format(
                role=turn["role"]
            )
        segments += [prefix, turn["text"]]
        offset += len(prefix) + len(turn["text"])
        if turn["role"] == form.reply_role and turn["text"]:
            spans.append({"start": offset - len(turn["text"]), "end": offset})
    return "".join(segments) + form.closing * (exit_state is None), spans


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as valid ChatML, with its edit counts and total cost."""
    formatted = format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )

    def count_edits(edit_type: str) -> Column:
        return F.size(
            F.filter("turns.edit", lambda edit: edit.contains(edit_type))
        ).cast("long")

    return formatted.select(
        "conv_id",
        "part",
        "text",
        (F.size("turns") - count_edits("merge")).alias("n_turns"),
        count_edits("merge").alias("n_merged"),
        count_edits("relabel").alias("n_relabelled"),
        count_edits("insert").alias("n_inserted"),
        "cost",
    )
