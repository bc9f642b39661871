"""Test role repair against an exhaustive search of edit sequences, on synthetic conversations."""

import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest

from murmurlake.llm.chat import (
    ROLE_TRANSITIONS,
    START_STATE,
    ChatFormat,
    format_conversations,
    repaired_conversations,
)
from tests.llm.support import read_stored_rows, table, collect_sorted_tuples
from tests.support import dataset_path

ROLES = ("user", "assistant", "system", "tool")


def min_repair_cost(roles, chat_format=ChatFormat()):
    """Return the minimum edit cost, using Dijkstra's algorithm on (turns read, last role) states."""
    heap, visited = [(0, 0, START_STATE)], set()
    while True:
        cost, position, last_role = heapq.heappop(heap)
        if (position, last_role) == (len(roles), "assistant"):
            return cost
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        for role in ROLE_TRANSITIONS[last_role]:
            heapq.heappush(heap, (cost + chat_format.insert_cost, position, role))
        for input_role, role in product(roles[position : position + 1], ROLES):
            relabel_cost = (role != input_role) * (
                chat_format.relabel_cost
                if input_role
                else chat_format.unknown_role_cost
            )
            if role in (last_role, *ROLE_TRANSITIONS[last_role]):
                merge_cost = (role == last_role) * chat_format.merge_cost
                heapq.heappush(
                    heap, (cost + relabel_cost + merge_cost, position + 1, role)
                )


def assert_valid_conversation(text, expected_texts):
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)
        == text
    )
    roles = [START_STATE, *(role for role, _ in turns)]
    assert (
        all(role in ROLE_TRANSITIONS[prev_role] for prev_role, role in pairwise(roles))
        and roles[-1] == "assistant"
    )
    assert (
        " ".join(content for _, content in turns).split()
        == " ".join(expected_texts).split()
    )


def formatted(spark, role_sequences, **options):
    rows = [
        (conv_id, i, role, f"t{i}")
        for conv_id, roles in enumerate(role_sequences)
        for i, role in enumerate(roles)
    ]
    result_df = format_conversations(table(spark, rows, "conversations"), **options)
    sorted_rows = result_df.orderBy("conv_id", "part").collect()
    return [list(parts) for _, parts in groupby(sorted_rows, lambda row: row.conv_id)]


@pytest.mark.parametrize(
    "form", [ChatFormat(), ChatFormat(merge_cost=9, insert_cost=2)]
)
def test_repairs_all_short_sequences_at_minimum_cost(spark, form):
    role_sequences = [
        roles
        for length in range(1, 5)
        for roles in product([*ROLES, None], repeat=length)
    ]
    for roles, (row,) in zip(
        role_sequences, formatted(spark, role_sequences, form=form), strict=True
    ):
        assert row.cost == min_repair_cost(roles, form)
        assert_valid_conversation(row.text, [f"t{i}" for i in range(len(roles))])
        replies = [
            turn.text for turn in row.turns if turn.role == "assistant" and turn.text
        ]
        assert [row.text[start:end] for start, end in row.reply_spans] == replies


def test_selects_lowest_cost_edit_type(spark):
    role_sequences = [
        ["user"] * 2 + ["assistant"],
        ["user"] * 3 + ["assistant"],
        ["user"],
    ]
    role_sequences.append([" Human", "BOT"])
    assert [
        [turn.edit for turn in row.turns] for (row,) in formatted(spark, role_sequences)
    ] == [
        [None, "merge", None],
        [None, "relabel", None, None],
        [None, "insert"],
        [None, None],
    ]


def test_splits_long_conversation_without_increasing_repair_cost(spark):
    rng = random.Random(0)
    role_sequences = [
        rng.choices([*ROLES, None], k=length) for length in (500, 8, 7)
    ] + [["tool"] * 30]
    for roles, parts in zip(
        role_sequences, formatted(spark, role_sequences, part_turns=7), strict=True
    ):
        assert [part.part for part in parts] == list(range(len(parts)))
        assert len(parts) >= len(roles) / 7 and (len(parts) > 1) == (len(roles) > 7)
        assert sum(part.cost for part in parts) == min_repair_cost(roles)
        assert_valid_conversation(
            "".join(part.text for part in parts), [f"t{i}" for i in range(len(roles))]
        )


def test_splits_conversation_exceeding_byte_limit(spark):
    ((first, second),) = formatted(spark, [["user", "assistant"]], part_bytes=3)
    assert_valid_conversation(first.text + second.text, ["t0", "t1"])


def test_handles_nulls_ties_duplicates_and_long_texts_deterministically(spark):
    rows = [
        (1, None, "assistant", "last"),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, "user", "a"),
        (None, 0, "narrator", None),
        (None, 1, None, "😀" * 2_000_000),
    ]
    result_df = format_conversations(table(spark, rows, "conversations"))
    assert collect_sorted_tuples(result_df, "conv_id", "turns.role", "turns.text") == [
        (1, ["user", "user", "assistant"], ["a", "b", "last"]),
        (None, ["user", "assistant"], ["", "😀" * 2_000_000]),
    ]


def test_repaired_sample_conversations_are_valid_and_complete(spark):
    turns = sorted(
        read_stored_rows(
            dataset_path("sf0.01"), "conversations", "conv_id", "turn", "text"
        )
    )
    repaired_rows = (
        repaired_conversations(spark, dataset_path("sf0.01"))
        .orderBy("conv_id")
        .collect()
    )
    for row, (_, conv_turns) in zip(
        repaired_rows, groupby(turns, lambda turn: turn[0]), strict=True
    ):
        texts = [text for *_, text in conv_turns]
        assert_valid_conversation(row.text, texts)
        assert row.n_turns == len(texts) + row.n_inserted - row.n_merged


def test_rejects_transitions_without_reachable_final_state(spark):
    chat_format = ChatFormat(followers={START_STATE: ["user"], "user": ["user"]})
    with pytest.raises(ValueError, match="No legal conversation"):
        format_conversations(table(spark, [], "conversations"), chat_format)
