"""Tests for chat log deduplication and rendering, using synthetic turns."""

import random

import pytest

from modelyard.llm import chats
from tests.llm.examples import to_multiset

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = chats.ChatTemplate("<", ">", ";", trained_role="bot")


@pytest.mark.parametrize("block", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(frame, monkeypatch, block):
    monkeypatch.setattr(chats, "TURNS_PER_BLOCK", block)
    rng = random.Random(0)
    turns = [("a", "bc"), ("ab", "c"), ("a", "")]
    snapshots = [tuple(rng.choices(turns, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (k, k + 2 * i, *turn)
        for k, snapshot in enumerate(snapshots)
        for i, turn in enumerate(snapshot)
    ]
    expected = [
        (snapshots.index(snapshot), position, *turn, snapshots.count(snapshot))
        for snapshot in set(snapshots)
        if not any(
            other[: len(snapshot)] == snapshot and other != snapshot
            for other in snapshots
        )
        for position, turn in enumerate(snapshot)
    ]
    assert to_multiset(
        chats.deduplicate_snapshots(frame(CHAT_LOG_SCHEMA, rows)).drop("part").collect()
    ) == to_multiset(expected)


def test_renders_edge_case_rows_deterministically(frame):
    rows = [
        (1, None, "bot", "last"),
        (1, 0, "me", "b"),
        (1, 0, "me", "a"),
        (1, 0, "me", "a"),
    ]
    rows += [(1, 5, None, None), (None, 0, "me", "lost"), (2, 9, "me", "a")]
    rows += [(3, 0, "bot", "😀" * 10**5)]
    log_df = frame(CHAT_LOG_SCHEMA, rows).selectExpr(
        "*", "0 AS position", "0 AS part", "0 AS high"
    )
    first, third = (
        chats.render_chats(chats.deduplicate_snapshots(log_df), SIMPLE_TEMPLATE)
        .sort("conv_id")
        .collect()
    )
    assert first == (1, 0, 4, 1, "<me>a;<me>b;<unknown>;<bot>last;", [(27, 32)])
    assert third.loss_spans == [(5, 10**5 + 6)]
    assert (
        chats.render_chats(
            chats.deduplicate_snapshots(frame(CHAT_LOG_SCHEMA, []))
        ).collect()
        == []
    )


def test_renders_long_conversation_in_parts(frame):
    log_df = frame(
        CHAT_LOG_SCHEMA, [(1, turn, "bot", str(turn)) for turn in range(3000)]
    )
    parts = (
        chats.render_chats(chats.deduplicate_snapshots(log_df), SIMPLE_TEMPLATE)
        .sort("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [1024, 1024, 952]
    assert "".join(part.text for part in parts) == "".join(
        f"<bot>{i};" for i in range(3000)
    )
