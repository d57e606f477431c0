"""Test the conversation prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df
from tidetally.llm import id_digests
from tidetally.llm import prefix_trie as trie_module
from tidetally.llm.prefix_trie import order_turns, build_prefix_trie
from tidetally.llm.queries import build_trie_report

CONVERSATION_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def expected_prefix_rows(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    children = {
        node: [other for other in ids_by_prefix if other and other[:-1] == node]
        for node in ids_by_prefix
    }
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        n_leaves = sum(not children[other] for other in subtree)
        n_words_saved = sum(
            (len(ids_by_prefix[other]) - 1) * len(split_words(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids_digest = hashlib.sha256(
            ",".join(
                str(member_id) for member_id in ids if conversations[member_id] == node
            ).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                n_leaves,
                n_words_saved,
                terminal_ids_digest,
            )
        )
    return rows


def repeated_openings(conversations: dict[int, tuple]) -> list[tuple]:
    rows, first_id_by_prefix = [], {}
    for conv_id, turns in sorted(conversations.items()):
        first_ids = [
            first_id_by_prefix.setdefault(turns[: depth + 1], conv_id)
            for depth in range(len(turns))
        ]
        earlier_ids = [first_id for first_id in first_ids if first_id != conv_id]
        n_shared_words = sum(
            len(split_words(text)) for _, text in turns[: len(earlier_ids)]
        )
        rows.append(
            (
                conv_id,
                len(turns),
                len(earlier_ids),
                n_shared_words,
                earlier_ids[-1] if earlier_ids else None,
            )
        )
    return rows


def reconstruct_conversations(trie, turns_df) -> dict[int, tuple]:
    """Reconstruct each conversation's turns by walking from its terminal node to the root."""
    nodes = {row.node: row for row in trie.with_texts(turns_df).collect()}

    def get_prefix_turns(node_id) -> tuple:
        return (
            (*get_prefix_turns(node.parent), (node.role, node.text))
            if (node := nodes.get(node_id))
            else ()
        )

    return {
        terminal.conv_id: get_prefix_turns(terminal.node)
        for terminal in trie.ends().collect()
    }


def branching_rows() -> list[tuple]:
    """Generate conversations of up to 19 turns, each branching from an earlier one at a random depth."""
    rng = random.Random(0)
    conversations = [["a b"] * 19]
    for _ in range(70):
        base_turns = rng.choice(conversations)
        conversations.append(
            (
                base_turns[: rng.randint(0, 19)]
                + rng.choices(["a b", "c", ""], k=rng.randint(0, 5))
            )[:19]
        )
    ids = rng.sample(range(-50, 150), len(conversations))
    return [
        (conv_id, 3 * turn, "user", text)
        for conv_id, texts in zip(ids, conversations, strict=True)
        for turn, text in enumerate(texts)
    ]


def odd_turns() -> list[tuple]:
    long_text = generate_text(1, 20_000)
    return [
        *(
            (i + id_offset, 0, "user", text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
            for id_offset in (0, 100)
        ),
        *(
            (20, turn, None, text)
            for turn, text in [
                (5, "tied b"),
                (5, "tied a"),
                (None, "first"),
                (-1, "second"),
            ]
        ),
        *(
            (21, turn, "", text)
            for turn, text in enumerate(["first", "second", "tied a"])
        ),
        *[(22, 0, "user", "twice")] * 2,
        (23, 0, "user", long_text),
        (24, 0, "user", long_text),
        (25, 0, "user", f"{long_text}!"),
        (26, 0, "us", "erone"),
        (None, 0, "user", "one"),
        (2**63 - 1, 0, "user", "one"),
    ]


ROW_FACTORIES = {
    "branching": branching_rows,
    "odd": odd_turns,
    "single turns": lambda: odd_turns()[:6],
    "empty": list,
}


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_trie_nodes_match_distinct_prefixes(as_if_large, side_by_side, request, name):
    def check(name):
        rows = ROW_FACTORIES[name]()
        turns_df = with_conflicting_columns(
            create_df(as_if_large, rows, CONVERSATION_SCHEMA).repartition(3)
        ).selectExpr("*", "9 AS depth")
        trie = build_prefix_trie(order_turns(turns_df))
        assert_same_rows(
            build_trie_report(trie),
            expected_prefix_rows(group_turns_by_conversation(rows)),
        )
        assert_same_rows(
            trie.repeated_openings(),
            repeated_openings(group_turns_by_conversation(rows)),
        )
        assert reconstruct_conversations(trie, turns_df) == group_turns_by_conversation(
            rows
        )

    side_by_side(request, check)


def test_long_conversations_and_id_lists_are_processed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "_BLOCK", 2)
    monkeypatch.setattr(id_digests, "_RUN_IDS", 2)
    rows = branching_rows()
    empty_conv_ids = range(995, 1_012)
    extra_ids_df = create_df(
        spark,
        [(None,), (rows[0][0],), *((conv_id,) for conv_id in empty_conv_ids)],
        "conv_id BIGINT",
    )
    report_df = build_trie_report(
        build_prefix_trie(
            order_turns(create_df(spark, rows, CONVERSATION_SCHEMA)), extra_ids_df
        )
    )
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {"bigint"}
    assert_same_rows(
        report_df,
        expected_prefix_rows(
            group_turns_by_conversation(rows) | dict.fromkeys(empty_conv_ids, ())
        ),
    )
