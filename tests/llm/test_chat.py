"""Tests for chat branch selection (against brute force) and lossless round trips.

All turns are synthetic.
"""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import chat
from tillwatch.operators.reshape import create_local_df

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_selects_top_scoring_branches_of_random_trees(spark):
    rng, rows, expected = random.Random(10), [], {}
    for tree_id in range(25):
        n_messages = rng.randint(1, 40)
        parents = [
            None,
            *(rng.randrange(max(0, n - 1 - tree_id), n) for n in range(1, n_messages)),
        ]
        scores = [float(rng.randint(-1, 1)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", f"m{n}", scores[n])
            for n in range(n_messages)
        ]
        paths = [[0]]
        for node in range(1, n_messages):
            paths.append([*paths[parents[node]], node])
        ranked_paths = sorted(
            (path for path in paths if path[-1] not in parents),
            key=lambda path: (-sum(scores[n] for n in path), -len(path), path[-1]),
        )
        expected |= {
            (tree_id, rank): [f"m{n}" for n in path]
            for rank, path in enumerate(ranked_paths[:3], 1)
        }
    messages = with_conflicting_columns(create_local_df(spark, rows, MESSAGES_SCHEMA))
    actual = chat.parse_conversations(
        chat.format_reply_trees(messages, branches=3)
    ).collect()
    assert {
        (row.tree_id, row.branch): [t.text for t in row.turns] for row in actual
    } == expected


def test_handles_cycles_orphans_and_duplicate_or_null_ids(spark):
    rows = [
        (1, n, parent, "user", "in a loop", 9.0)
        for n, parent in ((1, 2), (2, 1), (3, 2))
    ]
    rows += [
        (1, 4, 99, "user", "orphan", None),
        *[(1, 5, 4, "assistant", "twice", 1.0)] * 2,
    ]
    rows += [
        (1, 5, 4, "assistant", "worse", 0.0),
        (1, None, 4, "user", "x", 9.0),
        (None,) * 6,
    ]
    (row,) = chat.format_reply_trees(
        create_local_df(spark, rows, MESSAGES_SCHEMA), branches=5
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>orphan<|im_end|><|im_start|>assistant<|im_sep|>twice<|im_end|>"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["twice"]
    assert (
        chat.format_reply_trees(create_local_df(spark, [], MESSAGES_SCHEMA)).count()
        == 0
    )


def test_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(11)
    template = chat.DEFAULT_TEMPLATE
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "<\\",
        "|im_end|>",
        "/s>",
        "$1",
        "\n",
    ]
    fragments.append("é\U0001f600")
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, random_text(1, 50_000)]
    roles = ["user", "assistant", "assistant", None, "tool<|im_sep|>"]
    rows = [(n % 30, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    rows += [*((30, 0, "user", text) for text in "aab"), (30, None, "assistant", "c")]
    turns = with_conflicting_columns(
        create_local_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    actual = collect_by_key(
        chat.parse_conversations(chat.format_reply_trees(chat.turns_as_trees(turns))),
        "tree_id",
    )
    for conv_id in range(31):
        expected_turns = [
            (role or "", text or "") for n, _, role, text in rows if n == conv_id
        ]
        row = actual[conv_id]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert row.text.count(template.opening) == row.n_turns == len(expected_turns)
        assert not any(control in row.text for control in template.reserved)


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(separator="\n")
