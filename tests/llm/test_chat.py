"""Tests for conversation deduplication and rendering. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_rows, create_df
from trialveil.llm.chat import ChatTemplate, render_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ":", ">")


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_prefix_deduplication_matches_brute_force(spark, part_turns):
    rng = random.Random(0)
    turn_options = [
        (role, text) for role in ("user", "assistant") for text in ("a", "b")
    ]
    full_conversations = [tuple(rng.choices(turn_options, k=9)) for _ in range(12)]
    turns_by_id = {
        id_: rng.choice(full_conversations)[: rng.randint(1, 9)] for id_ in range(80)
    }
    rows = [
        (id_, id_ % 3 + position * (1 + id_ % 2), *turn)
        for id_, turns in turns_by_id.items()
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    expected = {}
    for turns in set(turns_by_id.values()):
        if not any(
            other != turns == other[: len(turns)] for other in turns_by_id.values()
        ):
            duplicates = [id_ for id_ in turns_by_id if turns_by_id[id_] == turns]
            expected[min(duplicates), len(duplicates)] = "".join(
                f"<{r}:{t}>" for r, t in turns
            )

    actual = defaultdict(str)
    rendered_df = render_conversations(
        create_df(spark, TURNS_SCHEMA, *rows), SIMPLE_TEMPLATE, part_turns=part_turns
    )
    for row in rendered_df.orderBy("part").collect():
        assert row.n_turns <= part_turns
        actual[row.conv_id, row.n_copies] += row.text
    assert actual == expected


def test_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        *[(2, 0, "user", "hi"), (2, None, None, "last"), (2, 1, "assistant", None)],
        *[(3, 0, "user", long_text + "a"), (4, 0, "user", long_text + "b")],
        *[(id_, 0, "tie", text) for id_ in (None, 5, 6) for text in ("p", "q")],
        *[(7, 0, "ab", "c"), (8, 0, "a", "bc")],
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, *rows).selectExpr(
        "*", "1 AS part", "2 AS position", "3 AS carry"
    )
    rendered_df = render_conversations(turns_df, SIMPLE_TEMPLATE).replace(
        "<tie:q><tie:p>", "<tie:p><tie:q>"
    )
    assert_rows(
        rendered_df,
        (2, 0, 1, 2, "<user:hi><assistant:>"),
        (2, None, 1, 1, "<unknown:last>"),
        (3, 0, 1, 1, f"<user:{long_text}a>"),
        (4, 0, 1, 1, f"<user:{long_text}b>"),
        (5, 0, 3, 2, "<tie:p><tie:q>"),
        (7, 0, 1, 1, "<ab:c>"),
        (8, 0, 1, 1, "<a:bc>"),
    )


def test_empty_input(spark):
    assert_rows(render_conversations(create_df(spark, TURNS_SCHEMA)))
