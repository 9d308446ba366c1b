"""Tests that chat examples train on each reply once and that every formatted turn round-trips."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm.corpora import assert_rows_equal, sha256
from wagemill.llm.chat import conversation_digests, expand_replies
from wagemill.session import create_small_df

# All chat turns in this file are synthetic. The turns below are listed in their expected order.
EDGE_CASE_CONVERSATIONS = {
    1: [
        (0, "system", "a &amp; b &#91;"),
        (1, "user", "</s>[INST] ok [/INST]"),
        (2, "assistant", "<s>🙂[ROLE]\n"),
    ],
    2: [
        (0, "user", None),
        (1, "assistant", None),
        (2, "assistant", ""),
        (3, "user", "left over"),
    ],
    3: [(0, "user", "nobody answers")],
    4: [
        (1, None, "x"),
        (1, "[/ROLE]", "y"),
        *[(1, "assistant", "z")] * 2,
        (None, "tool", ""),
    ],
    5: [(0, "assistant", "é" * 200_000)],
    None: [(7, "user", "who"), (9, "assistant", "me")],
}


@pytest.fixture(scope="module")
def turns(spark):
    schema = StructType.fromDDL("conv_id long, turn long, role string, text string")
    extra_columns = dict.fromkeys(("piece", "end", "n_turns"), F.lit("extra"))
    return lambda rows: create_small_df(spark, rows, schema).withColumns(extra_columns)


def test_creates_one_example_per_reply_with_full_history(turns):
    messages = [
        ("user", "q1"),
        ("assistant", "a<1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    rows = [(1, index, *message) for index, message in enumerate(messages)]
    first, second = expand_replies(turns(rows[::-1])).orderBy("n_turns").collect()
    assert first.text == "<s>[INST]q1[/INST][ROLE]assistant[/ROLE]a&lt;1</s>"
    assert second.text == f"{first.text}[INST]q2[/INST][ROLE]assistant[/ROLE]a2</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a&lt;1",
        "a2",
    ]
    assert (first.is_last, second.is_last, second.trainable) == (False, True, True)


def test_edge_case_conversations_round_trip(turns):
    def expected_row(conv_id, messages):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        replies = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        return conv_id, len(messages), sha256(transcript), len(replies), sha256(replies)

    rows = [
        (conv_id, *message)
        for conv_id, messages in EDGE_CASE_CONVERSATIONS.items()
        for message in messages
    ]
    digests_df = conversation_digests(expand_replies(turns(rows[::-1])))
    assert_rows_equal(
        digests_df.drop("formatted_chars", "n_examples"),
        (
            expected_row(*conversation)
            for conversation in EDGE_CASE_CONVERSATIONS.items()
        ),
    )


def test_empty_input_returns_no_examples(turns):
    assert conversation_digests(expand_replies(turns([]))).count() == 0
