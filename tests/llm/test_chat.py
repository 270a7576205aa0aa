"""All conversations in these tests are synthetic."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from termgrid.llm import chat
from tests.llm.samples import table, with_conflicting_columns

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|",
    "<|\\",
    "<|n",
    "<",
    "|>",
    "\\",
    "\n",
    "assistant",
    "😀",
    "\\E",
    " ",
]


def make_adversarial_turns():
    rng, rows = Random(4), []
    for conv_id in [None, *range(25)]:
        for _ in range(rng.randint(1, 9)):
            text, injected_role = (
                "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5))) for _ in range(2)
            )
            role = rng.choice(
                ["assistant", "assistant", "user", None, "assistant\n", injected_role]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([None, *range(6)]),
                    role,
                    rng.choice([text, text, None]),
                )
            )
    return [
        *rows,
        *rows[:15],
        (99, 0, "user", "long " * 300_000),
        (99, 1, "assistant", "ok"),
    ]


def conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def test_each_reply_yields_one_example_with_loss_on_that_reply_only(spark):
    turns = [
        (1, 2, "user", "More?"),
        (1, 0, "user", "Hi <|x|>"),
        (1, 1, "assistant", "Hello"),
    ]
    first, last = sorted(
        chat.expand_conversations(table(spark, "conversations", turns), True).collect()
    )
    assert (
        first.text
        == "<|im_start|>user\nHi <|\\x|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert (first.text[first.loss_start :][: first.loss_length], first.has_target) == (
        "Hello<|im_end|>",
        True,
    )
    assert (last.n_turns, last.loss_length, last.has_target, last.is_whole) == (
        3,
        0,
        False,
        True,
    )


@pytest.mark.parametrize("examples_per_task", [2, 100])
def test_adversarial_turns_round_trip(spark, examples_per_task):
    rows = make_adversarial_turns()
    turns_df = with_conflicting_columns(
        table(spark, "conversations", rows), "turns rendered ends n_turns loss_start"
    )
    examples = chat.expand_conversations(turns_df, examples_per_task=examples_per_task)
    parsed_rows = examples.select(
        "conv_id", chat.parse_turns(F.col("text")), chat.trainable_text(), "is_whole"
    ).collect()
    expected = [
        (conv_id, turns[:n], text if role == "assistant" else "", n == len(turns))
        for conv_id, turns in conversations(rows).items()
        for n, (role, text) in enumerate(turns, 1)
        if role == "assistant" or n == len(turns)
    ]
    actual = [
        (conv_id, list(map(tuple, turns)), *rest)
        for conv_id, turns, *rest in parsed_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_digests_cover_all_turns_and_each_reply_once(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = make_adversarial_turns(), set()
    for conv_id, turns in conversations(rows).items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.add(
            (conv_id, len(turns), digest(transcript), len(replies), digest(replies))
        )
    digests = chat.conversation_digests(
        chat.expand_conversations(table(spark, "conversations", rows))
    )
    assert {row[:5] for row in digests.collect()} == expected


def test_short_conversations_round_trip_without_extra_shuffle(spark, capsys):
    turns_df = table(spark, "conversations", make_adversarial_turns())
    expected = chat.conversation_digests(chat.expand_conversations(turns_df)).collect()
    assert sorted(
        chat.round_trip_digests(turns_df, examples_per_task=2).collect(), key=repr
    ) == sorted(expected, key=repr)
    chat.conversation_digests(chat.expand_by_length(turns_df)[0]).explain()
    assert capsys.readouterr().out.count("Exchange") <= 1


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert chat.expand_conversations(table(spark, "conversations", [])).collect() == []
    chat.conversation_digests(
        chat.expand_conversations(table(spark, "conversations", [(1, 0, "user", "")]))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
