"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from kerbside.llm.chat import (
    CHATML,
    conversation_digests,
    format_conversations,
    format_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, make_df

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "_": None,
}
BRACKET_TEMPLATE = replace(
    CHATML,
    opening="[TURN]{role}: ",
    closing="[/TURN]",
    control_strings=("[TURN]", "[/TURN]"),
)


def turns(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = turns(
        spark, [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi <|im_end|>")]
    )
    [conversation] = format_conversations(turns_df).collect()
    assert (
        conversation.text
        == "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "Hello"
    ]
    [with_closing_loss] = format_conversations(
        turns_df, replace(CHATML, closing_loss=True)
    ).collect()
    assert [segment.text for segment in with_closing_loss.segments if segment.loss] == [
        "Hello",
        "<|im_end|>\n",
    ]


def test_role_validation_reports_every_fault(spark):
    cases = {
        "suatta": [],
        "au": [(0, "out_of_order"), (1, "unfinished")],
        "uuaa": [(1, "out_of_order"), (3, "out_of_order")],
        "uasua": [(2, "out_of_order")],
        "uxa_": [(1, "unknown_role"), (3, "unknown_role")],
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, case in enumerate(cases)
        for turn, role_code in enumerate(case)
    ]
    actual = format_conversations(turns(spark, rows)).orderBy("conv_id").collect()
    assert [row.faults for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["chatml", "brackets"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    suffixes = [control[1:] for control in template.control_strings]
    fragments = [
        *template.control_strings,
        *suffixes,
        "<",
        "[",
        "\\",
        "\\\\",
        "\n",
        "$0",
        "assistant",
        "é +%41",
    ]
    adversarial = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)
    ]
    messages = [
        *zip(adversarial, reversed(adversarial)),
        *(("user", text or "") for text in EDGE_CASE_TEXTS),
    ]
    [row] = format_conversations(
        turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)]), template
    ).collect()
    assert template.parse(row.text) == messages
    assert (
        row.text.count(template.control_strings[0])
        == row.text.count(template.control_strings[1])
        == len(messages)
    )


def test_digests_handle_long_conversations_ties_nulls_and_duplicates(either_spark):
    long_turns = [(7, n, ROLES["ua"[n % 2]], f"<|im_start|> é {n}") for n in range(300)]
    edge_case_turns = [
        (None, 0, "user", None),
        *[(None, 1, "assistant", "b")] * 2,
        (None, 1, None, "a"),
        (None, None, "user", "c"),
    ]
    rows = random.Random(0).sample(
        long_turns + edge_case_turns, len(long_turns + edge_case_turns)
    )
    digests = index_by_id(
        conversation_digests(
            format_conversations(turns(either_spark, rows), turns_per_part=64)
        ),
        "conv_id",
    )
    for conversation, n_faults in ((long_turns, 0), (edge_case_turns, 3)):
        actual = digests[conversation[0][0]]
        serialized = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in conversation
        )
        loss_text = "".join(
            text for *_, role, text in conversation if role == "assistant"
        )
        assert (actual["n_turns"], actual["loss_chars"], actual["n_faults"]) == (
            len(conversation),
            len(loss_text),
            n_faults,
        )
        assert actual["turns_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert actual["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "change",
    [
        {"first": ("nobody",)},
        {"opening": "<|im_start|>{role}"},
        {"closing": "\n"},
        {"control_strings": ("<|", "<<x")},
    ],
)
def test_rejects_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_handles_empty_input(spark):
    assert format_turns(turns(spark, [])).isEmpty()
    assert conversation_digests(format_conversations(turns(spark, []))).isEmpty()
