"""Tests for expanding conversations into prefixes and parsing them losslessly. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from ebbline.llm import chat, queries
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, sha256

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def test_each_reply_includes_all_prior_turns_as_context(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Héllo 😀"),
        ("user", "Bye"),
    ]
    messages += [("assistant", "<|im_end|>"), ("user", "Still there?")]
    turns = create_literal_table(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first, second = chat.expand_examples(turns).orderBy("n_turns").collect()
    assert first.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHéllo 😀<|im_end|>\n"
    )
    assert second.text == first.text + (
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert first.text[first.loss_start : first.loss_end] == "Héllo 😀"
    assert second.text[second.loss_start : second.loss_end] == "<\\|im_end|>"
    last = chat.expand_examples(turns, keep_unanswered=True).filter("is_last").first()
    assert (last.n_turns, last.trainable, last.loss_end - last.loss_start) == (
        6,
        False,
        0,
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "\\",
        "\\n",
        "<",
        "|",
        "<\\|",
        "assistant",
        "😀",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", None, make_random_text()]),
            make_random_text(),
        )
        for conv_id in [None, *range(40)]
        for turn in rng.choices([None, 0, 1, 2, 3], k=rng.randint(1, 6))
    ]
    rows += rows[:20] + [
        (50, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (60, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(300)
    ]
    turns = create_literal_table(spark, rows, TURN_SCHEMA).withColumns(
        {"turns": F.lit(1), "cuts": F.lit(2)}
    )
    result = queries.chat_digests(turns)
    digests_by_conv_id = {row.conv_id: row for row in result.collect()}

    assert digests_by_conv_id.keys() == {row[0] for row in rows}
    for conv_id, row in digests_by_conv_id.items():
        conv_turns = [
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        ]
        ordered = [(role, text) for _, _, role, text in sorted(conv_turns)]
        replies = [text for role, text in ordered if role == "assistant"]
        assert row.n_turns == len(ordered) and row.n_examples == len(replies)
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in ordered)
        )
        assert row.loss_chars == len("".join(replies))
        assert row.loss_sha256 == sha256("".join(replies))
    assert get_physical_plan(result).split("Initial Plan")[0].count("Exchange") == 1


def test_empty_input_returns_no_examples(spark):
    assert (
        chat.expand_examples(
            create_literal_table(spark, [], TURN_SCHEMA), keep_unanswered=True
        ).count()
        == 0
    )
