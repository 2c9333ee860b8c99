"""All conversations in this module are synthetic test data."""

import random

from pyspark.sql.functions import col

from marketlake.llm.chat import (
    compute_chat_digests,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from marketlake.session import settings
from tests.llm.corpus import (
    sort_rows,
    get_executed_plan,
    sha256,
    table,
    with_colliding_columns,
)


def test_sorts_and_merges_turns_with_assistant_only_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "Sure."),
        (1, 1, "user", "there?"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "Yes"),
    ]
    (example,) = format_chats(table(spark, "conversations", rows)).collect()
    assert example.text.splitlines() == [
        "<turn>user<text>😀<next>there?</turn>",
        "<turn>assistant<text>Yes<next>Sure.</turn>",
    ]
    assert [example.text[span.start : span.end] for span in example.loss_spans] == [
        "Yes",
        "Sure.",
    ]


def test_only_control_strings_are_escaped(spark):
    rows = [(1, 0, "user", r"a < b \n <div> </turn> <\next>")]
    (example,) = format_chats(table(spark, "conversations", rows)).collect()
    assert (
        example.text
        == r"<turn>user<text>a < b \n <div> <\/turn> <\\next></turn>" + "\n"
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<next>",
        "<",
        ">",
        "\\",
        "turn",
        "/",
        "next>",
        "\n",
        "$1",
        "😀",
        "%s",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    examples = format_chats(table(spark, "conversations", rng.sample(rows, len(rows))))
    parsed_rows = examples.select(
        "conv_id",
        parse_turns("text"),
        extract_loss_texts(col("text"), col("loss_spans")),
    ).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns, _ in parsed_rows
    } == conversations
    assert all(
        loss_texts
        == [text for role, text in conversations[conv_id] if role == "assistant"]
        for conv_id, _, loss_texts in parsed_rows
    )


def test_long_conversation_is_split_into_parts_and_hashed_in_order(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(-3, 40)
    ]
    examples = format_chats(table(spark, "conversations", rows), turns_per_part=8)
    assert sort_rows(examples.select("part", "n_parts")) == [
        (part, 6) for part in range(6)
    ]
    (digest,) = compute_chat_digests(examples).collect()
    assert digest.turns_sha256 == sha256(
        "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    )
    assert digest.loss_sha256 == sha256(
        "".join(text for _, turn, _, text in rows if turn % 2)
    )


def test_part_size_is_bounded_with_duplicate_ids_and_turn_numbers(spark):
    rng = random.Random(4)
    turns = [
        (rng.choice([0, 1, None]), rng.choice(["user", "assistant"]), f"t{i}")
        for i in range(900)
    ]
    turns += [(1, "user", "again")] * 301
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in turns] + [
        (2, 0, "user", "short")
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples = format_chats(table(spark, "conversations", rows), turns_per_part=50)

    sorted_messages = [
        turn[1:]
        for turn in sorted(
            turns, key=lambda turn: (turn[0] is None, turn[0] or 0, turn[1:])
        )
    ]
    expected = {
        (conv_id, part): sorted_messages[50 * part :][:50]
        for conv_id in (None, 1)
        for part in range(25)
    }
    parsed_rows = examples.select("conv_id", "part", parse_turns("text")).collect()
    assert {row[:2]: list(map(tuple, row[2])) for row in parsed_rows} == expected | {
        (2, 0): [("user", "short")]
    }

    expected_digest = sha256(
        "".join(f"{role}\n{text}\n" for role, text in sorted_messages)
    )
    digests = compute_chat_digests(examples).select(
        "conv_id", "n_turns", "turns_sha256"
    )
    assert sort_rows(digests) == [
        (1, 1201, expected_digest),
        (2, 1, sha256("user\nshort\n")),
        (None, 1201, expected_digest),
    ]


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, 10**12, "assistant", "b"),
        (1, -5, "user", "a"),
        (1, None, "assistant", "c"),
    ]
    (example,) = format_chats(table(spark, "conversations", rows)).collect()
    assert (
        example.text
        == "<turn>user<text>a</turn>\n<turn>assistant<text>b<next>c</turn>\n"
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    digests = compute_chat_digests(
        format_chats(with_colliding_columns(table(spark, "conversations", rows)))
    )
    assert sort_rows(digests.drop("formatted_chars")) == [
        (
            1,
            5,
            sha256("user\na\nuser\nb\nuser\nb\n\n\nassistant\nlast\n"),
            4,
            sha256("last"),
        ),
        (
            None,
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
        ),
    ]


def test_empty_input_returns_no_examples(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, "conversations", []))).collect()
        == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        format_chats(
            table(spark, "conversations", [(1, 0, "user", "a"), (2, 0, "user", "b")])
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
