import hashlib
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from roompulse.llm import chat, queries
from roompulse.session import borrowed_settings
from tests.llm.tables import make_dataframe, to_sorted_tuples

# All conversations in this module are synthetic.
TURNS = [
    (1, 3, "user", "Q2"),
    (1, 0, "system", "S"),
    (1, 1, "user", "Q1"),
    (1, 2, "assistant", "A😀"),
    (1, 4, "assistant", "A2"),
]
SHORT_TEMPLATE = chat.ChatTemplate("<a", "<b", "<c")


def test_builds_one_example_per_reply_with_prior_turns_as_context(spark):
    turns = make_dataframe(
        spark,
        "conversations",
        [*TURNS, (1, 5, "user", "unanswered"), (2, 0, "user", "alone")],
    )
    first_example = "<asystem<bS<c<auser<bQ1<c<aassistant<bA😀<c"
    examples = to_sorted_tuples(
        chat.build_training_examples(turns, SHORT_TEMPLATE),
        "n_turns",
        "text",
        "loss_start",
        "loss_end",
    )
    assert [
        (n_turns, text, text[start:end]) for n_turns, text, start, end in examples
    ] == [
        (3, first_example, "A😀"),
        (5, first_example + "<auser<bQ2<c<aassistant<bA2<c", "A2"),
    ]
    with_turn_end = chat.build_training_examples(
        turns, SHORT_TEMPLATE, train_turn_end=True
    )
    assert to_sorted_tuples(
        with_turn_end.select(chat.extract_loss_text(SHORT_TEMPLATE))
    ) == [("A2<c",), ("A😀<c",)]


def test_conversations_round_trip_and_control_strings_are_escaped(spark):
    rng = random.Random(4)
    template = chat.ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<|im_",
        "end|>",
        "$1",
        "\n",
        "é",
        "x",
    ]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(6)))
        )

    def generate_turn():
        role = rng.choice(["user", "assistant", "assistant", generate_text()])
        return (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(5)]),
            role,
            generate_text(),
        )

    rows = [generate_turn() for _ in range(200)] + [
        (50, 0, "assistant", "long " * 200_000)
    ] * 2
    turns = make_dataframe(spark, "conversations", rows)
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = to_sorted_tuples(
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        replies = "".join(text for _, role, text in conv_turns if role == "assistant")
        transcript_digest, replies_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, replies)
        )
        expected.append(
            (conv_id, len(conv_turns), transcript_digest, len(replies), replies_digest)
        )
    assert to_sorted_tuples(
        queries.conversation_digests(turns).drop("formatted_chars")
    ) == to_sorted_tuples(expected)
    for n_turns, formatted in to_sorted_tuples(
        chat.build_training_examples(turns), "n_turns", "text"
    ):
        assert list(map(formatted.count, template.controls)) == [n_turns] * 3 + [
            0
        ] * len(template.reserved)


@pytest.mark.parametrize("conv_id", [9, None])
def test_long_conversation_is_split_across_partitions_without_changing_examples(
    spark, conv_id
):
    long_conversation = [
        (conv_id, turn, "assistant" if turn % 2 else "user", f"é{turn}")
        for turn in range(801)
    ]
    turns = make_dataframe(
        spark, "conversations", [*TURNS, *long_conversation, long_conversation[1]]
    )
    partitioned_df = chat.build_training_examples(
        turns, SHORT_TEMPLATE, keep_unanswered=True, bytes_per_task=10_000
    )
    assert to_sorted_tuples(partitioned_df) == to_sorted_tuples(
        chat.build_training_examples(turns, SHORT_TEMPLATE, keep_unanswered=True)
    )
    with borrowed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        conv_partitions = (
            partitioned_df.select("conv_id", spark_partition_id()).distinct().collect()
        )
    assert (
        len(
            [
                partition_id
                for row_conv_id, partition_id in conv_partitions
                if row_conv_id == conv_id
            ]
        )
        > 1
    )


def test_empty_input_produces_no_examples(spark):
    assert queries.conversation_digests(
        make_dataframe(spark, "conversations", [])
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [("<a", "<a", "<c"), ("<a", "<b", "x"), ("<a", "<b", "<\\"), ("<a", "ab", "<c")],
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers)
