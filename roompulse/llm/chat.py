"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

Uses only built-in Spark functions and shuffles the text once, by conversation. Examples are prefixes of the
rendered transcript and are generated one at a time. Their total size is quadratic in conversation length, so
long conversations are replicated across salt buckets, each of which generates a subset of the examples.
A conversation must fit in a single row, because its last example contains the full transcript.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from roompulse.operators.skew import find_skewed_groups, with_split_count

ASSISTANT = "assistant"
EXAMPLE_BYTES_PER_TASK = 256 << 20

# Approximate minimum number of examples per salt bucket, so the replicated turns stay small relative to the output.
_MIN_EXAMPLES_PER_SALT = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    These markers and the ``reserved`` special tokens are escaped when they appear in a role or text: a backslash
    is inserted after their first character, and literal backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        markers = [self.turn_start, self.role_end, self.turn_end]
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if (
            any(a[0] in b[1:] for a in markers for b in markers)
            or sum(a in b for a in markers for b in markers) > 3
        ):
            raise ValueError("Markers must differ, and none may begin inside another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        first_characters = re.escape(
            "".join({"\\", *(token[0] for token in self.controls)})
        )
        return regexp_replace(
            text, rf"(?=[{first_characters}])(?:\\|{'|'.join(token_patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def turns(self, transcript: Column | str) -> Column:
        """Parse a formatted transcript into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.turn_end, 1)
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(transcript, re.escape(self.turn_start)), ""), parse_turn
        )


def build_training_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    bytes_per_task: int = EXAMPLE_BYTES_PER_TASK,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (turns in the example), ``is_complete`` (whether it includes every turn), the
    formatted ``text``, and the loss mask as the zero-based character range [``loss_start``, ``loss_end``). The mask
    covers only the last reply, plus its closing marker if ``train_turn_end`` is set. Turns after the last reply are
    dropped, unless ``keep_unanswered`` adds an example for the full conversation with an empty mask.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), then role and text,
    and are not deduplicated. Rows with a null id form one conversation. Other columns are ignored. A conversation
    whose examples exceed roughly ``bytes_per_task`` is split across tasks, which does not change the result.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns, partition_cols, salt_filter = _salt_turns(turns, template, bytes_per_task)
    turn_window = Window.partitionBy(*partition_cols).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    rendered_df = (
        turns.repartition(*partition_cols)
        .withColumns(
            {
                "header": template.header(col("role")),
                "body": template.escape(col("text")),
            }
        )
        .withColumn("rendered", concat("header", "body", lit(template.turn_end)))
        .withColumns(
            {
                "n_turns": count("*").over(running_window),
                "end": F.sum(length("rendered")).over(running_window),
            }
        )
    )

    end = col("end")
    is_reply = col("role") == ASSISTANT
    body_end = end - len(template.turn_end)
    span = struct(
        "n_turns",
        "end",
        when(is_reply, body_end - length("body")).otherwise(end).alias("loss_start"),
        when(is_reply, end if train_turn_end else body_end)
        .otherwise(end)
        .alias("loss_end"),
    )
    transcript = array_join(
        sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
    )
    conversations = rendered_df.groupBy(*partition_cols).agg(
        transcript.alias("transcript"),
        collect_list(when(is_reply, span)).alias("cuts"),
        F.max(span).alias("whole"),
    )
    spans = array_union("cuts", array("whole")) if keep_unanswered else col("cuts")
    examples = conversations.select(
        *partition_cols, "transcript", "whole", inline(spans)
    ).filter(salt_filter)
    return examples.select(
        "conv_id",
        "n_turns",
        (col("n_turns") == col("whole.n_turns")).alias("is_complete"),
        left("transcript", end.cast("int")).alias("text"),
        "loss_start",
        "loss_end",
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def _salt_turns(
    turns: DataFrame, template: ChatTemplate, bytes_per_task: int
) -> tuple[DataFrame, list[str], Column]:
    """Replicate the turns of long conversations across salt buckets (``lane``) to mitigate skew.

    Returns the salted turns, the partition columns, and a filter that assigns each example to one bucket.
    """
    marker_length = len(template.turn_start + template.role_end + template.turn_end)
    avg_example_bytes = (
        F.sum(octet_length("role") + octet_length("text") + marker_length) / 2
    )
    capped_bytes = least(
        avg_example_bytes, lit(bytes_per_task / _MIN_EXAMPLES_PER_SALT)
    )
    hashed_df = turns.withColumn("hash", xxhash64("conv_id"))
    sizes_df = hashed_df.groupBy("hash").agg(
        (count_if(col("role") == ASSISTANT) * capped_bytes).alias("n")
    )
    skewed_df = find_skewed_groups(sizes_df, bytes_per_task)
    if skewed_df is None:
        return turns, ["conv_id"], lit(True)
    n_salts = col("n_parts")
    salt = explode(sequence(lit(0), n_salts - 1))
    salted_df = with_split_count(
        hashed_df, skewed_df, ["hash"], bytes_per_task
    ).withColumn("lane", salt)
    return (
        salted_df,
        ["conv_id", "n_parts", "lane"],
        pmod(xxhash64("n_turns"), n_salts) == col("lane"),
    )
