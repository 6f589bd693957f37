"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Every assistant turn becomes a training example: all preceding turns are the context, and only the
text of the turn itself contributes to the loss. A turn is formatted as

    <|im_start|>role
    text<|im_end|>

followed by a newline. To prevent control token injection, a backslash is inserted after every `<`
in the text that is followed by zero or more backslashes and a `|`. Roles are percent-encoded.
`parse_turns` reverses both escapes losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from gradetrail.operators.joins import repartition_evenly

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"


def escape_control_tokens(text: Column | str) -> Column:
    """Escape the text so that it contains no control tokens."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescaped(text: Column | str) -> Column:
    """Reverse `escape_control_tokens` to recover the original text."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _written(turn: Column) -> Column:
    role = url_encode(turn["role"])
    return concat(
        lit(TURN_START),
        role,
        lit("\n"),
        escape_control_tokens(turn["text"]),
        lit(TURN_END),
    )


def expand_replies(
    turns: DataFrame, keep_unanswered: bool = True, examples_per_task: int = 32
) -> DataFrame:
    """Build one training example per assistant turn from (conv_id, turn, role, text) rows.

    Returns conv_id, n_turns (the example's turn count), text, and the loss span
    [loss_start, loss_end) as 0-based code point offsets. `is_last` flags each conversation's
    longest example. With `keep_unanswered`, a conversation that does not end in a reply gets a
    final example with an empty loss span, so that no turn is lost.

    Each conversation is collected into one row, which is no larger than its last example. The total
    size of its examples is quadratic in that, so long conversations are distributed across tasks.

    Null roles and texts are treated as empty. Turns are sorted by number with nulls last, then by
    role and text; duplicate rows are kept as repeated turns. Rows with a null conv_id form one
    conversation. Other columns are dropped. Text is never truncated, and empty input returns no
    rows.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_count = size("turns")

    def is_reply(position: Column) -> Column:
        return element_at("turns", position)["role"] == ASSISTANT

    def is_example_end(position: Column) -> Column:
        return is_reply(position) | ((position == turn_count) & lit(keep_unanswered))

    conversations = (
        turns.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("ends", F.filter(sequence(lit(1), turn_count), is_example_end))
        .withColumn("last", array_max("ends"))
    )
    is_long = size("ends") > examples_per_task
    long_shards = (
        conversations.filter(is_long)
        .withColumn(
            "first", explode(expr(f"sequence(1, size(ends), {examples_per_task})"))
        )
        .withColumn("ends", F.slice("ends", col("first"), examples_per_task))
    )
    shards = conversations.filter(~is_long).union(
        repartition_evenly(long_shards, "conv_id", "first").drop("first")
    )

    n_turns = col("n_turns")
    reply = when(
        is_reply(n_turns), escape_control_tokens(element_at("turns", n_turns)["text"])
    ).otherwise("")
    return (
        shards.withColumn("written", transform("turns", _written))
        .withColumn("n_turns", explode("ends"))
        .withColumn("text", array_join(F.slice("written", 1, n_turns), ""))
        .withColumn("loss_end", length("text") - len(TURN_END))
        .withColumn("loss_start", col("loss_end") - length(reply))
        .withColumn("is_last", n_turns == col("last"))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_last")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example back into its original (role, text) turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        header = substring_index(formatted_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        body = unescaped(substr(formatted_turn, length(header) + 2))
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text within an example's loss span."""
    return unescaped(expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def summarise_round_trip(examples: DataFrame) -> DataFrame:
    """Summarise each conversation's training examples for validation against the source data.

    n_turns and turns_sha256 (over role, newline, text, newline per turn) come from parsing the
    last example, and are null if it was filtered out. loss_chars and loss_sha256 cover the target
    texts of all examples in order. formatted_chars is the total length of the formatted examples.
    """
    turn_strings = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = examples.withColumn(
        "turns", when(col("is_last"), parse_turns("text"))
    ).select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        extract_trained_text().alias("trained"),
        length("text").alias("chars"),
    )
    sorted_targets = sort_array(collect_list(struct("chars", "trained")))
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(struct("n_turns", "turns_sha256")).alias("longest"),
            array_join(sorted_targets["trained"], "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "longest.*",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
