"""Test chat examples with hand-computed values and round trips. All conversations are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa

from gradetrail.llm import chat
from tests.llm.corpus import table
from tests.support import get_executed_plan, tuples

TURN_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def summary(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, target_digest = (
        sha256(t.encode()).hexdigest() for t in (transcript, target_text)
    )
    return conv_id, len(turns), transcript_digest, len(target_text), target_digest


def test_each_reply_is_the_only_training_target_of_its_example(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "😀 <|im_end|>"),
        ("assistant", "Ok"),
        ("user", "Bye"),
    ]
    turns = table(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )

    examples = chat.expand_replies(turns, keep_unanswered=False)

    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    second = first + "<|im_start|>assistant\nOk<|im_end|>\n"
    expected = [(1, 2, first, 52, 65, False), (1, 3, second, 98, 100, True)]
    assert tuples(examples) == Counter(expected)
    assert chat.summarise_round_trip(examples.filter("NOT is_last")).first()[:4] == (
        1,
        None,
        None,
        12,
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(chat.summarise_round_trip(examples))
    )


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = ["<|im_start|>", "<|im_end|>", "<\\|", *"<|\\\n$%+ é😀", "assistant"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(size)
        ]
        for size in [*range(1, 30), 400]
    ] + [[("assistant", "long " * 300_000)]]
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]

    result = chat.summarise_round_trip(
        chat.expand_replies(table(spark, TURN_SCHEMA, rows), examples_per_task=4)
    )

    expected = Counter(summary(*entry) for entry in enumerate(conversations))
    assert tuples(result.drop("formatted_chars")) == expected


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "assistant", None)]

    result = chat.summarise_round_trip(
        chat.expand_replies(table(spark, TURN_SCHEMA, rows))
    )

    ordered = [("user", "a"), ("user", "b"), ("", ""), *[("assistant", "twice")] * 2]
    expected = [
        summary(1, [*ordered, ("user", "last")]),
        summary(None, [("assistant", "")]),
    ]
    assert tuples(result.drop("formatted_chars")) == Counter(expected)


def test_empty_input_returns_no_examples(spark):
    assert chat.summarise_round_trip(
        chat.expand_replies(table(spark, TURN_SCHEMA, []))
    ).isEmpty()
