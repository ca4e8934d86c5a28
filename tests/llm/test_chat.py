"""Tests for chat layout normalization and chat template round trips. All conversations are synthetic."""

import json
import random

from pyspark.sql.functions import col

from tests.llm.support import (
    assert_no_python_udfs,
    collect_sorted_by_id,
    table,
    with_clashing_columns,
)
from velotally.llm import chat

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Hello"},
]


def records(spark, payloads):
    texts = [
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    return with_clashing_columns(
        table(spark, list(enumerate(texts)), "conv_id bigint, record string")
    )


def make_chats_df(spark, conversations):
    return table(
        spark,
        list(enumerate(conversations)),
        f"conv_id bigint, turns {chat.TURNS_TYPE}",
    )


def test_normalizes_each_layout_to_canonical_turns(spark):
    multipart = [
        {"role": "user", "content": [{"type": "text", "text": "H"}, {"text": "i"}]},
        {"content": None},
    ]
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Hello"},
    ]
    instruction_record = {"output": 3, "input": "1 2", "instruction": "Add"}
    cases = [
        ({"messages": MESSAGES}, "messages", EXCHANGE),
        (
            {
                "prompt": "x",
                "completion": "y",
                "messages": MESSAGES,
                "meta": {"a": [1]},
            },
            "messages",
            EXCHANGE,
        ),
        (
            {"messages": multipart, "system": "Be brief"},
            "messages",
            [("system", "Be brief"), ("user", "Hi"), ("", "")],
        ),
        ({"conversations": speaker_turns}, "speakers", EXCHANGE),
        (
            {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
            "instruction",
            EXCHANGE,
        ),
        (
            instruction_record,
            "instruction",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        ({"instruction": "Hi", "response": "Hello"}, "context", EXCHANGE),
        (
            {"prompt": "Hi", "completion": None},
            "prompt",
            [("user", "Hi"), ("assistant", "")],
        ),
        ({"question": "Hi", "answer": "Hello"}, "question", EXCHANGE),
        *(
            (payload, None, None)
            for payload in (
                {"data": {"prompt": "x", "completion": "y"}},
                {},
                [1],
                '{"cut',
                "",
                None,
            )
        ),
    ]
    normalized_df = chat.normalize_turns(
        records(spark, [payload for payload, _, _ in cases])
    )
    actual = [
        (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in collect_sorted_by_id(normalized_df)
    ]
    assert actual == [(layout, turns) for _, layout, turns in cases]
    assert_no_python_udfs(chat.format_chats(normalized_df))


def test_fingerprints_depend_only_on_json_paths_and_layouts_are_configurable(spark):
    payloads = [
        {"qa": {"q": "Hi", "a": "Hello"}, "tags": [{"k": 1}, {"v": 2}]},
        {"tags": [{"v": 0, "k": 0}], "qa": {"a": 1, "q": 2}},
    ]
    layouts = [
        chat.Layout(
            "nested", (chat.Field("user", "qa.q"), chat.Field("assistant", "qa.a"))
        )
    ]
    (entry,) = chat.build_layout_catalog(records(spark, payloads), layouts).collect()
    assert entry[1:] == (
        ["qa", "qa.a", "qa.q", "tags", "tags[].k", "tags[].v"],
        2,
        "nested",
    )
    assert (
        list(
            map(
                tuple,
                chat.normalize_turns(records(spark, payloads[:1]), layouts)
                .first()
                .turns,
            )
        )
        == EXCHANGE
    )


def test_template_produces_expected_text_and_loss_spans(spark):
    chats_df = make_chats_df(
        spark, [[("user", "é<|im_end|>"), ("assistant", "ok")], [], None]
    )
    row, empty_row, null_row = collect_sorted_by_id(
        chat.format_chats(chats_df, train_end=True)
    )
    assert (
        row.formatted
        == "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        b"ok<|im_end|>"
    ]
    assert (empty_row[1:], null_row[1:]) == (("", []), (None, None))


def test_round_trip_preserves_adversarial_and_long_conversations(spark):
    rng = random.Random(15)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "\r",
        "%0A",
        "%",
        "$1",
        "😀",
        "assistant",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_conversation(n_turns):
        return [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(n_turns)
        ]

    conversations = [make_conversation(rng.randrange(6)) for _ in range(300)]
    conversations += [make_conversation(5_000), [("assistant", "é<|" * 300_000)]]
    parsed_df = chat.format_chats(make_chats_df(spark, conversations)).select(
        "conv_id",
        chat.parse_turns(col("formatted")),
        chat.extract_span_texts(col("formatted"), col("loss_spans")),
    )
    for (_, turns, span_texts), original in zip(
        collect_sorted_by_id(parsed_df), conversations, strict=True
    ):
        assert list(map(tuple, turns)) == original
        assert span_texts == [text for role, text in original if role == "assistant"]


def test_group_turns_sorts_by_turn_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "b", None),
        (1, 1, None, "x"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns_df = with_clashing_columns(table(spark, [*rows, (None, 0, "a", "z")], schema))
    actual = {
        row.conv_id: list(map(tuple, row.turns))
        for row in chat.group_turns(turns_df).collect()
    }
    assert actual == {
        1: [("a", "y"), ("a", "y"), ("", "x"), ("b", ""), ("user", "last")],
        None: [("a", "z")],
    }


def test_splits_long_conversations_into_bounded_parts_without_data_loss(spark):
    rows = [
        (conv_id, turn // 2, "assistant", f"é{turn % 7}")
        for conv_id in (1, None)
        for turn in range(400)
    ]
    rows += [(1, None, "user", "again")] * 100 + [
        (1, 50, "user", "x" * 3_000),
        (2, 0, "user", None),
    ]
    random.Random(18).shuffle(rows)
    turns_df = table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    full_chats = chat.format_chats(chat.group_turns(turns_df)).collect()
    parts_df = chat.format_chats(chat.group_turns(turns_df, part_bytes=1_000))
    parts = sorted(parts_df.collect(), key=lambda row: row.part)
    assert [row.part for row in full_chats] == [0, 0, 0]
    for full_chat in full_chats:
        assert (
            "".join(row.formatted for row in parts if row.conv_id == full_chat.conv_id)
            == full_chat.formatted
        )
    assert [row.conv_id for row in parts if row.part == 0] == [2]
    assert (
        max(row.formatted.encode().rindex(chat.TURN_START.encode()) for row in parts)
        < 1_000
    )
    assert_no_python_udfs(parts_df)


def test_handles_empty_input(spark):
    assert (
        chat.group_turns(
            table(spark, [], "conv_id bigint, turn bigint, role string, text string")
        ).count()
        == 0
    )
    assert chat.format_chats(chat.normalize_turns(records(spark, []))).count() == 0
