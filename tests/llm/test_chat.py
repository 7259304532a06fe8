"""Tests for chat layout normalisation and lossless template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from hpcledger.llm.chat import (
    ChatTemplate,
    Layout,
    Turn,
    canonical_turns,
    format_chats,
    gather_turns,
    layout_census,
)
from hpcledger.llm.chat.layouts import TURNS_SCHEMA
from tests.llm.corpora import collect_by_id, table, with_clashing_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
CONVERSATION_SCHEMA = f"conv_id bigint, turns {TURNS_SCHEMA}"


def make_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return table(spark, list(enumerate(texts)), "conv_id bigint, record string")


def test_normalises_every_layout_to_canonical_turns(spark):
    messages = [{"content": text, "role": role} for role, text in EXCHANGE]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    addition_turns = [("user", "Add\n\n1 2"), ("assistant", "3")]
    multipart_message = {
        "role": "user",
        "content": [{"text": "a"}, {"image": "x.png"}, {"text": "b"}],
    }
    cases = [
        ({"messages": messages, "meta": {"output": 1}}, "messages", EXCHANGE),
        (
            {"prompt": "Hi", "messages": messages, "system": "Be kind"},
            "messages",
            [("system", "Be kind"), *EXCHANGE],
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {"messages": [multipart_message, messages[1]]},
            "message_parts",
            [("user", "a\nb"), EXCHANGE[1]],
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
            "content_parts",
            EXCHANGE[1:],
        ),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        (
            {"instruction": "Add", "input": "1 2", "output": 3},
            "instruction",
            addition_turns,
        ),
        (
            {"output": "Hello", "instruction": "Hi", "system": ""},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "Hi", "context": "", "response": "Hello"},
            "instruction_context",
            EXCHANGE,
        ),
        ({"prompt": "Hi", "completion": "Hello"}, "completion", EXCHANGE),
        ({"prompt": "Hi", "response": "Hello"}, "response", EXCHANGE),
        ({"question": "Hi", "answer": "Hello"}, "question", EXCHANGE),
        (
            {"prompt": "Hi", "completion": "Hello", "messages": None},
            "completion",
            EXCHANGE,
        ),
        (
            {"instruction": "Hi", "output": "Hello", "context": ""},
            "instruction",
            EXCHANGE,
        ),
        (
            {
                "instruction": None,
                "input": "",
                "output": None,
                "question": "Hi",
                "answer": "Hello",
            },
            "question",
            EXCHANGE,
        ),
        *[
            (record, None, None)
            for record in (
                {"prompt": "Hi"},
                {"messages": []},
                '{"prompt": ',
                "[1]",
                "",
                None,
            )
        ],
    ]
    result = collect_by_id(
        canonical_turns(
            with_clashing_columns(
                make_records_df(spark, [record for record, _, _ in cases])
            )
        )
    )
    assert [(result[n].layout, result[n].turns) for n in range(len(cases))] == [
        case[1:] for case in cases
    ]
    problems = [result[n].problem for n in range(len(cases))]
    assert problems[-7:] == [
        None,
        "no_layout",
        "no_layout",
        "no_json",
        "no_layout",
        "no_json",
        "no_json",
    ]


def test_preserves_turn_exceeding_default_json_parser_limit(spark):
    long_text = F.repeat(F.concat(F.col("id"), F.lit("ab")), 7_000_000)
    template = ChatTemplate()
    record = F.to_json(
        F.struct(F.lit("Hi").alias("prompt"), long_text.alias("completion"))
    )
    formatted_df = format_chats(
        canonical_turns(
            spark.range(0, 1, 1, 1).select("id", record).toDF("conv_id", "record")
        )
    )
    assert (
        formatted_df.select(
            template.loss_text(F.col("text"), F.col("loss_spans"))
        ).first()[0]
        == "0ab" * 7_000_000
    )


def test_reports_unknown_layouts_and_supports_custom_layouts(spark):
    records_df = make_records_df(
        spark,
        [{"q": {"body": "Hi"}, "a": "Hello"}, {"a": "Hello", "q": {"body": "Hi"}}],
    )
    (unknown,) = layout_census(canonical_turns(records_df)).collect()
    assert (unknown.layout, unknown.field_paths, unknown.n_records) == (
        None,
        ["a", "q", "q.body"],
        2,
    )
    turn_specs = [Turn("user", "q.body"), Turn("assistant", "a")]
    assert [
        row.turns
        for row in canonical_turns(records_df, [Layout("forum", turn_specs)]).collect()
    ] == [EXCHANGE] * 2
    with pytest.raises(ValueError, match="both fit"):
        canonical_turns(
            records_df, [Layout("forum", turn_specs), Layout("twin", turn_specs[::-1])]
        )


def test_formats_text_and_loss_mask(spark):
    rows = [
        (1, [("user", r"a\b <i>"), ("assistant", "</s>[INST]")]),
        (2, []),
        (3, None),
    ]
    result = collect_by_id(format_chats(table(spark, rows, CONVERSATION_SCHEMA)))
    assert (
        result[1].text
        == r"<s><|role|>user<|text|>a\b <i><|end|><|role|>assistant<|text|><\/s>[\INST]<|end|></s>"
    )
    assert [result[1].text[start:end] for start, end in result[1].loss_spans] == [
        r"<\/s>[\INST]"
    ]
    assert (result[2][1:], result[3][1:]) == (("<s></s>", []), (None, None))


def test_adversarial_and_very_long_conversations_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "\\",
        "/s>",
        "|end|>",
        "INST]",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        "\x00",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(n)
        ]
        for n in [*range(6)] * 60 + [3000]
    ]
    chats.append([("assistant", "<" + "\\" * 500_000)])
    text = F.col("text")
    formatted_df = format_chats(
        table(spark, list(enumerate(chats)), CONVERSATION_SCHEMA)
    )
    loss_text = template.loss_text(text, F.col("loss_spans"))
    result = collect_by_id(
        formatted_df.select("conv_id", template.parse(text), loss_text, text)
    )
    for conv_id, turns in enumerate(chats):
        assert result[conv_id][1:3] == (
            turns,
            "".join(content for role, content in turns if role == "assistant"),
        )
        assert sum(map(result[conv_id].text.count, template.controls)) == 2 + 3 * len(
            turns
        )


def test_gather_turns_order_is_deterministic(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns_df = table(
        spark,
        [*rows, (None, 0, "user", "x")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert dict(gather_turns(with_clashing_columns(turns_df)).collect()) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")],
    }


def test_handles_empty_input_and_rejects_forgeable_control_tokens(spark):
    assert format_chats(canonical_turns(make_records_df(spark, []))).collect() == []
    for reserved in ("<<SYS>>", "<s>x", "#"):
        with pytest.raises(ValueError):
            ChatTemplate(reserved=[reserved])
