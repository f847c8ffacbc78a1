"""Tests for chat formatting. All turns and attachment references are synthetic."""

import math
from collections import Counter
from random import Random

from pyspark.sql.functions import spark_partition_id

from seriesprep.llm.chat_format import (
    CONTROL_STRINGS,
    PART_FIELDS,
    format_chats,
    parse_chats,
)
from tests.llm.corpus import table, with_clashing_columns
from tests.support import configured, get_physical_plan

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def texts(*contents):
    return [{"kind": "text", "text": content} for content in contents]


def test_attachments_render_as_ordered_placeholders(spark):
    image = {"kind": "image", "uri": "gauge.png", "width": 60, "height": 28}
    audio = {"kind": "audio", "uri": "rain.wav", "seconds": 2.01}
    document = {"kind": "document", "uri": "manual.pdf", "pages": 2}
    rows = [
        (1, 2, "assistant", [*texts("Sée 😀"), document, *texts("<image>")]),
        (1, 1, "user", [image, *texts("And?"), audio]),
        (1, 0, "system", texts("Be brief.")),
    ]
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    assert not any(
        keyword in get_physical_plan(chats_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    (chat,) = chats_df.collect()
    assert chat.text == (
        "<s>[SYS]Be brief.[/SYS][INST]<image>And?<audio>[/INST][ANS]Sée 😀<document>&lt;image></s>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Sée 😀",
        "&lt;image>",
    ]
    assert list(map(tuple, chat.attachments)) == [
        (part["kind"], part["uri"], chat.text.index(f"<{part['kind']}>"), n_tokens)
        for part, n_tokens in ((image, 3), (audio, 51), (document, 1152))
    ]
    assert (chat.n_turns, chat.attachment_tokens) == (3, 1206)


def test_adversarial_text_round_trips(spark):
    rng = Random(14)
    fragments = [
        *CONTROL_STRINGS,
        "&amp;",
        "&lt;",
        "&#91;",
        "&",
        "[",
        "<",
        "\n",
        "\\",
        "$1",
        "😀",
    ]
    rows = []
    for i in range(1200):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 5)))
        split_at, role = rng.randint(0, len(text)), rng.choice(
            ["user", "assistant", "[/ROLE]\n"]
        )
        rows.append((i // 6, i % 6, role, texts(text[:split_at], text[split_at:])))
    chats = parse_chats(format_chats(table(spark, rows, TURNS_SCHEMA))).collect()
    assert len(chats) == 200
    for chat in chats:
        conv_rows = rows[6 * chat.conv_id :][:6]
        expected_turns = [
            (role, "".join(part["text"] for part in parts))
            for _, _, role, parts in conv_rows
        ]
        assert list(map(tuple, chat.turns)) == expected_turns
        assert chat.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_handles_edge_case_rows(spark):
    incomplete_parts = [
        {"kind": "image"},
        {"kind": "audio", "seconds": math.nan},
        None,
        {"text": "a[1]<b"},
    ]
    rows = [
        (None, 0, None, None),
        (None, 1, "user", incomplete_parts),
        (None, None, "user", texts(None)),
    ]
    rows += [(2, 0, "user", texts("b")), *[(2, 0, "user", texts("a"))] * 2]
    rows += [(3, 0, "assistant", texts("long " * 400_000))]
    turns_df = with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA), "segment", "flat", "offset"
    )
    *short_chats, long_chat = (
        parse_chats(format_chats(turns_df)).orderBy("conv_id", "segment").collect()
    )
    assert [(chat.text, chat.attachment_tokens) for chat in short_chats] == [
        ("<s>[INST][/INST]", 0),
        ("<s>[ROLE][/ROLE][/TURN][INST]<image><audio>a[1]<b[/INST]", 2),
        ("<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]", 0),
    ]
    assert long_chat.loss_text == long_chat.turns[0].text == "long " * 400_000
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_long_conversation_is_split_across_rows(spark):
    rows = [(1, turn, "user", texts(str(turn))) for turn in range(25)]
    chats = (
        format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_row=10)
        .orderBy("segment")
        .collect()
    )
    assert [chat.n_turns for chat in chats] == [10, 10, 5]


def test_enforces_turns_per_row_with_null_or_duplicate_turn_numbers(spark, as_if_huge):
    null_id_rows = [(None, i % 4, "user", texts(str(i))) for i in range(305)]
    null_turn_rows = [(1, None, "user", texts(str(i % 7))) for i in range(200)]
    duplicate_turn_rows = [
        (2, 0, "user", texts("go")),
        *[(2, 1, "assistant", texts("again"))] * 400,
    ]
    short_conv_rows = [(3, 0, "user", texts("a")), (3, 0, "user", texts("b"))]
    rows = [*null_id_rows, *null_turn_rows, *duplicate_turn_rows, *short_conv_rows]
    chats = parse_chats(
        format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_row=10)
    )
    assert not any(
        keyword in get_physical_plan(chats) for keyword in ("Python", "Arrow", "Pandas")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chats = chats.withColumn("task", spark_partition_id()).collect()

    turns_by_conv = {}
    for conv_rows in (
        null_id_rows,
        null_turn_rows,
        duplicate_turn_rows,
        short_conv_rows,
    ):
        conv_id = conv_rows[0][0]
        chunks = sorted(
            (chat for chat in chats if chat.conv_id == conv_id), key=lambda c: c.piece
        )
        expected_sizes = [
            len(conv_rows[start : start + 10]) for start in range(0, len(conv_rows), 10)
        ]
        assert [(chat.piece, chat.n_turns) for chat in chunks] == list(
            enumerate(expected_sizes)
        )
        turns_by_conv[conv_id] = [tuple(turn) for chat in chunks for turn in chat.turns]
        assert Counter(turns_by_conv[conv_id]) == Counter(
            (row[2], row[3][0]["text"]) for row in conv_rows
        )
    turn_numbers = [int(text) % 4 for _, text in turns_by_conv[None]]
    assert turn_numbers == sorted(turn_numbers)
    assert turns_by_conv[2][0] == ("user", "go")
    assert len({chat.task for chat in chats if chat.conv_id == 2}) > 4
