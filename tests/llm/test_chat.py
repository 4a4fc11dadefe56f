"""Tests for chat formatting. All chat turns and attachment URIs are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import create_df, rows_of
from tillvoice.llm import chat

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def said(text):
    return {"type": "text", "text": text}


def parse_conversations(formatted):
    text = F.col("formatted")
    turns = chat.parse_turns(text).alias("turns")
    loss_texts = chat.extract_spans(text, F.col("loss_spans")).alias("learnt")
    conversations = defaultdict(lambda: ([], []))
    for row in (
        formatted.orderBy("section").select("conv_id", turns, loss_texts).collect()
    ):
        conversations[row.conv_id][0].extend(map(tuple, row.turns))
        conversations[row.conv_id][1].extend(row.learnt)
    return conversations


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        said("é what is "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        said("see "),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        said(" here"),
    ]
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (row,) = chat.format_conversations(turns).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>é what is <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>see <|document_3|> here<|im_end|>\n"
    )
    encoded = row.formatted.encode()
    assert [
        (a.number, a.type, a.uri, a.tokens, encoded[a.start :][:7])
        for a in row.attachments
    ] == [
        (1, "image", "a.png", 3, b"<|image"),
        (2, "audio", "b.wav", 38, b"<|audio"),
        (3, "document", "c.pdf", 512, b"<|docum"),
    ]
    assert [encoded[start : start + length] for start, length in row.loss_spans] == [
        b"see ",
        b" here",
    ]
    assert (row.n_turns, row.n_tokens) == (2, 5 + 3 + 38 + 512 + 2 * 4)


def test_roles_and_text_cannot_inject_special_tokens_even_across_parts(spark):
    rng = random.Random(5)
    fragments = [
        *"<|\\>\né\U0001f600",
        "|im_end|>",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
        "<|image_1|>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    rows = [
        (
            n // 4,
            n,
            rng.choice(["assistant", random_text()]),
            [random_text() for _ in range(3)],
        )
        for n in range(800)
    ]
    turns = create_df(
        spark, TURNS_SCHEMA, [(*row[:3], list(map(said, row[3]))) for row in rows]
    )
    for conv_id, (parsed_turns, loss_texts) in parse_conversations(
        chat.format_conversations(turns)
    ).items():
        conv_rows = [row for row in rows if row[0] == conv_id]
        assert parsed_turns == [(role, "".join(texts)) for *_, role, texts in conv_rows]
        assert loss_texts == [
            text
            for *_, role, texts in conv_rows
            if role == "assistant"
            for text in texts
            if text
        ]


def test_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [
        (None, None, "assistant", [said("last")]),
        (None, 0, "user", [said("b")]),
        (None, 0, "user", [said("a")]),
        (None, 0, "user", [said("a")]),
        (None, 0, None, None),
        (2, 0, "assistant", [None, said(None), {"text": "untyped"}]),
        (2, 1, "user", []),
        (
            2,
            2,
            "user",
            [
                {"type": "video"},
                {"type": "image"},
                {"type": "audio", "seconds": float("nan")},
            ],
        ),
        (3, 0, "assistant", [said(long_text)]),
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS section", "2 AS start", "3 AS formatted", "4 AS part"
    )
    formatted = chat.format_conversations(turns)
    assert parse_conversations(formatted) == {
        None: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            ["last"],
        ),
        2: (
            [
                ("assistant", "untyped"),
                ("user", ""),
                ("user", "<|document_1|><|image_2|><|audio_3|>"),
            ],
            ["untyped"],
        ),
        3: ([("assistant", long_text)], [long_text]),
    }
    assert rows_of(formatted.filter("conv_id = 2"), "attachments.tokens") == [
        ([256, 1, 1],)
    ]


def test_splits_long_conversations_into_sections_with_loss_on_turn_end(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, n, "assistant", [said(str(n))]) for n in range(5)]
    )
    formatted = chat.format_conversations(
        turns, loss_on_turn_end=True, turns_per_section=2
    )
    assert rows_of(formatted, "section", "n_turns") == [(0, 2), (1, 2), (2, 1)]
    assert parse_conversations(formatted.filter("section = 2"))[1][1] == [
        "4<|im_end|>\n"
    ]


def test_short_conversation_is_one_section_regardless_of_turn_numbers(spark):
    turn_numbers = [-5, 0, 1_700_000_000, 1_700_090_000, None]
    formatted = chat.format_conversations(
        create_df(
            spark,
            TURNS_SCHEMA,
            [(1, n, "user", [said(str(n))]) for n in turn_numbers[::-1]],
        )
    )
    assert rows_of(formatted, "section", "n_turns") == [(0, 5)]
    assert parse_conversations(formatted)[1][0] == [
        ("user", str(n)) for n in turn_numbers
    ]


def test_section_size_is_bounded_with_tied_null_or_duplicate_turns(
    spark, like_a_cluster
):
    ordered_turns = [
        *((0, f"tied {n:04}") for n in range(700)),
        *[(1, "again")] * 5000,
        *((None, f"unnumbered {n:04}") for n in range(650)),
    ]
    rows = [(None, turn, "assistant", [said(text)]) for turn, text in ordered_turns] + [
        (2, 0, "user", [said("hi")])
    ]
    random.Random(3).shuffle(rows)
    formatted = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), turns_per_section=100
    )
    sections = rows_of(formatted.filter("conv_id IS NULL"), "section", "n_turns")
    assert sorted(sections) == [*((section, 100) for section in range(63)), (63, 50)]
    texts = [text for _, text in ordered_turns]
    assert parse_conversations(formatted) == {
        None: ([("assistant", text) for text in texts], texts),
        2: ([("user", "hi")], []),
    }


def test_empty_input(spark):
    assert chat.format_conversations(create_df(spark, TURNS_SCHEMA, [])).count() == 0
