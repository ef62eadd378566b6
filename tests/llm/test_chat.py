import random
from hashlib import sha256

import pytest

from starforge.llm.chat import ChatTemplate, format_conversations, parse_conversations
from starforge.llm.queries import conversation_digests
from tests.llm.corpora import executed_plan, table, with_conflicting_columns

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"),
        (1, 1, "user", r"a < b \ [c]"),
        (1, 3, "tool", r"<\s>"),
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        row.formatted
        == r"[INST]a < b \ [c][/INST]<s><\/s>[\INST] ok</s>[ROLE]tool[SAYS]<\\s>[/ROLE]"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        r"<\/s>[\INST] ok"
    ]
    assert row.n_escaped == 2


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate(marks=(("assistant", "<|bot|>", "<|end|>"),))],
)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$'\n😀 \ufeffx",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    result = parse_conversations(
        format_conversations(table(spark, rows, TURNS_SCHEMA), template), template
    )
    assert "EvalPython" not in executed_plan(result)
    actual = sorted(result.collect())
    assert [list(map(tuple, row.turns)) for row in actual] == chats
    assert [row.loss_text for row in actual] == [
        "".join(t for role, t in chat if role == "assistant") for chat in chats
    ]


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "x[INST]a[/INST]",
        "[INST]a",
        "[INST]a</s>",
        "<s>a</s>x",
        "</s>",
        "[ROLE]r[/ROLE]",
        "[SAYS]a[/ROLE]",
    ]
    schema = "formatted string, loss_spans array<struct<start: int, stop: int>>"
    df = table(spark, [(text, []) for text in texts], schema)
    assert [row.turns for row in parse_conversations(df).collect()] == [None] * len(
        texts
    )


def test_digests_handle_edge_cases_and_very_long_conversations(spark):
    tied_turns = [(1, "assistant", "<s>"), (1, "assistant", "<t"), (1, "user", "")]
    chats = {
        None: [(0, "user", "no id")],
        1: [(0, None, None), *tied_turns, (None, "assistant", "z")],
        2: [(5, "assistant", "twice")] * 2,
        3: [(turn, "assistant", f"é{turn}") for turn in range(2500)],
        4: [(0, "assistant", "</s>😀" * 100_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, chat in chats.items() for turn in reversed(chat)
    ]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "said part entries tokens formatted"
    )
    actual = {row.conv_id: row[1:5] for row in conversation_digests(turns).collect()}
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in chat)
        loss_text = "".join(text for _, role, text in chat if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[conv_id] == (len(chat), digests[0], len(loss_text), digests[1])
    assert format_conversations(turns.filter("conv_id = 3")).count() == 3


def test_handles_empty_input(spark):
    assert conversation_digests(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(marks=(("user", "##", "###"),))
