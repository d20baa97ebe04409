"""Tests for chat formatting. All conversations and templates here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from lendlake.llm import chat_template
from lendlake.llm.chat import format_conversations, locate_turns
from lendlake.llm.chat_audit import digest_conversations
from lendlake.session import literal_rows
from tests.llm.support import CONFLICTING_COLUMNS, id_sort_key
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "</turn>",
    "<",
    "/turn>",
    ": ",
    ":",
    " ",
    "\n",
    "a",
    "b",
    "📚",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
TURNS = [("user", "a"), ("assistant", "[hm]b>"), ("user", ""), ("assistant", "[so]ab")]


def make_turns_df(spark, rows):
    turns_df = literal_rows(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, "number", "n_parts"), lit("extra"))
    )


def edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-9, 9), rng.randrange(10**12)]),
            rng.choice(["user", "assistant", "assistant", None, "x: ###"]),
            rng.choice(
                [None, *("".join(rng.choices(TEXT_FRAGMENTS, k=k)) for k in range(6))]
            ),
        )
        for _ in range(400)
    ]
    return [*rows, *rows[:20], (77, 0, "assistant", "long é " * 100_000)]


def group_conversations(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((id_sort_key(turn), role or "", text or ""))
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1, max_size=4))
def test_template_round_trips_turns_without_delimiter_injection(turns):
    escaped = list(map(chat_template.escape, turns))
    output, spans, rewrites_history = locate_turns(chat_template.render, escaped)
    assert list(chat_template.parse(output)) == turns and not rewrites_history
    assert output.count("###") == output.count("</turn>") == len(turns)
    assert [output[span.text_start : span.text_end] for span in spans] == [
        text for _, text in escaped
    ]


@pytest.mark.parametrize(
    ("rows", "part_turns"),
    [(edge_case_turns(), 128), (edge_case_turns(), 3), ([], 128)],
)
def test_formatted_conversations_round_trip(scattered, rows, part_turns):
    expected = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = len(
            chat_template.render(list(map(chat_template.escape, turns)))
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                formatted_length,
                False,
            )
        )
    parts = format_conversations(make_turns_df(scattered, rows), part_turns=part_turns)
    assert_rows(digest_conversations(parts), expected)
    assert parts.filter(size("turns") > part_turns).isEmpty()


def test_parts_concatenate_correctly_for_template_with_preamble_and_trailer(spark):
    def render_with_preamble_and_trailer(turns) -> str:
        return "BEGIN" + "|".join(f"<{role}>{text}>" for role, text in turns) + "END"

    turns = TURNS * 3 + TURNS[:1]
    turns_df = make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    parts = sorted(
        format_conversations(
            turns_df, render_with_preamble_and_trailer, lambda turn: turn, part_turns=4
        ).collect()
    )
    assert "".join(
        part.formatted for part in parts
    ) == render_with_preamble_and_trailer(turns)
    loss_texts = [
        part.formatted[slice(*span)] for part in parts for span in part.loss_spans
    ]
    assert loss_texts == ["[hm]b>", "[so]ab"] * 3
    assert not any(part.rewrites_history for part in parts)


def test_detects_template_that_drops_earlier_reasoning():
    def render_without_earlier_reasoning(turns) -> str:
        history = [(role, text.rpartition("]")[2]) for role, text in turns[:-1]]
        return "".join(f"<{role}>{text}\n" for role, text in [*history, turns[-1]])

    output, spans, rewrites_history = locate_turns(
        render_without_earlier_reasoning, TURNS
    )
    assert rewrites_history and output == render_without_earlier_reasoning(TURNS)
    assert [output[span.text_start : span.text_end] for span in spans] == [
        "a",
        "b>",
        "",
        "[so]ab",
    ]


def test_detects_template_that_changes_its_preamble():
    def render_with_turn_count(turns) -> str:
        return f"{len(turns)} turns: " + "".join(f"({text})" for _, text in turns)

    output, spans, rewrites_history = locate_turns(render_with_turn_count, TURNS)
    assert rewrites_history
    assert [output[span.text_start : span.text_end] for span in spans] == [
        text for _, text in TURNS
    ]
