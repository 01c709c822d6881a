"""Tests for chat windowing, verified by parsing the formatted text. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from candleworks.llm.chat import (
    END,
    TEXT,
    TURN,
    ChatFormatter,
    extract_loss_targets,
    parse_turns,
)
from candleworks.llm.chat_digests import conversation_digests
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_STRINGS = [
    TURN,
    TEXT,
    END,
    "</s>",
    "[INST]",
    "[/INST]",
    "\\",
    "<",
    "|",
    "\\|",
    "<\\|",
    "\n",
    "𝄞",
]


def make_conversation(conv_id, texts, system=None, step=1):
    turns = [(("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    turns = [("system", system), *turns] if system else turns
    return [(conv_id, step * n - 5, *turn) for n, turn in enumerate(turns)]


def read_back(formatter, turns_df):
    windows_df = formatter.windows(turns_df).withColumns(
        {"turns": parse_turns(), "loss": extract_loss_targets()}
    )
    return windows_df.orderBy("conv_id", "section", "window").collect()


def test_windows_repeat_system_turn_and_history_with_loss_masked(frame):
    # Each turn is five tokens: three markers, its role and one letter.
    turns_df = frame(TURNS_SCHEMA, make_conversation(1, "abcdef", system="s"))
    windows = read_back(ChatFormatter(budget=20, history_turns=1), turns_df)
    actual = [
        ("".join(t["text"] for t in w["turns"]), w["n_repeated"], w["loss"])
        for w in windows
    ]
    assert actual == [("sabc", 0, ["b"]), ("scde", 2, ["d"]), ("sef", 2, ["f"])]
    windows = read_back(
        ChatFormatter(budget=25, history_turns=9, history_tokens=10), turns_df
    )
    actual = [
        ("".join(t["text"] for t in w["turns"]), w["n_tokens"], w["loss"])
        for w in windows
    ]
    assert actual == [("sabcd", 25, ["b", "d"]), ("scdef", 25, ["f"])]


@pytest.mark.parametrize("section_turns", [16, 5000])
def test_turns_and_loss_targets_round_trip_exactly_once(frame, section_turns):
    rng = random.Random(0)
    adversarial_texts = [
        "".join(rng.choices(SPECIAL_STRINGS, k=n % 5)) for n in range(300)
    ]
    rows = [
        *make_conversation(1, adversarial_texts, system="Be brief."),
        *make_conversation(
            2, [generate_text(n, 1 + n % 9) for n in range(2500)], system="Be kind."
        ),
        *make_conversation(
            3, [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "after"], step=1000
        ),
        *make_conversation(4, [], system="Alone."),
        *make_conversation(5, ["question", "answer"], system=generate_text(2, 500)),
    ]
    turns_df = frame(TURNS_SCHEMA, rng.sample(rows, len(rows))).withColumn(
        "section", F.lit("x")
    )
    formatter = ChatFormatter(100, 2, 40, section_turns=section_turns)
    windows = read_back(formatter, turns_df.repartition(3))
    assert {window["conv_id"] for window in windows} == {1, 2, 3, 4, 5}
    for conv_id, conv_windows in groupby(windows, lambda window: window["conv_id"]):
        conv_windows, turns = list(conv_windows), [
            (r[2], r[3] or "") for r in rows if r[0] == conv_id
        ]
        assert [
            tuple(t) for w in conv_windows for t in w["turns"][w["n_repeated"] :]
        ] == turns
        assert [t for w in conv_windows for t in w["loss"]] == [
            t for role, t in turns if role == "assistant"
        ]
        n_system, offset = int(turns[0][0] == "system"), 0
        for window in conv_windows:
            assert window["turns"][:n_system] == turns[:n_system]
            history = window["turns"][n_system : window["n_repeated"]]
            assert (
                len(history) <= 2 and history == turns[offset - len(history) : offset]
            )
            assert history or conv_id != 2 or offset == 0
            assert window["n_tokens"] <= 100 or len(window["turns"]) <= n_system + 1
            assert "</s>" not in window["text"] and "[INST]" not in window["text"]
            offset += len(window["turns"]) - window["n_repeated"]


def reference_windows(conversation, budget, history_turns, history_tokens):
    """Yield windows filled greedily, one turn at a time. Assumes each word is one token."""

    def count_tokens(turns):
        return sum(4 + len(text.split()) for _, text in turns)

    system = conversation[:1] if conversation[0][0] == "system" else []
    offset = len(system)
    while offset < len(conversation):
        history = conversation[max(offset - history_turns, len(system)) : offset]
        while history and (
            count_tokens(history) > history_tokens
            or count_tokens([*system, *history, conversation[offset]]) > budget
        ):
            del history[0]
        window = [*system, *history, conversation[offset]]
        offset = offset + 1
        while (
            offset < len(conversation)
            and count_tokens([*window, conversation[offset]]) <= budget
        ):
            window = [*window, conversation[offset]]
            offset = offset + 1
        yield window


@pytest.mark.parametrize("section_turns", [1, 7, 256, 5000])
def test_windows_match_reference_for_any_section_size(frame, section_turns):
    rng = random.Random(1)
    roles = ["user", "assistant", "system"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles) if n else first_role,
                "x " * rng.choice([0, 1, 2, 3, 9, 30, 70]),
            )
            for n in range(length)
        ]
        for conv_id, first_role, length in [
            (None, "system", 600),
            (1, "user", 600),
            (2, "system", 3),
        ]
    }
    rows = [
        (key, n, *turn)
        for key in conversations
        for n, turn in enumerate(conversations[key])
    ]
    actual = read_back(
        ChatFormatter(60, 3, 20, section_turns=section_turns), frame(TURNS_SCHEMA, rows)
    )
    assert [
        (window["conv_id"], list(map(tuple, window["turns"]))) for window in actual
    ] == [
        (conv_id, turns)
        for conv_id, conversation in conversations.items()
        for turns in reference_windows(conversation, 60, 3, 20)
    ]


def test_digests_match_original_turns(frame):
    rows = [
        *make_conversation(1, [*SPECIAL_STRINGS, *EDGE_CASE_TEXTS] * 9, system="s"),
        *make_conversation(2, "ab"),
    ]
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role, text or "") for *_, role, text in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (sha256(text.encode()).hexdigest() for text in (full_text, loss_text))
        expected.append(
            (conv_id, len(turns), next(digests), len(loss_text), next(digests))
        )
    windows_df = ChatFormatter(budget=50, section_turns=16).windows(
        frame(TURNS_SCHEMA, rows)
    )
    assert [
        row[:5] for row in collect_sorted_rows(conversation_digests(windows_df))
    ] == expected


def test_section_windows_are_contiguous_and_flag_unsplit_conversations(frame):
    rows = [
        row for n in range(1, 40) for row in make_conversation(n, "x" * n, system="s")
    ]
    windows = (
        ChatFormatter(budget=20, section_turns=16)
        .windows(frame(TURNS_SCHEMA, rows))
        .collect()
    )
    runs = [
        (key, list(group))
        for key, group in groupby(windows, lambda w: (w.conv_id, w.section))
    ]
    split_conv_ids = {conv_id for (conv_id, section), _ in runs if section > 0}
    assert len(runs) == len(dict(runs)) and 0 < len(split_conv_ids) < 39
    for (conv_id, _), section_windows in runs:
        assert [window["window"] for window in section_windows] == list(
            range(len(section_windows))
        )
        assert {window["is_whole"] for window in section_windows} == {
            conv_id not in split_conv_ids
        }


def test_nulls_ties_and_duplicates_are_ordered_deterministically(frame):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    (window,) = read_back(
        ChatFormatter(), frame(TURNS_SCHEMA, [*rows, *[(None, 1, "user", "a")] * 2])
    )
    assert [turn["text"] for turn in window["turns"]] == ["", "a", "a", "b", "last"]
    assert read_back(ChatFormatter(), frame(TURNS_SCHEMA, [])) == []
