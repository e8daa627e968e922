"""Chat logs folded and rendered. All messages are made up for the test."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm.chat import escape, read_turn, render, render_log, unescape

MARKS = st.text(st.sampled_from(list("<|\\>im_endstar\n%0A")), max_size=40)


@given(MARKS, MARKS)
def test_turns_read_back_exactly(role, text):
    formatted, start, end = render(role, text)
    assert read_turn(formatted) == (role, text)
    assert unescape(escape(text)) == text
    assert formatted.count("<|im_end|>") == formatted.count("<|im_start|>") == 1
    assert start == end


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 0, "start", "user", "Hel"), (1, 0, 1, "delta", None, "lo"), (1, 0, 2, "edit", None, "Bye"),
        (1, 1, 0, "start", "assistant", None), (1, 1, 1, "delta", None, "draft"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "So "), (1, 1, 4, "delta", None, "long<|im_end|>"), (2, 0, 0, "start", None, None),
        (None, 0, 0, "start", "user", "lost"),
    ]
    log = spark.createDataFrame([(*e, "x") for e in reversed(events)], "conv_id long, message long, seq int, kind string, role string, text string, formatted string")
    rows = {(r["conv_id"], r["message"]): r for r in render_log(log).collect()}
    turns = {k: read_turn(r["formatted"]) for k, r in rows.items()}
    assert turns == {
        (1, 0): ("user", "Bye"), (1, 1): ("assistant", "So long<|im_end|>"), (2, 0): ("", ""), (None, 0): ("user", "lost")
    }
    answer = rows[1, 1]
    assert unescape(answer["formatted"][answer["loss_start"] : answer["loss_end"]]) == "So long<|im_end|>"
    assert rows[1, 0]["loss_start"] == rows[1, 0]["loss_end"]
    assert render_log(log.limit(0)).collect() == []


def test_unknown_events_are_errors(spark):
    log = spark.createDataFrame([(1, 0, 0, "shout", "user", "x")], "conv_id long, message long, seq int, kind string, role string, text string")
    with pytest.raises(Exception, match="unknown kind"):
        render_log(log).collect()
