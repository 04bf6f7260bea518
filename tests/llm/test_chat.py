"""Chat formatting: made-up turns, read back and compared with what went in."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cyclotab.llm import chat

MESSAGES = f"conv_id long, turn long, role string, parts array<{chat.PART}>, pieces string, segments int"


def text(value):
    return ("text", value, None, None, None, None, None)


# Texts made up to hold control strings, escapes, marks cut in two and other odd content.
TEXTS = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"<\\|turn|> [\INST] \\ <\s>", "<", "|end|>", "<<|end|>", "[", "INST]",
         "", None, "é\n<|says|>\n", "<<SYS>> a <</SYS>>", r"\1 $1 ${x}", "x" * 200_000 + "<|says|>", "\\", "<\\"]


def test_turns_and_loss_text_come_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", [text(t)], "own", 1) for i, t in enumerate(TEXTS)]
    rows += [(2, 0, "<|end|>assistant", [text("a")], None, None), (3, None, None, None, None, None),
             (4, 1, "user", [text("same")], None, None), (4, 1, "user", [text("same")], None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows[::-1], MESSAGES))
    assert formatted.columns == ["conv_id", "segments", "attachments"]
    read = formatted.select("conv_id", chat.full_text().alias("t"), chat.learned_text().alias("loss"))
    found = {r.conv_id: r for r in read.select("*", chat.read_turns(F.col("t")).alias("turns")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r[2], r[3][0][1] or "") for r in rows[:len(TEXTS)]]
    assert found[1].loss == "".join(t or "" for t in TEXTS[1::2])
    assert found[1].t.count("<|end|>") == found[1].t.count("<|turn|>") == len(TEXTS)
    assert not any(mark in found[1].t for mark in chat.CONTROL_STRINGS)
    assert [tuple(t) for t in found[2].turns] == [("<|end|>assistant", "a")] and found[2].loss == ""
    assert [tuple(t) for t in found[3].turns] == [("", "")]
    assert [tuple(t) for t in found[4].turns] == [("user", "same")] * 2


def test_digests_equal_plain_ones(spark):
    rows = [(1, 2, "assistant", [text("b</s>")], None, None), (1, 1, "user", [text("a")], None, None),
            (1, 3, "assistant", [text("cé")], None, None)]
    r = chat.digests(chat.format_conversations(spark.createDataFrame(rows, MESSAGES))).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (r.n_turns, r.loss_chars) == (3, 7)
    assert r.turns_sha256 == sha("user\na\nassistant\nb</s>\nassistant\ncé\n")
    assert r.loss_sha256 == sha("b</s>cé")


def test_attachments_leave_placeholders_in_order(spark):
    parts = [text("Look:"), ("image", None, "s3://pictures/1", 57, 28, None, None), ("audio", None, "a.wav", None, None, 1.5, None),
             ("document", None, "d.pdf", None, None, None, 3), ("video", None, "v", None, None, None, None),
             ("image", None, None, None, None, None, None), text("[INST]"), None]
    frame = spark.createDataFrame([(1, 1, "user", parts, None, None), (1, 2, "assistant", [parts[1], text("ok")], None, None)], MESSAGES)
    r = chat.format_conversations(frame).select("*", chat.full_text().alias("t"), chat.learned_text().alias("loss")).first()
    assert r.t == ("<|turn|>user<|says|>Look:\n<|image|>\n<|audio|>\n<|document|>\n<|file|>\n<|image|>\n[\\INST]\n<|end|>"
                   "<|turn|>assistant<|says|><|image|>\nok<|end|>")
    assert [tuple(a) for a in r.attachments] == [
        ("image", "s3://pictures/1", 3), ("audio", "a.wav", 38), ("document", "d.pdf", 3000), ("file", "v", 0),
        ("image", None, 0), ("image", "s3://pictures/1", 3)]
    assert r.loss == "\nok"
    twice = {**chat.EXPANSION, "video": lambda part: F.lit(7)}
    assert chat.format_conversations(frame, ["user"], twice).first().attachments[3].tokens == 7


@pytest.mark.parametrize("roles", [["assistant"], ["user", "assistant"]])
def test_no_conversations(spark, roles):
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], MESSAGES), roles)).count() == 0
