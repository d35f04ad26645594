"""Chat examples restored from their text, against plain Python."""

from __future__ import annotations

import hashlib

from placestats.llm import chat

# Made-up turns, some with the template's own marks.
CHATS = {
    1: [("system", "Be \\ brief"), ("user", "<|end|> hi <"), ("assistant", "|>\\<|user|>\n"), ("user", "more")],
    2: [("user", "\\"), ("assistant", "a\\"), ("assistant", ""), ("assistant", "$1 é😀")],
    3: [("user", "no reply")],
    4: [("", ""), ("<|x|>", "\\<\\|")],
}


def test_round_trip(spark):
    rows = [(c, i, r or None, t or None) for c, turns in CHATS.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    examples = chat.reply_examples(table)
    for r in examples.withColumn("turns", chat.read_turns()).withColumn("trained", chat.trained_text()).collect():
        turns = CHATS[r.conv_id]
        ends = [i + 1 for i, t in enumerate(turns) if t[0] == "assistant" or i == len(turns) - 1]
        assert [tuple(t) for t in r.turns] == turns[: ends[r.example]]
        last = turns[ends[r.example] - 1]
        assert r.trained == (last[1] if last[0] == "assistant" else "")
    digests = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    assert set(digests) == set(CHATS)
    for key, turns in CHATS.items():
        script = "".join(f"{r}\n{t}\n" for r, t in turns)
        replies = "".join(t for r, t in turns if r == "assistant")
        assert digests[key].turns_sha256 == hashlib.sha256(script.encode()).hexdigest()
        assert digests[key].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
        assert (digests[key].n_turns, digests[key].loss_chars) == (len(turns), len(replies))


def test_repeated_turns_and_empty_table(spark):
    rows = [(None, None, "user", "b"), (None, 0, "assistant", "c"), (None, 0, "assistant", "c"), (None, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    last = chat.reply_examples(table).orderBy("example").withColumn("turns", chat.read_turns()).collect()[-1]
    assert [tuple(t) for t in last.turns] == [("user", "b"), ("", ""), ("assistant", "c"), ("assistant", "c")]
    assert chat.example_digests(chat.reply_examples(table.limit(0))).count() == 0
