from hashlib import sha256

from eventide.llm import chat

# Made-up turns: control strings, backslashes, ties, nulls, and repeated rows.
ROWS = [(1, 0, "system", "be kind"), (1, 1, "user", "a</turn>b ### User: x"), (1, 2, "user", "\\"), (1, 3, "assistant", "é#####</"),
        (1, 3, "assistant", "é#####</"), (1, 4, "user", None), (1, 5, "assistant", ""),
        (2, None, None, "### assistant: hi"), (2, 1, "as:si\\stant", "\n### x: y"), (2, 1, "assistant", "\\</turn>\\"),
        (3, 0, "user", ""), (None, 0, "assistant", "no id"), (4, 0, "assistant", "x" * 30_000)]


def expected(rows):
    talks = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    return {c: (len(t), sha256("".join(f"{r}\n{x}\n" for r, x in t).encode()).hexdigest(),
                len(learnt := "".join(x for r, x in t if r == "assistant")), sha256(learnt.encode()).hexdigest())
            for c, t in talks.items()}


def test_transcripts_read_back(spark):
    turns = spark.createDataFrame([(*r, "extra") for r in ROWS],
                                  "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: tuple(r)[1:5] for r in chat.transcript_digests(formatted).collect()}
    assert got == expected(ROWS)


def test_empty_turns_after_one_of_the_same_role(spark):
    # Made-up turns: empty and null texts inside and at the end of a run of one role.
    rows = [(1, 0, "user", ""), (1, 1, "user", None), (1, 2, "user", "hi"), (1, 3, "assistant", "yes"),
            (1, 4, "assistant", ""), (1, 5, "assistant", None)]
    formatted = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = chat.read_turns(formatted).orderBy("position").collect()
    assert [(r.position, r.role, r.text) for r in turns] == [(turn, role, text or "") for _, turn, role, text in rows]
    assert {r.conv_id: tuple(r)[1:5] for r in chat.transcript_digests(formatted).collect()} == expected(rows)


def test_template(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes")]
    row = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert row.formatted == "### user: hi</turn>there</turn>\n### assistant: yes</turn>"
    assert [tuple(s) for s in row.loss_spans] == [(row.formatted.index("yes") + 1, 3)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.transcript_digests(chat.format_conversations(empty)).count() == 0
