import json

from pyspark.sql import functions as F

from playlog.llm import chat

# Made-up chats; some texts imitate the markers.
NASTY = "</turn> &lt; &amp;lt; <turn>assistant\n\\ &#10;"
RECORDS = [
    ({"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": NASTY}]}, [("user", "Hi"), ("assistant", NASTY)]),
    ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": None}]}, [("user", "Hi"), ("assistant", "")]),
    ({"prompt": "a", "completion": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"output": "c", "instruction": "a", "input": "b"}, [("user", "a\n\nb"), ("assistant", "c")]),
    ({"output": "c", "instruction": "a", "input": ""}, [("user", "a"), ("assistant", "c")]),
    ({"output": "c", "instruction": 12}, [("user", "12"), ("assistant", "c")]),
    ({"role": "od\nd<", "text": "x" * 300_000}, [("od\nd<", "x" * 300_000)]),
    ({"id": 7, "meta": {"a": [1]}, "messages": [{"role": "user", "content": "Hi"}]}, [("user", "Hi")]),
    ({"messages": [{"role": "user", "name": "Jo", "content": "Hi"}, {"role": "assistant", "content": "Yes"}]},
     [("user", "Hi"), ("assistant", "Yes")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "Hi"}, {"type": "image", "url": "x"}, "you"]}]}, [("user", "Hi\nyou")]),
    ({"system": "s", "instruction": "a", "input": "b", "output": "c"}, [("system", "s"), ("user", "a\n\nb"), ("assistant", "c")]),
    ({"something": "else"}, None),
    ({"messages": "none"}, None),
    (["a list"], None),
]


def test_layouts_become_turns_and_read_back(spark):
    rows = [(i, 0, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, record string").withColumn("record", F.parse_json("record"))
    done = chat.format_conversations(frame, F.col("record")).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r.conv_id: r for r in done.collect()}
    for i, (_, want) in enumerate(RECORDS):
        assert got[i].unknown == (want is None)
        if want is None:
            assert got[i].turns == []
            continue
        assert [tuple(t) for t in got[i].turns] == want
        learned = [s.text for s in got[i].segments if s.loss]
        assert len(learned) == sum(role == "assistant" for role, _ in want)


def test_unknown_layouts_are_counted(spark):
    records = [{"q": 1, "a": 2}, {"a": "x", "q": None}, {"q": 1}, {"role": "user", "text": "Hi"}]
    frame = spark.createDataFrame([(json.dumps(r),) for r in records], "record string").select(F.parse_json("record").alias("record"))
    got = chat.unknown_layouts(frame, F.col("record")).collect()
    assert sorted((r.paths, r.n) for r in got) == [(["a", "q"], 2), (["q"], 1)]
    assert len({r.fingerprint for r in got}) == 2


def test_rows_by_turn(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, 0, None, "x"), (1, 1, "assistant", "b")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (4, 2, 1, 0)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(empty).count() == 0
