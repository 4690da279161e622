import json

from pyspark.sql import functions as F

from tessera.llm.chat_layouts import (
    MessageList, canonical_turns, conversation_records, format_chat, read_formatted,
)

# Chat turns and control strings below are made up for the tests.
RECORDS = {
    "messages": {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}]},
    "conversations": {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
    "nested_messages": {"data": {"messages": [{"role": "tool", "content": "3"}]}},
    "instruction": {"instruction": "add", "output": "5"},
    "instruction_input": {"instruction": "add", "input": "2 3", "output": "5"},
    "prompt_response": {"response": "b", "prompt": "a"},
}
TURNS = {
    "messages": [("user", "hi"), ("assistant", "")],
    "conversations": [("user", "hi"), ("assistant", "yo")],
    "nested_messages": [("tool", "3")],
    "instruction": [("user", "add"), ("assistant", "5")],
    "instruction_input": [("user", "add\n\n2 3"), ("assistant", "5")],
    "prompt_response": [("user", "a"), ("assistant", "b")],
}


def test_every_layout_gives_canonical_turns(spark):
    rows = [(k, json.dumps(v)) for k, v in RECORDS.items()]
    rows += [("none", None), ("junk", "{"), ("unknown", '{"q": [1]}'), ("empty", '{"messages": []}')]
    got = {r.name: r for r in canonical_turns(spark.createDataFrame(rows, "name string, record string")).collect()}
    for name, turns in TURNS.items():
        assert got[name].layout == name and [tuple(t) for t in got[name].turns] == turns
    assert got["empty"].turns == []
    assert all(got[n].turns is None and got[n].layout is None for n in ("none", "junk", "unknown"))


def test_fields_that_no_layout_reads_do_not_matter(spark):
    more = {"id": 7, "meta": {"role": "x", "tags": [{"content": 1}]}}
    records = {k: v | more for k, v in RECORDS.items()}
    records["messages"] = more | {"messages": [
        {"role": "user", "content": "hi", "name": "Ann"}, {"role": "assistant", "content": None, "calls": [{"f": {}}]}]}
    unknown = [{"system": "s", "messages": []}, {"system": "s", "prompt": "a", "response": "b"}, {"messages": "hi"},
               {"messages": ["hi", {"role": "user", "content": "hi"}]}, {"messages": [{"role": "user", "name": "hi"}]},
               {"messages": [{"role": "user", "content": ["hi"]}]}, {"prompt": "a", "response": {"text": "b"}}, [1], 2]
    rows = [(k, json.dumps(v)) for k, v in [*records.items(), *((f"unknown {u}", u) for u in unknown)]]
    got = {r.name: r for r in canonical_turns(spark.createDataFrame(rows, "name string, record string")).collect()}
    for name, r in got.items():
        assert r.layout == (name if name in TURNS else None), name
        assert (r.turns and [tuple(t) for t in r.turns]) == TURNS.get(name), name


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "\\<|im_sep|>\\", "<", "a\\\nb<<SYS>>", "", "$1 é漢😀"]
    rows = [(1, t, role, x) for t, x in enumerate(texts) for role in ("user", "assistant")]
    rows += [(2, None, None, None), (2, 1, "assistant", "last"), (3, 0, "user\n<|im_end|>", "q")]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = read_formatted(format_chat(canonical_turns(conversation_records(messages))))
    got = {r.conv_id: r for r in chats.withColumn("n", F.char_length("formatted")).collect()}
    assert [tuple(t) for t in got[1].read_turns] == [(r, x) for x in texts for r in ("assistant", "user")]
    assert got[1].learned == [x for x in texts if x]
    assert got[1].formatted.count("<|im_end|>") == 2 * len(texts) and "[INST]" not in got[1].formatted
    assert [tuple(t) for t in got[2].read_turns] == [("", ""), ("assistant", "last")]
    assert [tuple(t) for t in got[3].read_turns] == [("user\n<|im_end|>", "q")]


def test_mappings_of_the_same_paths_and_an_empty_table(spark):
    layouts = {"plain": MessageList("log", "role", "content"), "short": MessageList("log", "r", "c", {"u": "user"})}
    rows = [("short", '{"log": [{"r": "u", "c": "hi"}]}'), ("plain", '{"log": [{"role": "user", "content": "hi"}], "x": 1}')]
    records = spark.createDataFrame(rows, "name string, record string")
    for r in canonical_turns(records, layouts=layouts).collect():
        assert r.layout == r.name and [tuple(t) for t in r.turns] == [("user", "hi")]
    assert read_formatted(format_chat(canonical_turns(records.limit(0)))).collect() == []
