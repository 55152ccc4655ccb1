"""Linking of tool calls. The conversations are made up for the test."""

from __future__ import annotations

import json

from gridcast.llm.tool_calls import link_tool_calls


def test_calls_are_linked_checked_and_ordered(spark):
    def call(*calls):
        return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})

    turns = [
        (1, 0, "user", 'say "hi"'), (1, 1, "assistant", call(("b", "add", {"y": "$a", "x": 2}), ("a", "find", {"q": "z", "b": 1}))),
        (1, 2, "tool", '{"tool_call_id": "a", "content": {"z": 1, "a": [1, 2]}}'), (1, 3, "tool", '{"tool_call_id": "b", "content": 3}'),
        (1, 4, "tool", '{"tool_call_id": "lost", "content": 3}'), (1, 5, "assistant", "{broken"), (1, 0, "user", 'say "hi"'),
        (2, 0, "assistant", call(("p", "find", {}), ("q", "other", {}))), (2, 1, "user", None), (None, 1, "user", "x"),
        (3, 0, "assistant", call(("r", "find", {"q": "$s"}), ("s", "find", {"q": "$r"}))),
    ]
    tools = spark.createDataFrame([("find", "q", "string", True), ("add", "x", "number", True), ("add", "y", "string", False)],
                                  "tool string, name string, type string, required boolean")
    got = {r.conv_id: r for r in link_tool_calls(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), tools).collect()}
    assert set(got) == {1, 2, 3}
    first = json.loads(got[1].messages)
    assert [m.get("id", m.get("content")) for m in first] == ['say "hi"', "a", "b", "{broken"]
    assert first[1]["problems"] == ["unknown b"] and first[2]["problems"] == []
    assert '"result":{"a":[1,2],"z":1}' in got[1].messages and '"arguments":{"x":2,"y":"$a"}' in got[1].messages
    assert (got[1].n_calls, got[1].n_unanswered, got[1].n_invalid, got[1].n_orphans) == (2, 0, 1, 1)
    second = {m.get("id"): m for m in json.loads(got[2].messages)}
    assert second["p"]["problems"] == ["missing q"] and second["q"]["problems"] == ["unknown tool"] and got[2].n_unanswered == 2
    assert all("circular" in m["problems"] for m in json.loads(got[3].messages))


def test_long_chains_are_ordered(spark):
    """Sixty calls of one turn, each listed before the one it uses."""
    calls = [{"id": f"c{i}", "name": "find", "arguments": {"q": f"$c{i - 1}" if i else "z"}} for i in reversed(range(60))]
    turns = spark.createDataFrame([(1, 0, "assistant", json.dumps({"tool_calls": calls}))], "conv_id long, turn int, role string, text string")
    tools = spark.createDataFrame([("find", "q", "string", True)], "tool string, name string, type string, required boolean")
    got = link_tool_calls(turns, tools).first()
    assert [m["id"] for m in json.loads(got.messages)] == [f"c{i}" for i in range(60)]
    assert got.n_invalid == 0


def test_no_turn_or_call_is_lost(spark):
    said = ['{"tool_calls": []}', '{"tool_calls": [{"name": "find", "arguments": {"q": "z"}}]}',
            '{"content": "let me see", "tool_calls": [{"id": "a", "name": "find", "arguments": {"q": "z"}}]}', "{}"]
    turns = spark.createDataFrame([(1, i, "assistant", text) for i, text in enumerate(said)],
                                  "conv_id long, turn int, role string, text string")
    tools = spark.createDataFrame([("find", "q", "string", True)], "tool string, name string, type string, required boolean")
    got = link_tool_calls(turns, tools).first()
    assert [m.get("content", m.get("problems")) for m in json.loads(got.messages)] == [said[0], ["no id"], "let me see", [], "{}"]
    assert (got.n_calls, got.n_unanswered, got.n_invalid) == (2, 2, 1)
    assert link_tool_calls(turns.limit(0), tools).collect() == []
