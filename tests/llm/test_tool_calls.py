"""Linked tool calls; the conversations are made up for the test."""

import json

from kestrel.llm.tool_calls import link_tool_calls

MESSAGES = ("conv_id long, turn long, role string, content string, call_id string, "
            "tool_calls array<struct<id:string,name:string,arguments:string>>, status string, json string")
SCHEMAS = "name string, fields array<struct<name:string,type:string,required:boolean>>"


def test_links_order_and_errors(spark):
    def call(turn, *calls):
        return (1, turn, "assistant", None, None, list(calls), "", "")

    def result(turn, call_id, content):
        return (1, turn, "tool", content, call_id, None, "", "")

    rows = [
        call(1, ("sum", "add", '{"b": {"$ref": "late"}, "a": 1}'), ("x", "add", '{"a": "1", "c": 2}')),
        result(2, "sum", "3"), result(2, "sum", "4"),
        call(3, ("late", "add", '{"a":1.5,"b":2}'), ("sum", "add", '{"a":1,"b":2}')),
        call(4, ("p", "add", '{"a":1,"b":{"$ref":"q"}}'), ("q", "add", '{"a":1,"b":{"$ref":"p"}}')),
        call(5, ("bad", "add", "{oops"), ("who", "nobody", "{}"), (None, None, None)),
        result(6, "lost", "?"), (None, None, None, None, None, None, None, None),
        (None, 1, "tool", "no conversation", "sum", None, "", ""), (2, 0, "user", "hello", None, [], "", ""),
    ]
    schemas = spark.createDataFrame([("add", [("a", "number", True), ("b", "number", True)])], SCHEMAS)
    messages = spark.createDataFrame(rows, MESSAGES)
    out = sorted(link_tool_calls(messages, schemas).collect(), key=lambda r: (r.conv_id is None, r.position))
    first = [r for r in out if r.conv_id == 1]
    assert [r.position for r in first] == list(range(len(first)))
    by_id = {(r.call_id, r.status): r for r in out}
    assert by_id["sum", "answered"].position > by_id["late", "unanswered"].position
    assert by_id["sum", "answered"].json == (
        '{"arguments":{"a":1,"b":{"$ref":"late"}},"call_id":"sum","errors":[],"name":"add","result":"3","status":"answered"}')
    assert by_id["x", "unanswered"].errors == ["a: string, not number", "b: missing", "c: unknown"]
    assert by_id["bad", "unanswered"].errors == ["arguments: not an object"]
    assert by_id["who", "unanswered"].errors == ["unknown tool"]
    assert {r.call_id for r in out if r.status == "circular"} == {"p", "q"}
    assert {r.call_id for r in out if r.status == "orphan"} == {"lost", "sum"}
    assert sum(r.status == "repeated" for r in out) == 2
    said = [r for r in out if r.status == "message"]
    assert len(said) == len(rows)
    assert [r.json for r in said if r.conv_id == 2] == ['{"role":"user","text":"hello"}']
    order = [r.call_id for r in first if r.call_id == "sum" and r.status == "answered" or r.call_id == "late"]
    assert order == ["late", "sum"]
    # The chat can be read in order: turns 1 to 6, each before its own calls.
    assert [json.loads(r.json).get("text") for r in first if r.status == "message"] == [None, "3", "4", None, None, None, "?"]
    assert first[0].status == "message" and first[1].call_id == "x"
    assert link_tool_calls(messages.limit(0), schemas).count() == 0
