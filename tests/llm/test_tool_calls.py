"""The conversations and tools here are made up for the tests."""

import json

import pytest

from lakeshore.llm import tool_calls

SCHEMA = {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}, "k": {"enum": ["a", 1]}, "l": {"type": "array", "items": {"type": "string"}}}}


def test_schemas():
    good = [{"n": 1}, {"n": 1, "k": "a", "x": None}, {"n": 0, "l": ["a"]}]
    bad = [{}, {"n": "1"}, {"n": True}, {"n": 1, "k": "b"}, {"n": 1, "l": [1]}, [], None]
    assert all(tool_calls.fits(v, SCHEMA) for v in good) and not any(tool_calls.fits(v, SCHEMA) for v in bad)


def test_calls_are_linked_ordered_and_checked(spark):
    turns = [(1, 0, "user", "hi é"), (1, 1, "assistant", "ok"), (1, 1, "assistant", "ok"), (2, 0, "user", None), (None, 0, "user", "x"), (3, None, None, None)]
    calls = [
        (1, 1, "a", "f", '{"n": 1.0}', ["b"]), (1, 1, "b", "f", '{"k":"a", "n":2}', ["c", "gone"]), (1, 1, "c", "g", "{}", None), (1, 1, "c", "g", "{}", None),
        (2, 4, "x", "f", "{not json", ["y"]), (2, 4, "y", "f", None, ["x"]), (2, 4, "z", "f", '{"n":3}', []), (2, 4, None, "f", "{}", []), (None, 0, "q", "f", "{}", []),
    ]
    results = [(1, "a", "2"), (1, "a", "1"), (1, "nobody", "?"), (2, "z", ""), (None, "q", "r")]
    made = tool_calls.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, result string"), {"f": SCHEMA})
    rows = {r["conv_id"]: r for r in made.collect()}
    assert {k: tuple(r)[1:5] for k, r in rows.items()} == {1: (2, 3, 2, 1), 2: (2, 3, 1, 1), 3: (1, 0, 0, 0)}
    first = json.loads(rows[1]["json"])["messages"]
    assert first[0] == {"role": "user", "content": "hi é"} and [c["id"] for c in first[1]["tool_calls"]] == ["c", "b", "a"]
    assert [c["result"] for c in first[1]["tool_calls"]] == [None, None, "1"] and '"arguments":{"k":"a","n":2}' in rows[1]["json"]
    assert [c["id"] for c in json.loads(rows[2]["json"])["messages"][1]["tool_calls"]] == ["z", "x", "y"]
    assert rows[1]["json"] == tool_calls.canonical(json.loads(rows[1]["json"]))


def test_common_keywords():
    cases = [
        ({"type": ["string", "null"]}, ["a", None], [1, True]), ({"enum": [1, [0]]}, [1, 1.0, [0]], [True, [False]]), ({"type": "integer"}, [1.0, -2], [1.5, True]),
        ({"minimum": 2, "maximum": 3}, [2, 3, "x", True], [1.9, 4]), ({"exclusiveMinimum": 2}, [3], [2]), ({"multipleOf": 0.1}, [0.3], [0.35]),
        ({"minLength": 2, "maxLength": 3, "pattern": "b"}, ["ab", 7], ["b", "abbb", "aaa"]), ({"const": None}, [None], [0, False]),
        ({"minItems": 1, "uniqueItems": True}, [[1, True], {}], [[], [1, 1.0]]), ({"anyOf": [{"type": "null"}, {"minimum": 5}]}, [None, 5], [4]),
        ({"oneOf": [{"minimum": 1}, {"minimum": 5}]}, [3], [7, 0]), ({"not": {"type": "null"}}, [1], [None]), ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, [1], [3]),
        ({"properties": {"a": True}, "additionalProperties": {"type": "string"}}, [{"a": 1, "b": "x"}], [{"b": 1}]), ({"additionalProperties": False}, [{}], [{"a": 1}]),
    ]
    for schema, good, bad in cases:
        tool_calls.check_schema(schema)
        assert all(tool_calls.fits(v, schema) for v in good), schema
        assert not any(tool_calls.fits(v, schema) for v in bad), schema
    for schema in ({"if": {}}, {"type": "text"}, {"properties": {"a": {"$ref": "#"}}}):
        with pytest.raises(ValueError, match="schema"):
            tool_calls.check_schema(schema)


def test_odd_arguments_stay_valid_json(spark):
    arguments = ['{"n":NaN}', '{"n":1e999}', '{"n":1,"x":"\\ud83d"}', '{"n":1,"x":"\\ud83d\\ude00"}', "[" * 5000, '{"n":Infinity}']
    calls = spark.createDataFrame([(k, 0, "c", "f", a, None) for k, a in enumerate(arguments)], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    turns = spark.createDataFrame([(k, 0, "user", "hi") for k in range(len(arguments))], "conv_id long, turn long, role string, text string")
    made = tool_calls.format_conversations(turns, calls, spark.createDataFrame([], "conv_id long, call_id string, result string"), {"f": SCHEMA})
    rows = {r["conv_id"]: r for r in made.collect()}
    strict = {k: json.loads(r["json"], parse_constant=tool_calls.no_constant)["messages"][0]["tool_calls"][0] for k, r in rows.items()}
    assert {k: c["valid"] for k, c in strict.items()} == {0: False, 1: False, 2: True, 3: True, 4: False, 5: False}
    assert strict[0]["arguments"] == '{"n":NaN}' and strict[2]["arguments"]["x"] == "\ud83d" and strict[3]["arguments"]["x"] == "\U0001f600"
