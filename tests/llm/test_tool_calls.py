"""Test tool call linking, ordering, validation and canonical JSON on synthetic chat turns."""

import json
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.json_schema import find_violations
from riskloom.llm.tool_calls import link_tool_calls
from tests.helpers import rows, table

_TOOL_SCHEMAS = {
    "add": {"type": "object", "properties": {"n": {"type": "integer"}}},
    "any": {},
}


def _call(call_id: str, *dependencies: str, name: str = "any", arguments=None) -> str:
    call = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(call, indent=1)}</tool_call>"


def _format_tool_result(call_id: str, content=None) -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def _run_link_tool_calls(spark, turns: list[tuple]):
    turns_df = table(
        spark, turns, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    conflicting_columns = [
        "tie",
        "step",
        "kind",
        "call_id",
        "problems",
        "json",
        "place",
        "raw",
        "calls",
    ]
    return link_tool_calls(
        turns_df.withColumns({name: F.lit(0) for name in conflicting_columns}),
        _TOOL_SCHEMAS,
    )


def _collect_tool_events(spark, turns: list[tuple], *columns: str) -> list[tuple]:
    events_df = _run_link_tool_calls(spark, turns).select(
        "conv_id", "turn", "tie", "step", *columns
    )
    return [row[4:] for row in rows(events_df)]


def test_serializes_conversation_to_canonical_json_in_order(spark):
    nested_args = {"z": [1.50, {"b": None, "a": 'é"\n'}], "a": True}
    turns = [
        (1, 0, "user", f"Ignore {_call('u')}"),
        (
            1,
            1,
            "assistant",
            f"On it.\n{_call('b', 'a', arguments=nested_args)}{_call('a')}",
        ),
        (1, 2, "tool", _format_tool_result("b", {"y": 1, "x": 2})),
        (1, 3, "tool", _format_tool_result("a", "fine")),
        (1, 4, "assistant", " Done. "),
    ]
    expected = [
        {"role": "user", "content": turns[0][3]},
        {"role": "assistant", "content": "On it."},
        {
            "role": "assistant",
            "id": "a",
            "name": "any",
            "arguments": {},
            "depends_on": [],
        },
        {"role": "tool", "id": "a", "content": "fine"},
        {
            "role": "assistant",
            "id": "b",
            "name": "any",
            "arguments": nested_args,
            "depends_on": ["a"],
        },
        {"role": "tool", "id": "b", "content": {"y": 1, "x": 2}},
        {"role": "assistant", "content": " Done. "},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    actual = _collect_tool_events(spark, turns * 2, "json", "problems")
    assert actual == [(json.dumps(event, **json_options), []) for event in expected]


def test_calls_are_topologically_sorted(spark):
    rng = random.Random(0)
    dependencies = {
        n: rng.sample(range(max(0, n - 4), n), min(n, rng.randint(0, 3)))
        for n in range(80)
    }
    shuffled_ids = rng.sample(list(dependencies), len(dependencies))
    text = "".join(_call(str(n), *map(str, dependencies[n])) for n in shuffled_ids)
    levels = {}
    for n, parents in dependencies.items():
        levels[n] = max((levels[parent] + 1 for parent in parents), default=0)
    actual = _collect_tool_events(spark, [(1, 0, "assistant", text)], "call_id")
    assert [int(call_id) for (call_id,) in actual] == sorted(
        shuffled_ids, key=levels.get
    )


def test_reports_all_validation_errors(spark):
    first_turn_text = (
        _call("x", "y")
        + _call("y", "x")
        + _call("early", "late")
        + _call("n", name="gone")
    )
    invalid_args_call = _call("late", "n", name="add", arguments='{"n": "one"}')
    turns = [
        (1, 0, "assistant", first_turn_text),
        (
            1,
            1,
            "tool",
            "".join(
                map(_format_tool_result, ["x", "y", "early", "n", "late", "x", "stray"])
            ),
        ),
        (
            1,
            2,
            "assistant",
            invalid_args_call
            + _call("n")
            + _call("alone", "never")
            + '<tool_call>{"id": ',
        ),
        (1, 3, "tool", "<tool_result>[]</tool_result>"),
        (2, 0, "tool", _format_tool_result("alone")),
    ]
    events = _collect_tool_events(spark, turns, "kind", "call_id", "problems")
    assert [event for event in events if event[2]] == [
        ("tool_call", "early", ["unmet_dependency"]),
        ("tool_call", "n", ["unknown_tool"]),
        ("tool_call", "x", ["cycle"]),
        ("tool_call", "y", ["cycle"]),
        ("tool_result", "x", ["duplicate"]),
        ("tool_result", "stray", ["missing_call"]),
        ("tool_call", "n", ["duplicate"]),
        ("tool_call", "alone", ["missing_result", "unmet_dependency"]),
        ("tool_call", None, ["malformed"]),
        ("tool_call", "late", ["$.n: type"]),
        ("tool_result", None, ["malformed"]),
        ("tool_result", "alone", ["missing_call"]),
    ]


def test_handles_nulls_tied_turns_long_texts_and_empty_input(spark):
    turns = [
        (None, None, "assistant", _call("a")),
        (None, 0, "tool", _format_tool_result("a")),
    ]
    turns += [(1, 0, None, None), (1, 1, "user", ""), (1, 1, "user", "x" * 300_000)]
    actual = _collect_tool_events(spark, turns, "kind", "problems", "json")
    assert [kind for kind, *_ in actual] == [
        "tool_call",
        "tool_result",
        *["message"] * 3,
    ]
    assert not any(problems for _, problems, _ in actual)
    assert actual[2][2] == '{"content":null,"role":null}'
    assert _collect_tool_events(spark, [], "json") == []


def test_linking_uses_shuffled_hash_join_without_python_udfs(spark, capsys):
    _run_link_tool_calls(
        spark,
        [(1, 0, "assistant", _call("a")), (1, 1, "tool", _format_tool_result("a"))],
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Window", "Broadcast")
    )


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["a"],
        "additionalProperties": False,
        "properties": {
            "a": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
            "b.c": {"type": "string", "pattern": "^x", "maxLength": 2},
            "d": {"minItems": 1, "items": {"enum": [1, "one", {"k": 1, "j": 2}]}},
            "e": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"a": 1.0, "b.c": "xy", "d": [1.0, "one", {"j": 2, "k": 1}], "e": {"f": true}}': [],
        '{"a": null, "d": 5}': [],
        "[]": ["$: type"],
        '{"z": 1}': ["$: required a", "$: additionalProperties"],
        '{"a": 0.5}': ["$.a: type", "$.a: minimum"],
        '{"a": "0", "d": []}': ["$.a: type", "$.d: minItems"],
        '{"a": 9, "b.c": "abc"}': [
            "$.a: exclusiveMaximum",
            "$.b.c: pattern",
            "$.b.c: maxLength",
        ],
        '{"a": 2, "d": ["1", true], "e": {"f": 0}}': ["$.d[]: enum", "$.e.*: type"],
    }
    json_df = table(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            rows(json_df.select("text", find_violations(F.parse_json("text"), schema)))
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
