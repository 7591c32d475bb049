"""Tests for tool call formatting and validation. All chat turns and tools are synthetic."""

import json
import re

from pyspark.sql.functions import lit, parse_json

from billwright.llm.json_schema import parse_schema, schema_violations
from billwright.llm.queries import read_table
from billwright.llm.tool_calls import CALLS_TYPE, format_chats
from tests.llm.corpora import by_id, collect_as_dicts, with_clashing_columns

TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 10, None]},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["at"]},
        },
    },
}


def make_tools_df(spark):
    rows = [
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("any", "{}"),
        ("any", "{}"),
        ("broken", "{"),
        (None, None),
    ]
    return spark.createDataFrame(rows, "name string, parameters string")


def make_messages_df(spark, rows):
    columns = "conv_id bigint, turn bigint, role string, text string"
    return spark.createDataFrame(
        rows, f"{columns}, tool_calls {CALLS_TYPE}, tool_call_id string"
    )


def make_chats_df(spark, *chats):
    rows = [
        (n, turn, *m) for n, chat in enumerate(chats) for turn, m in enumerate(chat)
    ]
    return make_messages_df(spark, rows[::-1])


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def asks(*calls):
    return "assistant", None, list(calls), None


def result(call_id, text="done"):
    return "tool", text, None, call_id


def canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_plain_conversations_round_trip_without_python_udfs(spark, shop, events):
    expected = {}
    for conv_id, _, role, text in {
        tuple(row.values()) for row in shop.rows("conversations")
    }:
        expected.setdefault(conv_id, []).append({"role": role, "content": text})

    chats = collect_as_dicts(
        format_chats(read_table(spark, shop.dir, "conversations"), make_tools_df(spark))
    )

    assert len(chats) == len(expected)
    for chat in chats:
        messages = json.loads(chat["json"])["messages"]
        assert chat["json"] == canonical({"messages": messages}) and chat["valid"]
        assert sorted(map(canonical, messages)) == sorted(
            map(canonical, expected[chat["conv_id"]])
        )
    plans = "\n".join(events.plans())
    assert "ShuffledHashJoin" in plans and not re.search("Python|Pandas|InArrow", plans)


def test_calls_and_results_are_ordered_and_serialized_as_canonical_json(spark):
    trip_call = make_tool_call(
        "b", "a", name="trip", arguments=' {"days": 2.0,\n "city": "K\\u00f6ln"} '
    )
    chat = [
        ("user", 'Say "[hi]"\n', None, None),
        result("b", "booked"),
        asks(trip_call, make_tool_call("a")),
    ]
    chat += [("assistant", "Enjoy", None, None), result("a")]

    (row,) = collect_as_dicts(
        format_chats(make_chats_df(spark, chat), make_tools_df(spark))
    )

    calls = [
        {"id": "a", "name": "any", "arguments": {}},
        {
            "id": "b",
            "name": "trip",
            "arguments": {"city": "Köln", "days": 2},
            "depends_on": ["a"],
        },
    ]
    messages = [
        {"role": "user", "content": 'Say "[hi]"\n'},
        {"role": "assistant", "content": None, "tool_calls": calls},
        {"role": "tool", "content": "done", "tool_call_id": "a"},
        {"role": "tool", "content": "booked", "tool_call_id": "b"},
        {"role": "assistant", "content": "Enjoy"},
    ]
    assert row["json"] == canonical({"messages": messages})
    assert (row["n_messages"], row["n_calls"], row["n_linked"], row["valid"]) == (
        5,
        2,
        2,
        True,
    )


def test_calls_are_topologically_sorted(spark, prose):
    chats = []
    for size in range(1, 25):
        ids = [f"c{n}" for n in range(size)]
        calls = [
            make_tool_call(ids[n], *prose.random.sample(ids[:n], min(n, 2)))
            for n in range(size)
        ]
        chats.append(
            [asks(*prose.random.sample(calls, size)), *map(result, reversed(ids))]
        )

    for row in collect_as_dicts(
        format_chats(make_chats_df(spark, *chats), make_tools_df(spark))
    ):
        call_message, *results = json.loads(row["json"])["messages"]
        call_order = [call["id"] for call in call_message["tool_calls"]]
        assert (
            row["valid"]
            and [message["tool_call_id"] for message in results] == call_order
        )
        for index, call in enumerate(call_message["tool_calls"]):
            assert set(call.get("depends_on", [])) <= set(call_order[:index])


def test_reports_validation_errors_without_dropping_messages(spark):
    a, b = result("a"), result("b")
    cases = [
        ([asks(make_tool_call("a"))], [("a", "no_result")]),
        ([a], [("a", "orphan_result")]),
        ([asks(make_tool_call("a")), a, a], [("a", "repeated_result")]),
        (
            [asks(make_tool_call("a")), a, asks(make_tool_call("a"))],
            [("a", "repeated_id")],
        ),
        (
            [asks(make_tool_call(None)), result(None)],
            [(None, "missing_id"), (None, "orphan_result")],
        ),
        ([asks(make_tool_call("a", name="broken")), a], [("a", "unknown_tool")]),
        (
            [asks(make_tool_call("a", arguments="{} {}")), a],
            [("a", "malformed_arguments")],
        ),
        ([asks(("a", "any", None, None), None), a], [("a", "malformed_arguments")]),
        ([asks(make_tool_call("a", name=None)), a], [("a", "unknown_tool")]),
        ([asks(make_tool_call("a", name="trip")), a], [("a", "$.city: required")]),
        (
            [asks(make_tool_call("a", "a"), make_tool_call("b")), a, b],
            [("a", "dependency_cycle")],
        ),
        (
            [asks(make_tool_call("a", "b")), a, asks(make_tool_call("b", "a")), b],
            [("a", "unmet_dependency")],
        ),
        ([asks(make_tool_call("a", "nobody", None)), a], [("a", "unmet_dependency")]),
    ]

    formatted = format_chats(
        make_chats_df(spark, *(chat for chat, _ in cases)), make_tools_df(spark)
    )

    rows = by_id(formatted, "conv_id")
    for conv_id, (chat, problems) in enumerate(cases):
        assert [
            tuple(problem.values()) for problem in rows[conv_id]["problems"]
        ] == problems
        assert len(json.loads(rows[conv_id]["json"])["messages"]) == len(chat)


def test_validates_supported_schema_keywords(spark):
    cases = {
        '{"city": "Rome", "days": null, "unit": 1e1, "stops": [{"at": 1}, 7]}': [],
        '{"city": "Rome", "days": 9.0, "unit": null}': [],
        "[]": ["$: type"],
        '{"city": 5, "days": "2"}': ["$.city: type", "$.days: type"],
        '{"city": "R", "days": 0.5}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city": "Lisbon", "days": 10}': ["$.city: maxLength", "$.days: maximum"],
        '{"unit": "10", "x": 1}': [
            "$.city: required",
            "$.unit: enum",
            "$.x: not allowed",
        ],
        '{"city": "Rome", "stops": []}': ["$.stops: minItems"],
        '{"city": "Rome", "stops": [1, {}, 3]}': [
            "$.stops: maxItems",
            "$.stops[1].at: required",
        ],
    }
    values = spark.createDataFrame([(text,) for text in cases], "text string")

    violations = schema_violations(
        parse_json("text"), parse_schema(lit(json.dumps(TRIP_SCHEMA)))
    )

    assert dict(values.select("text", violations).collect()) == cases


def test_unsupported_schema_keywords_fail_validation(spark):
    rules = [
        {"$ref": "#/$defs/a"},
        {"const": 2},
        {"pattern": "^a"},
        {"exclusiveMinimum": 1},
    ]
    rules += [
        {name: [{"type": "string"}]} for name in ("anyOf", "oneOf", "allOf", "items")
    ]
    unsupported = [*rules, *({"properties": {"n": rule}} for rule in rules)]
    unsupported += [
        {"additionalProperties": {"items": {"properties": {"n": {"const": 2}}}}}
    ]
    supported = [
        True,
        {"title": "A", "x-order": 1, "default": {"const": 2}, "items": False},
    ]
    supported += [
        {"properties": {"pattern": {"description": "B", "enum": [{"$ref": "a"}]}}}
    ]
    tools = [
        (f"tool{n}", json.dumps(schema))
        for n, schema in enumerate(unsupported + supported)
    ]
    chats = [
        [asks(make_tool_call("a", name=name, arguments='{"n": 1}')), result("a")]
        for name, _ in tools
    ]
    tools = spark.createDataFrame(tools, "name string, parameters string")

    rows = by_id(format_chats(make_chats_df(spark, *chats), tools), "conv_id")

    for n in range(len(chats)):
        problems = [{"id": "a", "problem": "unchecked_schema"}] * (n < len(unsupported))
        assert (rows[n]["problems"], rows[n]["valid"]) == (problems, not problems)


def test_splits_long_conversation_without_separating_calls_from_results(spark):
    ids = [f"c{n}" for n in range(500)]
    chat = [asks(make_tool_call(call_id)) for call_id in ids] + [
        result(call_id) for call_id in ids
    ]

    parts = by_id(
        format_chats(make_chats_df(spark, [], chat), make_tools_df(spark), 100), "part"
    )

    assert [(parts[n]["n_messages"], parts[n]["n_linked"]) for n in range(5)] == [
        (200, 100)
    ] * 5
    messages = [
        m for n in sorted(parts) for m in json.loads(parts[n]["json"])["messages"]
    ]
    assert [message["tool_call_id"] for message in messages[1::2]] == ids


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [(None, None, "user", "last"), (None, 1, None, None), (None, 0, "user", "")]
    rows += [(1, 0, "user", long_text)] * 2 + [
        (2, 0, "user", "one"),
        (2, 0, "user", "two"),
    ]
    rows = [(*row, None, None) for row in rows]
    tools = with_clashing_columns(make_tools_df(spark))
    input_dfs = [
        with_clashing_columns(make_messages_df(spark, input_rows), "id")
        for input_rows in (rows, rows[::-1])
    ]

    chats, chats_from_reversed = (
        by_id(format_chats(df, tools), "conv_id") for df in input_dfs
    )

    contents = {
        n: [m["content"] for m in json.loads(chats[n]["json"])["messages"]]
        for n in chats
    }
    assert (contents[None], contents[1], sorted(contents[2])) == (
        ["", None, "last"],
        [long_text],
        ["one", "two"],
    )
    assert chats_from_reversed == chats


def test_handles_empty_input(spark):
    assert (
        collect_as_dicts(
            format_chats(make_chats_df(spark), make_tools_df(spark).limit(0))
        )
        == []
    )
