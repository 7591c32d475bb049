"""Format tool-use chats: link calls to results, sort and validate them, and serialize to JSON.

Messages have `conv_id`, `turn`, `role` and `text`, plus two optional columns:

- `tool_calls`: an array of (`id`, `name`, `arguments`, `depends_on`), where `arguments` is a JSON
  string and the optional `depends_on` lists the ids of calls whose results this call needs.
- `tool_call_id`: the id of the call the message responds to. A message is a tool result if this is
  set or its role is `tool`.

Only built-in Spark functions are used. Messages are linked and sorted using their digests, and the
text is joined back only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from billwright.functions.arrays import collect_ordered_list
from billwright.functions.conditions import any_of, true_condition_names
from billwright.functions.json_values import canonical_json, with_parsed_json
from billwright.llm.json_schema import (
    has_unchecked_rules,
    parse_schema,
    schema_violations,
)
from billwright.operators.joins import join_summary
from billwright.operators.numbering import assign_ids
from billwright.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_LINK_KEYS = ["chat", "id"]
_CALL_KEYS = ["place", "step"]


def format_chats(
    messages: DataFrame, tools: DataFrame, messages_per_part: int = 1000
) -> DataFrame:
    """Format conversations as canonical JSON, validating against `tools` (`name`, `parameters`).

    Messages are ordered by turn. Each message's calls are sorted topologically by dependency, and
    their results follow the message in the same order, regardless of where they were logged. The
    JSON has sorted keys, no whitespace and normalized numbers.

    Returns `conv_id`, `part`, `json`, `n_messages`, `n_calls`, `n_linked`, `problems` and `valid`.
    To bound row size, conversations are split every `messages_per_part` messages into parts
    numbered from 0; results stay with their calls. Validation errors never drop data and are
    reported with the relevant id:

    - Call errors: `missing_id`, `repeated_id` (the first call keeps the id), `no_result`,
      `unknown_tool` (also used if the schema is invalid JSON), `malformed_arguments` (kept as a
      string), a schema violation, `unchecked_schema` (it has rules that `json_schema` does not
      support), `dependency_cycle`, or `unmet_dependency` on an unknown or later call.
    - Result errors: `orphan_result` or `repeated_result` (only the first result is linked). Both
      keep their original position.

    Duplicate rows are removed and extra columns are ignored. A null `conv_id` is treated as its own
    conversation, null turns sort last, and ties are broken by digest. A null role or text is written
    as null. If a tool has several schemas, the lexicographically smallest is used. Empty input
    returns no rows.
    """
    if messages_per_part < 1:
        raise ValueError("a part needs at least one message")
    normalized = _normalize_messages(messages)
    messages = _with_global_position(normalized.drop("text").distinct())
    calls = materialize(_checked_arguments(_ordered_calls(messages), tools))
    links = materialize(_links(calls, messages.filter("is_result")))
    texts = normalized.select("digest", "text").dropDuplicates(["digest"])
    entries = _entries(messages, texts, _calls_per_message(calls, links), links)

    chat_offsets = messages.groupBy("chat").agg(F.min("place").alias("beginning"))
    part = expr(f"(slot.place - beginning) div {messages_per_part}").alias("part")
    parts = (
        join_summary(entries, chat_offsets, "chat", "inner")
        .groupBy("chat", part)
        .agg(
            collect_ordered_list(struct("json", "problems"), ["slot"]).alias("entries"),
            count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            count_if("is_linked").alias("n_linked"),
        )
    )
    problems = flatten("entries.problems")
    return parts.select(
        "chat.conv_id",
        "part",
        _json_object(messages=_json_array(col("entries.json"))).alias("json"),
        "n_messages",
        "n_calls",
        "n_linked",
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Fill in missing optional columns and fields, and add a `digest` of the whole row."""
    calls = lit(None).cast(CALLS_TYPE)
    tool_call_id = lit(None).cast("string")
    if "tool_call_id" in messages.columns:
        tool_call_id = col("tool_call_id").cast("string")
    if "tool_calls" in messages.columns:
        calls_json = to_json(struct("tool_calls"))
        calls = from_json(calls_json, f"tool_calls {CALLS_TYPE}")["tool_calls"]
    normalized = messages.select(
        struct("conv_id").alias("chat"),
        "turn",
        col("role").cast("string"),
        col("text").cast("string"),
        array_compact(calls).alias("calls"),
        tool_call_id.alias("id"),
    )
    return normalized.withColumn("digest", unhex(md5(to_json(struct("*")))))


def _with_global_position(messages: DataFrame) -> DataFrame:
    """Add `place`, each message's position in a global ordering across all conversations."""
    is_result = any_of([col("role") == "tool", isnotnull("id")])
    flagged = messages.withColumns(
        {"unnumbered": isnull("turn"), "is_result": is_result}
    )
    return assign_ids(flagged, ["chat", "unnumbered", "turn", "digest"], "place", 0)[0]


def _ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its `step` within the message assigned by Kahn's algorithm.

    Each pass emits the calls with no pending dependencies, in input order. Any calls left over are
    part of a cycle or depend on one. Calls from earlier messages are already ordered.
    """

    def make_state(sorted_calls: Column, pending: Column, is_stuck: Column) -> Column:
        return struct(
            sorted_calls.alias("done"),
            pending.alias("waiting"),
            is_stuck.alias("is_stuck"),
        )

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return any_of([arrays_overlap(call["depends_on"], state["waiting"]["id"])])

        pending = state["waiting"]
        sorted_calls = concat(
            state["done"], F.filter(pending, lambda call: ~is_blocked(call))
        )
        next_state = make_state(
            sorted_calls, F.filter(pending, is_blocked), forall(pending, is_blocked)
        )
        return when(state["is_stuck"], state).otherwise(next_state)

    initial_state = make_state(array().cast(CALLS_TYPE), col("calls"), lit(False))
    return (
        messages.filter("size(calls) > 0")
        .select(
            "chat",
            "place",
            inline(array(aggregate("calls", initial_state, emit_ready_calls))),
        )
        .select("chat", "place", size("done"), posexplode(concat("done", "waiting")))
        .toDF("chat", "place", "sorted", "step", "call")
        .selectExpr("chat", "place", "step", "call.*", "step >= sorted AS is_cyclic")
    )


def _checked_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate arguments against tool schemas, adding `faults` and each call's serialized `json`."""
    schemas = (
        with_parsed_json(tools.select("name", "parameters"), "parameters", "parsed")
        .filter("parsed IS NOT NULL")
        .groupBy("name")
        .agg(parse_schema(F.min("parameters")).alias("schema"))
        .withColumn("is_unchecked", has_unchecked_rules(col("schema")))
    )
    calls = calls.join(materialize(schemas), "name", "left")
    parsed = with_parsed_json(calls, "arguments", "parsed")
    is_json = isnotnull("parsed")
    violations = schema_violations(try_parse_json("arguments"), col("schema"))
    errors = {
        "unknown_tool": isnull("schema"),
        "malformed_arguments": ~is_json,
        "unchecked_schema": col("is_unchecked"),
    }
    arguments = col("arguments")
    dependencies = sort_array(array_distinct(array_compact("depends_on")))
    call_json = _json_object(
        arguments=when(is_json, canonical_json(arguments)).otherwise(
            _json_value(arguments)
        ),
        depends_on=when(size(dependencies) > 0, to_json(dependencies)),
        id=_json_value(col("id")),
        name=_json_value(col("name")),
    )
    errors = concat(
        true_condition_names(errors), coalesce(when(is_json, violations), array())
    )
    columns = {"json": call_json, "faults": errors, "needs": dependencies}
    return parsed.withColumns(columns).select(
        *_LINK_KEYS, *_CALL_KEYS, "is_cyclic", *columns
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first `call` and the position of the first `result` per conversation and call id.

    Both sides are aggregated to one row per join key, keeping each partition's hash table small.
    """
    first_calls = (
        calls.filter("id IS NOT NULL")
        .groupBy(*_LINK_KEYS)
        .agg(F.min(struct(*_CALL_KEYS)))
    )
    first_results = results.groupBy(*_LINK_KEYS).agg(F.min("place").alias("result"))
    return first_calls.toDF(*_LINK_KEYS, "call").join(
        first_results.hint("shuffle_hash"), _LINK_KEYS, "left"
    )


def _calls_per_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    unmet_dependencies = (
        calls.select("chat", *_CALL_KEYS, explode("needs").alias("id"))
        .join(links, _LINK_KEYS, "left")
        .filter("call IS NULL OR call.place > place")
        .select(*_CALL_KEYS, lit(True).alias("is_unmet"))
        .distinct()
    )
    is_first_with_id = col("call") == struct(*_CALL_KEYS)
    error_conditions = {
        "missing_id": isnull("id"),
        "repeated_id": ~is_first_with_id,
        "no_result": is_first_with_id & isnull("result"),
        "dependency_cycle": col("is_cyclic"),
        "unmet_dependency": col("is_unmet"),
    }
    problems = _tag_errors_with_id(
        concat(true_condition_names(error_conditions), "faults")
    ).alias("problems")
    return (
        calls.join(links, _LINK_KEYS, "left")
        .join(unmet_dependencies, _CALL_KEYS, "left")
        .groupBy("place")
        .agg(collect_ordered_list(struct("json", problems), ["step"]).alias("made"))
    )


def _entries(
    messages: DataFrame,
    texts: DataFrame,
    calls_per_message: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Return each message's `json`, `problems` and sort key (`slot`)."""
    result_links = (
        messages.filter("is_result")
        .join(links, _LINK_KEYS)
        .select("place", "call", "result")
    )
    is_linked = col("result").eqNullSafe(col("place"))
    error_conditions = {
        "orphan_result": col("is_result") & isnull("call"),
        "repeated_result": col("result") != col("place"),
    }
    message_json = _json_object(
        content=_json_value(col("text")),
        role=_json_value(col("role")),
        tool_call_id=when(col("is_result"), _json_value(col("id"))),
        tool_calls=_json_array(col("made.json")),
    )
    default_sort_key = struct("place", lit(-1).alias("step"))
    call_errors = coalesce(flatten("made.problems"), array())
    return (
        messages.join(calls_per_message, "place", "left")
        .join(result_links, "place", "left")
        .join(texts, "digest")
        .select(
            "chat",
            when(is_linked, col("call")).otherwise(default_sort_key).alias("slot"),
            message_json.alias("json"),
            concat(
                _tag_errors_with_id(true_condition_names(error_conditions)), call_errors
            ).alias("problems"),
            coalesce(array_size("made"), lit(0)).alias("n_calls"),
            is_linked.alias("is_linked"),
        )
    )


def _tag_errors_with_id(errors: Column) -> Column:
    return transform(errors, lambda error: struct("id", error.alias("problem")))


def _json_value(text: Column) -> Column:
    """Encode a string as JSON. Trimming is safe as a JSON string never starts or ends with a bracket."""
    return btrim(to_json(array(text)), lit("[]"))


def _json_array(elements: Column) -> Column:
    return concat(lit("["), array_join(elements, ","), lit("]"))


def _json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from JSON-encoded values, omitting SQL NULLs."""
    pairs = [concat(lit(f'"{key}":'), members[key]) for key in sorted(members)]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
