"""JSON Schema validation of tool parameters, implemented with Spark SQL functions.

The supported keywords are `type`, `enum`, `required`, `properties`, `additionalProperties`,
`items`, `minimum`, `maximum`, `minLength`, `maxLength`, `minItems` and `maxItems`, at any depth.
Others are ignored; use `has_unchecked_rules` to detect them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    element_at,
    exists,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from billwright.functions.conditions import true_condition_names
from billwright.functions.json_values import (
    VARIANT_MAP_TYPE,
    VARIANT_TYPE,
    canonical_json,
    unpack_value,
)

_VARIANT_ARRAY_TYPE = "array<variant>"

# Maps VARIANT type name prefixes to JSON types; all other types are numbers.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

_SUPPORTED_KEYWORDS = (
    "type enum required properties additionalProperties items"
    " minimum maximum minLength maxLength minItems maxItems"
).split()

# These add no constraints. Definitions apply only through references, which are unsupported.
_ANNOTATION_KEYWORDS = (
    "title description default examples deprecated readOnly writeOnly"
    " contentEncoding contentMediaType $schema $id $anchor $comment $defs definitions"
).split()


def parse_schema(text: Column) -> Column:
    """Parse a JSON Schema into a struct of its `rules` (a variant) and an upper bound on `depth`."""
    depth = regexp_count(text, lit(r"\{"))
    return struct(try_parse_json(text).alias("rules"), depth.alias("depth"))


def schema_violations(value: Column, schema: Column) -> Column:
    """The sorted violations, such as `$.city: required`, of a variant against a parsed schema.

    The value is walked one level at a time.
    """

    def visit_level(state: Column, _: Column) -> Column:
        nodes = flatten(transform(state["nodes"], _child_nodes))
        violations = concat(
            state["found"], flatten(transform(state["nodes"], _violations))
        )
        return struct(nodes.alias("nodes"), violations.alias("found"))

    root = array(_node(lit("$"), value, schema["rules"]))
    initial_state = struct(
        root.alias("nodes"), array().cast("array<string>").alias("found")
    )
    levels = sequence(lit(0), schema["depth"])
    return aggregate(
        levels, initial_state, visit_level, lambda state: sort_array(state["found"])
    )


def has_unchecked_rules(schema: Column) -> Column:
    """Return whether a parsed schema has rules, at any depth, that `schema_violations` ignores.

    These are unsupported keywords other than annotations and `x-` extensions, and subschemas that
    are neither an object nor a boolean, such as a list of `items`.
    """

    def visit_level(state: Column, _: Column) -> Column:
        subschemas = flatten(transform(state["parts"], _subschemas))
        has_unsupported = state["found"] | exists(state["parts"], _is_unsupported)
        return struct(subschemas.alias("parts"), has_unsupported.alias("found"))

    initial_state = struct(
        array(schema["rules"]).alias("parts"), lit(False).alias("found")
    )
    levels = sequence(lit(0), schema["depth"])
    return aggregate(levels, initial_state, visit_level, lambda state: state["found"])


def _subschemas(schema: Column) -> Column:
    keywords = unpack_value(schema, VARIANT_MAP_TYPE)
    property_schemas = coalesce(
        map_values(unpack_value(keywords["properties"], VARIANT_MAP_TYPE)), array()
    )
    other_schemas = array(keywords["additionalProperties"], keywords["items"])
    return F.filter(
        concat(property_schemas, other_schemas), lambda subschema: subschema.isNotNull()
    )


def _is_unsupported(schema: Column) -> Column:
    def is_unknown(keyword: Column) -> Column:
        return ~(
            keyword.isin(_SUPPORTED_KEYWORDS + _ANNOTATION_KEYWORDS)
            | keyword.startswith("x-")
        )

    keywords = map_keys(unpack_value(schema, VARIANT_MAP_TYPE))
    return coalesce(
        exists(keywords, is_unknown), schema_of_variant(schema) != "BOOLEAN"
    )


def _node(path: Column, value: Column, schema: Column) -> Column:
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    json_type = coalesce(
        type_map[substring(schema_of_variant(value), 1, 3)], lit("number")
    )
    fields = {"path": path, "value": value, "kind": json_type, "schema": schema}
    return struct(*(column.alias(name) for name, column in fields.items()))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _child_nodes(node: Column) -> Column:
    """Return nodes for the object properties and array elements that have a subschema."""

    def build_property_node(entry: Column) -> Column:
        property_schema = _get_keyword(node, "properties", VARIANT_MAP_TYPE)[
            entry["key"]
        ]
        schema = coalesce(
            property_schema, _get_keyword(node, "additionalProperties", VARIANT_TYPE)
        )
        return _node(concat_ws(".", node["path"], entry["key"]), entry["value"], schema)

    def build_element_node(value: Column, index: Column) -> Column:
        path = format_string("%s[%d]", node["path"], index)
        return _node(path, value, _get_keyword(node, "items", VARIANT_TYPE))

    properties = transform(
        map_entries(unpack_value(node["value"], VARIANT_MAP_TYPE)), build_property_node
    )
    elements = transform(
        unpack_value(node["value"], _VARIANT_ARRAY_TYPE), build_element_node
    )
    children = coalesce(properties, elements, array())
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _violations(node: Column) -> Column:
    """Return a node's violations. Absent or inapplicable keywords evaluate to null and pass."""
    value, json_type = node["value"], node["kind"]
    number = when(json_type == "number", unpack_value(value, "double"))
    length = when(json_type == "string", F.length(unpack_value(value, "string")))
    item_count = array_size(unpack_value(value, _VARIANT_ARRAY_TYPE))
    allowed_types = coalesce(
        _get_keyword(node, "type", "array<string>"),
        array(_get_keyword(node, "type", "string")),
    )
    is_integer = array_contains(allowed_types, "integer") & (
        number % 1 == 0
    ).eqNullSafe(True)
    enum_values = _get_keyword(node, "enum", _VARIANT_ARRAY_TYPE)
    canonical_values = transform(
        concat(enum_values, array(value)), lambda v: canonical_json(to_json(v))
    )
    failure_conditions = {
        "not allowed": ~unpack_value(node["schema"], "boolean"),
        "type": ~(array_contains(allowed_types, json_type) | is_integer),
        "enum": exists(array(canonical_values), _is_last_unique),
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "minLength": _get_keyword(node, "minLength", "double") > length,
        "maxLength": _get_keyword(node, "maxLength", "double") < length,
        "minItems": _get_keyword(node, "minItems", "double") > item_count,
        "maxItems": _get_keyword(node, "maxItems", "double") < item_count,
    }
    present_keys = map_keys(unpack_value(value, VARIANT_MAP_TYPE))
    required_keys = _get_keyword(node, "required", "array<string>")
    missing_keys = coalesce(array_except(required_keys, present_keys), array())
    return concat(
        transform(
            true_condition_names(failure_conditions),
            lambda name: concat_ws(": ", node["path"], name),
        ),
        transform(
            missing_keys,
            lambda key: format_string("%s.%s: required", node["path"], key),
        ),
    )


def _is_last_unique(texts: Column) -> Column:
    return array_position(texts, element_at(texts, -1)) == size(texts)
