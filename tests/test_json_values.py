"""Tests that typed JSON access matches Python's strict parser. Malformed inputs are synthetic."""

from pyspark.sql.functions import col, isnull

from billwright import schemas
from billwright.functions import json_values as J
from tests.models.json_rules import MALFORMED, parse, cast_value
from tests.support import assert_same_rows, records

MALFORMED_JSON = [None, "", " ", "[1,]", "{'a':1}", "/**/1", '"a\tb"', "\ufeff1", "tru"]
TRAILING_CONTENT = ["[1] x", "[1]]", "[1],", "1,2", "1 2", '"a"x', "{} {}"]
INVALID_NUMBERS = ["01", "+1", ".5", "1.", "NaN", "-Infinity"]
LITERALS = ["null", "true", "false", "[]", "{}", " [1]\r\n"]
STRINGS = [
    '""',
    '"1"',
    '"1e2"',
    '"\\",1e2,\\\\"',
    '"true"',
    '"\\u00e9\\n\\ud83d\\ude00"',
]
INTEGERS = ["0", "-0", "2147483647", "2147483648", "-2147483649", "1" + "0" * 50]
LONG_INTEGERS = ["9223372036854775807", "9223372036854775808", "-9223372036854775808"]
EXPONENTS = [
    "1e2",
    "1E+2",
    "1e400",
    "1e-400",
    "2.675e0",
    "1.00499999999999999999e0",
    "-5e-3",
]
EXTREME_EXPONENTS = ["1e-99999999", "1e99999999", "0e99"]
INVALID_EXPONENTS = ["1e", "01e2", "1e2e2", "1.e2", "{1e2:1}", "[1e2 1]", "--1e2"]
FRACTIONS = [
    "1.0",
    "1.005",
    "-1.005",
    "1.00499999999999999999",
    "99999999.994",
    "99999999.995",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-2-9",
    " 2024-02-09",
    "2024-02-09\\n",
    "0000-01-01",
]
TIMESTAMPS = [
    "2026-01-31T23:59:59Z",
    "2026-01-31T23:59:59.1234567+05:45",
    "2026-01-31T23:59:59",
    "2026-01-31 23:59:59Z",
    "2026-02-30T00:00:00Z",
    "2026-01-31T23:59:60Z",
]
JSON_TEXTS = [
    *(MALFORMED_JSON + TRAILING_CONTENT + INVALID_NUMBERS + LITERALS + STRINGS),
    *(
        INTEGERS
        + LONG_INTEGERS
        + EXPONENTS
        + EXTREME_EXPONENTS
        + INVALID_EXPONENTS
        + FRACTIONS
    ),
    *(f'"{text}"' for text in DATES + TIMESTAMPS),
]
FIELD_TYPES = {
    "string": schemas.TEXT,
    "boolean": schemas.BOOLEAN,
    "int": schemas.INT,
    "bigint": schemas.ID,
    10: schemas.PRICE,
    "date": schemas.DATE,
    "timestamp": schemas.TIMESTAMP,
}


def test_read_as_matches_reference_for_all_inputs_and_types(spark):
    df = spark.createDataFrame([(text,) for text in JSON_TEXTS], "text string")
    value = J.unpack("parsed", J.VARIANT_TYPE)

    actual = J.with_parsed_json(df, "text", "parsed").select(
        "text",
        isnull("parsed"),
        *(J.read_as(value, data_type) for data_type in FIELD_TYPES.values()),
    )

    expected = [
        (
            text,
            parse(text) is MALFORMED,
            *(cast_value(parse(text), kind) for kind in FIELD_TYPES),
        )
        for text in JSON_TEXTS
    ]
    assert_same_rows(actual, expected)


def test_equal_values_have_same_canonical_json(spark):
    groups = [
        ["100", "100.00", "1e2"],
        ['"100"'],
        ['{"a":[1,2.5],"b":"é"}', '{ "b": "\\u00e9", "a": [1.0, 2.50] }'],
        ['{"a":[2.5,1],"b":"é"}'],
        ["1", "1." + "0" * 50, "0.001E+3"],
        ["1." + "0" * 50 + "1"],
        ["0", "-0.0", "0e7"],
        ["-0.025", "-25e-3"],
        ["[12.5]", "[1.25e1]"],
        ["1e400", "10e399", "1" + "0" * 400],
        ["1e401"],
        ["1" + "0" * 39, "1e39"],
        ["1" + "0" * 38 + "1"],
        ['"1e2"'],
        ["true"],
    ]
    rows = [(group_id, text) for group_id, group in enumerate(groups) for text in group]
    df = spark.createDataFrame(rows, "n int, t string")

    canonical = set(records(df.select("n", J.canonical_json(col("t")))))

    assert len(canonical) == len({text for _, text in canonical}) == len(groups)


def test_numbers_round_trip_without_precision_loss_in_large_document(spark):
    text = (
        '{"a":[' + '"1e2\\"",7,' * 20_000 + f'1e400,{"1234567890" * 4}],"b":-1.50E-3}}'
    )
    parsed = J.with_parsed_json(
        spark.createDataFrame([(text,)], "text string"), "text", "parsed"
    )

    assert records(parsed.select(J.json_text(J.unpack("parsed", J.VARIANT_TYPE)))) == [
        (text,)
    ]
