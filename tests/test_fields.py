"""Test field splitting, parsing and formatting. Malformed inputs are synthetic."""

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.functions import fields
from tests.support import create_df


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def parse_csv_record(line):
    """Parse an RFC 4180 record character by character, returning None if it is malformed."""
    values, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            values[-1] += char.strip('"')
        elif char == ",":
            values.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            values[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            values[-1] += char
            state = "plain"
    return None if state == "quoted" else values


def test_split_record_matches_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(7) for chars in product('\\," ', repeat=size)
    ]
    assert evaluate_expression(spark, fields.split_record, lines) == [
        parse_csv_record(line) for line in lines
    ]


def test_split_record_handles_long_lines_without_stack_overflow(spark):
    lines = ['"' + 'a"",' * 100_000 + '"', '"a",' * 100_000, '"' + 'a""' * 100_000]
    assert evaluate_expression(spark, fields.split_record, lines) == [
        parse_csv_record(line) for line in lines
    ]


def test_split_plain_keeps_empty_fields_and_honors_limit(spark):
    assert evaluate_expression(spark, fields.split_plain, ['a,"b,c",,']) == [
        ["a", '"b', 'c"', "", ""]
    ]
    assert evaluate_expression(
        spark, lambda t: fields.split_plain(t, "\t", 2), ["a\tb\tc"]
    ) == [["a", "b\tc"]]


def test_leading_and_trailing_quotes_are_stripped_independently(spark):
    cases = {'"a"': "a", '"a': "a", 'a"': "a", '""a""': '"a"', '"': "", 'a"b': 'a"b'}
    assert evaluate_expression(spark, fields.strip_outer_quotes, cases) == list(
        cases.values()
    )


INVALID_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+",
    "--1",
    "1.",
    ".5",
    "1,5",
    "0x1",
    "NaN",
    "Infinity",
    "1d",
    "١",
]


@pytest.mark.parametrize(
    "parse, cases",
    [
        (
            fields.as_integer,
            {"+007": 7, str(-(2**63)): -(2**63), str(2**63): None, "1.0": None},
        ),
        (fields.as_score, {"4": 4.0, "-01.50": -1.5, f"{2**63}.0": None, "1e1": None}),
        (fields.as_double, {"4.5": 4.5, "1.0E-5": 1e-5, "1e300": 1e300, "1e999": None}),
    ],
)
def test_numeric_parsing(spark, parse, cases):
    cases = {**cases, **dict.fromkeys(INVALID_NUMBERS), "1\N{LINE SEPARATOR}": None}
    assert evaluate_expression(spark, parse, cases) == list(cases.values())


def test_format_tsv_line_preserves_fields_and_precision(spark):
    lines = evaluate_expression(
        spark,
        lambda t: fields.format_tsv_line(t, F.lit(89 / 22), F.lit(11)),
        [' "a" ', None],
    )
    assert lines == [' "a" \t4.045454545454546\t11', "\t4.045454545454546\t11"]


@pytest.mark.parametrize("title", ["a\tb", "a\nb", "a\rb"])
def test_format_tsv_line_rejects_tabs_and_line_breaks(spark, title):
    with pytest.raises(PySparkException, match="tab or a line break"):
        evaluate_expression(
            spark, lambda text: fields.format_tsv_line(text, F.lit(1)), [title]
        )
