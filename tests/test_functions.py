import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketlens.functions import documents, html, numbers, text, times


def assert_function_outputs(spark, function, cases: dict, input_type: str = "string"):
    df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    ).coalesce(1)
    assert dict(df.select("given", function(col("given"))).collect()) == cases


TEXT_CASES = {
    numbers.parse_won: {
        "29,900원": 29900,
        "-1,000": -1000,
        "무료": None,
        "9,900원~": None,
        "1.5": None,
        None: None,
    },
    numbers.parse_count: {"12개": 12, "1,234개": 1234, "999+개": None},
    numbers.parse_stock: {
        "1,200": 1200,
        "품절": 0,
        "무제한": None,
        "-1": None,
        "9" * 20: None,
    },
    numbers.parse_integer: {
        "+7": 7,
        "007": 7,
        "7\n": None,
        " 7": None,
        "7.0": None,
        "": None,
    },
    numbers.truncate_amount: {
        "12000.90": 12000,
        "-1.9": -1,
        "0.99999999999999999999999999999999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "1e3": None,
        "NaN": None,
    },
    numbers.parse_percentage: {
        "7.505": Decimal("7.51"),
        "5": Decimal("5.00"),
        "999.995": None,
        "5%": None,
    },
    text.blank_to_null: {"": None, " ": " "},
    text.spaces_to_null: {"  ": None, " a": " a"},
    text.strip_white_space: {"\t a b\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}\n": "a b"},
    text.strip_label_prefix: {"(a) b": "b", "(a) b) c": "b", "abc": "abc", None: None},
    text.fold: {unicodedata.normalize("NFD", "셔츠 É"): "셔츠 é", None: None},
    text.without_tags: {"[a<b]c>d<e\nf>[g": "c>d[g"},
    text.letters_and_digits: {"린넨 A-1 ½🧡": "린넨A1"},
    text.dash_if_missing: {None: "-", "": "-", " ": " "},
    times.parse_timestamp: {
        "2024.03.10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02": datetime(2024, 1, 2),
        "2023-02-29": None,
        "2024-1-2": None,
        "2024-01-02T03:04": None,
    },
    times.iso_date: {
        "2023-02-01T00:30:00+09:00": date(2023, 2, 1),
        "0000-01-01": None,
        "2023": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_parsing_and_cleaning(spark, function):
    assert_function_outputs(spark, function, TEXT_CASES[function])


def test_number_formatting(spark):
    assert_function_outputs(
        spark,
        numbers.with_thousands,
        {-1234500: "-1,234,500", 2**53 + 1: f"{2**53 + 1:,}", None: "0"},
        "long",
    )
    assert_function_outputs(spark, numbers.zero_to_null, {0: None, 3: 3}, "long")


def test_character_ngrams_split_on_code_points(spark):
    assert_function_outputs(
        spark,
        lambda name: text.character_ngrams(name, 2),
        {"aa𠀀aa": ["aa", "a𠀀", "𠀀a"], "a": []},
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 500000)
    assert_function_outputs(
        spark, times.time_text, {dst_gap_ts: "2024-03-10 02:30:00"}, "timestamp_ntz"
    )
    assert_function_outputs(
        spark, times.epoch_micros, {dst_gap_ts: 1_710_037_800_500_000}, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("period", "as_of", "start"),
    [
        ("day", datetime(2024, 3, 1, 8), datetime(2024, 2, 29, 8)),
        ("week", datetime(2024, 1, 3), datetime(2023, 12, 27)),
        ("month", datetime(2023, 3, 31), datetime(2023, 2, 28)),
        ("month", datetime(2024, 1, 15), datetime(2023, 12, 15)),
        ("year", datetime(2024, 2, 29), datetime(2023, 2, 28)),
    ],
)
def test_period_start(period, as_of, start):
    assert times.period_start(period, as_of) == start


def test_table_cells_are_extracted_as_rendered_text(spark):
    heading = "<table><tr><td>heading</td></tr></table>"
    cases = {
        f"{heading}<table>\n<tr>\n<td class='a'> x<br>\n<b>y</b>&nbsp;</td> <td></td></tr><tr></tr></table>": [
            ["x y", None],
            [],
        ],
        f"{heading}<table><tr><td>&amp;lt; &amp;nbsp; &lt;td&gt;</td></tr></table>{heading}": [
            ["&lt; &nbsp; <td>"]
        ],
        f"{heading}<table><tr><td><track>a\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}</td></tr></table>": [
            ["a \N{IDEOGRAPHIC SPACE}"]
        ],
        f"{heading}<table></table>": [],
        heading: None,
        None: None,
    }
    assert_function_outputs(
        spark,
        lambda page: html.extract_table_cells(html.extract_nth_table(page, 1)),
        cases,
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # These inputs are deliberately invalid.
    invalid = [
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}}',
        '{"a": "1"}{"a": "2"}',
        '{"a": "1"}, "b": 2',
        '[{"a": "1"}]',
        "{'a': '1'}",
        '{"a": NaN}',
        '{"a": "\\x", "b": "2"}',
        "null",
        '""',
        "",
        None,
        '{"a": "1"}],"x":[1',
        '{"a": "1"}],"x":[{}',
        '{"a": "1"}]}}',
        '{}]},"envelope":{"x":[{"a": "1"}',
    ]
    cases = dict.fromkeys(invalid) | {' {"a": "\\u0031", "b": {"c": []}}\n': "1"}
    assert_function_outputs(
        spark,
        lambda body: documents.parse_json_object(body, "struct<a string>")["a"],
        cases,
    )
