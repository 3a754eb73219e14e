"""Tests for column expressions, checked against literal expected values and Python's own parsers.

The malformed dates, numbers and records are synthetic.
"""

import csv
import io
import itertools
import re
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pinkslip.functions import cells, dates, labels, numbers, text
from tests.support import create_df, settings, collect_tuples, values


def evaluate_column_function(spark, function, inputs, data_type="string"):
    inputs = list(inputs)
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, values(df, function(F.col("x"))), strict=True))


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_complete_valid_dates(spark, ansi):
    valid = {
        "2023-03-05": datetime(2023, 3, 5),
        "3/5/2023": datetime(2023, 3, 5),
        "03/05/2023": datetime(2023, 3, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2022-09-11 00:30:00": datetime(2022, 9, 11, 0, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        *(
            "2023-02-29",
            "2/30/2023",
            "31/12/2022",
            "0000-01-01",
            "2023-01-01 24:00:00",
            "2023-01-01 23:59:60",
        ),
        *(
            "2023-3-5",
            "1/5/23",
            "2023-01",
            "2023-01-01T08:00:00",
            "2023-01-01 08:00",
            "3/5/2023 08:00:00",
        ),
        *(
            " 2023-03-05",
            "2023-03-05\n",
            "+2023-03-05",
            "２０２３-03-05",
            "today",
            "",
            None,
        ),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, dates.parse_date, [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid)


def test_extra_date_formats_are_tried_last(spark):
    parsed = evaluate_column_function(
        spark,
        lambda x: dates.parse_date(x, ["dd/MM/yyyy"]),
        ["31/12/2022", "01/02/2022", "x"],
    )
    assert list(parsed.values()) == [datetime(2022, 12, 31), datetime(2022, 1, 2), None]


def test_extra_date_formats_are_strict_and_timezone_naive(spark):
    formats = ["dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss"]
    expected = {
        "11.09.2022": datetime(2022, 9, 11),
        "1500-03-01T00:30:59": datetime(1500, 3, 1, 0, 30, 59),
    }
    expected |= dict.fromkeys(
        ["1.9.2022", "31.02.2022", " 11.09.2022", "11.09.0000", "2022-09-11T24:00:00"]
    )
    parsed = values(
        create_df(spark, "text string", zip(expected)),
        dates.parse_date(F.col("text"), formats),
    )
    assert parsed == list(expected.values())


def test_days_are_24_hours_long_across_dst_transition(spark):
    start = dates.timestamp_literal(datetime(2022, 9, 10, 12))
    expected = {"2022-09-12 11:59:59": 1, "2022-09-12 12:00:00": 2}
    assert (
        evaluate_column_function(
            spark,
            lambda end: dates.full_days_between(start, dates.parse_date(end)),
            expected,
        )
        == expected
    )


def test_month_index_is_continuous_across_year_boundary(spark):
    def get_next_month(date):
        return dates.format_month_index(dates.month_index(dates.parse_date(date)) + 1)

    expected = {
        "2022-11-30": "2022-12",
        "2022-12-01": "2023-01",
        "0099-01-31": "0099-02",
    }
    assert evaluate_column_function(spark, get_next_month, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid = {
        "12.7": 12.7,
        "-2": -2,
        "+70": 70,
        ".5": 0.5,
        "1.": 1,
        "1e3": 1000,
        "2E-1": 0.2,
        " 45 ": 45,
        "007": 7,
    }
    invalid = [
        "1,200",
        "12d",
        "1f",
        "15%",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "0x10",
        ".",
        "1e",
        "4\n",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, numbers.parse_number, [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid)


def test_truncate_rounds_toward_zero_and_returns_null_on_overflow(spark):
    expected = {12.7: 12, -2.7: -2, 0.75: 0, 1e300: None}
    assert (
        evaluate_column_function(spark, numbers.truncate, expected, "double")
        == expected
    )


def test_ratio_defaults_to_zero_only_for_zero_or_null_denominator(spark):
    pairs_df = create_df(
        spark, "a long, b long", [(1, 4), (1, 0), (1, None), (None, 4), (None, None)]
    )
    assert values(pairs_df, numbers.ratio_or_zero(F.col("a"), F.col("b"))) == [
        0.25,
        0,
        0,
        None,
        0,
    ]


@pytest.mark.parametrize(
    ("shares", "away", "even"),
    [
        ([0.1, 0.2, 0.3, 0.0002], 0.1501, 0.15),
        ([1e300, 3e300], 2e300, 2e300),
        ([None], None, None),
    ],
)
def test_exact_mean_rounds_ties_according_to_rounding_mode(spark, shares, away, even):
    mean_exprs = (
        F.expr(numbers.exact_mean_sql("x", 4, rounding))
        for rounding in ("round", "bround")
    )
    assert collect_tuples(
        create_df(spark, "x double", [(share,) for share in shares]).agg(*mean_exprs)
    ) == [(away, even)]


def test_strip_removes_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    )
    expected = {
        f"{spaces}a b{spaces}": "a b",
        spaces: "",
        "\u200ba\x1f": "\u200ba\x1f",
        None: None,
    }
    expected |= {
        padded: "!~" for space in spaces for padded in (f"{space}!~", f"!~{space}")
    }
    assert evaluate_column_function(spark, text.strip, expected) == expected


def test_headers_are_normalized_to_column_names(spark):
    expected = {
        " Total Laid Off ": "total_laid_off",
        "HQ  City": "hq__city",
        "a\tb": "a\tb",
        "": "",
    }
    assert evaluate_column_function(spark, text.column_name, expected) == expected


def test_match_key_case_folds_ascii_only(spark):
    expected = {" Acme,\xa0Inc. ": "acmeinc", "ÉCO_lab’s": "Écolab’s", "...": None}
    assert evaluate_column_function(spark, text.match_key, expected) == expected


def test_pattern_to_regex_agrees_with_backtracking_matcher(spark):
    def match_with_backtracking(value, pattern):
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return (
            re.fullmatch(regex, value, re.DOTALL | re.IGNORECASE | re.ASCII) is not None
        )

    edge_cases = [
        "\\",
        "a\\b",
        "\\%",
        "$1",
        "%$1%",
        "(a",
        ".",
        "[a]",
        "\\Q",
        "é",
        "É",
        "🚀",
        "🚀🚀",
        "🚀%🚀",
        "_",
        "a\n",
        "a_",
    ]
    pairs = [
        *itertools.product(
            generate_all_strings("Ab", 4), generate_all_strings("ab%_", 4)
        ),
        *itertools.product(edge_cases, edge_cases),
    ]
    matches = values(
        create_df(spark, "v string, p string", pairs),
        F.rlike("v", text.pattern_to_regex(F.col("p"))),
    )
    assert matches == [match_with_backtracking(*pair) for pair in pairs]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert evaluate_column_function(
        spark, lambda x: text.matches_pattern(x, "%a" * 40 + "%b"), ["a" * 2000]
    ) == {"a" * 2000: False}


def test_split_record_agrees_with_csv_module(spark):
    def split_with_csv_module(record):
        if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', record + ","):
            return [
                cell.replace('"', '""')
                for cell in next(csv.reader(io.StringIO(record)), [""])
            ]
        return None

    records = generate_all_strings('a,"', 7)
    assert evaluate_column_function(spark, cells.split_record, records) == {
        record: split_with_csv_module(record) for record in records
    }


def test_very_long_records_do_not_overflow_the_stack(spark):
    records = ['"' + 'x""' * 100_000 + '"', '"a",' * 100_000]
    assert list(
        evaluate_column_function(
            spark, lambda x: F.size(cells.split_record(x)), records
        ).values()
    ) == [1, 100_001]


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            labels.one_decimal,
            {
                0.25: "0.3",
                -0.25: "-0.3",
                1.15: "1.2",
                12345678.0: "12345678.0",
                None: None,
            },
        ),
        (
            labels.signed_one_decimal,
            {4.25: "+4.3", -87.0: "-87.0", 0.0: "0.0", -0.04: "-0.0", None: None},
        ),
        (
            labels.with_commas,
            {1234567.0: "1,234,567", -1000.0: "-1,000", 0.0: "0", None: None},
        ),
    ],
)
def test_label_formatting(spark, label, expected):
    assert evaluate_column_function(spark, label, expected, "double") == expected
