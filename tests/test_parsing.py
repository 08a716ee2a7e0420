"""Tests for strict parsing of raw landing data. The malformed values, manifests and files are synthetic."""

import csv
import itertools
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_by_key, format_csv_record, create_df
from tieout.functions import csv_text
from tieout.functions.sql import literal

# Expected parsed value for each input string, by SQL type. None means the input must be rejected.
PARSE_CASES = {
    "BIGINT": {
        "8999": 8999,
        "+007": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1.0", "1e3", " 1", "1\n", "١", "1_000", "-"]
        ),
    },
    "BOOLEAN": {
        "TRUE": True,
        "fAlSe": False,
        **dict.fromkeys(["yes", "1", "t", "true "]),
    },
    "DATE": {
        "2024-02-29": date(2024, 2, 29),
        "2026-12-31": date(2026, 12, 31),
        **dict.fromkeys(
            [
                "2026-02-29",
                "2026-04-31",
                "2026-01",
                "2026-1-2",
                "0000-01-01",
                "2026-01-02T00:00:00Z",
            ]
        ),
    },
    "TIMESTAMP": {
        "2026-01-02T10:30:00Z": datetime(2026, 1, 2, 10, 30, tzinfo=UTC),
        "2026-01-02 00:30:00+02:00": datetime(2026, 1, 1, 22, 30, tzinfo=UTC),
        "2026-01-02T10:30:00.9999999999-00:30": datetime(
            2026, 1, 2, 11, 0, 0, 999999, UTC
        ),
        "2026-01-02T00:00:00-23:59": datetime(2026, 1, 2, 23, 59, tzinfo=UTC),
        **dict.fromkeys(
            [
                "2026-01-02T10:30:00",
                "2026-01-02T24:00:00Z",
                "2026-02-30T10:30:00Z",
                "2026-01-02T10:30Z",
            ]
        ),
    },
    "DECIMAL(18,8)": {
        "0.123456785": Decimal("0.12345679"),
        "-9999999999.5": Decimal("-9999999999.5"),
        ".5": Decimal("0.5"),
        **dict.fromkeys(["10000000000", "9999999999.999999999", "1e-3", "NaN", "."]),
    },
}


def evaluate_expression(spark, texts, expression):
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    return collect_by_key(
        df.selectExpr("text", f"{expression} AS value"), "text", "value"
    )


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_values_are_parsed_strictly(spark, kind):
    parse_expr = f"IF({csv_text.is_parseable('text', kind)}, {csv_text.parse('text', kind)}, NULL)"
    assert (
        evaluate_expression(spark, PARSE_CASES[kind], parse_expr) == PARSE_CASES[kind]
    )


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_fast_check_never_accepts_unparseable_values(spark, kind):
    texts = [
        *PARSE_CASES[kind],
        *(f"2023-{month:02d}-{day:02d}" for month in range(14) for day in range(33)),
    ]
    false_positive_expr = f"{csv_text.is_parseable_fast('text', [kind])} AND NOT {csv_text.is_parseable('text', kind)}"
    assert not any(evaluate_expression(spark, texts, false_positive_expr).values())


def test_split_fields_matches_csv_reader_and_rejects_unclosed_quotes(spark):
    texts = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"', repeat=length)
    ]
    texts.append(format_csv_record(['long "quoted",\n' * 20_000, "\\"]))
    original_limit = csv.field_size_limit(2**20)

    def parse_with_csv_reader(text):
        fields, *next_record = csv.reader([text + "\n", "next"])
        return [field or None for field in fields] if next_record else None

    expected = {text: parse_with_csv_reader(text) for text in texts}
    csv.field_size_limit(original_limit)
    fields_expr = f"transform({csv_text.split_fields('text')}, field -> {csv_text.unquote('field')})"
    assert evaluate_expression(spark, texts, fields_expr) == expected


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\' ${spark.master} \\u0041 %\n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
