from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from playmeter.functions.columns import any_of, map_values, first_matching_label
from playmeter.functions.exact import ceil_div, floor_div, percent, decimal_div
from playmeter.functions.instants import (
    in_dates,
    timestamp_lit,
    parse_iso_instant,
    utc_day,
    format_local_time,
    whole_minutes_between,
    in_date_range,
)
from playmeter.functions.strict_json import with_parsed_json
from playmeter.functions.text import (
    format_duration,
    escape_html,
    name_join_key,
    normalize_name,
    format_decimal,
)
from playmeter.sources.inline import create_local_df
from tests.support import march_utc, records, values

DAY = date(2025, 3, 30)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda: decimal_div(lit(1), 8), Decimal("0.13")),
        (lambda: decimal_div(lit(-1), 8), Decimal("-0.13")),
        (lambda: decimal_div(lit(8007), 200), Decimal("40.04")),
        (lambda: decimal_div(lit(1), 0), None),
        (lambda: percent(lit(31), lit(32)), Decimal("96.9")),
        (lambda: floor_div(lit(-1), 10), -1),
        (lambda: ceil_div(lit(20), 10), 2),
        (lambda: ceil_div(lit(21), 10), 3),
        (lambda: utc_day(timestamp_lit(march_utc("30 00:00"))), DAY),
        (
            lambda: utc_day(timestamp_lit(datetime(1969, 12, 31, 23, tzinfo=UTC))),
            date(1969, 12, 31),
        ),
        (
            lambda: in_date_range(
                timestamp_lit(march_utc("30 23:59:59.999999")), DAY, DAY
            ),
            True,
        ),
        (lambda: in_date_range(timestamp_lit(march_utc("31 00:00")), DAY, DAY), False),
        (lambda: in_dates(lit(DAY), []), False),
        (
            lambda: whole_minutes_between(
                timestamp_lit(march_utc("30 00:00")),
                timestamp_lit(march_utc("30 00:01:59")),
            ),
            1,
        ),
        (
            lambda: format_local_time(
                timestamp_lit(march_utc("30 00:59")), "Europe/Paris"
            ),
            "30/03 01:59",
        ),
        (
            lambda: format_local_time(
                timestamp_lit(march_utc("30 01:00")), "Europe/Paris"
            ),
            "30/03 03:00",
        ),
        (
            lambda: format_local_time(
                timestamp_lit(march_utc("30 01:00")), "Nowhere/Atall"
            ),
            "30/03 01:00",
        ),
        (
            lambda: parse_iso_instant(lit("2025-03-30T02:00:00.5+02:00")),
            march_utc("30 00:00:00.5"),
        ),
        (lambda: parse_iso_instant(lit("2025-03-30T02:00Z")), march_utc("30 02:00")),
        (lambda: parse_iso_instant(lit("2025-03-30T02:00:00")), None),
        (lambda: parse_iso_instant(lit("2025-03-32T02:00:00Z")), None),
        (lambda: normalize_name(lit("Élan: The 2nd Cut™")), "lanthe2ndcut"),
        (lambda: name_join_key(lit("★")), None),
        (lambda: escape_html(lit('<a> &lt; "b"')), '&lt;a&gt; &amp;lt; "b"'),
        (lambda: format_decimal(lit(Decimal("100.00"))), "100"),
        (lambda: format_decimal(lit(Decimal("104.80"))), "104.8"),
        (lambda: format_decimal(lit(None)), "inconnue"),
        (lambda: format_duration(lit(119)), "119 min"),
        (lambda: format_duration(lit(365)), "6 h 05"),
        (lambda: any_of([]), False),
        (lambda: any_of(lit(i == 6) for i in range(7)), True),
        (
            lambda: first_matching_label(
                {"no": lit(False), "first": lit(True), "second": lit(True)}
            ),
            "first",
        ),
        (lambda: map_values("text", {"other": 1, "it's a \\ b": 2}), 2),
    ],
    ids=lambda value: "gives" if callable(value) else str(value)[:24],
)
def test_scalar_helpers(spark, expression, expected):
    assert values(
        create_local_df(spark, [("it's a \\ b",)], "text string").select(expression())
    ) == [expected]


def test_timestamp_lit_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_lit(datetime(2025, 3, 1))


def test_json_parsing_preserves_valid_fields_without_type_coercion(spark):
    # Synthetic inputs, most of them deliberately invalid.
    all_nulls = {"n": None, "s": None, "b": None, "items": None}
    expected = {
        '{"n": 1, "s": "x", "b": false, "items": []}': {
            "n": 1,
            "s": "x",
            "b": False,
            "items": [],
        },
        '{"n": "1", "s": 1, "b": "true", "items": {}}': all_nulls,
        '{"n": 1.0, "N": 1}': all_nulls,
        '{"n": 2147483648}': all_nulls,
        '{"items": [7, {"v": "x"}, {"v": 3}], "n": 2}': {
            **all_nulls,
            "n": 2,
            "items": [{"v": None}] * 2 + [{"v": 3}],
        },
        " {}\r\n": all_nulls,
        '{"x": 1, "x": {"y": 1, "y": 2}, "n": 3, "n": 4}': {**all_nulls, "n": 4},
        **dict.fromkeys(
            ['{"n": 1}]', '{"n": 1}]<html>', "{},0]", "{},", "7", '"text"']
        ),
        **dict.fromkeys(
            [None, "", "null", "[{}]", '{"n": 1', "{} tail", "{},{}", "{'n': 1}"]
        ),
    }
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    parsed_df = with_parsed_json(
        input_df,
        "text",
        "struct<n: int, s: string, b: boolean, items: array<struct<v: bigint>>>",
        "doc",
    )
    assert {row["text"]: row["doc"] for row in records(parsed_df)} == expected
