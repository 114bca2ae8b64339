"""Test column expressions against hand-written cases and exact Python arithmetic. Malformed inputs are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import array_size, col

from coldspot.functions import dates, decimals, html_links, json_text, text
from coldspot.settings import Calendar
from tests.support import day


def evaluate(spark, schema: str, rows: list[tuple], *expressions) -> list:
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def assert_maps(spark, function, cases: dict) -> None:
    results = evaluate(
        spark, "text string", [(case,) for case in cases], function(col("text"))
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_number_returns_exact_decimals(spark):
    valid = {
        "3.82": "3.82",
        " -7\t": "-7",
        "+.5": "0.5",
        "5.": "5",
        "1E2": "100",
        "0e999999999999": "0",
    }
    rounded = {
        "1.0000005": "1.000001",
        "-1.0000005": "-1.000001",
        "1e-9999999": "0",
        "0.00000049999999999999999": "0",
    }
    invalid = [
        "",
        " ",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1,204",
        "1_0",
        "1 2",
        "1d",
        "0x1",
        "١",
        "1e12",
        "1e99999999",
    ]
    expected = {
        case: Decimal(value) for case, value in (valid | rounded).items()
    } | dict.fromkeys(invalid)
    assert_maps(
        spark, text.parse_number, expected | {"999999999999.9999995": None, None: None}
    )


def test_parse_feed_date_accepts_only_iso_dates_with_optional_zero_padding(spark):
    invalid = [
        "2026-02-29",
        " 2026-03-06",
        "2026-03-06\n",
        "2026-03-06T00",
        "26-03-06",
        "2026-03",
        "0000-01-01",
        "",
    ]
    valid = {
        "2026-03-06": day("2026-03-06"),
        "2026-3-6": day("2026-03-06"),
        "2024-02-29": day("2024-02-29"),
    }
    assert_maps(spark, text.parse_feed_date, valid | dict.fromkeys(invalid))


def test_parse_report_date_ignores_case_and_padding(spark):
    valid = dict.fromkeys(
        ["JAN 3, 1998", "jan  3, 1998", " Jan 03, 1998"], day("1998-01-03")
    )
    invalid = [
        "FEB 30, 1998",
        "JAN 3 1998",
        "JUNE 3, 1998",
        "JAN 3,1998",
        "XXX 3, 1998",
        "JAN 0, 1998",
        "",
    ]
    assert_maps(spark, text.parse_report_date, valid | dict.fromkeys(invalid))


def test_strip_removes_only_ascii_whitespace(spark):
    assert_maps(
        spark, text.strip, {"\t\x0b\x0c f f\r\n": "f f", "\xa0x\x00": "\xa0x\x00"}
    )


def test_divide_half_even_rounds_correctly_near_ties(spark):
    rng = Random(1)
    cases = []
    for _ in range(3000):
        weight = rng.choice([-1, 1, 1, 1]) * rng.choice(
            [1, 8, 200, 135_410_896, 9 * 10**15]
        )
        tie = Decimal(rng.randrange(-99_995, 99_995, 10)) / 1000
        cases.append(
            (tie * weight + Decimal(rng.choice([-1, 0, 0, 1])) / 10**6, weight)
        )
    quotient = decimals.divide_half_even(col("total"), col("weight"))
    results = evaluate(
        spark, "total decimal(38,6), weight bigint", [*cases, (Decimal(1), 0)], quotient
    )
    assert results == [
        round(Fraction(total) / weight, 2) for total, weight in cases
    ] + [None]


def test_weekly_mean_and_round_to_integer_round_half_away_from_zero(spark):
    cases = [
        (Decimal(millionths) / 10**6, days)
        for millionths in range(-30, 30)
        for days in range(1, 8)
    ]
    means = evaluate(
        spark,
        "total decimal(28,6), days int",
        cases,
        decimals.weekly_mean(col("total"), col("days")),
    )
    assert means == [
        (total / days).quantize(Decimal("1e-6"), ROUND_HALF_UP) for total, days in cases
    ]
    integer_cases = {"10.50": 11, "-10.50": -11, "10.49": 10}
    assert_maps(
        spark,
        lambda value: decimals.round_to_integer(value.cast("decimal(6,2)")),
        integer_cases,
    )


def test_weeks_span_saturday_to_friday_with_continuous_numbering(spark):
    days = [
        day(start) + timedelta(days=offset)
        for start in ("1969-12-20", "1996-12-20")
        for offset in range(800)
    ]
    week_cols = dates.week_start("day"), dates.week_end("day"), dates.week_number("day")
    for input_date, (start, end, week_number) in zip(
        days, evaluate(spark, "day date", list(zip(days)), *week_cols), strict=True
    ):
        assert (f"{start:%A}", f"{end:%A}", (end - start).days) == (
            "Saturday",
            "Friday",
            6,
        )
        assert start <= input_date <= end
        assert week_number == (input_date - day("1997-01-04")).days // 7 + 1


def test_calendar_ends_two_years_after_run_date():
    assert Calendar.of_run(date(2026, 3, 27)).end == date(2028, 3, 27)
    assert Calendar.of_run(date(2024, 2, 29)).end == date(2026, 2, 28)


def test_parse_objects_requires_single_valid_json_array_of_objects(spark):
    invalid = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{},]",
        "[{}] x",
        "[{}],[{}]",
        "[{'a': 1}]",
        '[{"b": NaN}]',
    ]
    invalid += ['[{"b": 01}]', '[{"b": "\t"}]', '[{"a": "x', '[]], "seal": ""}']
    cases = {"[]": 0, ' [{"a": 1}, {}]\n': 2} | dict.fromkeys(invalid)
    assert_maps(
        spark,
        lambda json_col: array_size(
            json_text.parse_objects(json_col, "struct<a: string>")
        ),
        cases,
    )


def test_json_member_is_extracted_verbatim(spark):
    cases = {
        '{"a": {"b": [ 3.10, "\\u00e9" ]}}': '[ 3.10, "\\u00e9" ]',
        ' { "b": 1, "a" : { "x": {"b": 2}, "note": "\\"b\\": 3", "b" :4e0 } , "c": {"b": 5} }': "4e0",
        '{"a": {"b": 1}, "a": {"b": 2, "b": []}}': "[]",
    }
    assert_maps(
        spark, lambda json_col: json_text.member_verbatim(json_col, "a", "b"), cases
    )


def test_html_links_handles_irregular_markup(spark):
    cases = {
        "<A HREF=a.txt>a</A><a class='x' href='b c'> b </a>": [
            ("a.txt", "a"),
            ("b c", " b "),
        ],
        '<a href="?a=1&amp;b=%20"><b>R</b>&amp;D &#233;</a>': [("?a=1&b=%20", "R&D é")],
        '<a title="1 > 0" href="">x</a><a name="top">no link</a>': [("", "x")],
        '<!-- <a href="a">a</a> --><script>"<a href=b>b</a>"</script><abbr href="c">c</abbr>': [],
        '<a href="a">open<a href="b">next</a>after': [("a", "open"), ("b", "next")],
        None: [],
    }
    assert_maps(spark, html_links.html_links, cases)
