"""Feed files and reports, case by case. The corrupted texts are made up for the tests."""

from decimal import Decimal

import pytest

from coldspot.plans.parse.feed_files import parse_feed_files, quarantine_feed_files
from coldspot.plans.parse.report_files import (
    clean_report_lines,
    parse_report_states,
    quarantine_reports,
    report_sections,
    weighted_degree_days,
)
from coldspot.runtime import session_settings
from tests.support import (
    NO_BROADCAST,
    day,
    feed_text,
    read_visible_files,
    report_text,
    collect_rows,
    count_shuffled_rows,
    stored,
)

REPORT_END_DATE = "MAR  7, 2026"
WEIGHTS = [
    ("a", "OHIO", 1, 1),
    ("a", "MAINE", 1, 7),
    ("a", "IOWA", 1, 124),
    ("a", "UTAH", 1, 126),
]


def make_feed_rows(**contents: str) -> list[tuple]:
    return [
        (path, "gas_price", "P", "2026-03-20", content)
        for path, content in contents.items()
    ]


def reports(**contents: str) -> list[tuple]:
    return [(path, "a", "2026-03-20", content) for path, content in contents.items()]


def make_feed_json(*values: str) -> str:
    """Build feed file JSON with each value inserted verbatim."""
    return (
        "["
        + ", ".join(
            f'{{"period": "2026-3-{n}", "value" : {value}}}'
            for n, value in enumerate(values, 1)
        )
        + "]"
    )


def test_skips_blanks_and_unquoted_zeros_and_preserves_element_numbers(spark, tables):
    content = make_feed_json(
        "null", '""', "0", "-0", "0.000", "0e7", "-0.0E-2", '"0"', "1e-400", '" 3.82 "'
    )
    readings_df = parse_feed_files(spark, tables(feed_files=make_feed_rows(f=content)))
    assert collect_rows(readings_df, "element_no", "value") == [
        (8, 0),
        (9, 0),
        (10, Decimal("3.82")),
    ]


def test_unquoted_numbers_keep_decimal_precision(spark, tables):
    content = make_feed_json(
        "123456789012.345678", "1.234567890123456785e11", "0.0000004" + "9" * 50
    )
    readings_df = parse_feed_files(spark, tables(feed_files=make_feed_rows(f=content)))
    assert collect_rows(readings_df, "value") == [
        (0,),
        (Decimal("123456789012.345678"),),
        (Decimal("123456789012.345679"),),
    ]


def test_quarantines_feed_file_with_most_severe_error(spark, tables, output_dir):
    files = make_feed_rows(
        cut='[{"period": "2026-03-02", "val',
        date=feed_text(
            {
                "2026-03-02": "NA",
                "2026-02-30": "1",
                "2026-03-03": "1",
                "soon": "1",
                "skipped": None,
            }
        ),
        field='[{"period": "soon", "value": "1"}, {"period": null}, {"period": "2026-03-02"}]',
        form_feed=make_feed_json("\x0c1"),
        number=make_feed_json('"1"', '" "', "true", "[]"),
        repeat=feed_text(
            {"2026-03-02": "1", "2026-3-02": None, "2026-03-03": "1", "2026-3-2": "1"}
        ),
        sound="[]",
    )
    input_dir = tables(feed_files=files)
    files_before = read_visible_files(input_dir)
    expected = [
        ("cut", "bad_json", None, None),
        ("date", "bad_date", 2, 2),
        ("field", "missing_field", 3, 1),
        ("form_feed", "bad_json", None, None),
        ("number", "bad_number", 2, 3),
        ("repeat", "repeated_date", 4, 1),
    ]
    for _ in range(2):
        quarantined_df = quarantine_feed_files(spark, input_dir, output_dir=output_dir)
        assert (
            collect_rows(
                quarantined_df, "path", "reason", "first_element", "bad_elements"
            )
            == expected
        )
        assert stored(output_dir, "quarantined_files", "path, reason, position") == [
            row[:3] for row in expected
        ]
    assert read_visible_files(input_dir) == files_before


def test_splits_lines_only_on_cr_lf_or_crlf(spark, tables):
    files = reports(
        empty="", feed="\x0c", mixed=" a\x0cb \t\r\nc\x0b\r\x0c\n\x85\x0bd\n"
    )
    assert collect_rows(clean_report_lines(spark, tables(report_files=files))) == [
        ("feed", 1, ""),
        ("mixed", 1, " ab"),
        ("mixed", 2, "c"),
        ("mixed", 3, ""),
        ("mixed", 4, "\x85\x0bd"),
    ]


def test_report_sections_are_delimited_by_markers(spark, tables):
    valid_text = report_text(REPORT_END_DATE, ("OHIO", 1), ("MAINE", 2))
    files = reports(
        end_first=f"REGION\n{valid_text}",
        no_end=valid_text.replace("REGION", "REGIONAL"),
        no_start=valid_text.replace("ALABAMA", "Alabama"),
        sound=valid_text,
    )
    sections_df = report_sections(spark, tables(report_files=files))
    assert collect_rows(
        sections_df, "path", "date_line", "start_line", "end_line", "body_lines"
    ) == [
        ("end_first", 3, 4, 1, 0),
        ("no_end", 2, 3, None, 4),
        ("no_start", 2, None, 6, 0),
        ("sound", 2, 3, 6, 3),
    ]
    assert set(collect_rows(sections_df, "report_date", "shifted_date")) == {
        (day("2026-03-07"), day("2026-03-06"))
    }


def test_degree_days_are_population_weighted_and_rounded_in_two_steps(spark, tables):
    files = reports(
        carry=report_text(REPORT_END_DATE, ("IOWA", 11), ("UTAH", 10)),
        missing=report_text(REPORT_END_DATE, ("OHIO", 40), ("TEXAS", "M")),
        none=report_text(REPORT_END_DATE),
        tie_down=report_text(REPORT_END_DATE, ("OHIO", 11), ("MAINE", 10)),
        tie_up=report_text(REPORT_END_DATE, ("OHIO", 13), ("MAINE", 10)),
        twice=report_text(REPORT_END_DATE, ("OHIO", 0), ("OHIO", 0), ("MAINE", 9)),
    )
    means_df = weighted_degree_days(
        spark, tables(report_files=files, state_weights=WEIGHTS)
    )
    assert collect_rows(
        means_df,
        "path",
        "state_lines",
        "population",
        "weighted_mean",
        "degree_days",
        "simple_mean",
    ) == [
        ("carry", 2, 250, Decimal("10.50"), 11, Decimal("10.50")),
        ("missing", 1, 1, 40, 40, 40),
        ("none", 0, 0, None, None, None),
        ("tie_down", 2, 8, Decimal("10.12"), 10, Decimal("10.50")),
        ("tie_up", 2, 8, Decimal("10.38"), 10, Decimal("11.50")),
        ("twice", 3, 9, 7, 7, 3),
    ]


def test_quarantines_report_with_offending_line(spark, tables, output_dir):
    files = reports(
        date=report_text("FEB 30, 2026", ("OHIO", "M"))
        + f"LAST DATE {REPORT_END_DATE}",
        garbage="\x00\x01",
        number=report_text(
            REPORT_END_DATE, ("TEXAS", "M"), ("OHIO", ""), ("MAINE", "M")
        ).replace("    12", ""),
        sound=report_text(REPORT_END_DATE, ("OHIO", -9999)) + "OHIO              M",
    )
    quarantined_df = quarantine_reports(
        spark, tables(report_files=files, state_weights=WEIGHTS), output_dir=output_dir
    )
    expected = [
        ("date", "bad_date", 2, " LAST DATE OF THE WEEK IS FEB 30, 2026"),
        ("garbage", "no_date_line", None, None),
        ("number", "bad_number", 5, " OHIO"),
    ]
    assert collect_rows(quarantined_df, "path", "reason", "line_no", "line") == expected
    assert stored(output_dir, "quarantined_files", "path, reason, position") == [
        row[:3] for row in expected
    ]


def test_weights_join_shuffles_whole_reports_instead_of_lines(
    spark, tables, no_broadcast
):
    text = report_text(REPORT_END_DATE, *((state, 1) for _, state, *_ in WEIGHTS))
    files = reports(**{f"week {number}": text for number in range(500)})
    states_df = parse_report_states(
        spark, tables(report_files=files, state_weights=WEIGHTS)
    )
    assert len(files) <= count_shuffled_rows(states_df) < 3 * len(files)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_weights_join_keeps_duplicates_and_never_matches_null_keys(
    spark, tables, settings
):
    text = report_text(REPORT_END_DATE, ("OHIO", 5), ("MAINE", 6), ("IOWA", "M"))
    invalid_text = report_text(REPORT_END_DATE, ("OHIO", "M"))
    files = [
        *reports(twice=text, faulty=invalid_text) * 2,
        *reports(void=None),
        ("stray", None, None, text),
    ]
    weights = [("a", "OHIO", 1, 1), ("a", "OHIO", 2, 3), ("a", "MAINE", 1, None)]
    null_key_weights = [("a", "IOWA", None, 1), ("a", None, 1, 1), (None, "IOWA", 1, 1)]
    input_dir = tables(
        report_files=[*files, (None, "a", None, text)],
        state_weights=weights + null_key_weights,
    )
    with session_settings(spark, settings):
        states = collect_rows(
            parse_report_states(spark, input_dir),
            "path",
            "line_no",
            "state",
            "region_key",
            "value",
        )
        quarantined = collect_rows(
            quarantine_reports(spark, input_dir), "path", "reason", "line"
        )
    expected_lines = [(4, "OHIO", 1, 5), (4, "OHIO", 2, 5), (5, "MAINE", 1, 6)]
    assert states == [(None, *line) for line in expected_lines] + sorted(
        ("twice", *line) for line in expected_lines * 2
    )
    assert quarantined == [
        ("faulty", "bad_number", invalid_text.splitlines()[3]),
        ("void", "no_date_line", None),
    ]


def test_valid_json_unsupported_by_fast_parser_is_parsed_exactly(spark, tables):
    valid_prefix = '{"period": "2026-03-02", "value": 1.5'
    files = make_feed_rows(
        blank=f'[{{"period": null, "value": {{"a": 1, "a": 2}}}}, {valid_prefix}}}]',
        deep=f'[{valid_prefix}, "other": {"[" * 1001}{"]" * 1001}}}]',
        escaped='[{"period": "2026-03-02", "v\\u0061lue": 123456789012.123456e0}, {"period": "x", "v\\u0061lue": 0e5}]',
        long=f'[{valid_prefix}, "other": {"7" * 5000}}}]',
        object=make_feed_json('{"a": 1, "a": 2}'),
    )
    input_dir = tables(feed_files=files)
    assert collect_rows(quarantine_feed_files(spark, input_dir), "path", "reason") == [
        ("object", "bad_number")
    ]
    assert collect_rows(
        parse_feed_files(spark, input_dir), "path", "element_no", "value"
    ) == [
        ("blank", 2, 1.5),
        ("deep", 1, 1.5),
        ("escaped", 1, Decimal("123456789012.123456")),
        ("long", 1, 1.5),
    ]
