"""Fuzz the parsers with randomly mutated synthetic files and compare with Python reference implementations."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from coldspot.plans.ingest.archives import extract_listing_links
from coldspot.plans.ingest.history import backfill_gas_price
from coldspot.plans.parse.feed_files import (
    feed_schema_drift,
    parse_feed_files,
    quarantine_feed_files,
)
from coldspot.plans.parse.report_files import parse_report_states
from tests.support import read_visible_files, report_text, collect_rows, sorted_rows

NUM_CASES = 4000
FEED = (
    '[{"period": "2026-03-02", "value": "3.10", "note": {"k": ["a\\"b", 1]}},\n'
    ' {"value": 10.5e1, "period": "2026-3-20"}, {"period": "2026-03-03", "value": 0}]'
)
JSON_MUTATION_CHARS = list('{}[]":,.-+eE019\\ \t\n\x0c\x00\xa0é')
JSON_MUTATION_CHARS += [
    "null",
    "true",
    '""',
    '"value":',
    '"value": 2,',
    "\\u0030",
    "\\n",
]
JSON_TYPES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
REPORT = (
    report_text("MAR  7, 2026", ("OHIO", 120), ("ÎLE", "-1.5"), ("TEXAS", "M"))
    + "OHIO                  7"
)
REPORT_MUTATION_TOKENS = [
    *" \t\r\n\x0b\x0c\x00\x1c\x85\xa0\U0001f525.,-e09",
    "\r\n",
    "REGION\n",
    "ALABAMA",
    "LAST DATE",
]
SAMPLE_HTML = '<!DOCTYPE html><!-- <a href="no"> --><script>"<a>"</script><A HREF=1998/>1998&#47;</A><a href=\'w\'>w&amp;x</a>'
HTML_MUTATION_TOKENS = [
    *"<>/!?[]-=&#;'\" \n\x00é",
    "<![",
    "<![x]>",
    "]]>",
    "<!--",
    "<?",
    "</",
    "&#x",
    "&#" + "1" * 4400,
    "<a",
]
ASCII_WHITESPACE = " \t\r\n\x0b\x0c"


def generate_mutations(
    text: str, tokens: list[str], num_cases: int = NUM_CASES
) -> dict[str, str]:
    rng, mutations = Random(9), {}
    for case_id in range(num_cases):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:position]
                + rng.choice(["", *tokens])
                + mutated[position + rng.choice([0, 0, 1, 4]) :]
            )
        mutations[str(case_id)] = mutated
    return mutations


def parse_json(text: str) -> object:
    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except ValueError:
        return None


def parse_json_objects(text: str) -> list[dict] | None:
    elements = parse_json(text)
    return (
        elements
        if isinstance(elements, list) and all(isinstance(e, dict) for e in elements)
        else None
    )


def parse_number(value: object) -> Decimal | None:
    text = str(value).strip(ASCII_WHITESPACE)
    if (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        and Decimal(text).copy_abs() < 10**12
    ):
        return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    return None


def parse_date(
    value: object, pattern: str = r"\d{4}-\d\d?-\d\d?", date_format: str = "%Y-%m-%d"
) -> date | None:
    try:
        return (
            datetime.strptime(value, date_format).date()
            if re.fullmatch(pattern, str(value), re.ASCII)
            else None
        )
    except ValueError:
        return None


def reference_parse_feed(text: str) -> tuple[str | None, list[tuple]]:
    if (elements := parse_json_objects(text)) is None:
        return "bad_json", []
    non_empty = {
        element_no: element
        for element_no, element in enumerate(elements, 1)
        if element.get("period", 1) not in (None, "")
        and (element.get("value", 1) not in (None, "", 0) or element["value"] is False)
    }
    records = [
        (element_no, parse_date(e.get("period")), parse_number(e.get("value")))
        for element_no, e in non_empty.items()
    ]
    errors = {
        "missing_field": any(
            {"period", "value"} - element.keys() for element in non_empty.values()
        ),
        "bad_date": any(period is None for _, period, _ in records),
        "bad_number": any(value is None for *_, value in records),
        "repeated_date": len({period for _, period, _ in records}) < len(records),
    }
    return next((reason for reason, failed in errors.items() if failed), None), records


def reference_parse_report(text: str) -> list[tuple]:
    lines = [
        line.replace("\x0c", "").rstrip(ASCII_WHITESPACE)
        for line in re.split(r"\r\n|\r|\n", text)
    ] + [""]

    def find_line_index(pattern: str) -> int:
        return next(
            (
                n
                for n, line in enumerate(lines)
                if re.match(pattern, line.strip(ASCII_WHITESPACE))
            ),
            len(lines) - 1,
        )

    date_text = re.sub(
        " +", " ", lines[find_line_index("LAST DATE")][-12:].strip(ASCII_WHITESPACE)
    )
    report_date = parse_date(date_text, r"\w{3} \d\d?, \d{4}", "%b %d, %Y")
    raw_rows = [
        (n + 1, lines[n][:18].strip(ASCII_WHITESPACE), lines[n][18:23])
        for n in range(find_line_index("ALABAMA"), find_line_index(r"REGION\Z"))
    ]
    state_rows = [
        (line_no, state, parse_number(value))
        for line_no, state, value in raw_rows
        if state in ("OHIO", "ÎLE")
    ]
    if report_date is None or any(value is None for *_, value in state_rows):
        return []
    return [(*row, report_date - timedelta(days=1)) for row in state_rows]


def test_feed_parser_matches_reference(spark, tables):
    texts = generate_mutations(FEED, JSON_MUTATION_CHARS)
    input_dir = tables(
        feed_files=[
            (path, "gas_price", "P", "2026-03-20", text) for path, text in texts.items()
        ]
    )
    parsed = {path: reference_parse_feed(text) for path, text in texts.items()}
    expected_errors = {path: error for path, (error, _) in parsed.items() if error}
    assert (
        dict(collect_rows(quarantine_feed_files(spark, input_dir), "path", "reason"))
        == expected_errors
    )
    valid_rows = sorted(
        (path, *record)
        for path, (error, records) in parsed.items()
        if not error
        for record in records
    )
    assert (
        collect_rows(
            parse_feed_files(spark, input_dir), "path", "element_no", "date", "value"
        )
        == valid_rows
    )

    elements = [
        element for text in texts.values() for element in parse_json_objects(text) or []
    ]
    field_counts = Counter(
        (name, JSON_TYPES[type(value)])
        for element in elements
        for name, value in element.items()
    )
    drift_rows = collect_rows(
        feed_schema_drift(spark, input_dir), "field_name", "json_type", "elements"
    )
    assert {
        (name, json_type): count for name, json_type, count in drift_rows
    } == field_counts


def test_api_page_parser_matches_reference(spark, tables, landing_dir):
    texts = generate_mutations(
        '{"response": {"total": 3, "data": ' + FEED + '}, "data": []}',
        JSON_MUTATION_CHARS,
    )
    pages = [
        (int(case_id), "gas_price", case_id, offset, 200, "2026-03-27", body)
        for case_id, text in texts.items()
        for offset, body in ((0, text), (5000, '{"response": {"data": []}}'))
    ]
    expected = {}
    for case_id, text in texts.items():
        match parse_json(text):
            case {"response": {"data": list(elements)}}:
                expected[case_id] = elements
    landed_df = backfill_gas_price(
        spark, tables(api_pages=pages), landing_dir=landing_dir
    )
    assert {
        path.split("/")[1]: parse_json(text.decode())
        for path, text in read_visible_files(landing_dir).items()
    } == expected
    objects = [
        (case_id, e if isinstance(e, dict) else {})
        for case_id, elements in expected.items()
        for e in elements
    ]
    expected_rows = [
        (case_id, parse_date(e.get("period")), parse_number(e.get("value")))
        for case_id, e in objects
    ]
    assert collect_rows(landed_df, "series_id", "period", "value") == sorted_rows(
        expected_rows
    )


def test_report_parser_matches_reference(spark, tables):
    texts = generate_mutations(REPORT, REPORT_MUTATION_TOKENS)
    input_dir = tables(
        report_files=[(path, "a", "2026-03-20", text) for path, text in texts.items()],
        state_weights=[("a", "OHIO", 1, 1), ("a", "ÎLE", 1, 1)],
    )
    expected = sorted(
        (path, *row)
        for path, text in texts.items()
        for row in reference_parse_report(text)
    )
    assert (
        collect_rows(
            parse_report_states(spark, input_dir),
            "path",
            "line_no",
            "state",
            "value",
            "date",
        )
        == expected
    )


def test_listing_parser_tolerates_malformed_html(spark, tables):
    pages = [
        f'<a href="first">first</a>{text}'
        for text in generate_mutations(SAMPLE_HTML, HTML_MUTATION_TOKENS).values()
    ]
    input_dir = tables(
        archive_fetches=[
            (n, "a", f"{n}/", False, 200, "2026-03-27", page)
            for n, page in enumerate(pages)
        ]
    )
    link_counts = Counter(
        collect_rows(extract_listing_links(spark, input_dir), "href", "link_text")
    )
    assert (
        link_counts["first", "first"] == NUM_CASES
        and link_counts["w", "w&x"] > NUM_CASES / 2
    )
