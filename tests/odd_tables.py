"""Small edge-case tables with ties, duplicates, nulls, extreme values and orphaned foreign keys.

All data is synthetic, including the deliberately corrupted files and responses.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import day, feed_text, fridays, listing_text, page_text, report_text

MAX_MEASURE = "999999999999.999999"
LARGE_KEY = 2**62

REGIONS = [
    (1, "North", "N", None),
    (2, " Coast\t", None, None),
    (3, "Hills", "H", 1),
    (4, "Hills", "H", 1),
    (5, None, None, 2),
    (6, "Own benchmark", "O", 6),
    (7, "Lost benchmark", "L", 99),
    (0, "", "Z", 1),
    (-8, "Steady", "S", -8),
    (LARGE_KEY, "Extreme", "X", 2),
]
SERIES = [
    ("P1", "gas_price", 1, "North", "N", "$"),
    ("P1b", "gas_price", 1, "North", "N", None),
    ("P2/é %", "gas_price", 2),
    ("_P6", "gas_price", 6),
    ("P99", "gas_price", 99),
    ("P?", "gas_price", None, " New\x0b", "B"),
    ("S3", "gas_storage", 3),
    ("S3b", "gas_storage", 3),
    ("..", "gas_storage", 5),
    ("S6", "gas_storage", 6),
    ("S?", "gas_storage", None, "New", "A"),
    ("S??", "gas_storage", None, "new", None),
    ("S known", "gas_storage", None, "Coast", "C"),
    ("S blank", "gas_storage", None, " ", "C"),
    ("S null", "gas_storage", None, None, "C"),
    ("O1", "oil", 1),
    ("O wide", "oil", None, "\U0001f525", None),
    ("O narrow", "oil", None, "Ａ", None),
]
SERIES_IDS = [series[0] for series in SERIES[:11]] + ["O1", "unlisted"]
WEIGHTS = [
    ("a", "OHIO", 3, 3),
    ("a", "MAINE", 3, 5),
    ("a", "ÎLE D'ORLÉANS", 4, 7),
    ("a", "SEVENTEEN LETTERS", 4, 9_000_000_000),
    ("a", "NOBODY", 5, 0),
    ("a", "NOWHERE", 99, 4),
    ("b", "OHIO", 3, 2),
    ("b", "ALABAMA", 6, 1),
    ("b", "MAINE", LARGE_KEY, 11),
    ("unused", "OHIO", 0, 1),
]
MALFORMED_FEEDS = [
    "",
    "[]",
    "null",
    "<html>503</html>",
    '{"period": "2026-03-02", "value": "1"}',
    '{"response": {"data": []}}',
    '[{"period": "2026-03-02", "value": "1"}',
    '[{"period": "2026-03-02", "value": "1"}] trailing',
    '[{"period": "2026-03-02", "value": "1"},]',
    '[{"period": "2026-03-02", "value": NaN}]',
]
EDGE_CASE_ELEMENTS = [
    "null",
    "7",
    "[]",
    "{}",
    '{"period": null}',
    '{"value": ""}',
    '{"period": "2026-03-02"}',
    '{"Period": "2026-03-02", "value": "1"}',
    '{"period": "2026-3-2", "value": " 1.5e1 "}',
    '{"period": "2026-03-02", "value": 0.0}',
    '{"period": "2026-03-03", "value": "0"}',
    '{"period": "2026-03-04", "value": -2.0000005, "note": {"value": [1, true]}, "n\\u00f6te": null}',
    '{"period": "2026-03-05", "value": "NA", "value": 4}',
    '{"period": "2026-03-06", "value": "1,204"}',
    '{"period": "2026-03-06", "value": false}',
    '{"period": "2026-03-06", "value": "1e12"}',
    f'{{"period": "2026-03-09", "value": "{MAX_MEASURE}"}}',
    '{"period": "2026-02-30", "value": "1"}',
    '{"period": " 2026-03-02", "value": " "}',
    '{"period": 20260302, "value": "1"}',
    '{"period": "1997-01-09", "value": "1"}',
    '{"period": "2028-03-27", "value": ".5"}',
    '{"period": "2028-03-28", "value": "+5."}',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    feeds = _make_feed_files(rng)
    reports = _make_report_files(rng)
    return {
        "dim_region": REGIONS,
        "series_catalog": SERIES,
        "state_weights": WEIGHTS,
        "observations": _make_observations(rng),
        "api_pages": _make_api_pages(rng),
        "archive_fetches": _make_archive_fetches(rng),
        "feed_files": feeds,
        "report_files": reports,
        "file_ledger": _make_ledger(rng, feeds + reports),
        "fact_gas_price": _make_fact_rows(
            rng, 1, ["2.5", "2.500001", "3.1", "4", "7.77", "0", "-1.5"], MAX_MEASURE
        ),
        "fact_gas_storage": _make_fact_rows(
            rng,
            7,
            ["100", "100.1", "130", "155.5", "170", "1500", "20", "0"],
            MAX_MEASURE,
        ),
        "fact_degree_days": _make_fact_rows(
            rng, 7, [0, 0, 49, 50, 120, 180, 250, 250, -3], 2**31 - 1
        ),
    }


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2026, 3, rng.choice([1, 7, 14, 21, 26]), rng.choice([0, 23]))


def _make_fact_rows(
    rng: Random, step_days: int, values: list, max_value: object
) -> list[tuple]:
    """Generate 60+ weeks of facts for most regions, with gaps, off-schedule dates and dates outside the calendar."""
    rows = {}
    outlier_dates = [
        day("1969-12-26"),
        day("1997-01-03"),
        day("1997-01-10"),
        day("2028-03-31"),
        day("2062-01-06"),
    ]
    for region in (1, 2, 3, 4, 5, 6, 7, 0, -8, LARGE_KEY, 98):
        value_pool = {-8: values[1:2], LARGE_KEY: [*values * 5, max_value]}.get(
            region, values
        )
        weeks = {0: 2, 3: 330}.get(region, rng.randrange(60, 130))
        for fact_date in [
            day("2026-04-10") - timedelta(days=offset)
            for offset in range(0, 7 * weeks, step_days)
        ] + outlier_dates:
            if rng.random() > 0.08:
                rows[fact_date, region] = (
                    rng.choice(value_pool) if rng.random() > 0.04 else None
                )
            if rng.random() < 0.06:
                rows[fact_date - timedelta(days=1), region] = rng.choice(value_pool)
    return [(fact_date, value, region) for (fact_date, region), value in rows.items()]


def _make_observations(rng: Random) -> list[tuple]:
    recent_dates = [day("2026-02-25") + timedelta(days=offset) for offset in range(33)]
    boundary_dates = [
        "1969-12-31",
        "1997-01-06",
        "1997-01-07",
        "2009-12-31",
        "2010-01-01",
        "2028-03-27",
        "2062-01-06",
    ]
    periods = [
        *recent_dates * 2,
        *fridays("2026-02-20", 6) * 3,
        *map(day, boundary_dates),
        None,
        None,
    ]
    values = [
        None,
        "0",
        "100",
        "100",
        "105",
        "105.000001",
        "95",
        "-100",
        MAX_MEASURE,
        f"-{MAX_MEASURE}",
    ]
    records = []
    for obs_id in [*range(-70, 1400), -(2**63), 2**63 - 1]:
        period = rng.choice(periods)
        delay = timedelta(
            days=rng.choice([-3, 1, 1, 21, 22, 28, 29, 400]), hours=rng.choice([0, 23])
        )
        published_at = (
            datetime.combine(period or date(2026, 3, 2), datetime.min.time()) + delay
        )
        series_id = "P1" if rng.random() < 0.3 else rng.choice(SERIES_IDS)
        records.append((obs_id, series_id, period, rng.choice(values), published_at))
    records += rng.choices(records, k=100) + records[:1] * 200
    rng.shuffle(records)
    return records


def _make_feed_files(rng: Random) -> list[tuple]:
    dates = [str(friday) for friday in fridays("2025-12-19", 18)]
    valid_feeds = [
        feed_text(
            {d: rng.choice(["2.5", "100", 4, None]) for d in rng.sample(dates, 4)}
        )
        for _ in range(120)
    ]
    mixed_feeds = [
        f"[{', '.join(rng.choices(EDGE_CASE_ELEMENTS[3:], k=rng.randrange(2, 5)))}]"
        for _ in range(120)
    ]
    contents = [
        *MALFORMED_FEEDS,
        *(f"[{element}]" for element in EDGE_CASE_ELEMENTS * 3),
        *valid_feeds,
        *mixed_feeds,
    ]
    sources = ["gas_price"] * 5 + ["gas_storage"] * 5 + ["oil", "degree_days"]
    return [
        (
            f"/data/raw/feeds/{i}.txt",
            rng.choice(sources),
            rng.choice(SERIES_IDS),
            _random_timestamp(rng),
            content,
        )
        for i, content in enumerate(contents)
    ]


def _make_report_files(rng: Random) -> list[tuple]:
    dates = ["MAR  7, 2026", "mar 14, 2026", " DEC 6, 2025"] * 3 + [
        f"Apr {day_of_month}, 2026" for day_of_month in range(11, 21)
    ]
    dates += ["JAN 10, 1997", "MAR 29, 2028", "FEB 30, 2026", "MARCH 7 2026"]
    states = [
        "OHIO",
        "MAINE",
        "ÎLE D'ORLÉANS",
        "SEVENTEEN LETTERS",
        "NOBODY",
        "NOWHERE",
        "Ohio",
        "TEXAS",
    ]
    values = [0, 49, 50, 121, 250, "10.5", "-.125", "1e2"] * 5 + [
        99999,
        -9999,
        "9e11",
        123456,
        "",
        "M",
    ]
    corruptions = [("", "")] * 8 + [
        (" REGION", "REGIONS"),
        (" REGION", f" REGION\n{'OHIO':<18}  bad"),
        ("WEEKLY HEATING", "\x0c\tREGION \x0b"),
        ("WEEKLY HEATING", "LAST DATE"),
        ("ALABAMA", "ALASKA "),
        (" OHIO", "\x0c OHIO"),
        ("    12", "\x0b \t\r"),
        ("    12", " \x85"),
        ("LAST DATE", "last date"),
    ]
    contents = ["", "\n", "\x0c", "\r\x0c\n", "\x00\x01 garbage"]
    for _ in range(150):
        state_values = [
            (state, rng.choice(values))
            for state in rng.choices(states, k=rng.randrange(7))
        ]
        text = report_text(
            rng.choice(dates), *state_values, line_end=rng.choice(["\n", "\r\n", "\r"])
        )
        contents.append(
            text.replace(*rng.choice(corruptions)).rstrip(rng.choice(["", "\r\n"]))
        )
    suffixes = [".txt", ".TXT", ".dat", "", ".", ".v1/old"]
    return [
        (
            f"/data/raw/degree_days/{i}{rng.choice(suffixes)}",
            rng.choice("aaabc"),
            _random_timestamp(rng),
            content,
        )
        for i, content in enumerate(contents + contents[-20:])
    ]


def _make_ledger(rng: Random, files: list[tuple]) -> list[tuple]:
    entries = [
        ("gas_price", " \t"),
        ("gas_price", ""),
        ("degree_days", "/data/raw/deleted.txt"),
    ]
    for path, *_, landed_at, content in rng.choices(files, k=200):
        entries.append(
            (
                rng.choice(["gas_price", "degree_days"]),
                rng.choice([path, path, f" {path}\r\n", path.upper()]),
                rng.choice([None, landed_at, landed_at, _random_timestamp(rng)]),
                rng.choice([None, len(content.encode()), len(content), 1]),
                rng.choice([None, _random_timestamp(rng)]),
            )
        )
    return entries + entries[-30:]


def _make_api_pages(rng: Random) -> list[tuple]:
    failures = [
        (None, None),
        (500, page_text("{}")),
        (200, None),
        (200, '{"response": {"data": [{}'),
        (200, "[]"),
    ]
    failures += [
        (200, '{"response": {"data": {}}}'),
        (200, '{"response": {"data": null}}'),
        (200, '{"error": 1}'),
    ]
    pages = []
    for pull_id in range(-5, 90):
        source = rng.choice(["gas_price", "gas_storage"] * 3 + ["oil"])
        series_id = rng.choice(SERIES_IDS)
        n_data_pages = rng.randrange(4)
        for offset in [
            *range(0, 5000 * n_data_pages + 1, 5000),
            *rng.sample([-5000, 17, 50_000], rng.randrange(2)),
        ]:
            elements = (
                []
                if offset == 5000 * n_data_pages
                else rng.choices(EDGE_CASE_ELEMENTS, k=rng.randrange(1, 4))
            )
            status, body = (
                rng.choice(failures)
                if rng.random() < 0.12
                else (200, page_text(*elements))
            )
            series_key = (
                ("gas_price", "stray") if rng.random() < 0.1 else (source, series_id)
            )
            page = (pull_id, *series_key, offset, status, _random_timestamp(rng), body)
            pages += [page] * rng.choice([0, *[1] * 12, 2, 3])
    return pages


def _make_archive_fetches(rng: Random) -> list[tuple]:
    """Generate fetches for two archives and a third root nested in the first, with zero or more attempts per URL."""
    directories = [
        "1996/",
        "1997/",
        "2026/",
        "2027/",
        "old/",
        "old/2026/",
        ("1997", "2026/"),
        ("../", "PARENT directory"),
    ]
    files = [
        "a.txt",
        "b.txt",
        ("a2.txt", "a.txt;2"),
        ("c", "c;1/"),
        ("d", ";1"),
        ("e", "x/e"),
        ("", "self"),
    ]
    roots = {"http://a/": "a", "http://b/?dir=": "b", "http://a/old/": "old"}
    fetches, seen = [], set()

    def crawl(url: str, depth: int) -> None:
        if url in seen:
            return
        seen.add(url)
        is_listing = depth < 3 and (url in roots or url.endswith(("/", "1997")))
        links = (
            directories if url in roots else rng.sample(directories, 2)
        ) + rng.choices(files, k=6)
        body = (
            listing_text(*links, "never fetched.txt")
            if is_listing
            else f"report é\r\n{url}"
        )
        attempts = rng.choices(
            [(200, body)] * 9 + [(404, body), (None, None), (200, None)],
            k=rng.randrange(5),
        )
        for status, response_body in attempts + [(200, body)] * (url in roots):
            fetches.append(
                (
                    len(fetches),
                    roots.get(url, "other"),
                    url,
                    url in roots,
                    status,
                    _random_timestamp(rng),
                    response_body,
                )
            )
        for link in links if is_listing else []:
            crawl(url + (link if isinstance(link, str) else link[0]), depth + 1)

    for root in roots:
        crawl(root, 0)
    return fetches
