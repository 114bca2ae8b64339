"""Compare the archive jobs with a sequential reference crawler on the edge-case tables."""

import hashlib
import re
from collections import deque

import pytest

from coldspot.plans.ingest import archives
from coldspot.plans.load.incremental import load_degree_days
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    read_visible_files,
    listing_text,
    collect_rows,
    sorted_rows,
    stored,
)

NAVIGATION_LABELS = {"name", "last modified", "size", "parent directory"}


class ReferenceCrawler:
    def __init__(self, fetches: list[tuple]):
        latest = {fetch[2]: fetch for fetch in sorted(fetches)}
        self.fetches = fetches
        self.roots = {
            url: archive for _, archive, url, is_root, *_ in latest.values() if is_root
        }
        self.status = {url: fetch[4] for url, fetch in latest.items()}
        self.bodies = {
            url: body
            for url, (*_, status, _, body) in latest.items()
            if status == 200 and body is not None
        }

    def links(self, url: str) -> list[tuple[str, str]]:
        return re.findall(r'<a href="(.*?)">(.*?)</a>', self.bodies.get(url, ""))

    def reports(self, last_year: int = 2026) -> dict[tuple[str, int, str], str]:
        """Return the preferred URL for each (archive, year, name)."""
        candidates = []
        for root, archive in self.roots.items():
            for year in range(1997, last_year + 1):
                for page in (
                    root + href for href, text in self.links(root) if text == f"{year}/"
                ):
                    for position, (href, text) in enumerate(self.links(page)):
                        name, url = text.partition(";")[0], page + href
                        if (
                            text.lower() not in NAVIGATION_LABELS
                            and name
                            and "/" not in name
                        ):
                            candidates.append(
                                (
                                    url in self.bodies,
                                    position,
                                    url,
                                    (archive, year, name),
                                )
                            )
        return {report: url for *_, url, report in sorted(candidates)}

    def depths(self, root: str) -> dict[str, int]:
        depths, queue = {root: 0}, deque([root])
        while queue:
            page = queue.popleft()
            for href, text in self.links(page):
                if text.lower() not in NAVIGATION_LABELS and page + href not in depths:
                    depths[page + href] = depths[page] + 1
                    if href.endswith("/"):
                        queue.append(page + href)
        return depths

    def files(self, reports: dict[tuple, str]) -> dict[str, bytes]:
        downloaded = {
            report: url for report, url in reports.items() if url in self.bodies
        }
        return {
            report_path(report): self.bodies[url].encode()
            for report, url in downloaded.items()
        }


def report_path(report: tuple[str, int, str]) -> str:
    return "/".join(["degree_days", *map(str, report)])


@pytest.fixture(scope="module")
def crawler() -> ReferenceCrawler:
    return ReferenceCrawler(make_edge_case_tables()["archive_fetches"])


@pytest.mark.parametrize("last_year", [2026, 2027])
def test_backfill_writes_all_downloads_unmodified(
    spark, odd_dir, crawler, output_dir, landing_dir, last_year
):
    reports = crawler.reports(last_year)
    files = crawler.files(reports)
    expected = [
        (*report, url, len(content), hashlib.sha256(content).hexdigest())
        for report, url in reports.items()
        if (content := files.get(report_path(report)))
    ]
    options = dict(output_dir=output_dir, landing_dir=landing_dir, last_year=last_year)
    assert collect_rows(
        archives.backfill_degree_days(spark, odd_dir, **options)
    ) == sorted(expected)
    assert read_visible_files(landing_dir) == files != {}
    failures = dict(stored(output_dir, "unusable_urls", "url, status"))
    assert failures.keys() >= set(reports.values()) - crawler.bodies.keys() != set()
    assert all(
        url not in crawler.bodies and status == crawler.status.get(url)
        for url, status in failures.items()
    )


def test_fetch_skips_files_already_in_ledger(
    spark, tables, crawler, output_dir, landing_dir
):
    reports = crawler.reports()
    processed = sorted(reports)[::3]
    ledger = [
        ("degree_days", f" /data/raw/{report_path(report)}\n") for report in processed
    ]
    input_dir = tables(archive_fetches=crawler.fetches, file_ledger=ledger)
    pending = {
        report: url for report, url in reports.items() if report not in processed
    }
    expected = [
        (
            f"/data/raw/{report_path(report)}",
            url,
            url in crawler.bodies,
            crawler.status.get(url),
        )
        for report, url in pending.items()
    ]
    for _ in range(2):
        fetched_df = archives.fetch_degree_days(
            spark, input_dir, output_dir=output_dir, landing_dir=landing_dir
        )
        assert collect_rows(fetched_df) == sorted_rows(expected)
        assert read_visible_files(landing_dir) == crawler.files(pending) != {}
    assert not (output_dir / "file_ledger.parquet").exists()


def test_links_are_numbered_and_classified(spark, odd_dir, crawler):
    def classify_link(url: str, href: str, text: str) -> tuple:
        kinds = {
            "navigation": text.lower() in NAVIGATION_LABELS,
            "year": text in years,
            "folder": text.endswith("/"),
        }
        kind = next((kind for kind, matches in kinds.items() if matches), "file")
        return (
            href,
            text,
            kind,
            text.partition(";")[0] if kind == "file" else None,
            url + href,
        )

    years = {f"{year}/" for year in range(1997, 2027)}
    listings = [url for url in crawler.bodies if url.endswith("/")]
    expected = [
        (url, n, *classify_link(url, *link))
        for url in listings
        for n, link in enumerate(crawler.links(url), 1)
    ]
    assert collect_rows(archives.extract_listing_links(spark, odd_dir)) == sorted(
        expected
    )


def test_crawl_matches_breadth_first_search(spark, odd_dir, crawler, no_broadcast):
    expected = [
        (root, url, depth, url == root or url.endswith("/"), url in crawler.bodies)
        for root in crawler.roots
        for url, depth in crawler.depths(root).items()
    ]
    assert collect_rows(archives.crawl_archive_tree(spark, odd_dir)) == sorted(expected)


def make_archive_fetches(*pages: tuple[str, str]) -> list[tuple]:
    return [
        (fetch_id, "a", url, fetch_id == 0, 200, "2026-03-27", body)
        for fetch_id, (url, body) in enumerate(pages)
    ]


def test_malformed_html_and_corrupt_downloads_do_not_drop_links(spark, tables):
    # The malformed markup is synthetic test data.
    input_dir = tables(
        archive_fetches=make_archive_fetches(
            ("r/", '<![x]><a href="1998/"/>1998/</a>'),
            (
                "r/1998/",
                f'&#{"9" * 5000}; <![ if ]><a href="w">&#{"0" * 5000}119;</a><![CDATA[ > <a href="v">v</a>',
            ),
            ("r/1998/w", "<a <![\x00garbage"),
            ("r/1998/v", "<a><![?]>"),
        )
    )
    assert collect_rows(
        archives.extract_listing_links(spark, input_dir), "link_text"
    ) == [("1998/",), ("v",), ("w",)]
    assert len(collect_rows(archives.crawl_archive_tree(spark, input_dir))) == 4
    for job in (archives.backfill_degree_days, archives.fetch_degree_days):
        assert collect_rows(job(spark, input_dir), "url") == [
            ("r/1998/v",),
            ("r/1998/w",),
        ]


def test_report_with_long_name_is_fetched_only_once(
    spark, tables, output_dir, landing_dir
):
    pages = (
        ("r/", listing_text("1998/")),
        ("r/1998/", listing_text(("w", "n" * 260))),
        ("r/1998/w", "a report"),
    )
    input_dir = tables(archive_fetches=make_archive_fetches(*pages))
    options = dict(output_dir=output_dir, landing_dir=landing_dir)
    assert (
        len(collect_rows(archives.fetch_degree_days(spark, input_dir, **options))) == 1
    )
    load_degree_days(spark, input_dir, **options)
    assert collect_rows(archives.fetch_degree_days(spark, input_dir, **options)) == []
