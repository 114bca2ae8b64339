"""Tests for physical plan properties that matter on a cluster but are not visible in results on small data."""

import re

import pytest

from coldspot.cli import find_jobs
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import GAS_PRICE
from tests.support import explain_plan

JOBS = find_jobs()


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("parse_feed_files", "from_json"),
        ("parse_report_states", "split"),
        ("extract_listing_links", "extract_links"),
    ],
)
def test_raw_text_is_parsed_once(spark, odd_dir, name, parser):
    assert explain_plan(JOBS[name](spark, odd_dir)).count(f"{parser}(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "GreaterThanOrEqual(period,1997-01-07)" in explain_plan(
        JOBS["series_range_extract"](spark, odd_dir)
    )
    assert "obs_id" not in explain_plan(JOBS["primary_key_violations"](spark, odd_dir))


def test_year_filter_prunes_partitions(spark, odd_dir, output_dir):
    warehouse = Warehouse(spark, odd_dir, output_dir)
    warehouse.adopt(GAS_PRICE)
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2026",
        explain_plan(warehouse.read(GAS_PRICE, [2026])),
    )
