"""Helpers for small test cases with hand-computed results. Region 1 uses region 9 as its price benchmark."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.support import collect_rows

REGIONS = [(1, "East", "E", 9), (9, "National", "N")]


def week(weeks: int, days: int = 0) -> date:
    """Return the date the given number of weeks and days after Friday, 3 January 2025."""
    return date(2025, 1, 3) + timedelta(weeks=weeks, days=days)


def make_weekly_rows(values: list, region: int = 1, first: int = 0) -> list[tuple]:
    """Build fact rows for consecutive Fridays. An ellipsis marks a missing week."""
    return [
        (week(first + offset), value, region)
        for offset, value in enumerate(values)
        if value is not ...
    ]


def make_storage_rows(
    withdrawals: list, region: int = 1, first: int = 0
) -> list[tuple]:
    """Build weekly storage rows that start one week before ``first`` and decrease by each withdrawal."""
    return make_weekly_rows(
        [-sum(withdrawals[:i]) for i in range(len(withdrawals) + 1)], region, first - 1
    )


def figures(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, rounding floats and decimals to six places for comparison with numeric literals."""
    return [
        tuple(
            round(float(value), 6) if isinstance(value, float | Decimal) else value
            for value in row
        )
        for row in collect_rows(df, *columns)
    ]
