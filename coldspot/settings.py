"""Business constants: the calendar range and the configuration of each JSON feed."""

from dataclasses import dataclass
from datetime import date, timedelta

from coldspot.tables import GAS_PRICE, GAS_STORAGE, Fact

# Default business date for jobs. No result depends on the wall clock.
RUN_DATE = date(2026, 3, 27)

# By default the calendar starts on the Friday that ends week 1. It extends this many years past the run date.
CALENDAR_START = date(1997, 1, 10)
CALENDAR_YEARS_AHEAD = 2

# Models are trained on the weeks before this date and tested on the rest.
HOLDOUT_START = date(2025, 3, 1)

# Records per page of the provider's API.
PAGE_SIZE = 5000

# Canonical path of the landing directory in the ledger, regardless of where it is mounted.
RAW_ROOT = "/data/raw"


@dataclass(frozen=True)
class Feed:
    """Configuration of a JSON feed: its history start date and the lookback for incremental fetches."""

    fact: Fact
    history_start: date
    lookback_days: int
    lookback_records: int

    @property
    def source(self) -> str:
        return self.fact.source

    def lookback_start(self, run_date: date) -> date:
        return run_date - timedelta(days=self.lookback_days)


PRICE_FEED = Feed(
    GAS_PRICE, history_start=date(1997, 1, 7), lookback_days=21, lookback_records=21
)
STORAGE_FEED = Feed(
    GAS_STORAGE, history_start=date(2010, 1, 1), lookback_days=28, lookback_records=4
)
FEEDS = (PRICE_FEED, STORAGE_FEED)
FEED_SOURCES = tuple(feed.source for feed in FEEDS)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range of the date dimension."""

    start: date
    end: date

    @classmethod
    def of_run(cls, run_date: date, start: date = CALENDAR_START) -> "Calendar":
        """Return the date range for a run. 29 February is treated as the 28th when adding years."""
        day = 28 if (run_date.month, run_date.day) == (2, 29) else run_date.day
        return cls(
            start, date(run_date.year + CALENDAR_YEARS_AHEAD, run_date.month, day)
        )
