"""Seed data for a single market: the US East storage region against the national benchmark price."""

from coldspot.tables import (
    DEGREE_DAYS,
    DIM_REGION,
    GAS_PRICE,
    GAS_STORAGE,
    SERIES_CATALOG,
    STATE_WEIGHTS,
)

# The landing folder under degree_days/ for the weekly state reports.
ARCHIVE = "weekly_states"

# Population of each East region state. Names are spelt exactly as they appear in the reports.
EAST_POPULATIONS = {
    "CONNECTICUT": 3_579_643,
    "DELAWARE": 991_890,
    "DISTRCT COLUMBIA": 670_958,
    "FLORIDA": 21_591_325,
    "GEORGIA": 10_732_595,
    "MAINE": 1_364_546,
    "MARYLAND": 6_178_387,
    "MASSACHUSETTS": 6_985_320,
    "NEW HAMPSHIRE": 1_378_752,
    "NEW JERSEY": 9_270_476,
    "NEW YORK": 20_122_262,
    "NORTH CAROLINA": 10_450_215,
    "OHIO": 11_798_534,
    "PENNSYLVANIA": 12_995_576,
    "RHODE ISLAND": 1_096_487,
    "SOUTH CAROLINA": 5_131_992,
    "VERMONT": 642_965,
    "VIRGINIA": 8_637_303,
    "WEST VIRGINIA": 1_791_670,
}

EAST = dict(region_key=1, region_name="East", region_code="E", benchmark_key=2)
NATIONAL = dict(region_key=2, region_name="National", region_code="N")

# Public series IDs for the daily benchmark spot price and the East region's weekly storage level.
SERIES = [
    dict(NATIONAL, series_id="RNGWHHD", source=GAS_PRICE.source, units="$/MMBtu"),
    dict(
        EAST, series_id="NW2_EPG0_SWO_R31_BCF", source=GAS_STORAGE.source, units="Bcf"
    ),
]
WEIGHTS = [
    dict(EAST, archive=ARCHIVE, state=state, population=n)
    for state, n in EAST_POPULATIONS.items()
]

SEED_ROWS = (
    (DIM_REGION, [EAST, NATIONAL]),
    (SERIES_CATALOG, SERIES),
    (STATE_WEIGHTS, WEIGHTS),
)

# Default series ID or archive for files stored directly under a source's folder.
FLAT_FOLDER_DEFAULT_IDS = {
    series["source"]: series["series_id"] for series in SERIES
} | {DEGREE_DAYS.source: ARCHIVE}
