"""Defaults shared by the jobs.

The headline series is the one loaded into the star tables and reported;
the period list drives the report columns, the pivot and the upsert.
"""

from __future__ import annotations

# Indicator code of the headline series: total output in current units.
HEADLINE_INDICATOR = "XP.OUT.MKTP.CU"

# Report years and the unit divisor (values are reported in billions).
DEFAULT_PERIODS: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)
DEFAULT_DIVISOR = 1e9

# Column limits of the star tables: entity names fit 255 characters and
# codes 3; report codes are blank-padded to exactly 3.
MAX_NAME_LENGTH = 255
MAX_CODE_LENGTH = 3

# Top-level keys an API record is expected to carry.
RECORD_KEYS = ("indicator", "country", "countryiso3code", "date", "value",
               "unit", "obs_status", "decimal")


def period_list(periods=None) -> list[int]:
    """Normalise a period parameter (iterable of years or (lo, hi)) to a sorted list."""
    if periods is None:
        return list(DEFAULT_PERIODS)
    return sorted({int(p) for p in periods})


def period_column(year: int) -> str:
    """Name of a year column in the report table (``y2019``)."""
    return f"y{year}"
