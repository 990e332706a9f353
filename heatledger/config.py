"""Model constants and defaults, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# U-value (W/m²K) of the building envelope by first year of use: closed year
# bands (first year, last year, U-value); the last band is open-ended.
U_VALUE_BANDS: tuple[tuple[int, int | None, str], ...] = (
    (1800, 1919, "1.80"),
    (1920, 1940, "1.70"),
    (1941, 1960, "1.60"),
    (1961, 1970, "1.40"),
    (1971, 1980, "1.20"),
    (1981, 1990, "1.00"),
    (1991, 2000, "0.80"),
    (2001, 2005, "0.60"),
    (2006, 2010, "0.50"),
    (2011, 2015, "0.40"),
    (2016, 2020, "0.30"),
    (2021, None, "0.25"),
)

# Energy classes a cleaned label may take.
ENERGY_CLASSES: tuple[str, ...] = ("A", "B", "C", "D", "E", "F", "G", "H")


@dataclass(frozen=True)
class HeatConfig:
    """Parameters of the heat-loss model and of the cleaning rules."""

    indoor_c: Decimal = Decimal("21")
    hours_per_day: int = 24
    target_kwh_m2: Decimal = Decimal("50")
    cost_per_m2: Decimal = Decimal("250")
    window_days: int = 365
    min_days: int = 30
    year_min: int = 1800
    year_max: int = 2026
    max_area_m2: Decimal = Decimal("100000")
    old_before: int = 1960
    timezone: str = "Europe/Tallinn"
    as_of: dt.date = dt.date(2026, 4, 1)
    period_start: dt.date = dt.date(2025, 4, 1)
    period_end: dt.date = dt.date(2026, 3, 31)
    first_weather_day: dt.date = dt.date(2025, 1, 1)
    backfill_as_of: dt.date = dt.date(2026, 4, 10)
    names_as_of: dt.date = dt.date(2025, 6, 15)
    top_k: int = 10
    fixed_point_scale: int = 10000
    # Largest lookup table (names, codes, year bands) that is broadcast, about
    # 50 bytes a row, so at most some 25 MB; larger ones are joined by shuffle.
    lookup_max_rows: int = 500_000
    # Largest daily-weather table (station, day, mean; about 30 bytes a row)
    # broadcast to the per-building join; beyond it the join is salted.
    weather_broadcast_max_rows: int = 2_000_000
    # Salt buckets used to spread a station's buildings when weather is too
    # large to broadcast.
    salt_buckets: int = 64
    u_value_bands: tuple = field(default=U_VALUE_BANDS)


DEFAULT_CONFIG = HeatConfig()
