"""Column roles of a ridership panel."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns that play a role in a panel of hourly series.

    ``keys`` tell series apart, ``time`` is the hour, ``value`` the measure and
    ``category`` the finest breakdown below a series (fare class).
    """

    time: str = "transit_timestamp"
    value: str = "ridership"
    keys: tuple[str, ...] = ("station_complex_id",)
    category: str = "fare_class_category"


RIDERSHIP = PanelSpec()

# A published count is identified by station, hour, fare class and payment method.
CELL_KEYS = ("station_complex_id", "transit_timestamp", "fare_class_category", "payment_method")

# Publication order of a count: the latest export wins, ties to the larger row id.
PUBLICATION_ORDER = ("exported_at", "export_row_id")

STATION = "station_complex_id"
TS = "transit_timestamp"
Y = "ridership"
