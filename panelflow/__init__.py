"""panelflow: hourly ridership panels on Spark.

A library of lazy ``DataFrame -> DataFrame`` operators for large collections of
hourly transit counts: ingest raw exports, keep the latest publication of each
count, enrich with calendar parts and ridership quartiles, profile and audit the
data, build gap-free series per station, test them for stationarity and
seasonality, and forecast and backtest every series in parallel.
"""

import sys

from pyspark import cloudpickle

from panelflow.spec import CELL_KEYS, RIDERSHIP, PanelSpec

# Functions that run in Python workers (grouped-map and stateful jobs) are
# shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["CELL_KEYS", "RIDERSHIP", "PanelSpec"]
