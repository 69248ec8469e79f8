"""Jobs that profile and audit the current ridership rows of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators import coverage, enrich, profiles, publications, stability
from panelflow.operators.periods import label_periods as tag_periods
from panelflow.operators.rollup import daily_station_totals as station_day_table
from panelflow.operators.rollup import hourly_rollup as rollup_hours
from panelflow.operators.rollup import mean_daily_ridership as station_means
from panelflow.plans.common import current
from panelflow.session import checkpoint_root, shared, spread, write_and_read
from panelflow.sources import tables
from panelflow.spec import STATION, TS


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return tag_periods(current(spark, folder), tables.study_periods(spark, folder))


def label_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each current row with its first matching study period."""
    return _labelled(spark, folder).select("export_row_id", STATION, TS, "date", "period_id", "label")


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ridership and transfers per station and hour, borough carried."""
    return rollup_hours(current(spark, folder))


def daily_station_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total ridership per station and calendar day."""
    return station_day_table(current(spark, folder))


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a station fell silent, with the riders lost."""
    return publications.station_outages(shared(station_day_table(current(spark, folder))))


def publication_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the final counts that is known after each number of days."""
    return publications.publication_delay(spread(tables.ridership(spark, folder)))


def mean_daily_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily ridership per station over the days it reported."""
    return station_means(station_day_table(current(spark, folder)))


def quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Day-weighted quartile edges of mean daily station ridership."""
    means = shared(station_means(station_day_table(current(spark, folder))))
    return enrich.edges_table(enrich.quantile_edges_row(means))


def approx_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate day-weighted quartile edges from a quantile summary."""
    means = station_means(station_day_table(current(spark, folder)))
    return enrich.edges_table(enrich.approx_quantile_edges_row(means))


def quantile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-ridership quartile group of every station."""
    return enrich.station_quantile_groups(current(spark, folder)).select(
        STATION, "mean_daily_ridership", "quant_index", "quant_label", "quant_lo", "quant_hi"
    )


def enrich_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current rows with calendar parts, daily totals and quartile groups as a table; return it."""
    return write_and_read(enrich.enrich_ridership(current(spark, folder)), "enriched")


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct station id, name, borough and mode combinations in the export."""
    return profiles.station_directory(current(spark, folder))


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station names shared by several ids or boroughs."""
    return profiles.station_name_conflicts(current(spark, folder))


def unknown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stations without any ridership row."""
    listing = tables.stations(spark, folder)
    return profiles.unknown_series(listing, tables.ridership(spark, folder)).select(
        STATION, "station_complex", "borough", "transit_mode"
    )


def unlisted_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting station ids missing from the station listing."""
    return profiles.unlisted_stations(current(spark, folder), tables.stations(spark, folder))


def stations_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct reporting stations per borough and overall."""
    return profiles.stations_per_borough(current(spark, folder))


def approx_stations_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct reporting stations per borough and overall."""
    return profiles.stations_per_borough(current(spark, folder), exact=False)


def stations_per_group_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per quartile group and borough."""
    cur = current(spark, folder)
    return profiles.stations_per_group_borough(cur, enrich.station_quantile_groups(cur))


def borough_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total ridership per borough, busiest first."""
    return profiles.borough_totals(current(spark, folder))


def top_fare_class(spark: SparkSession, folder: str) -> DataFrame:
    """Most common fare class per borough by row count, ties kept."""
    return profiles.top_fare_class(current(spark, folder))


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Quietest and busiest station-day per study period and borough."""
    return profiles.daily_extremes(_labelled(spark, folder))


def weekday_by_fare_class(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekday_by(_labelled(spark, folder), "fare_class_category")


def weekday_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekday_by(_labelled(spark, folder), "transit_mode")


def daily_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_by_borough(_labelled(spark, folder))


def outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a borough's or the network's ridership was far from usual for the weekday."""
    return stability.outlier_days(daily_by_borough(spark, folder))


def hourly_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_by_borough(_labelled(spark, folder))


def _station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Ridership per station and hour, checkpointed to the shared checkpoint folder.

    The group reports read it twice (quartile groups over all days, and the
    period profile); the checkpoint makes the deduplication of the facts run
    once, and the station-hour table is far smaller than the facts.
    """
    checkpoint_root(spark)
    return rollup_hours(current(spark, folder), extra={}).select(STATION, TS, "ridership").checkpoint(eager=True)


def _group_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    hours = _station_hours(spark, folder)
    labelled = tag_periods(hours, tables.study_periods(spark, folder))
    return labelled, enrich.quantile_groups_from_daily(station_day_table(hours))


def weekday_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekday_by_group(*_group_inputs(spark, folder))


def daily_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_by_group(*_group_inputs(spark, folder))


def hourly_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_by_group(*_group_inputs(spark, folder))


def _subway_hours(spark: SparkSession, folder: str) -> DataFrame:
    return shared(coverage.subway_hours(current(spark, folder)))


def hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Present or missing flag per subway station, seen date and hour."""
    return coverage.hour_coverage(_subway_hours(spark, folder))


def missing_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Number of missing station-dates per hour of day."""
    return coverage.missing_by_hour(_subway_hours(spark, folder))


def missing_daytime_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Subway stations with missing counts around midday."""
    return coverage.missing_daytime_stations(_subway_hours(spark, folder), tables.stations(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-NULL count of every column of the export as stored."""
    return profiles.profile_columns(tables.ridership(spark, folder))

