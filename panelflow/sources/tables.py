"""Parquet tables of a ridership export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ridership(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ridership_hourly")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def study_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_periods")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
