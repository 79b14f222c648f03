"""Readers for the Parquet tables of the typed feeds and raw logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TEMP_READINGS = "temp_readings"
OIL_READINGS = "oil_readings"
TEMP_LINES = "temp_lines"
OIL_LINES = "oil_lines"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def temp_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEMP_READINGS)


def oil_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OIL_READINGS)


def temp_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEMP_LINES)


def oil_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OIL_LINES)
