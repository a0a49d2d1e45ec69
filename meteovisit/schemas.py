"""Schemas of the raw landing tables and of the published warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("location_id", LongType()),
    ("region", StringType()),
    ("country_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", DoubleType()),
    ("weather_start", DateType()),
    ("weather_end", DateType()),
)

REPORT_FILES = _schema(
    ("file_path", StringType()),
    ("region_tag", StringType()),
    ("file_format", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
)

REPORT_UPLOADS = _schema(
    ("file_path", StringType()),
    ("region_tag", StringType()),
    ("modified_at", TimestampType()),
    ("content", BinaryType()),
)

REPORT_CELLS = _schema(
    ("file_path", StringType()),
    ("sheet_idx", IntegerType()),
    ("row_idx", LongType()),
    ("cells", ArrayType(StringType())),
)

WEATHER_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("location_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

ARCHIVE_ANSWERS = _schema(
    ("location_id", LongType()),
    ("start_date", DateType()),
    ("attempt", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

WEATHER_DAILY = _schema(
    ("region", StringType()),
    ("dt", DateType()),
    ("avg_temp_c", DoubleType()),
    ("min_temp_c", DoubleType()),
    ("max_temp_c", DoubleType()),
    ("humidity_avg", DoubleType()),
    ("wind_speed_avg_ms", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("loaded_at", TimestampType()),
)

TOURISM_MONTHLY = _schema(
    ("period_month", DateType()),
    ("region", StringType()),
    ("tourists_total", IntegerType()),
    ("female_count", IntegerType()),
    ("male_count", IntegerType()),
    ("loaded_at", TimestampType()),
)

WEATHER_BINS = _schema(
    ("bin_name", StringType()),
    ("t_min", DoubleType()),
    ("t_max", DoubleType()),
)

RAW_TABLES = {
    "locations": LOCATIONS,
    "report_files": REPORT_FILES,
    "report_cells": REPORT_CELLS,
    "report_uploads": REPORT_UPLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "archive_answers": ARCHIVE_ANSWERS,
    "weather_daily": WEATHER_DAILY,
    "tourism_monthly": TOURISM_MONTHLY,
    "weather_bins": WEATHER_BINS,
}
