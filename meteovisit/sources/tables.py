"""Reading the raw landing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteovisit.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landing table, read with its declared schema so no inference job runs.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema``), so callers never prune by hand.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


class LandingTables:
    """Lazy accessors for the landing tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
