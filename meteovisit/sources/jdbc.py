"""Relational databases over JDBC: parallel table scans, query scans and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict | None, fetchsize: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Scan a whole table; with a numeric or date ``partition_column`` and bounds, in parallel slices.

    Without partitioning options a JDBC scan is a single task, so large
    tables should always name a partition column.  Filters and projections
    applied later are pushed into the database's query.
    """
    reader = _reader(spark, url, properties, fetchsize).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Scan the result of a query that the database evaluates."""
    return _reader(spark, url, properties, fetchsize).option("query", query).load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "overwrite",
    batchsize: int = 10_000,
    truncate: bool = True,
    num_partitions: int | None = None,
) -> int:
    """Replace (or append to) a database table; returns the rows written, counted during the write.

    ``truncate`` keeps the table definition on overwrite; ``num_partitions``
    caps the number of concurrent connections.
    """
    obs = Observation(f"jdbc_rows_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        out = out.coalesce(num_partitions)
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .option("truncate", "true" if truncate else "false")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get["rows"])
