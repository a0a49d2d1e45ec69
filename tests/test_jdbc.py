"""JDBC reads and writes against an embedded in-memory Derby database (in-process, no server)."""

import datetime as dt

from pyspark.sql import functions as F

from meteovisit.sources import jdbc
from tests.support import assert_same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_write_then_partitioned_and_query_reads(spark):
    url = "jdbc:derby:memory:meteovisit_jdbc_test;create=true"
    rows = [(i, f"region {i % 3}", dt.date(2020, 1 + i % 12, 1), float(i) / 4) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, region string, month_start date, temp double")
    assert jdbc.write_jdbc_table(df, url, "FACT", DERBY) == 40
    back = jdbc.read_jdbc_table(spark, url, "FACT", DERBY, partition_column="id", lower_bound=0, upper_bound=40, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert_same_rows(back.collect(), rows)
    # overwrite replaces the whole table
    assert jdbc.write_jdbc_table(df.filter(F.col("id") < 10), url, "FACT", DERBY) == 10
    q = jdbc.read_jdbc_query(spark, url, 'SELECT "id", "temp" FROM FACT WHERE "id" >= 5', DERBY)
    assert_same_rows(q.collect(), [(i, float(i) / 4) for i in range(5, 10)])
