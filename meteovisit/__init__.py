"""meteovisit: relate monthly visitor numbers to weather across many regions, on Spark.

The package turns untidy visitor reports and raw hourly weather responses into
keyed staging tables, cleans and enriches them, rolls them up into a monthly
star schema, checks the result with data-quality rules and answers analytical
questions over it.  Every step is a DataFrame function, so the same code runs
on a laptop and on a large cluster.

Layout:

* ``functions``  - column expressions (count and month parsing, calendars, payload reduction)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``sources``    - table readers, the warehouse publisher, JDBC, workbook decoding, the weather archive
* ``plans``      - whole jobs that take ``(spark, source_dir)`` and return a DataFrame
* ``streaming``  - Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
